"""Entity resolution across re-registrations: group tax ids that share a registration number.

Groups are connected components, computed by alternating the large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count grows
logarithmically with path length. Each step is an aggregation and a join, so no task has to hold a
whole component. Between iterations, each task applies path compression to its partition's edges.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import tax_ids
from quarterlens.functions.text import digits, empty_as_null, trim
from quarterlens.operators.joins import skew_join
from quarterlens.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Number of edges a task buffers in memory before compressing them.
CHUNK_EDGES = 1_000_000


def resolve_identity_groups(registry: DataFrame) -> DataFrame:
    """Return each plausible tax id with its group's minimum id, size and registration count."""
    registration = empty_as_null(trim("registro_operadora")).alias("registro")
    plausible = registry.withColumn("cnpj", digits("cnpj")).filter(
        tax_ids.is_plausible_tax_id("cnpj")
    )
    node = F.col("cnpj").cast("long").alias("node")
    id_pairs = materialize(plausible.select(node, registration).distinct())
    # Linking each tax id to the minimum one with its registration needs at most one edge per row.
    hubs = (
        id_pairs.dropna(subset="registro")
        .groupBy("registro")
        .agg(F.min("node").alias("parent"))
    )
    roots = connected_components(
        skew_join(id_pairs, hubs, "registro").select("node", "parent")
    )

    registration_counts = hubs.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("numbers")
    )
    members = materialize(
        id_pairs.select("node")
        .distinct()
        .join(roots, "node", "left")
        .join(registration_counts, "node", "left")
        .select("node", F.coalesce("parent", "node").alias("root"), "numbers")
    )
    group_stats = members.groupBy("root").agg(
        F.count("*").alias("group_size"),
        F.coalesce(F.sum("numbers"), F.lit(0)).alias("registrations"),
    )
    return skew_join(members, group_stats, "root").select(
        F.lpad(F.col("node").cast("string"), tax_ids.TAX_ID_LENGTH, "0").alias("cnpj"),
        F.lpad(F.col("root").cast("string"), tax_ids.TAX_ID_LENGTH, "0").alias(
            "group_cnpj"
        ),
        "group_size",
        "registrations",
    )


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Map each ``node`` to the minimum node of its component. Root nodes get no row.

    ``edges`` must contain pairs of longs with ``node`` >= ``parent``.
    """
    while True:
        edges = materialize(_compress_paths(edges, chunk_size))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def build_spanning_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Map each non-root node to its minimum reachable node, locally within a task.

    ``edges`` is a 2 x N array of edge endpoints.
    """
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(node_ids))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_child = parent != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[is_child], "parent": node_ids[parent[is_child]]}
    )


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_parents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, min_parents, "parent", "left")
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_join(edges, _min_parent_per_node(edges), "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()


def _compress_paths(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Replace each chunk of edges with star graphs of the same connectivity, without a shuffle."""

    def compress_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        return build_spanning_stars(
            np.array([column.to_numpy() for column in table.columns])
        )

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_buffered = [], 0
        for batch in batches:
            chunk.append(batch)
            num_buffered += batch.num_rows
            if num_buffered >= chunk_size:
                yield compress_chunk(chunk)
                chunk, num_buffered = [], 0
        if num_buffered:
            yield compress_chunk(chunk)

    return edges.mapInArrow(compress_partition, "node long, parent long")
