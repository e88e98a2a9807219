"""Near-duplicate detection using 64-bit SimHash and the pigeonring principle.

Arrange a fingerprint's ``m`` segments in a ring. If two fingerprints differ in at most ``d`` bits,
there is a starting segment from which every chain of ``l`` segments differs in at most
``l * d / m`` bits (Qin and Xiao, 2018). For short chains, these thresholds allow so few segments to
differ that the rest can serve as a bucket key: 32 bits at distance 3, versus 16 with the pigeonhole
principle. Longer chains then prune each bucket's candidates before the full Hamming distance check.

Fingerprints are deduplicated before the search. A large cluster of near duplicates can still skew
a bucket, so the bits outside its key form a second ring, whose keys split the bucket further. At
distance 3 this leaves 16 free bits, capping buckets at 65,536 fingerprints for any cluster size.
Buckets larger than the tile size are split into tiles that are compared in separate tasks, and
each task emits only enough edges to keep its components connected.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.llm.frames import (
    bytes_or_empty,
    column,
    document_key,
    map_chunks,
    checkpoint_to_parquet,
)
from quarterlens.llm.texts import is_run_start
from quarterlens.operators.identity import connected_components, build_spanning_stars
from quarterlens.operators.joins import Lookup, skew_join, unique_column_name

NUM_SEGMENTS = 8

_SHINGLE_BATCH_SIZE = 1 << 15


class Ring:
    """Pigeonring chain thresholds and bucket key masks for a given Hamming distance."""

    def __init__(self, distance: int):
        if not 0 <= distance < NUM_SEGMENTS:
            raise ValueError(f"the distance must be from 0 to {NUM_SEGMENTS - 1}")
        self.distance = distance
        self.budgets = [
            length * distance // NUM_SEGMENTS for length in range(NUM_SEGMENTS + 1)
        ]
        # Keys come from the longest chain in which only one segment may differ.
        self.keyed = max(
            length for length, budget in enumerate(self.budgets) if budget <= 1
        )
        free_positions = [
            pos for pos in range(self.keyed) if self.budgets[pos + 1]
        ] or [None]
        keys = list(itertools.product(range(NUM_SEGMENTS), free_positions))
        self._keys = [(start, {*range(self.keyed)} - {pos}) for start, pos in keys]
        self.masks = self.finer_masks(0)
        self._chains = np.array(
            [
                [self._mask(start, range(length)) for start, _ in keys]
                for length in range(NUM_SEGMENTS)
            ]
        ).view(np.uint64)

    def finer_masks(self, base_mask: int) -> list[int]:
        """Refine ``base_mask``; near duplicates that match on it match on some returned mask."""
        return [
            base_mask | self._mask(start, positions, base_mask)
            for start, positions in self._keys
        ]

    @staticmethod
    def _mask(start: int, positions: Iterable[int], base_mask: int = 0) -> int:
        """Mask the segments at ``positions`` from ``start`` in the ring of bits not in ``base_mask``."""
        ring = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
        width = len(ring) // NUM_SEGMENTS
        offsets = ((start + pos) % NUM_SEGMENTS * width for pos in positions)
        bits = sum(sum(ring[offset : offset + width]) for offset in offsets)
        return bits - (bits >> 63 << 64)

    def close(self, diff_bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return indices of candidates within their key's chain thresholds and the distance."""
        candidates = np.arange(len(diff_bits))
        for length in range(self.keyed, NUM_SEGMENTS):
            chain = diff_bits[candidates] & self._chains[length, keys[candidates]]
            candidates = candidates[np.bitwise_count(chain) <= self.budgets[length]]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= self.distance]


def simhash(text_col: str, shingle: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text column, as a long.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes (seed 42).
    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle``
    words forms a single shingle, and a null text or one without words has fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(42)
        )
        bit_counts, total = np.zeros(64, np.int64), 0
        while packed := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, 64)
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
            total = total + len(bits)
        return np.packbits(2 * bit_counts > total).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.to_pylist()))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_chunks(hash_batch, bytes_or_empty(text_col), "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and groups are
    the connected components. Texts without words have fingerprint 0 and are linked as usual.
    Rows with null ids are linked too; a group of only such rows has a null ``component_id``.
    """
    members = _assign_components(docs, shingle, distance, id_col, text_col)
    component_ids = members.groupBy("root").agg(F.min("id").alias("component_id"))
    joined = skew_join(members, component_ids, "root")
    return joined.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the minimum id.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the row.
    """
    members = _assign_components(docs, shingle, distance, id_col, text_col)
    key_col = unique_column_name("key", docs)
    row_num_col = unique_column_name("place", docs)
    first_key = F.min(F.struct(F.isnull("id"), "id", "key"))["key"]
    canonical_keys = (
        members.groupBy("root").agg(first_key.alias(key_col)).select(key_col)
    )
    hashable_cols = [column(name) for name, dtype in docs.dtypes if "map<" not in dtype]
    dedup_window = Window.partitionBy(key_col).orderBy(F.xxhash64(*hashable_cols))
    return (
        docs.withColumn(key_col, document_key(id_col, text_col))
        .withColumn(row_num_col, F.row_number().over(dedup_window))
        .filter(F.col(row_num_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, row_num_col)
    )


def link_fingerprints(
    fingerprints: DataFrame, distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return edges (``node``, ``parent``) spanning each group of similar ``fingerprint`` values."""
    ring = Ring(distance)
    # Each pair of tiles in a bucket forms one cell, which also covers comparisons within a tile.
    tile_id = F.pmod(F.xxhash64("fingerprint"), "tiles")
    other_tiles = F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), tile_id)
    tile_pairs = F.transform(
        other_tiles, lambda other: F.sort_array(F.array(tile_id, other))
    )
    cells = (
        assign_buckets(fingerprints, ring, tile_size)
        .withColumn("meeting", F.explode_outer(tile_pairs))
        .select(F.xxhash64("bucket", "meeting").alias("cell"), "key", "fingerprint")
    )
    ordered = cells.repartition("cell").sortWithinPartitions("cell")
    return ordered.mapInArrow(
        partial(_link_within_cells, ring=ring), "node long, parent long"
    )


def assign_buckets(fingerprints: DataFrame, ring: Ring, tile_size: int) -> DataFrame:
    """Return one row per distinct ``fingerprint`` and ``bucket``, with ``key`` and ``tiles``.

    A bucket is split by finer keys when that replicates fewer rows than tiling it would.
    """
    exploded_masks = F.posexplode(_long_array_literal(ring.masks)).alias("key", "mask")
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", exploded_masks)
    )
    bucketed, max_tiles = _with_bucket_tiles(entries, tile_size)
    if max_tiles <= len(ring.masks):
        return bucketed
    is_skewed = F.col("tiles") > len(ring.masks)
    finer_masks = F.array(
        *(_long_array_literal(ring.finer_masks(mask)) for mask in ring.masks)
    )[F.col("key")]
    skewed = checkpoint_to_parquet(
        bucketed.filter(is_skewed).select("fingerprint", "key")
    )
    rebucketed, _ = _with_bucket_tiles(
        skewed.withColumn("mask", F.explode(finer_masks)), tile_size
    )
    return bucketed.filter(~is_skewed).unionByName(rebucketed)


def _with_bucket_tiles(entries: DataFrame, tile_size: int) -> tuple[DataFrame, int]:
    """Return the entries with ``bucket`` and ``tiles`` columns, and the maximum tile count."""
    bucket = F.xxhash64("key", "mask", F.expr("fingerprint & mask")).alias("bucket")
    bucketed = entries.select(bucket, "key", "fingerprint")
    tile_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    large_buckets = Lookup.of(tile_counts.filter("tiles > 1"), most=F.max("tiles"))
    return (
        large_buckets.join_to(bucketed, "bucket", "left").fillna({"tiles": 1}),
        large_buckets.figures["most"] or 1,
    )


def _long_array_literal(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _assign_components(
    docs: DataFrame, shingle: int, distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``root`` (its component's minimum fingerprint)."""
    fingerprints = docs.select(
        column(id_col), document_key(id_col, text_col), simhash(text_col, shingle)
    )
    fingerprints = checkpoint_to_parquet(fingerprints.toDF("id", "key", "fingerprint"))
    edges = checkpoint_to_parquet(link_fingerprints(fingerprints, distance).distinct())
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = skew_join(fingerprints, roots, "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("parent", "fingerprint")).drop("parent")


def _link_within_cells(
    batches: Iterable[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each cell. Cells may span batches, so the last one is carried over."""
    rows = np.zeros((3, 0), np.int64)
    for batch in batches:
        carryover = rows[:, rows[0] == rows[0, -1:]]
        rows = np.concatenate(
            [carryover, [values.to_numpy() for values in batch.columns]], axis=1
        )
        cells, keys, fingerprints = rows
        is_cell_start = is_run_start(cells)
        indices, lag = np.flatnonzero(~is_cell_start), 1
        indices = indices[indices >= carryover.shape[1]]
        edges = [np.zeros((2, 0), np.int64)]
        while len(indices):
            diff_bits = (fingerprints[indices] ^ fingerprints[indices - lag]).view(
                np.uint64
            )
            matches = indices[ring.close(diff_bits, keys[indices])]
            edges.append(fingerprints[[matches, matches - lag],])
            indices = indices[~is_cell_start[indices - lag]]
            lag = lag + 1
        yield build_spanning_stars(np.concatenate(edges, axis=1))
