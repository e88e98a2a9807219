"""Shard assignment by weighted rendezvous hashing, using only Spark SQL functions.

Each (key, shard) pair is hashed to an exponentially distributed score, divided by the shard's
weight, and the lowest score wins. A shard's scores are independent of the other shards, so adding
a shard only moves records into it, and removing one only moves its own records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.frames import column
from quarterlens.operators.ordering import add_row_number_by_ranges

# A count of equally weighted shards, the weights of shards 0, 1, ..., or weights by shard id.
Weights = int | Sequence[float] | Mapping[int, float]


def shard_for_key(key: Column, weights: Weights) -> Column:
    """Return the shard for a key, hashed as a string to tolerate type changes. Null is a valid key.

    Shards receive keys in proportion to their weight; a shard with weight 0 receives none.
    """
    if isinstance(weights, int):
        weights = [1.0] * weights
    shard_weights = dict(
        weights if isinstance(weights, Mapping) else enumerate(weights)
    )
    if min(shard_weights.values(), default=0) < 0 or not any(shard_weights.values()):
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    shards_sql = ", ".join(
        f"named_struct('number', {int(shard_id)}, 'weight', {float(weight)}D)"
        for shard_id, weight in shard_weights.items()
        if weight
    )

    def score_shard(shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard["number"]), 12)
        score = -F.log((bits + 0.5) / 2.0**52) / shard["weight"]
        return F.struct(score.alias("wait"), shard["number"].alias("number"))

    return F.array_min(F.transform(F.expr(f"array({shards_sql})"), score_shard))[
        "number"
    ]


def assign_shards(
    df: DataFrame, weights: Weights, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless 0-based index per shard in stable pseudorandom order.

    Rows with equal keys, including null, share a shard and get consecutive slots. No shard, key
    or set of duplicate rows is forced into a single task. Shards do not depend on the text, so
    null, empty and long texts need no special handling.
    """
    key = column(key_col)
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    row = F.struct(*map(column, data_cols))
    # A hot key must span many tasks. Break ties by row hash, then by source partition for exact
    # duplicates, which can swap slots without changing the result.
    hashable_cols = [column(name) for name, dtype in df.dtypes if "map<" not in dtype]
    sort_keys = {
        "draw": F.xxhash64(key.cast("string")),
        "tie": F.xxhash64(*hashable_cols),
        "origin": F.spark_partition_id(),
    }
    sharded = df.select(row, shard_for_key(key, weights), *sort_keys.values()).toDF(
        "row", "shard", *sort_keys
    )
    numbered = add_row_number_by_ranges(sharded, ["shard"], list(sort_keys), "position")
    return numbered.select("row.*", "shard", (F.col("position") - 1).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
