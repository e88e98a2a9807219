"""Ranking, row numbering and deduplication that avoid processing a large group in a single task."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions.text import ColumnOrName
from quarterlens.session import materialize

# Groups with more rows than this are sorted across multiple tasks.
HOT_GROUP_ROWS = 100_000

# Output column name -> (source column, lag offset; negative for a lead).
Lags = Mapping[str, tuple[str, int]]


def top(rows: DataFrame, k: int, *order: ColumnOrName) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. The limit is applied before the window."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], k: int, *order: ColumnOrName
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked in ``place``.

    Spark applies the limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= k)


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    keep: Literal["first", "last"],
) -> DataFrame:
    """Keep the first or last row per key. Partial aggregation reduces hot keys before shuffling."""
    agg_func = {"first": F.min_by, "last": F.max_by}[keep]
    payload = F.struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_func(payload, order).alias("row"))
        .select(*keys, "row.*")
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add a 1-based row number using a distributed sort. ``order`` must have no ties."""
    return add_row_number_by_ranges(rows, [], order, output_column)


def add_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_column: str,
    lags: Lags | None = None,
) -> DataFrame:
    """Add ``row_number`` and ``lag`` columns to groups of any size. ``order`` must have no ties.

    Regular groups use a single window. Hot groups, detected by counting the keys first, are range
    partitioned instead. ``rows`` is read more than once, so it should be cheap or materialized.
    """
    lags = lags or {}
    window = Window.partitionBy(*keys).orderBy(*order)
    window_exprs = {output_column: F.row_number().over(window).cast("long")}
    window_exprs |= {
        name: F.lag(column, offset).over(window)
        for name, (column, offset) in lags.items()
    }

    hot_hashes = find_hot_key_hashes(rows, keys)
    if not hot_hashes:
        return rows.withColumns(window_exprs)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    hot_rows = add_row_number_by_ranges(rows.filter(is_hot), keys, order, output_column)
    if lags:
        hot_rows = _lag_by_blocks(hot_rows, keys, output_column, lags)
    return rows.filter(~is_hot).withColumns(window_exprs).unionByName(hot_rows)


def find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], tasks: int = 0
) -> list[int]:
    """Return the key hashes of the largest hot groups, capped at the shuffle partition count.

    A group excluded by the cap cannot be larger than an average partition. Pass ``tasks`` if the
    shuffle may have more partitions than the session default.
    """
    num_partitions = max(
        tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    group_sizes = rows.groupBy(F.xxhash64(*keys).alias("hash")).count()
    hot_groups = group_sizes.filter(F.col("count") > HOT_GROUP_ROWS).orderBy(
        F.desc("count")
    )
    return [group["hash"] for group in hot_groups.limit(num_partitions).collect()]


def add_row_number_by_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each of a few very large groups.

    Range partitions and sorts the rows, numbers them within each partition, and offsets the
    numbers by the group's row count in the preceding partitions.
    """
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # Range bounds are resampled on each execution; materialize so both consumers see the same ones.
    partitioned = materialize(
        ordered.withColumns(
            {
                "_group": F.struct(*keys) if keys else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    sizes = partitioned.groupBy("_group", "_slice").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    running_count = F.sum("size").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets = sizes.select(
        "_group", "_slice", (running_count - F.col("last_serial")).alias("_add")
    )
    # Safe to broadcast: range and hot group counts are each bounded by the shuffle partition count.
    numbered = partitioned.join(F.broadcast(offsets), ["_group", "_slice"])
    return numbered.select(
        *rows.columns, (F.col("_serial") + F.col("_add")).alias(output_column)
    )


def _lag_by_blocks(
    numbered: DataFrame, keys: Sequence[str], row_number_column: str, lags: Lags
) -> DataFrame:
    """Compute lags within blocks of row numbers, replicating boundary rows to adjacent blocks."""

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col(row_number_column) + offset) / HOT_GROUP_ROWS)

    offsets = [0, *(offset for _, offset in lags.values())]
    target_blocks = F.sequence(get_block_id(min(offsets)), get_block_id(max(offsets)))
    window = Window.partitionBy(*keys, "_block").orderBy(row_number_column)
    lag_exprs = {
        name: F.lag(column, offset).over(window)
        for name, (column, offset) in lags.items()
    }
    return (
        numbered.withColumn("_block", F.explode(target_blocks))
        .withColumns(lag_exprs)
        .filter(F.col("_block") == get_block_id(0))
        .drop("_block")
    )
