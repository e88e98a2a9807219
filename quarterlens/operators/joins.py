"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.reporting import Report, materialize_with_metrics

BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 24


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that Spark can always split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Grouping by the join key
    just before the join, or after it, silently disables this. Adding the key's hash as an extra
    join key gives the join its own partitioning. Spark still broadcasts a side it finds small.

    In outer, semi and anti joins, ``left`` is the side that may be skewed.
    """
    keys = _keys(on)
    mismatched = [
        key for key in keys if left.schema[key].dataType != right.schema[key].dataType
    ]
    if mismatched:
        raise TypeError(
            f"the join keys {mismatched} differ in type, so their hashes would too"
        )
    hash_column = unique_column_name("_route", left, right)
    left, right = (
        df.withColumn(hash_column, F.xxhash64(*keys)) for df in (left, right)
    )
    return left.join(right, [*keys, hash_column], how).drop(hash_column)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class Lookup:
    """The materialized right side of a join, checked against the broadcast threshold.

    Spark cannot predict that an aggregate of a large table is small, and shuffles the other side
    before runtime statistics are available. Estimating the size up front avoids that shuffle.
    """

    rows: DataFrame
    is_small: bool
    figures: Report

    @classmethod
    def of(cls, rows: DataFrame, /, **aggs: Column) -> "Lookup":
        """Materialize ``rows``, estimating their size and computing ``aggs`` in the same pass.

        The size estimate assumes primitive column types.
        """
        var_columns = (
            name for name, dtype in rows.dtypes if dtype in ("string", "binary")
        )
        fixed_bytes = F.lit(_BYTES_PER_FIELD * (len(rows.columns) + 1))
        row_bytes = sum(
            (F.coalesce(F.octet_length(name), F.lit(0)) for name in var_columns),
            fixed_bytes,
        )
        rows, metrics = materialize_with_metrics(rows, _bytes=F.sum(row_bytes), **aggs)
        return cls(rows, (metrics.pop("_bytes") or 0) <= BROADCAST_BYTES, metrics)

    def join_to(
        self, left: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Use a broadcast join if the lookup is small, else shuffle both sides with `skew_join`."""
        if self.is_small:
            return left.join(F.broadcast(self.rows), _keys(on), how)
        return skew_join(left, self.rows.hint("merge"), on, how)


def lookup_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a right side that is likely small enough to broadcast; see `Lookup`."""
    return Lookup.of(right).join_to(left, on, how)


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
