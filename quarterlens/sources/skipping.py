"""Data-skipping predicates for looking up a batch of keys in sorted Parquet files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.schemas import TEXT

# Approximate upper bound on the number of ranges in a filter.
MAX_RANGES = 100


def build_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a range predicate that matches every value of ``key`` in ``keys_df``.

    To minimize false positives, keys are grouped by the longest bit or character prefix that
    yields at most about `MAX_RANGES` groups. An outlier key therefore gets its own range instead
    of widening another.
    """
    key_col = F.col(key)
    if keys_df.schema[key].dataType == TEXT:
        prefixes = [
            F.substring(key_col, 1, length) for length in (16, 8, 6, 4, 3, 2, 1)
        ]
    else:
        prefixes = [F.shiftright(key_col, bits) for bits in range(0, 64, 4)]
    counts = keys_df.agg(*map(F.approx_count_distinct, prefixes)).first()
    prefix = next(
        (p for p, count in zip(prefixes, counts) if count <= MAX_RANGES), F.lit("")
    )
    ranges = keys_df.groupBy(prefix).agg(F.min(key_col), F.max(key_col)).collect()
    return _balanced_or([key_col.between(low, high) for _, low, high in ranges])


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine conditions into a balanced OR tree, since Spark traverses expressions recursively."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _balanced_or(conditions[::2]) | _balanced_or(conditions[1::2])
