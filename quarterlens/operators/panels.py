"""Helpers for combining several small results into one DataFrame."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def stack_panels(columns: Sequence[str], **panels: DataFrame) -> DataFrame:
    """Union ``panels``, returning each row's panel name in ``panel``, followed by ``columns``."""
    labeled = (df.withColumn("panel", F.lit(name)) for name, df in panels.items())
    return union_all(labeled).select("panel", *columns)
