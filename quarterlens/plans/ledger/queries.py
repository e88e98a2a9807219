"""Queries on ``ledger_lines``."""

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import sketches
from quarterlens.plans.ledger import jobs
from quarterlens.session import new_scratch_path
from quarterlens.sources.tables import read_table, read_tables


def consolidate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return total expenses per filer and quarter, with tax id, name and inconsistency flags."""
    lines, registry = read_tables(spark, folder, "ledger_lines", "registry_rows")
    return jobs.consolidate(
        lines, registry, new_scratch_path(spark, "consolidate")
    ).rows


def approx_filers_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct filers per expense account group and quarter."""
    return sketches.estimate_filers_per_account_group(
        read_table(spark, folder, "ledger_lines")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quarterly median and tail quantiles of expense balances as validation thresholds."""
    return sketches.estimate_amount_quantiles(read_table(spark, folder, "ledger_lines"))


def approx_heavy_filers(spark: SparkSession, folder: str) -> DataFrame:
    """Find filers that account for at least 1% of all lines, with estimated line counts."""
    return sketches.find_frequent_filers(read_table(spark, folder, "ledger_lines"))
