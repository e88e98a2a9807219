"""Run each streaming job over the currently available files and return its target table."""

from pyspark.sql import DataFrame, SparkSession

from quarterlens.session import new_scratch_path
from quarterlens.sources.tables import read_table
from quarterlens.streaming import jobs
from quarterlens.streaming.flow import read_table_stream


def stream_ledger_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate expense totals per filer and quarter from incoming accounting files."""
    lines = read_table_stream(spark, folder, "ledger_lines")
    return jobs.ledger_totals(lines, new_scratch_path(spark, "stream")).catch_up()


def stream_archive_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each incoming archive once and return the ingestion log."""
    archives = read_table_stream(spark, folder, "archives")
    return jobs.archive_intake(archives, new_scratch_path(spark, "stream")).catch_up()


def stream_drop_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest accounting lines exactly once, dropping redelivered duplicates."""
    lines = read_table_stream(spark, folder, "ledger_lines")
    deduplicated = jobs.land_lines_once(
        lines, new_scratch_path(spark, "stream")
    ).catch_up()
    return deduplicated.drop("descricao", "vl_saldo_inicial", "received_at")


def stream_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert registry rows, which may arrive out of order, into the operator table."""
    registry = read_table_stream(spark, folder, "registry_rows")
    operators = read_table(spark, folder, "operators")
    return jobs.registry_upsert(
        registry, operators, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_expense_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the maximum value per operator and quarter, quarantining invalid rows."""
    consolidated = read_table_stream(spark, folder, "consolidated_rows")
    expenses = read_table(spark, folder, "expenses")
    return jobs.expense_upsert(
        consolidated, expenses, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute data quality counts per received date for incoming consolidated rows."""
    consolidated = read_table_stream(spark, folder, "consolidated_rows")
    return jobs.quality_by_day(
        consolidated, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate yearly state totals from incoming consolidated rows."""
    consolidated = read_table_stream(spark, folder, "consolidated_rows")
    operators = read_table(spark, folder, "operators")
    return jobs.state_totals(
        consolidated, operators, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_latest_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each operator's latest period expense and growth, including late or corrected data."""
    consolidated = read_table_stream(spark, folder, "consolidated_rows")
    return (
        jobs.latest_growth(consolidated, new_scratch_path(spark, "stream"))
        .catch_up()
        .drop("newest")
    )
