"""Loads and merges, each run on a scratch copy of the warehouse, plus table integrity checks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import audits, constraints, fuzzy, merging
from quarterlens.plans.loading import jobs
from quarterlens.plans.loading.delivery import Delivery
from quarterlens.plans.loading.refresh import refresh, refresh_from_archives
from quarterlens.reporting import JobResult
from quarterlens.schemas import STORED_TABLES
from quarterlens.session import new_scratch_path
from quarterlens.sources.tables import read_delivery, read_table, read_tables
from quarterlens.sources.warehouse import Warehouse


def refresh_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from ledger lines and return the state totals."""
    return refresh(spark, folder, new_scratch_path(spark, "refresh")).rows


def refresh_from_portal(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from portal archives and registry files and return the state totals."""
    return refresh_from_archives(spark, folder, new_scratch_path(spark, "refresh")).rows


def rebuild_database(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three tables from the deliveries and return load statistics for each."""
    return jobs.rebuild(spark, folder, new_scratch_path(spark, "rebuild")).rows


def load_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operator table after a registry upsert; missing fields keep stored values."""
    return _run_on_warehouse_copy(jobs.load_operators, spark, folder, "registry_rows")


def load_registry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all raw registry files and return each operator with its last source record."""
    files = read_table(spark, folder, "registry_files")
    return jobs.load_registry_files(Warehouse.copy_of(spark, folder), files).rows


def merge_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a full delivery and summarize each operator's expenses and totals."""
    return jobs.merge_delivery(Warehouse.copy_of(spark, folder), folder).rows


def load_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Append the consolidated rows and return the expense table with each row's origin."""
    return _run_on_warehouse_copy(
        jobs.load_expenses, spark, folder, "consolidated_rows"
    )


def load_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Append the aggregated rows, linked by name and state, and return the totals table."""
    return _run_on_warehouse_copy(jobs.load_totals, spark, folder, "aggregated_rows")


def insert_missing_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operator table with a placeholder for each unknown tax id in incoming expenses."""
    return _run_on_warehouse_copy(
        jobs.insert_missing_operators, spark, folder, "consolidated_rows"
    )


def upsert_expenses_keep_greater(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert into the expense table, keeping the maximum value per operator and quarter."""
    return _run_on_warehouse_copy(
        jobs.merge_expenses, spark, folder, "consolidated_rows"
    )


def upsert_totals_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert into the totals table, keeping the latest values per name and state."""
    return _run_on_warehouse_copy(jobs.merge_totals, spark, folder, "aggregated_rows")


def replace_reloaded_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the periods in the delivery and summarize the expense table by period."""
    return _run_on_warehouse_copy(
        jobs.reload_periods, spark, folder, "consolidated_rows"
    )


def cascade_delete_inactive(spark: SparkSession, folder: str) -> DataFrame:
    """Delete deregistered operators and their expenses, and return the impact per operator."""
    registry = read_delivery(spark, folder, "registry_rows")
    return jobs.delete_inactive(Warehouse.copy_of(spark, folder), registry).rows


def quarantine_expense_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return consolidated rows that violate expense table constraints, with all failure reasons."""
    consolidated = read_table(spark, folder, "consolidated_rows")
    return jobs.quarantine(consolidated, new_scratch_path(spark, "quarantine")).skipped


def registry_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each operator's registry entry with its start and end rows."""
    registry = read_table(spark, folder, "registry_rows")
    return jobs.record_registry_history(
        registry, new_scratch_path(spark, "history")
    ).rows


def compare_batch_with_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a delivery with the stored expenses for the same quarters, without loading it."""
    stored, consolidated = read_tables(spark, folder, "expenses", "consolidated_rows")
    incoming = constraints.get_accepted_rows(constraints.check_expenses(consolidated))
    return merging.compare_expenses(stored, incoming)


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key violations, duplicate periods and out-of-range values in stored tables."""
    return audits.find_integrity_violations(*read_tables(spark, folder, *STORED_TABLES))


def match_unlinked_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match unlinked totals to operators by name, within an edit distance of two."""
    return fuzzy.fuzzy_match_operators(
        *read_tables(spark, folder, "expense_totals", "operators")
    )


def _run_on_warehouse_copy(
    job: Callable[[Warehouse, Delivery], JobResult],
    spark: SparkSession,
    folder: str,
    delivered: str,
) -> DataFrame:
    return job(
        Warehouse.copy_of(spark, folder), Delivery.read(spark, folder, delivered)
    ).rows
