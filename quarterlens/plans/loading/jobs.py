"""Jobs that modify the warehouse tables.

Rows that violate a constraint are counted without failing the load. Each table change is committed
as a single new version, so an interrupted load leaves the previous version intact. Expenses and the
operators inserted for them are committed atomically. An interrupted rebuild must be rerun.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions.numbers import money_sum
from quarterlens.operators import audits, constraints, merging, states
from quarterlens.operators.joins import lookup_join, skew_join
from quarterlens.operators.panels import union_all
from quarterlens.plans.intake.jobs import land_registry
from quarterlens.plans.loading.delivery import Delivery, NewRows
from quarterlens.reporting import (
    JobResult,
    Report,
    materialize_with_metrics,
    publish_report,
)
from quarterlens.session import run_concurrently, materialize
from quarterlens.sources import registry_files
from quarterlens.sources.csv_files import CONSOLIDATED_CSV
from quarterlens.sources.outputs import publish_parquet
from quarterlens.sources.tables import read_delivery, read_optional_delivery
from quarterlens.sources.warehouse import Warehouse

VALUE_COLUMNS = {"expenses": "valor_despesas", "expense_totals": "total_despesas"}


def load_operators(warehouse: Warehouse, delivery: Delivery) -> JobResult:
    """Upsert a registry delivery. The load is idempotent."""
    table = warehouse.operators
    table.replace(merging.upsert_operators(table.read(), delivery.rows))
    return _finalize_job(warehouse, "load_operators", table.read(), delivery.counts)


def load_registry_files(warehouse: Warehouse, files: DataFrame) -> JobResult:
    """Upsert raw registry files, resolving columns by name and falling back to position.

    The result includes the ``url`` and ``record_no`` of each operator's last accepted record.
    """
    landed = land_registry(registry_files.parse_operator_entries(files), warehouse.path)
    delivery = Delivery.check(
        "registry_rows", registry_files.to_registry_rows(landed.rows)
    )
    table = warehouse.operators
    updates = merging.latest_operator_fields(delivery.rows)
    merged = table.replace_and_reread(
        merging.apply_operator_updates(table.read(), updates)
    )
    rows = merged.select(*table.schema.names, "last_row_id.*")
    result = _finalize_job(
        warehouse, "load_registry_files", rows, landed.report | delivery.counts
    )
    return replace(result, skipped=landed.skipped)


def insert_missing_operators(warehouse: Warehouse, delivery: Delivery) -> JobResult:
    """Insert a placeholder operator for each unknown tax id, leaving existing rows unchanged."""
    stored = warehouse.operators.read()
    inserted = _insert_missing_operators(warehouse, delivery)
    rows = stored.withColumn("inserted", F.lit(False)).unionByName(
        inserted.rows.withColumn("inserted", F.lit(True))
    )
    return _finalize_job(
        warehouse, "insert_missing_operators", rows, delivery.counts | inserted.report
    )


def load_expenses(warehouse: Warehouse, delivery: Delivery) -> JobResult:
    """Insert missing operators, then append the incoming expenses without deduplicating."""
    table = warehouse.expenses
    with _stage_operators(warehouse, delivery) as (inserted, incoming, tag):
        table.append(incoming.rows, tag)

    operator_flags = inserted.rows.select("cnpj", F.lit(True).alias("new_operator"))
    flagged = replace(
        incoming, rows=skew_join(incoming.rows, operator_flags, "cnpj", "left")
    )
    rows = flagged.trace(table.read(), "new_operator").fillna(False, "new_operator")
    return _finalize_job(
        warehouse, "load_expenses", rows, delivery.counts | inserted.report
    )


def load_totals(warehouse: Warehouse, delivery: Delivery) -> JobResult:
    """Append the incoming totals, looking up each tax id by name and state."""
    table = warehouse.totals
    incoming = delivery.after(table.read())
    if delivery.counts["accepted"]:
        table.append(merging.link_by_name(incoming.rows, warehouse.operators.read()))
    return _finalize_job(
        warehouse, "load_totals", incoming.trace(table.read()), delivery.counts
    )


def merge_expenses(warehouse: Warehouse, delivery: Delivery) -> JobResult:
    """Upsert expenses, keeping one row per operator and quarter with the maximum value."""
    table = warehouse.expenses
    with _stage_operators(warehouse, delivery) as (inserted, incoming, tag):
        merged = merging.upsert_max_expenses(table.read(), incoming.rows.drop("row_id"))
        merged = table.replace_and_reread(merged, tag)
    return _finalize_job(
        warehouse,
        "merge_expenses",
        merged.drop("id"),
        delivery.counts | inserted.report,
    )


def merge_totals(warehouse: Warehouse, delivery: Delivery) -> JobResult:
    """Upsert totals, keeping one row per name and state with the latest values."""
    stored = warehouse.totals.read()
    operators = warehouse.operators.read()
    merged = warehouse.totals.replace_and_reread(
        merging.upsert_totals(stored, delivery.after(stored).rows, operators)
    )
    return _finalize_job(warehouse, "merge_totals", merged.drop("id"), delivery.counts)


def merge_delivery(warehouse: Warehouse, source: str) -> JobResult:
    """Merge the registry, expenses and totals in ``source``. Only expenses are required.

    The merges are idempotent and each sees the previous one's writes, so an interrupted job is safe
    to rerun. The result summarizes each operator's expenses and totals after the merge.
    """
    spark = warehouse.spark
    operators_before = warehouse.operators.read()
    deliveries = _validate_deliveries(spark, *_read_deliveries(spark, source))
    merge_jobs = (load_operators, merge_expenses, merge_totals)
    report = {
        name: merge(warehouse, delivery).report
        for name, merge, delivery in zip(warehouse.tables, merge_jobs, deliveries)
    }
    merged_tables = (table.read() for table in warehouse.tables.values())
    rows = merging.summarize_operators(
        *merged_tables, stored=operators_before, registered=deliveries[0].rows
    )
    return _finalize_job(warehouse, "merge_delivery", rows, report)


def reload_periods(warehouse: Warehouse, delivery: Delivery) -> JobResult:
    """Overwrite the periods present in the delivery, writing only the incoming rows.

    The result has one row per period in the table after the reload.
    """
    table = warehouse.expenses
    expenses_before = table.read()
    with _stage_operators(warehouse, delivery) as (inserted, incoming, tag):
        table.replace_periods(incoming.rows, tag)
    periods = merging.summarize_reloaded_periods(
        expenses_before, incoming.with_origin(table.read())
    )
    return _finalize_job(
        warehouse, "reload_periods", periods, delivery.counts | inserted.report
    )


def delete_inactive(warehouse: Warehouse, registry: DataFrame) -> JobResult:
    """Cascade-delete operators that are no longer in the registry.

    Their expenses are deleted first, so an interrupted job leaves no orphaned expenses.
    """
    operators, expenses, totals = (table.read() for table in warehouse.tables.values())
    flagged, counts = materialize_with_metrics(
        merging.mark_inactive(operators, registry),
        deleted_operators=F.count_if("deleted"),
    )
    if counts["deleted_operators"]:
        inactive = flagged.filter("deleted").select("cnpj")
        warehouse.expenses.replace(lookup_join(expenses, inactive, "cnpj", "left_anti"))
        warehouse.operators.replace(flagged.filter(~F.col("deleted")))
    impact = merging.compute_deletion_impact(flagged, expenses, totals)
    return _finalize_job(warehouse, "delete_inactive", impact, counts)


def rebuild(spark: SparkSession, source: str, output: str) -> JobResult:
    """Run `load_all` on the deliveries in ``source``. Only expenses are required."""
    return load_all(Warehouse(spark, output), *_read_deliveries(spark, source))


def load_all(
    warehouse: Warehouse,
    registry: DataFrame,
    consolidated: DataFrame,
    aggregated: DataFrame,
) -> JobResult:
    """Recreate the three tables and load them in order, returning one statistics row per table.

    All inputs are read and validated before any table is modified.
    """
    deliveries = _validate_deliveries(
        warehouse.spark, registry, consolidated, aggregated
    )
    warehouse.recreate()
    for load, delivery in zip((load_operators, load_expenses, load_totals), deliveries):
        load(warehouse, delivery)

    stored = {name: table.read() for name, table in warehouse.tables.items()}
    statistics = union_all(map(_table_statistics, stored, stored.values(), deliveries))
    statistics, top_states = run_concurrently(
        warehouse.spark,
        lambda: materialize(statistics),
        states.top_states_by_rows(stored["expenses"], stored["operators"]).collect,
    )
    report = {
        "tables": [table.asDict() for table in statistics.collect()],
        "states_with_most_rows": [state.asDict() for state in top_states],
    }
    return _finalize_job(warehouse, "rebuild", statistics, report)


def quarantine(consolidated: DataFrame, output: str) -> JobResult:
    """Cast and write valid expense rows, and quarantine the raw invalid rows with their reasons."""
    spark = consolidated.sparkSession
    validated = constraints.check_expenses(
        consolidated.select("row_id", *CONSOLIDATED_CSV.headers)
    )
    (accepted, accepted_metrics), (invalid, invalid_metrics) = run_concurrently(
        spark,
        lambda: publish_parquet(
            constraints.get_accepted_rows(validated), f"{output}/accepted_expenses"
        ),
        lambda: publish_parquet(
            constraints.get_invalid_rows(validated), f"{output}/quarantine"
        ),
    )
    counts = {
        "accepted": accepted_metrics["rows"],
        "quarantined": invalid_metrics["rows"],
    }
    return JobResult(
        accepted, publish_report(spark, output, "quarantine", counts), skipped=invalid
    )


def record_registry_history(registry: DataFrame, output: str) -> JobResult:
    """Write each operator's registry change history, which an upsert would overwrite."""
    accepted = constraints.get_accepted_rows(constraints.check_operators(registry))
    versions, counts = publish_parquet(
        audits.build_registry_versions(accepted), f"{output}/registry_history"
    )
    report = publish_report(
        registry.sparkSession, output, "record_registry_history", counts
    )
    return JobResult(versions, report)


def _read_deliveries(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    consolidated = read_delivery(spark, source, "consolidated_rows")
    registry = read_optional_delivery(spark, source, "registry_rows")
    return (
        registry,
        consolidated,
        read_optional_delivery(spark, source, "aggregated_rows"),
    )


def _validate_deliveries(
    spark: SparkSession,
    registry: DataFrame,
    consolidated: DataFrame,
    aggregated: DataFrame,
) -> tuple[Delivery, Delivery, Delivery]:
    return run_concurrently(
        spark,
        lambda: Delivery.check("registry_rows", registry),
        lambda: Delivery.check("consolidated_rows", consolidated),
        lambda: Delivery.check("aggregated_rows", aggregated),
    )


def _table_statistics(name: str, stored: DataFrame, delivery: Delivery) -> DataFrame:
    return stored.agg(
        F.lit(name).alias("table_name"),
        *(
            F.lit(count).cast("long").alias(metric)
            for metric, count in delivery.counts.items()
        ),
        F.count("*").alias("stored_rows"),
        F.count_distinct("cnpj").alias("tax_ids"),
        money_sum(VALUE_COLUMNS.get(name, F.lit(0))).alias("value_sum"),
    )


@contextmanager
def _stage_operators(
    warehouse: Warehouse, delivery: Delivery
) -> Iterator[tuple[JobResult, NewRows, str]]:
    """Stage missing operators and assign surrogate ids to the incoming expenses.

    The staged operators become visible only once the expenses are written with the yielded tag.
    """
    tag = uuid.uuid4().hex
    inserted, incoming = run_concurrently(
        warehouse.spark,
        lambda: _insert_missing_operators(warehouse, delivery, tag),
        lambda: delivery.after(warehouse.expenses.read()),
    )
    yield inserted, incoming, tag
    warehouse.operators.versions.confirm(tag)


def _insert_missing_operators(
    warehouse: Warehouse, delivery: Delivery, tag: str | None = None
) -> JobResult:
    """Insert missing operators before their expenses to preserve referential integrity."""
    missing, counts = materialize_with_metrics(
        merging.infer_missing_operators(warehouse.operators.read(), delivery.rows),
        new_operators=F.count("*"),
    )
    if counts["new_operators"]:
        warehouse.operators.append(missing, tag)
    return JobResult(missing, counts)


def _finalize_job(
    warehouse: Warehouse, job: str, rows: DataFrame, report: Report
) -> JobResult:
    return JobResult(rows, publish_report(warehouse.spark, warehouse.path, job, report))
