"""End-to-end pipeline from raw ledger lines or archives to the dashboard's state totals."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions.numbers import money_sum
from quarterlens.operators import consolidation, states
from quarterlens.plans.intake.jobs import (
    PERIODS_PER_RUN,
    PORTAL_TABLES,
    ingest,
    publish_registry,
)
from quarterlens.plans.ledger.jobs import consolidate
from quarterlens.plans.loading.jobs import load_all
from quarterlens.plans.quality.jobs import aggregate
from quarterlens.reporting import (
    JobResult,
    Report,
    log_report,
    save_report,
    load_saved_report,
)
from quarterlens.sources.folders import Folder
from quarterlens.sources.tables import fingerprint, read_table, read_tables
from quarterlens.sources.warehouse import Warehouse


class PipelineRun:
    """A pipeline run whose stages exchange CSV files in a numbered folder under ``runs``.

    Each stage writes a completion marker there, so an interrupted run resumes at its first
    incomplete stage. A new run starts if the previous one finished or the ``inputs`` have changed.
    """

    def __init__(self, spark: SparkSession, output: str, inputs: Report):
        self._spark = spark
        self._warehouse = Warehouse(spark, output)
        self._reports = {}
        runs_dir, self._inputs = f"{output}/runs", inputs
        last_run = max(map(int, Folder(spark, runs_dir).names("[0-9]" * 6)), default=0)
        last_inputs, last_report = (
            load_saved_report(spark, f"{runs_dir}/{last_run:06d}", n)
            for n in ("inputs", "refresh")
        )
        should_resume = last_inputs == inputs and last_report is None
        self.folder = f"{runs_dir}/{last_run if should_resume else last_run + 1:06d}"

    def stage(self, name: str, job: Callable[[], JobResult]) -> Report:
        """Run ``job`` and return its report, or the saved report if it completed in this run."""
        report = load_saved_report(self._spark, self.folder, f"{name}_done")
        if report is None:
            report = job().report
            if "stopped" not in report:
                save_report(self._spark, self.folder, "inputs", self._inputs)
                save_report(self._spark, self.folder, f"{name}_done", report)
        self._reports[name] = report
        return report

    def handed_over(self, name: str) -> DataFrame:
        """Read an upstream stage's output as strings."""
        return read_table(self._spark, self.folder, name)

    def aggregate_and_load(self, registry: DataFrame) -> JobResult:
        """Run the aggregate and load stages on the consolidated file and return state totals."""
        consolidated = self.handed_over("consolidated_rows")
        self.stage(
            "aggregate",
            lambda: aggregate(consolidated, registry, self.folder, exact_cents=True),
        )
        totals = self.handed_over("aggregated_rows")
        self.stage(
            "load", lambda: load_all(self._warehouse, registry, consolidated, totals)
        )
        save_report(self._spark, self.folder, "refresh", self._reports)
        return JobResult(_compute_state_totals(self._warehouse), self._reports)

    def give_up(self, reason: str) -> JobResult:
        """Abort the run with an empty result, leaving the tables unchanged."""
        report = log_report("refresh", {"stopped": reason})
        return JobResult(_compute_state_totals(self._warehouse).limit(0), report)


def refresh(spark: SparkSession, source: str, output: str) -> JobResult:
    """Consolidate the ledger's latest quarters, aggregate them, and rebuild the tables."""
    lines, registry = read_tables(spark, source, "ledger_lines", "registry_rows")
    run = PipelineRun(
        spark, output, fingerprint(spark, source, "ledger_lines", "registry_rows")
    )
    latest_periods = consolidation.get_latest_periods(lines, PERIODS_PER_RUN)
    if len(latest_periods) < PERIODS_PER_RUN:
        return run.give_up("the ledger has too few periods")
    recent_lines = lines.filter(consolidation.is_in_or_after_period(latest_periods[-1]))
    run.stage("consolidate", lambda: consolidate(recent_lines, registry, run.folder))
    return run.aggregate_and_load(registry)


def refresh_from_archives(spark: SparkSession, source: str, output: str) -> JobResult:
    """Like `refresh`, but using only the files published on the portals."""
    pages, files = read_tables(spark, source, "listing_pages", "registry_files")
    run = PipelineRun(spark, output, fingerprint(spark, source, *PORTAL_TABLES))
    ingest_report = run.stage(
        "ingest", lambda: ingest(spark, source, run.folder, memory=output)
    )
    if "stopped" in ingest_report:
        return run.give_up(ingest_report["stopped"])
    run.stage("registry", lambda: publish_registry(pages, files, run.folder))
    return run.aggregate_and_load(run.handed_over("registry_rows"))


def _compute_state_totals(warehouse: Warehouse) -> DataFrame:
    operators, expenses, totals = (table.read() for table in warehouse.tables.values())
    expenses_by_state = states.aggregate_by_state(expenses, operators)
    return (
        totals.groupBy("uf")
        .agg(
            money_sum("total_despesas").alias("total_despesas"),
            F.count("*").alias("total_rows"),
            F.count("cnpj").alias("linked_rows"),
        )
        .join(
            expenses_by_state.select("uf", F.col("row_count").alias("expense_rows")),
            "uf",
            "left",
        )
        .fillna(0, "expense_rows")
    )
