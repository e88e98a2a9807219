"""Command-line interface for running batch jobs, streaming jobs and queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from quarterlens.catalog import QUERIES
from quarterlens.plans.analytics import jobs as analytics
from quarterlens.plans.intake import jobs as intake
from quarterlens.plans.ledger import jobs as ledger
from quarterlens.plans.loading import jobs as loading
from quarterlens.plans.loading.delivery import Delivery
from quarterlens.plans.loading.refresh import refresh, refresh_from_archives
from quarterlens.plans.quality import jobs as quality
from quarterlens.plans.serving.request_log import serve
from quarterlens.reporting import JobResult, log
from quarterlens.session import build_session
from quarterlens.sources.columns import MissingColumnsError
from quarterlens.sources.outputs import publish_parquet
from quarterlens.sources.tables import read_delivery, read_tables
from quarterlens.sources.warehouse import Warehouse
from quarterlens.streaming import jobs as streaming
from quarterlens.streaming.flow import read_table_stream

Job = Callable[[SparkSession, str, str], JobResult]


def _make_table_job(job: Callable[..., JobResult], *tables: str) -> Job:
    return lambda spark, source, output: job(
        *read_tables(spark, source, *tables), output
    )


def _make_load_job(job: Callable[[Warehouse, Delivery], JobResult], table: str) -> Job:
    return lambda spark, source, output: job(
        Warehouse.continuing(spark, output, source), Delivery.read(spark, source, table)
    )


def _delete_inactive(spark: SparkSession, source: str, output: str) -> JobResult:
    registry_df = read_delivery(spark, source, "registry_rows")
    return loading.delete_inactive(
        Warehouse.continuing(spark, output, source), registry_df
    )


def _load_registry_files(spark: SparkSession, source: str, output: str) -> JobResult:
    input_dfs = read_tables(spark, source, "registry_files")
    return loading.load_registry_files(
        Warehouse.continuing(spark, output, source), *input_dfs
    )


def _merge_delivery(spark: SparkSession, source: str, output: str) -> JobResult:
    return loading.merge_delivery(Warehouse.continuing(spark, output, source), source)


JOBS: dict[str, Job] = {
    "ingest": intake.ingest,
    "consolidate": _make_table_job(ledger.consolidate, "ledger_lines", "registry_rows"),
    "transform": quality.transform,
    "transform-with-files": quality.transform_with_files,
    "rebuild": loading.rebuild,
    "merge-delivery": _merge_delivery,
    "serve": serve,
    "report": _make_table_job(analytics.report, "expenses", "operators"),
    "refresh": refresh,
    "refresh-from-portal": refresh_from_archives,
    "registry": _make_table_job(
        intake.publish_registry, "listing_pages", "registry_files"
    ),
    "catalogue-archives": _make_table_job(intake.catalogue_archives, "archives"),
    "land-expense-rows": _make_table_job(intake.land_expense_rows, "archives"),
    "land-any-encoding": _make_table_job(intake.land_rows_in_any_encoding, "archives"),
    "flag": _make_table_job(quality.flag, "consolidated_rows"),
    "export": _make_table_job(quality.export, "consolidated_rows"),
    "quarantine": _make_table_job(loading.quarantine, "consolidated_rows"),
    "registry-history": _make_table_job(
        loading.record_registry_history, "registry_rows"
    ),
    "load-operators": _make_load_job(loading.load_operators, "registry_rows"),
    "load-registry-files": _load_registry_files,
    "load-expenses": _make_load_job(loading.load_expenses, "consolidated_rows"),
    "load-totals": _make_load_job(loading.load_totals, "aggregated_rows"),
    "merge-expenses": _make_load_job(loading.merge_expenses, "consolidated_rows"),
    "merge-totals": _make_load_job(loading.merge_totals, "aggregated_rows"),
    "reload-periods": _make_load_job(loading.reload_periods, "consolidated_rows"),
    "delete-inactive": _delete_inactive,
}

# Each entry is (job, streaming source table, *static tables).
STREAMS = {
    "ledger-totals": (streaming.ledger_totals, "ledger_lines"),
    "land-lines": (streaming.land_lines_once, "ledger_lines"),
    "archive-intake": (streaming.archive_intake, "archives"),
    "registry-upsert": (streaming.registry_upsert, "registry_rows", "operators"),
    "expense-upsert": (streaming.expense_upsert, "consolidated_rows", "expenses"),
    "quality-by-day": (streaming.quality_by_day, "consolidated_rows"),
    "state-totals": (streaming.state_totals, "consolidated_rows", "operators"),
    "latest-growth": (streaming.latest_growth, "consolidated_rows"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 1 if an input is missing or invalid, or the job did not fully succeed."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return arguments.action(arguments)
    except (FileNotFoundError, MissingColumnsError) as error:
        log.error("%s", error)
        return 1


def _run(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    report = JOBS[arguments.name](spark, arguments.input, arguments.output).report
    return 1 if report.get("stopped") or report.get("failed") else 0


def _stream(arguments: argparse.Namespace) -> int:
    spark, (job, table, *static_tables) = (
        build_session(arguments.master),
        STREAMS[arguments.name],
    )
    stream_df = read_table_stream(spark, arguments.input, table)
    flow = job(
        stream_df,
        *read_tables(spark, arguments.input, *static_tables),
        arguments.output,
    )
    if arguments.every:
        flow.keep_running(arguments.every).awaitTermination()
    else:
        flow.catch_up()
    return 0


def _query(arguments: argparse.Namespace) -> int:
    result_df = QUERIES[arguments.name](
        build_session(arguments.master), arguments.input
    )
    if arguments.output:
        _, write_metrics = publish_parquet(
            result_df, f"{arguments.output}/{arguments.name}"
        )
        log.info("%s: %d rows written", arguments.name, write_metrics["rows"])
    else:
        result_df.show(truncate=60)
    return 0


def _list(_: argparse.Namespace) -> int:
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query)}")
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarterlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, summary: str, action: Callable, choices: dict
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary)
        sub.add_argument(
            "name", choices=choices, metavar="NAME", help=", ".join(choices)
        )
        sub.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        sub.add_argument(
            "--output", required=action is not _query, help="the folder to write to"
        )
        sub.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
        sub.set_defaults(action=action)
        return sub

    add_command("run", "run a batch job", _run, JOBS)
    add_command(
        "query", "show a query's result, or write it as Parquet", _query, QUERIES
    )
    stream_parser = add_command(
        "stream", "take in newly arrived files", _stream, STREAMS
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    subparsers.add_parser("list", help="list the queries").set_defaults(action=_list)
    return parser
