"""Batch jobs that serve a request log and report rejected or unmatched requests."""

from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens import schemas
from quarterlens.operators import directory, statistics
from quarterlens.operators.joins import skew_join
from quarterlens.reporting import JobResult, Report, log_report, publish_report
from quarterlens.session import run_concurrently, create_small_df
from quarterlens.sources.columns import MissingColumnsError
from quarterlens.sources.outputs import publish_parquet, publish_json
from quarterlens.sources.tables import read_table

HEALTH_SCHEMA = schemas.schema(
    table_name=schemas.TEXT, row_count=schemas.LONG, status=schemas.TEXT
)


def serve_listings(requests: DataFrame, operators: DataFrame, output: str) -> JobResult:
    """Serve listing requests, writing those with invalid pagination to ``refused_requests``."""
    spark = requests.sparkSession
    parsed_requests = directory.parse_listing_requests(requests)
    invalid_requests = parsed_requests.dropna(subset="refusal").select(
        "request_id", "page", "page_limit", "refusal"
    )
    responses, (rejected, counts) = run_concurrently(
        spark,
        lambda: directory.build_listing_responses(parsed_requests, operators),
        lambda: publish_parquet(
            invalid_requests,
            f"{output}/refused_requests",
            refused_requests=F.count("*"),
        ),
    )
    return JobResult(
        responses, publish_report(spark, output, "serve_listings", counts), rejected
    )


def serve_histories(
    requests: DataFrame, operators: DataFrame, expenses: DataFrame, output: str
) -> JobResult:
    """Serve history requests, writing those with no match to ``unanswered_requests``."""
    spark = requests.sparkSession
    parsed_requests = directory.parse_operator_requests(requests, "history")
    cnpjs_with_history = directory.summarize_histories(operators, expenses).select(
        "cnpj"
    )
    histories, (unmatched, counts) = run_concurrently(
        spark,
        lambda: directory.get_requested_histories(parsed_requests, operators, expenses),
        lambda: publish_parquet(
            skew_join(parsed_requests, cnpjs_with_history, "cnpj", "left_anti"),
            f"{output}/unanswered_requests",
            unanswered_requests=F.count("*"),
        ),
    )
    responses = skew_join(parsed_requests, histories, "cnpj").select(
        "request_id", *histories.columns
    )
    return JobResult(
        responses, publish_report(spark, output, "serve_histories", counts), unmatched
    )


def build_dashboard(operators: DataFrame, totals: DataFrame) -> JobResult:
    """Build the unfiltered dashboard. Only the report is timestamped, so rows are deterministic."""
    report = log_report("dashboard", {"computed_at": datetime.now(UTC).isoformat()})
    return JobResult(statistics.build_unfiltered_panels(operators, totals), report)


def publish_documents(documents: DataFrame, output: str) -> DataFrame:
    """Write drill-down documents as JSON Lines, for a document store keyed by tax id."""
    return publish_json(documents, f"{output}/operator_documents")


def check_health(spark: SparkSession, folder: str) -> JobResult:
    """Check that each stored table is fully readable and count its rows.

    The report also includes the check timestamp and the ``cause`` for each table that fails.
    """

    def check_table(name: str) -> Report:
        columns = schemas.TABLES[name].names
        try:
            table = read_table(spark, folder, name, required=columns)
            # Hash all columns to force decoding; a count alone would only read the file footers.
            row_count, _ = table.agg(F.count("*"), F.max(F.xxhash64(*columns))).first()
        except (
            FileNotFoundError,
            MissingColumnsError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            cause = str(error).partition("\n\tat ")[0]
            return {"table_name": name, "status": "unhealthy", "cause": cause}
        return {"table_name": name, "row_count": row_count, "status": "healthy"}

    checked_at = datetime.now(UTC).isoformat()
    table_reports = run_concurrently(
        spark, *(partial(check_table, name) for name in schemas.STORED_TABLES)
    )
    report = log_report("health", {"checked_at": checked_at, "tables": table_reports})
    return JobResult(create_small_df(spark, table_reports, HEALTH_SCHEMA), report)
