"""Queries that serve ``api_requests`` from the stored tables, and the dashboard's fixed views."""

from pyspark.sql import DataFrame, SparkSession

from quarterlens.functions import display, periods
from quarterlens.operators import directory, statistics
from quarterlens.plans.serving import jobs, request_log
from quarterlens.session import new_scratch_path
from quarterlens.sources.tables import read_table, read_tables

_DRILL_DOWN_TABLES = ("operators", "expense_totals", "expenses")


def serve_all_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Serve all routes and return each request's HTTP status and response summary."""
    return request_log.serve(spark, folder, new_scratch_path(spark, "serve")).rows


def serve_operator_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return a page of operators matched by name or tax id for each listing request."""
    requests, operators = read_tables(spark, folder, "api_requests", "operators")
    return jobs.serve_listings(
        requests, operators, new_scratch_path(spark, "listings")
    ).rows


def state_filtered_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return a state-filtered page of tax ids for each listing request that specifies a state."""
    requests, operators = read_tables(spark, folder, "api_requests", "operators")
    return directory.build_state_listing_responses(
        directory.parse_listing_requests(requests), operators
    )


def operator_directory_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate the full listing so that any page can be served directly."""
    return directory.paginate(read_table(spark, folder, "operators"))


def serve_operator_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operator's registry data, totals and quarter count for each detail request."""
    parsed_requests = directory.parse_operator_requests(
        read_table(spark, folder, "api_requests"), "detail"
    )
    return directory.build_detail_responses(
        parsed_requests, *read_tables(spark, folder, *_DRILL_DOWN_TABLES)
    )


def serve_operator_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operator's quarterly expenses, newest first, for each history request."""
    tables = read_tables(spark, folder, "api_requests", "operators", "expenses")
    return jobs.serve_histories(*tables, new_scratch_path(spark, "histories")).rows


def operator_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build one drill-down document per operator, with its details and full expense history."""
    documents = directory.build_operator_documents(
        *read_tables(spark, folder, *_DRILL_DOWN_TABLES)
    )
    return jobs.publish_documents(documents, new_scratch_path(spark, "documents"))


def operator_document_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Build drill-down documents in parts of 500 entries, for histories too long for one row."""
    parts = directory.build_document_parts(
        *read_tables(spark, folder, *_DRILL_DOWN_TABLES)
    )
    return jobs.publish_documents(parts, new_scratch_path(spark, "documents"))


def dashboard_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unfiltered dashboard: overall metrics, top five operators and totals per state."""
    return jobs.build_dashboard(
        *read_tables(spark, folder, "operators", "expense_totals")
    ).rows


def state_share_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for the top ten states by total, with their shares of the grand total."""
    return statistics.compute_state_shares(_read_display_totals(spark, folder), k=10)


def serve_searched_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's summary metrics for each search term."""
    operators, totals = read_tables(spark, folder, "operators", "expense_totals")
    return statistics.summarize_by_term(
        _read_search_terms(spark, folder), operators, totals
    )


def searched_top_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's top five operators for each search term."""
    return statistics.top_totals_by_term(
        _read_search_terms(spark, folder), _read_display_totals(spark, folder), k=5
    )


def searched_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's totals per state for each search term."""
    return statistics.state_totals_by_term(
        _read_search_terms(spark, folder), _read_display_totals(spark, folder)
    )


def format_for_display(spark: SparkSession, folder: str) -> DataFrame:
    """Format each expense row's tax id, period and value for the dashboard and reports."""
    return read_table(spark, folder, "expenses").select(
        "id",
        display.tax_id_text("cnpj").alias("cnpj_text"),
        periods.period_label().alias("period_label"),
        display.currency_text("valor_despesas").alias("currency_text"),
        display.report_text("valor_despesas").alias("report_text"),
        display.short_text("valor_despesas").alias("short_text"),
    )


def table_health_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each of the three stored tables is readable and return its row count."""
    return jobs.check_health(spark, folder).rows


def _read_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.extract_search_terms(read_table(spark, folder, "api_requests"))


def _read_display_totals(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.build_display_totals(
        *read_tables(spark, folder, "expense_totals", "operators")
    )
