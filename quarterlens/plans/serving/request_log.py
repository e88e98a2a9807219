"""The serving job: handle requests for all routes and publish the results to one output folder.

It writes ``answers/<route>``, where every row carries its request id, along with
``refused_requests``, ``request_statuses``, ``operator_documents`` and ``reports/health.json``.
"""

from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quarterlens.operators import directory, search, statistics
from quarterlens.operators.joins import skew_join
from quarterlens.operators.panels import union_all
from quarterlens.plans.serving.dashboard import Dashboard
from quarterlens.plans.serving.jobs import check_health, publish_documents
from quarterlens.reporting import JobResult, publish_report, save_report
from quarterlens.schemas import INT, LONG, MONEY_SUM, TEXT, schema
from quarterlens.session import run_concurrently, create_small_df
from quarterlens.sources.outputs import publish_parquet
from quarterlens.sources.tables import read_table

# Fields that summarize a response; all null for a failed request.
RESPONSE_SUMMARY_FIELDS = {
    "item_count": LONG,
    "total": MONEY_SUM,
    "cnpjs": ArrayType(TEXT),
    "states": ArrayType(TEXT),
}
RESPONSE_STATUS_SCHEMA = schema(
    request_id=LONG, route=TEXT, status=INT, **RESPONSE_SUMMARY_FIELDS
)


def serve(spark: SparkSession, source: str, output: str) -> JobResult:
    """Serve ``api_requests`` from the stored tables in ``source``, if all of them are healthy."""
    health = check_health(spark, source).report
    save_report(spark, output, "health", health)
    if unhealthy_tables := [
        table["table_name"] for table in health["tables"] if "cause" in table
    ]:
        report = publish_report(
            spark, output, "serve", {"stopped": f"cannot read {unhealthy_tables}"}
        )
        return JobResult(create_small_df(spark, [], RESPONSE_STATUS_SCHEMA), report)
    requests = read_table(spark, source, "api_requests")
    return serve_requests(requests, Dashboard.open(spark, source), output)


def serve_requests(requests: DataFrame, tables: Dashboard, output: str) -> JobResult:
    """Publish responses and return each request's HTTP status and `RESPONSE_SUMMARY_FIELDS`.

    Failed requests are also listed in the result's ``skipped``.
    """
    spark = requests.sparkSession
    computed_at = datetime.now(UTC).isoformat()
    handlers = {
        "list": _handle_list_requests,
        "detail": _handle_detail_requests,
        "history": _history,
        "statistics": _handle_statistics_requests,
    }
    drill_down_tables = tables.operators, tables.totals, tables.expenses
    _, *route_results = run_concurrently(
        spark,
        lambda: publish_documents(
            directory.build_document_parts(*drill_down_tables), output
        ),
        *(
            partial(handlers[route], requests, tables, f"{output}/answers/{route}")
            for route in handlers
        ),
    )
    known_route_dfs = (
        df.withColumn("route", F.lit(route))
        for route, df in zip(handlers, route_results)
    )
    unknown_route_df = _with_response_status(
        requests.filter(~F.col("route").isin(*handlers)), F.lit("unknown route")
    )
    statuses, counts = publish_parquet(
        union_all(
            df.select(*RESPONSE_STATUS_SCHEMA.names, "reason")
            for df in (*known_route_dfs, unknown_route_df)
        ),
        f"{output}/request_statuses",
        requests=F.count("*"),
        refused_requests=F.count("reason"),
    )
    rejected, _ = publish_parquet(
        statuses.dropna(subset="reason").drop(*RESPONSE_SUMMARY_FIELDS),
        f"{output}/refused_requests",
    )
    report = publish_report(
        spark, output, "serve", counts | {"computed_at": computed_at}
    )
    return JobResult(statuses.drop("reason"), report, rejected)


def _handle_list_requests(
    requests: DataFrame, tables: Dashboard, path: str
) -> DataFrame:
    parsed_requests = directory.parse_listing_requests(requests)
    responses, _ = publish_parquet(
        directory.build_listing_responses(parsed_requests, tables.operators), path
    )
    served = _with_response_status(
        directory.aggregate_page_contents(responses),
        item_count="total_items",
        cnpjs="cnpjs",
    )
    reason = F.concat(F.lit("impossible "), "refusal")
    rejected = _with_response_status(
        parsed_requests.dropna(subset="refusal"),
        reason,
        HTTPStatus.UNPROCESSABLE_ENTITY,
    )
    return union_all([served, rejected])


def _handle_detail_requests(
    requests: DataFrame, tables: Dashboard, path: str
) -> DataFrame:
    parsed_requests = directory.parse_operator_requests(requests, "detail")
    details = directory.build_detail_responses(
        parsed_requests, tables.operators, tables.totals, tables.expenses
    )
    responses, _ = publish_parquet(details, path)
    reason = F.when(~F.col("found"), "unknown operator")
    return _with_response_status(
        responses,
        reason,
        item_count="qtd_trimestres",
        total="total_despesas",
        cnpjs="array(cnpj)",
    )


def _history(requests: DataFrame, tables: Dashboard, path: str) -> DataFrame:
    parsed_requests = directory.parse_operator_requests(requests, "history")
    histories = directory.get_requested_histories(
        parsed_requests, tables.operators, tables.expenses
    )
    publish_parquet(
        skew_join(parsed_requests, histories, "cnpj").select(
            "request_id", *histories.columns
        ),
        path,
    )
    summaries = directory.summarize_histories(tables.operators, tables.expenses)
    responses = skew_join(parsed_requests, summaries, "cnpj", "left")
    reason = F.when(F.isnull("entries"), "no history")
    return _with_response_status(
        responses, reason, item_count="entries", total="total", cnpjs="array(cnpj)"
    )


def _handle_statistics_requests(
    requests: DataFrame, tables: Dashboard, path: str
) -> DataFrame:
    terms = statistics.extract_search_terms(requests)
    panels = statistics.build_panels_by_term(terms, tables.operators, tables.totals)
    stats_requests = requests.filter(F.col("route") == "statistics")
    stats_requests = stats_requests.select(
        "request_id", search.clean_search_term("busca").alias("term")
    )
    responses, _ = publish_parquet(skew_join(stats_requests, panels, "term"), path)
    return _with_response_status(
        responses,
        item_count="operator_count",
        total="total",
        cnpjs="top.cnpj",
        states="states.uf",
    )


def _with_response_status(
    df: DataFrame,
    reason: Column | None = None,
    error_status: HTTPStatus = HTTPStatus.NOT_FOUND,
    **summary_exprs: str,
) -> DataFrame:
    """Add the ``reason``, ``status`` and `RESPONSE_SUMMARY_FIELDS` columns.

    Summary fields are computed from the SQL in ``summary_exprs``, only where ``reason`` is null.
    """
    reason = F.lit(reason).cast(TEXT)
    is_served = reason.isNull()
    summary_columns = {
        name: F.when(is_served, F.expr(summary_exprs.get(name, "NULL")).cast(data_type))
        for name, data_type in RESPONSE_SUMMARY_FIELDS.items()
    }
    status = F.when(is_served, HTTPStatus.OK.value).otherwise(error_status.value)
    return df.withColumns({"reason": reason, "status": status, **summary_columns})
