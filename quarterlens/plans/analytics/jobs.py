"""Reporting job that publishes the four standard analyses, each under its title."""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions.numbers import money_sum
from quarterlens.operators import averages, growth, states
from quarterlens.reporting import JobResult, Report, log, publish_report
from quarterlens.schemas import INT, LONG, MONEY_SUM, TEXT, schema
from quarterlens.session import run_concurrently, materialize, memoize, create_small_df
from quarterlens.sources.outputs import publish_parquet

MANIFEST_SCHEMA = schema(
    statement_no=INT, title=TEXT, row_count=LONG, control_total=MONEY_SUM
)


@dataclass(frozen=True)
class Analysis:
    """An analysis and the column summed as a control total to reconcile its published output."""

    title: str
    compute: Callable[[], DataFrame]
    control_column: str


def report(expenses: DataFrame, operators: DataFrame, output: str) -> JobResult:
    """Publish the four analyses. A DataFrame pins its file list, so all read the same snapshot."""
    get_above_average = memoize(
        lambda: materialize(averages.find_above_average(expenses))
    )
    analyses = [
        Analysis(
            "growth_top5", lambda: growth.fastest_growing(expenses), "period_expense"
        ),
        Analysis(
            "state_distribution_top5",
            lambda: states.top_states_by_expenses(expenses, operators),
            "total_despesas",
        ),
        Analysis(
            "above_average_count",
            lambda: averages.count_operators(get_above_average()),
            "operator_count",
        ),
        Analysis(
            "above_average_list",
            lambda: averages.rank_operators(get_above_average()),
            "quarters_above",
        ),
    ]
    return publish_analyses(expenses.sparkSession, analyses, output)


def publish_analyses(
    spark: SparkSession, analyses: Sequence[Analysis], output: str
) -> JobResult:
    """Write each result under its title and return a manifest of row counts and control totals.

    A failed analysis is reported with null metrics and does not stop the others.
    """

    def run_analysis(number: int, analysis: Analysis) -> Report:
        try:
            _, metrics = publish_parquet(
                analysis.compute(),
                f"{output}/{analysis.title}",
                row_count=F.count("*"),
                control_total=money_sum(analysis.control_column),
            )
        except (PySparkException, Py4JJavaError) as error:
            log.exception("statement %s failed", analysis.title)
            metrics = {"error": str(error)}
        return {"statement_no": number, "title": analysis.title, **metrics}

    tasks = (functools.partial(run_analysis, *args) for args in enumerate(analyses, 1))
    manifest = run_concurrently(spark, *tasks)
    failed = [entry["title"] for entry in manifest if "error" in entry]
    job_report = publish_report(
        spark, output, "report", {"statements": manifest, "failed": failed}
    )
    return JobResult(create_small_df(spark, manifest, MANIFEST_SCHEMA), job_report)
