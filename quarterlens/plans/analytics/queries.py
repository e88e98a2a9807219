"""Queries on the stored ``expenses`` and ``operators`` tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterlens.operators import averages, clipping, growth, states
from quarterlens.plans.analytics import jobs
from quarterlens.session import new_scratch_path
from quarterlens.sources.tables import read_table, read_tables


def analytic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four standard analyses and return their row counts and control totals."""
    expenses, operators = read_tables(spark, folder, "expenses", "operators")
    return jobs.report(expenses, operators, new_scratch_path(spark, "report")).rows


def growth_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest period-over-period expense increases."""
    return growth.fastest_growing(read_table(spark, folder, "expenses"), k=5)


def period_growth_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return period expense and growth for every positive expense row (the ranking's input)."""
    period_growth = growth.compute_period_growth(read_table(spark, folder, "expenses"))
    return period_growth.drop("razao_social", "valor_despesas")


def deaccumulate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each operator's year-to-date expenses to quarterly amounts."""
    return growth.deaccumulate(read_table(spark, folder, "expenses"))


def quarterly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Return standard deviation and coefficient of variation of quarterly expenses per operator."""
    return growth.compute_volatility(read_table(spark, folder, "expenses"))


def annual_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each operator's annual total and growth over the same period of the prior year."""
    return growth.compute_annual_growth(read_table(spark, folder, "expenses"))


def filing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each operator's consecutive quarters without filings, which distort growth metrics."""
    return growth.find_filing_gaps(read_table(spark, folder, "expenses"))


def state_distribution_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five states by total expenses, with means per row and per operator."""
    return states.top_states_by_expenses(
        *read_tables(spark, folder, "expenses", "operators"), k=5
    )


def rows_by_state_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five states by expense row count."""
    return states.top_states_by_rows(
        *read_tables(spark, folder, "expenses", "operators"), k=5
    )


def top_operators_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five operators by expenses per state and year, with share of the total."""
    return states.top_operators_per_state(
        *read_tables(spark, folder, "expenses", "operators"), k=5
    )


def state_plan_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum annual expenses by state and plan type with subtotals, not double-counting quarters."""
    return states.state_plan_rollup(
        *read_tables(spark, folder, "expenses", "operators")
    )


def above_average_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the operators with above-average expenses in at least two quarters."""
    return averages.count_operators(
        averages.find_above_average(read_table(spark, folder, "expenses"))
    )


def above_average_list(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the operators with above-average expenses in at least two quarters."""
    return averages.rank_operators(
        averages.find_above_average(read_table(spark, folder, "expenses"))
    )


def clipped_period_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return each period's mean after clipping outliers (very large operators and unit errors)."""
    return clipping.compute_clipped_means(read_table(spark, folder, "expenses"))
