"""Expenses by state, pre-aggregated per operator or operator-year before any join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import numbers
from quarterlens.operators.ordering import top, top_k_per_group

UNKNOWN = "unknown"
ROLLUP_ALL = "*"


def aggregate_by_state(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Return the operator count, expense row count and sum of amounts as stored, per state."""
    per_operator = expenses.groupBy("cnpj").agg(
        F.count("*").alias("rows"), F.sum("valor_despesas").alias("total")
    )
    return (
        per_operator.join(operators.filter(F.isnotnull("uf")), "cnpj")
        .groupBy("uf")
        .agg(
            F.count("*").alias("operator_count"),
            F.sum("rows").alias("row_count"),
            numbers.money_sum("total").alias("total_despesas"),
        )
    )


def top_states_by_expenses(
    expenses: DataFrame, operators: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` states by total expenses, with means per row and per operator."""
    total_col = "total_despesas"
    return top(
        aggregate_by_state(expenses, operators), k, F.desc(total_col), "uf"
    ).select(
        "place",
        "uf",
        "operator_count",
        total_col,
        numbers.rounded_quotient(total_col, "row_count").alias("mean_per_row"),
        numbers.rounded_quotient(total_col, "operator_count").alias(
            "mean_per_operator"
        ),
    )


def top_states_by_rows(
    expenses: DataFrame, operators: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` states by expense row count."""
    counts = aggregate_by_state(expenses, operators).select("uf", "row_count")
    return top(counts, k, F.desc("row_count"), "uf")


def compute_annual_totals(expenses: DataFrame) -> DataFrame:
    """Return each operator's annual total, its maximum year-to-date amount. Supports streaming."""
    return expenses.groupBy("cnpj", "ano").agg(
        F.max("valor_despesas").alias("total_despesas")
    )


def top_operators_per_state(
    expenses: DataFrame, operators: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` operators by expenses per state and year, with share of the total."""
    group_keys = ["uf", "ano"]
    total = F.col("total_despesas")
    annual_totals = compute_annual_totals(expenses).join(
        operators.filter(F.isnotnull("uf")), "cnpj"
    )
    state_totals = annual_totals.groupBy(*group_keys).agg(
        numbers.money_sum(total).alias("state_total")
    )
    share = F.when(F.col("state_total") > 0, numbers.percent(total, "state_total"))
    return (
        top_k_per_group(annual_totals, group_keys, k, total.desc(), "cnpj")
        .join(state_totals, group_keys)
        .select(
            *group_keys,
            "place",
            "cnpj",
            "razao_social",
            total,
            share.alias("share_pct"),
        )
    )


def state_plan_rollup(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Aggregate annual totals by state and plan type, with subtotals for each and a grand total."""
    dimensions = ["uf", "modalidade"]
    state_plan_totals = (
        compute_annual_totals(expenses)
        .join(operators, "cnpj", "left")
        .fillna(UNKNOWN, dimensions)
        .groupBy("ano", *dimensions)
        .agg(F.count("*").alias("operators"), F.sum("total_despesas").alias("total"))
    )
    grain = F.lit(["state_plan", "state", "plan", "all"])[F.col("level")]
    grouping_sets = [
        ["ano", *dimensions],
        ["ano", "uf"],
        ["ano", "modalidade"],
        ["ano"],
    ]

    def fill_rollup_label(dimension: str) -> Column:
        return F.coalesce(dimension, F.lit(ROLLUP_ALL)).alias(dimension)

    return (
        state_plan_totals.groupingSets(grouping_sets, "ano", *dimensions)
        .agg(
            F.grouping_id().alias("level"),
            F.sum("operators").alias("operator_count"),
            numbers.money_sum("total").alias("total_despesas"),
        )
        .select(
            "ano",
            grain.alias("grain"),
            *map(fill_rollup_label, dimensions),
            "operator_count",
            "total_despesas",
            numbers.ratio("total_despesas", "operator_count").alias(
                "mean_per_operator"
            ),
        )
    )
