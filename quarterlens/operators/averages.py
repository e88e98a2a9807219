"""Find operators whose expenses repeatedly exceed the quarterly average."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import numbers
from quarterlens.functions.periods import PERIOD
from quarterlens.functions.text import fold
from quarterlens.operators.joins import lookup_join
from quarterlens.operators.ordering import add_global_row_number
from quarterlens.schemas import MONEY

MIN_QUARTERS = 2


def find_above_average(
    expenses: DataFrame, min_quarters: int = MIN_QUARTERS
) -> DataFrame:
    """Return (tax id, name) pairs with at least ``min_quarters`` rows above their period's mean.

    Names are compared ignoring case and accents, so an operator is only split into several groups
    by an actual name change.
    """
    amount = F.col("valor_despesas")
    period_totals = expenses.groupBy(*PERIOD).agg(
        F.sum(amount).alias("period_sum"), F.count("*").alias("period_rows")
    )
    # Multiplying instead of dividing keeps the comparison exact.
    is_above_mean = amount * F.col("period_rows") > F.col("period_sum")
    by_raw_name = (
        lookup_join(expenses, period_totals, PERIOD)
        .groupBy("cnpj", "razao_social")
        .agg(
            F.min("id").alias("first_id"),
            F.count_if(is_above_mean).alias("above"),
            F.count("*").alias("rows"),
            F.sum(amount).alias("total"),
        )
    )
    by_normalized_name = by_raw_name.groupBy(
        "cnpj", fold("razao_social").alias("folded")
    ).agg(
        F.min_by("razao_social", "first_id").alias("razao_social"),
        F.sum("above").alias("quarters_above"),
        F.sum("rows").alias("quarters_total"),
        numbers.money_sum("total").alias("total"),
    )
    mean = numbers.rounded_quotient("total", "quarters_total").cast(MONEY)
    qualifying = by_normalized_name.filter(F.col("quarters_above") >= min_quarters)
    return qualifying.withColumn("media_despesas", mean).drop("folded", "total")


def count_operators(groups: DataFrame) -> DataFrame:
    """Return a single row counting the distinct operators in `find_above_average` output."""
    return groups.agg(
        F.count_distinct("cnpj").alias("operator_count"),
        F.lit("Operators repeatedly above their quarter's average").alias(
            "description"
        ),
    )


def rank_operators(groups: DataFrame) -> DataFrame:
    """Add a ``place`` rank to `find_above_average` output, most above-average quarters first."""
    order = [F.desc("quarters_above"), F.desc("media_despesas"), "cnpj", "razao_social"]
    return add_global_row_number(groups, order, "place")
