"""Per-period expenses, growth and volatility derived from year-to-date values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions import numbers, periods
from quarterlens.functions.periods import PERIOD, QUARTERS
from quarterlens.operators.ordering import add_group_row_number, top
from quarterlens.schemas import MONEY_SUM


def compute_period_growth(expenses: DataFrame) -> DataFrame:
    """Compute period-over-period growth across each operator's positive expense rows.

    Each row counts as one period: duplicates, gaps and year boundaries get no special handling, so
    a first quarter is usually negative. See `deaccumulate` for the variant that resets each year.
    """
    value = F.col("valor_despesas")
    lagged = add_group_row_number(
        expenses.filter(value > 0),
        ["cnpj"],
        [*PERIOD, "id"],
        "period_no",
        lags={"one_back": ("valor_despesas", 1), "two_back": ("valor_despesas", 2)},
    )
    return lagged.select(
        *expenses.columns,
        F.col("period_no").cast("int"),
        _increase(value, "one_back").alias("period_expense"),
        _increase(F.col("one_back"), "two_back").alias("previous_expense"),
    ).withColumn(
        "growth_pct", numbers.growth_percent("period_expense", "previous_expense")
    )


def fastest_growing(expenses: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows of `compute_period_growth`, ranked by growth before rounding."""
    previous = F.col("previous_expense")
    scaled_delta = (F.col("period_expense") - previous) * 100
    return top(
        compute_period_growth(expenses).filter(previous > 0),
        k,
        F.desc("growth_pct"),
        "id",
    ).select(
        "place",
        "cnpj",
        "razao_social",
        periods.period_label().alias("period_label"),
        "period_expense",
        numbers.rounded_quotient(scaled_delta, previous).alias("growth_pct"),
    )


def pivot_quarters(expenses: DataFrame) -> DataFrame:
    """Pivot to one row per operator and year, with each quarter's maximum in ``q1`` to ``q4``.

    This allows quarters to be compared without a window, regardless of how many duplicate rows an
    operator has.
    """
    quarter = F.col("trimestre")
    value = F.col("valor_despesas")
    quarter_aggs = (F.max(F.when(quarter == q, value)).alias(f"q{q}") for q in QUARTERS)
    return (
        expenses.filter(periods.is_valid_quarter())
        .groupBy("cnpj", "ano")
        .agg(*quarter_aggs)
    )


def deaccumulate(expenses: DataFrame) -> DataFrame:
    """Convert year-to-date values to the expense since the same year's previous filed quarter."""

    def build_quarter_struct(quarter: int) -> Column:
        ytd = F.col(f"q{quarter}")
        prior_quarters = range(quarter - 1, 0, -1)
        previous_ytd = F.coalesce(*(f"q{q}" for q in prior_quarters), F.lit(0))
        return F.struct(
            F.lit(quarter).alias("trimestre"),
            ytd.alias("year_to_date"),
            _increase(ytd, previous_ytd).alias("quarter_expense"),
            (
                quarter - F.coalesce(*map(_quarter_if_filed, prior_quarters), F.lit(0))
            ).alias("quarters_covered"),
        )

    quarters = F.inline(F.array(*map(build_quarter_struct, QUARTERS)))
    return (
        pivot_quarters(expenses)
        .select("cnpj", "ano", quarters)
        .dropna(subset="year_to_date")
    )


def compute_volatility(expenses: DataFrame) -> DataFrame:
    """Compute the mean and dispersion of each operator's quarterly expenses.

    Quarters whose expense cannot be derived from the filed values are excluded.
    """
    deltas = (F.col(f"q{q}") - F.col(f"q{q - 1}") for q in QUARTERS[1:])
    quarterly = pivot_quarters(expenses).withColumn(
        "spent", F.explode(F.array("q1", *deltas))
    )
    mean = F.col("media_despesas")
    stddev = F.col("desvio_padrao")
    return (
        quarterly.dropna(subset="spent")
        .groupBy("cnpj")
        .agg(
            F.count("*").alias("quarters"),
            numbers.ratio(F.sum("spent"), F.count("*")).alias("media_despesas"),
            (F.stddev_pop(F.col("spent") * 100) / 100).alias("desvio_padrao"),
        )
        .withColumn(
            "coef_variacao", F.when(mean > 0, stddev / mean * 100).otherwise(0.0)
        )
    )


def compute_annual_growth(expenses: DataFrame) -> DataFrame:
    """Compute annual totals per operator, with year-over-year growth of the last filed quarter."""
    quarter_columns = [f"q{q}" for q in QUARTERS]
    annual = pivot_quarters(expenses).select(
        "cnpj",
        "ano",
        F.greatest(*quarter_columns).alias("total_despesas"),
        sum(F.isnotnull(column).cast("int") for column in quarter_columns).alias(
            "quarters_filed"
        ),
        F.greatest(*map(_quarter_if_filed, QUARTERS)).alias("last_quarter"),
        F.array(*quarter_columns).alias("figures"),
    )
    window = Window.partitionBy("cnpj").orderBy("ano")
    is_consecutive = F.lag("ano").over(window) + 1 == F.col("ano")
    prior_year = F.when(is_consecutive, F.lag("figures").over(window))
    growth = numbers.growth_percent(
        F.try_element_at("figures", "last_quarter"),
        F.try_element_at(prior_year, "last_quarter"),
    )
    mean = numbers.ratio("total_despesas", "quarters_filed")
    return annual.withColumns({"media_despesas": mean, "growth_pct": growth}).drop(
        "figures"
    )


def find_filing_gaps(expenses: DataFrame) -> DataFrame:
    """Find ranges of missing quarters from each operator's first filing to the latest overall."""
    filings = expenses.filter(
        periods.is_valid_year() & periods.is_valid_quarter()
    ).select("cnpj", periods.period_index().alias("filed"))
    latest_period = filings.agg(F.max("filed")).scalar()
    # The valid year range bounds each operator's window partition to 320 distinct quarters.
    next_filed = F.lead("filed").over(Window.partitionBy("cnpj").orderBy("filed"))
    filed = F.col("filed")
    last_missing = F.col("last_missing")
    return (
        filings.distinct()
        .withColumn("next_filed", next_filed)
        .withColumn("last_missing", F.coalesce(F.col("next_filed") - 1, latest_period))
        .filter(last_missing > filed)
        .select(
            "cnpj",
            periods.period_index_label(filed + 1).alias("from_period"),
            periods.period_index_label(last_missing).alias("to_period"),
            (last_missing - filed).alias("quarters_missing"),
            F.isnotnull("next_filed").alias("resumed"),
        )
    )


def _increase(current: Column, previous: Column | str) -> Column:
    return (current - F.coalesce(previous, F.lit(0))).cast(MONEY_SUM)


def _quarter_if_filed(quarter: int) -> Column:
    return F.when(F.isnotnull(f"q{quarter}"), quarter)
