"""Forecast next year's mid-year expenses with one regression fitted across all operators."""

import itertools

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions.periods import QUARTERS
from quarterlens.operators.growth import pivot_quarters
from quarterlens.reporting import JobResult, log_report, materialize_with_metrics

# Larger log ratios indicate unit errors or structural breaks rather than growth, and are clipped.
_MAX_LOG_RATIO = 0.35
_TREND_YEARS = 3
# Share of within-year drift attributed to growth; one year cannot separate it from seasonality.
_DRIFT_WEIGHT = 0.2


def forecast_half_year(expenses: DataFrame, base_year: int) -> JobResult:
    """Forecast Q2 of the following year for operators that filed Q2 of ``base_year``.

    An operator's ``level`` is the median log half-year spending implied by its quarters, which is
    robust to a single outlier. The model is trained on earlier years to predict the change from
    that level to the next mid-year, using the within-year pattern and prior trends. Later years
    are used only for ``actual``. With no training data, it falls back to one growth rate pooled
    over all operators' quarters. The report includes the model name and the median errors of the
    forecast and the baseline.
    """
    yearly = pivot_quarters(expenses.filter(F.col("valor_despesas") > 0))
    features, metrics = materialize_with_metrics(
        _build_features(yearly.filter(F.col("ano") <= base_year)),
        examples=F.count("label"),
    )
    if num_examples := metrics["examples"]:
        metrics["model"], growth = "regression", _fit_growth_model(
            features.dropna(subset="label"), num_examples
        )
    else:
        metrics["model"], growth = "pooled growth", _estimate_pooled_growth(features)
    actuals = yearly.filter(F.col("ano") == base_year + 1).select(
        "cnpj", F.col("q2").alias("actual")
    )
    forecasts = (
        features.filter((F.col("ano") == base_year) & F.isnotnull("baseline"))
        .join(actuals, "cnpj", "left")
        .select(
            "cnpj",
            "baseline",
            "actual",
            F.exp(F.col("level") + growth).alias("predicted"),
        )
    )

    def median_error(col_name: str) -> Column:
        error = F.abs(
            F.col(col_name).cast("double") / F.col("actual").cast("double") - 1
        )
        return F.percentile_approx(error, 0.5).alias(f"{col_name}_median_error")

    errors = forecasts.agg(median_error("predicted"), median_error("baseline")).first()
    return JobResult(
        forecasts, log_report("forecast_half_year", metrics | errors.asDict())
    )


def _build_features(yearly: DataFrame) -> DataFrame:
    """Compute the level, features and label (if known) for each operator and year."""
    log_estimates = [
        F.log(F.col(f"q{quarter}").cast("double") * 2 / quarter) for quarter in QUARTERS
    ]
    sorted_estimates = F.col("known")
    level = F.col("level")
    mid_index = (F.size(sorted_estimates) - 1) / 2
    median = (
        sorted_estimates[F.floor(mid_index)] + sorted_estimates[F.ceil(mid_index)]
    ) / 2
    operator_window = Window.partitionBy("cnpj").orderBy("ano")

    def get_at_year_offset(value: Column, offset: int) -> Column:
        is_target_year = (
            F.lead("ano", offset).over(operator_window)
            == F.col("ano").cast("long") + offset
        )
        return F.when(is_target_year, F.lead(value, offset).over(operator_window))

    deviations = [estimate - level for estimate in log_estimates]
    # Each additional quarter shifts the midpoint of the year-to-date period by 1/8 of a year.
    quarter_pairs = sorted(
        itertools.combinations(range(len(log_estimates)), 2),
        key=lambda pair: pair[0] - pair[1],
    )
    drift = F.coalesce(
        *((log_estimates[j] - log_estimates[i]) * 8 / (j - i) for i, j in quarter_pairs)
    )
    trends = [
        (level - get_at_year_offset(level, -lag)) / lag
        for lag in range(1, _TREND_YEARS + 1)
    ]
    features = F.transform(
        F.array(*deviations, *trends),
        lambda x: F.coalesce(_clip_log_ratio(x), F.lit(0.0)),
    )
    return (
        yearly.withColumn(
            "known", F.sort_array(F.array_compact(F.array(*log_estimates)))
        )
        .withColumn("level", median)
        .withColumns(
            {
                "inputs": features,
                "change": get_at_year_offset(log_estimates[1], 1) - level,
            }
        )
        .select(
            "cnpj",
            "ano",
            F.col("q2").alias("baseline"),
            "level",
            "inputs",
            _clip_log_ratio(drift).alias("drift"),
            _clip_log_ratio(F.col("change")).alias("label"),
        )
    )


def _clip_log_ratio(log_ratio: Column) -> Column:
    return F.signum(log_ratio) * F.least(F.abs(log_ratio), F.lit(_MAX_LOG_RATIO))


def _fit_growth_model(train_df: DataFrame, num_examples: int) -> Column:
    """Fit a ridge regression and return the predicted log growth as a column expression.

    Smaller training sets are shrunk more strongly toward their mean. Coefficients are rounded so
    that they do not depend on floating-point summation order.
    """
    vectors = train_df.select(
        "label", array_to_vector(F.col("inputs")).alias("features")
    )
    model = LinearRegression(solver="normal", regParam=0.01 + 1 / num_examples).fit(
        vectors
    )
    terms = (
        F.col("inputs")[i] * round(float(w), 5)
        for i, w in enumerate(model.coefficients)
    )
    return _clip_log_ratio(sum(terms, F.lit(round(model.intercept, 5))))


def _estimate_pooled_growth(features: DataFrame) -> Column:
    """Estimate annual log growth from the median within-year drift of the spending rate."""
    [median] = features.agg(F.median(F.round("drift", 4))).first()
    return F.lit(_DRIFT_WEIGHT * (median or 0.0))
