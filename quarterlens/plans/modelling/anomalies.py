"""Anomaly scores for reported expenses, based on each operator's history and peer group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions import periods
from quarterlens.functions.periods import PERIOD
from quarterlens.operators.joins import lookup_join
from quarterlens.operators.ordering import add_global_row_number
from quarterlens.operators.states import UNKNOWN
from quarterlens.session import materialize

# Filings with a robust z-score at or above this threshold are assigned an anomaly reason.
ANOMALY_THRESHOLD = 5.0
# Minimum quarters needed for the yearly median to be robust to a single outlier.
_MIN_QUARTERS = 3
# Lower bound on the spread, so a few nearly identical peers do not inflate small deviations.
_MIN_SPREAD = {"departure": 0.08, "rate": 0.75}
_QUARTILES = (0.25, 0.5, 0.75)
_STANDARD_NORMAL_IQR = 1.349


def score_filings(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Rank positive amounts in valid periods by anomaly score; other rows are flagged separately.

    ``rate`` is the log of average year-to-date spending per quarter. ``history_score`` measures the
    deviation from the operator's median rate, relative to the deviations of its peers (operators
    with the same plan type in that period). ``peer_score`` measures the deviation from the peers'
    rates. ``falls`` flags a year-to-date amount lower than the previous quarter's.
    """
    value = F.col("valor_despesas")
    rate = F.col("rate")
    peer_keys = ["modalidade", *PERIOD]
    # Filtering to valid periods bounds each operator's window at 320 rows.
    operator_window = Window.partitionBy("cnpj")
    year_window = Window.partitionBy("cnpj", "ano")
    has_min_quarters = F.count("*").over(year_window) >= _MIN_QUARTERS
    median_rate = F.when(has_min_quarters, F.median(rate).over(year_window)).otherwise(
        F.median(rate).over(operator_window)
    )
    is_decrease = F.coalesce(
        value < F.lag(value).over(year_window.orderBy("trimestre")), F.lit(False)
    )
    filings = materialize(
        expenses.filter(
            (value > 0) & periods.is_valid_year() & periods.is_valid_quarter()
        )
        .groupBy("cnpj", *PERIOD)
        .agg(F.max(value).alias("valor_despesas"))
        .join(operators.select("cnpj", "modalidade"), "cnpj", "left")
        .fillna(UNKNOWN, "modalidade")
        .withColumn("rate", F.log(value.cast("double") / F.col("trimestre")))
        .withColumns({"departure": rate - median_rate, "falls": is_decrease})
    )
    quartiles = filings.groupBy(*peer_keys).agg(
        F.percentile_approx("departure", _QUARTILES).alias("peer_departure"),
        F.percentile_approx("rate", _QUARTILES).alias("peer_rate"),
    )
    history_score = F.col("history_score")
    peer_score = F.col("peer_score")
    direction = F.when(F.col("departure") > 0, "above own history").otherwise(
        "below own history"
    )
    reason = (
        F.when(
            (history_score >= ANOMALY_THRESHOLD) & (history_score >= peer_score),
            direction,
        )
        .when(peer_score >= ANOMALY_THRESHOLD, "unlike peers")
        .when(F.col("falls"), "falls within the year")
    )
    scored = (
        lookup_join(filings, quartiles, peer_keys)
        .withColumns(
            {
                "history_score": _robust_z_score("departure"),
                "peer_score": _robust_z_score("rate"),
            }
        )
        .select(
            "cnpj",
            *PERIOD,
            value,
            (value.cast("double") / F.exp("departure")).alias("expected"),
            history_score,
            peer_score,
            "falls",
            F.greatest(
                history_score, peer_score, F.when(F.col("falls"), ANOMALY_THRESHOLD)
            ).alias("score"),
            reason.alias("reason"),
        )
    )
    return add_global_row_number(scored, [F.desc("score"), "cnpj", *PERIOD], "place")


def _robust_z_score(col_name: str) -> Column:
    p25, median, p75 = (F.col(f"peer_{col_name}")[i] for i in range(3))
    spread = F.greatest(
        (p75 - p25) / _STANDARD_NORMAL_IQR, F.lit(_MIN_SPREAD[col_name])
    )
    return F.abs(F.col(col_name) - median) / spread
