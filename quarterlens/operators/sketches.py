"""Single-pass ledger profiling that shuffles fixed-size sketches instead of ledger lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import accounts
from quarterlens.functions.periods import PERIOD
from quarterlens.operators.ledger import expense_lines, filed_lines
from quarterlens.reporting import materialize_with_metrics

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Limits a quantile's rank error to 1/10,000 of the line count.
_QUANTILE_ACCURACY = 10_000
# At or above this amount, a double no longer has reliable cent precision.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13
# Merge frequent-item sketches across this many tasks to avoid a single-task bottleneck.
_MERGE_GROUPS = 64


def estimate_filers_per_account_group(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct filers per quarter and account group."""
    approx_filers = F.hll_sketch_estimate(F.hll_sketch_agg("reg_ans", _HLL_LG_CONFIG_K))
    return (
        expense_lines(lines)
        .groupBy(*PERIOD, accounts.group("account").alias("account_group"))
        .agg(F.count("*").alias("line_count"), approx_filers.alias("filers"))
    )


def estimate_amount_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate expense percentiles per quarter; each result is an actual filed amount."""
    expenses = expense_lines(lines)
    amount = F.col("amount")
    probabilities = [percentile / 100 for percentile in percentiles]
    approx_amounts = F.percentile_approx(amount, probabilities, _QUANTILE_ACCURACY)
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    exceeds_precision = F.abs(amount) >= _MAX_EXACT_DOUBLE_AMOUNT
    quantiles, metrics = materialize_with_metrics(
        expenses.groupBy(*PERIOD)
        .agg(F.count("*").alias("line_count"), approx_amounts.alias("amounts"))
        .select(
            *PERIOD, "line_count", F.explode(by_percentile).alias("percent", "amount")
        ),
        huge=F.count_if(exceeds_precision),
    )
    if metrics["huge"]:
        # The sketch uses doubles, so look up the exact filed amount for very large values.
        amount_as_double = amount.cast("double")
        grouped = expenses.filter(exceeds_precision).groupBy(
            *PERIOD, amount_as_double.alias("nearly")
        )
        quantiles = (
            quantiles.withColumn("nearly", amount_as_double)
            .join(
                grouped.agg(F.min(amount).alias("exact")), [*PERIOD, "nearly"], "left"
            )
            .withColumn("amount", F.coalesce("exact", amount))
        )
    return quantiles.select(*PERIOD, "percent", "line_count", "amount")


def find_frequent_filers(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return all filers with at least ``min_support`` of the lines, with approximate counts.

    Filers below half that threshold are never returned. A sketch with ``num_counters`` counters
    has an error of at most 3.5/num_counters of its lines, here under an eighth of ``min_support``.
    The combined error of the merged groups stays within the same bound.
    """
    num_counters = int(32 / min_support)
    top_k = F.call_function(
        "approx_top_k", F.col("reg_ans"), F.lit(num_counters), F.lit(num_counters)
    )
    sketches, metrics = materialize_with_metrics(
        filed_lines(lines)
        .select(
            "reg_ans", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(top_k.alias("frequent"), F.count("*").alias("lines")),
        lines=F.sum("lines"),
    )
    total_lines = metrics["lines"] or 0
    return (
        sketches.select(F.inline("frequent"))
        .groupBy(F.col("item").alias("reg_ans"))
        .agg(F.sum("count").alias("line_count"))
        .filter(F.col("line_count") >= 0.75 * min_support * total_lines)
        .withColumn("total_lines", F.lit(total_lines).cast("long"))
    )
