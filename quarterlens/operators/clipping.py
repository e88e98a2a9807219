"""Exact sigma-clipped means per period, computed in a few table scans.

Sigma clipping repeatedly removes values more than three standard deviations from the mean until it
converges. On skewed amounts that takes dozens of iterations, too many to scan the table for each.
The retained values always form a contiguous range, so Spark aggregates each period into a histogram
whose bins (cells) hold exact counts, sums and sums of squares, and the iterations run on the bins.
A bin only needs refining when a clipping bound falls inside it. Each additional scan splits all
such bins, for all iterations at once.
"""

import bisect
import itertools
import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from quarterlens.functions.periods import PERIOD
from quarterlens.operators.joins import lookup_join
from quarterlens.reporting import materialize_with_metrics
from quarterlens.schemas import DOUBLE, INT, LONG, schema
from quarterlens.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

CLIP_SIGMAS = 3

# Values share an initial bin if this many leading bits match. Amounts in cents have at most 50
# bits, so a period starts with fewer than 80 * 2^CELL_BITS bins regardless of its row count.
# Splitting a bin adds at most 2^CELL_BITS more.
CELL_BITS = 11

_CLIP_RESULT_SCHEMA = schema(
    ano=INT,
    trimestre=INT,
    rounds=INT,
    kept=LONG,
    removed=LONG,
    plain_mean=DOUBLE,
    clipped_mean=DOUBLE,
    clipped_deviation=DOUBLE,
    to_split=ArrayType(schema(low=LONG, high=LONG)),
)


def compute_clipped_means(expenses: DataFrame, bin_bits: int = CELL_BITS) -> DataFrame:
    """Compute each period's unclipped mean and its sigma-clipped mean and standard deviation."""
    cents = F.col("cents")
    low = F.col("low")
    high = F.col("high")
    amounts = expenses.select(
        *PERIOD, (F.col("valor_despesas") * 100).cast("long").alias("cents")
    )
    amounts = amounts.withColumn("first_cell", _initial_bin_origin(cents, bin_bits))
    bins = _aggregate_bins(amounts, F.col("first_cell"))
    while True:
        bins = materialize(bins)
        clipped, metrics = materialize_with_metrics(
            bins.groupBy(*PERIOD).applyInArrow(_clip_period, _CLIP_RESULT_SCHEMA),
            undecided=F.count_if(F.size("to_split") > 0),
        )
        if not metrics["undecided"]:
            return clipped.drop("to_split")
        coarse_bins = clipped.select(*PERIOD, F.inline("to_split"))
        coarse_bins = coarse_bins.withColumn(
            "first_cell", _initial_bin_origin(low, bin_bits)
        )
        candidates = lookup_join(amounts, coarse_bins, [*PERIOD, "first_cell"])
        width = F.shiftright(high - low, bin_bits) + 1
        refined_bins = _aggregate_bins(
            candidates.where(cents.between(low, high)), cents - (cents - low) % width
        )
        bins = bins.join(coarse_bins, [*PERIOD, "low"], "left_anti").unionByName(
            refined_bins
        )


def _initial_bin_origin(cents: Column, bin_bits: int) -> Column:
    """Return ``cents`` with all but its leading bits cleared."""
    dropped_bits = F.greatest(F.length(F.bin(F.abs(cents))) - 1 - bin_bits, F.lit(0))
    return cents - cents % F.pow(F.lit(2), dropped_bits).cast("long")


def _aggregate_bins(amounts: DataFrame, origin: Column) -> DataFrame:
    """Aggregate moments per bin, relative to its origin so the squares don't overflow a decimal."""
    offset = (F.col("cents") - F.col("origin")).cast("decimal(18,0)")
    return (
        amounts.withColumn("origin", origin)
        .groupBy(*PERIOD, "origin")
        .agg(
            F.min("cents").alias("low"),
            F.max("cents").alias("high"),
            F.count("*").alias("rows"),
            F.sum(offset).alias("offsets"),
            F.sum(offset * offset).alias("squares"),
        )
    )


def _bin_moments(cell: dict) -> tuple[int, int, int]:
    """Return a bin's count, sum and sum of squares."""
    count = cell["rows"]
    origin = cell["origin"]
    offset_sum = int(cell["offsets"])
    sum_squares = int(cell["squares"]) + 2 * origin * offset_sum + count * origin**2
    return count, count * origin + offset_sum, sum_squares


def _clip_period(period: pa.Table) -> pa.Table:
    """Sigma-clip one period's bins using integer arithmetic; exact if ``to_split`` is empty.

    A bin that straddles a clipping bound is marked for splitting and retained, so later iterations
    are accurate enough to predict which other bins will need splitting.
    """
    bins = period.sort_by("low").to_pylist()
    lows = [bin_["low"] for bin_ in bins]
    highs = [bin_["high"] for bin_ in bins]
    prefix_sums = [
        list(itertools.accumulate(moment, initial=0))
        for moment in zip(*map(_bin_moments, bins))
    ]
    start, stop, iterations, to_split = 0, len(bins), 0, set()
    while True:
        count, total, sum_squares = (sums[stop] - sums[start] for sums in prefix_sums)
        scaled_variance = count * sum_squares - total**2
        margin = math.isqrt(CLIP_SIGMAS**2 * scaled_variance)
        lower, upper = (
            math.ceil(Fraction(total - margin, count)),
            (total + margin) // count,
        )
        inlier_range = bisect.bisect_left(highs, lower, start, stop), bisect.bisect(
            lows, upper, start, stop
        )
        edge_bins = (inlier_range[0], inlier_range[1] - 1)
        to_split |= {
            (lows[i], highs[i])
            for i in edge_bins
            if lows[i] < lower or highs[i] > upper
        }
        if inlier_range == (start, stop):
            break
        (start, stop), iterations = inlier_range, iterations + 1
    unclipped_count = prefix_sums[0][-1]
    unclipped_total = prefix_sums[1][-1]
    result = {
        **{name: bins[0][name] for name in PERIOD},
        "rounds": iterations,
        "kept": count,
        "removed": unclipped_count - count,
        "plain_mean": unclipped_total / (100 * unclipped_count),
        "clipped_mean": total / (100 * count),
        "clipped_deviation": math.sqrt(scaled_variance) / (100 * count),
        "to_split": sorted(to_split),
    }
    return pa.Table.from_pylist([result], to_arrow_schema(_CLIP_RESULT_SCHEMA))
