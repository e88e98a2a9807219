"""Consolidate per-filer totals, adding tax ids, legal names and inconsistency flags."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import accounts, periods, tax_ids
from quarterlens.functions.periods import PERIOD
from quarterlens.functions.text import ColumnOrName, digits, is_filled, trim
from quarterlens.operators import ledger
from quarterlens.operators.joins import Lookup, skew_join
from quarterlens.operators.ordering import deduplicate_by_key
from quarterlens.reporting import JobResult, materialize_with_metrics


def get_latest_periods(df: DataFrame, limit: int) -> list[tuple[int, int]]:
    """Return up to ``limit`` of the latest distinct periods, newest first."""
    sorted_periods = df.select(*PERIOD).distinct().orderBy(*map(F.desc, PERIOD))
    return [tuple(period) for period in sorted_periods.take(limit)]


def is_in_or_after_period(period: tuple[int, int]) -> Column:
    """Build a predicate for ``period`` or later that can be pushed down to the Parquet scan."""
    year, quarter = period
    return (F.col("ano") > year) | (
        (F.col("ano") == year) & (F.col("trimestre") >= quarter)
    )


def build_id_map(records: DataFrame, order: ColumnOrName) -> DataFrame:
    """Return the last record per ``reg_ans`` with a ``cnpj`` and a ``razao_social``, trimmed."""
    required_cols = ("reg_ans", "cnpj", "razao_social")
    complete = records.filter(
        functools.reduce(operator.and_, map(is_filled, required_cols))
    )
    trimmed = complete.withColumns({name: trim(name) for name in required_cols})
    return deduplicate_by_key(trimmed, ["reg_ans"], order, keep="last")


def map_ids(totals: DataFrame, id_map: DataFrame) -> DataFrame:
    """Look up ``cnpj`` and ``razao_social`` by ``filer_id``, falling back to the filed values.

    Rows are not re-aggregated, so two regulator numbers sharing a tax id remain separate rows.
    """
    filer_lookup = id_map.select(
        F.col("reg_ans").alias("filer_id"), "cnpj", "razao_social"
    )
    return skew_join(totals, filer_lookup, "filer_id", "left").select(
        "filer_id",
        "filed_name",
        "ano",
        periods.quarter_label().alias("trimestre"),
        digits(F.coalesce("cnpj", "filer_id")).alias("cnpj"),
        F.coalesce("razao_social", "filed_name").alias("razao_social"),
        "valor_despesas",
    )


def flag_inconsistencies(consolidated: DataFrame) -> JobResult:
    """Flag and count invalid tax ids, tax ids with several names, and zero and negative sums."""
    amount = F.col("valor_despesas")
    flags = {
        "cnpj_valid": tax_ids.is_valid("cnpj"),
        "is_zero": amount == 0,
        "is_negative": amount < 0,
    }
    df, row_counts = materialize_with_metrics(
        consolidated.withColumns(flags),
        rows=F.count("*"),
        invalid_ids=F.count_if(~F.col("cnpj_valid")),
        zero_sums=F.count_if("is_zero"),
        negative_sums=F.count_if("is_negative"),
        empty_names=F.count_if(F.col("razao_social") == ""),
    )
    name_stats = df.groupBy("cnpj").agg(
        (F.min("razao_social") != F.max("razao_social")).alias("many_names"),
        F.count("*").alias("rows"),
    )
    conflicts = Lookup.of(
        name_stats.filter("many_names"),
        ids_with_many_names=F.count("*"),
        rows_with_many_names=F.coalesce(F.sum("rows"), F.lit(0)),
    )
    flagged = (
        conflicts.join_to(df, "cnpj", "left")
        .fillna(False, "many_names")
        .select(
            *consolidated.columns, "cnpj_valid", "many_names", "is_zero", "is_negative"
        )
    )
    return JobResult(flagged, row_counts | conflicts.figures)


def consolidate(ledger_lines: DataFrame, registry: DataFrame) -> JobResult:
    """Sum expenses per filer and quarter, enrich from the registry and flag inconsistencies."""
    totals = ledger.filer_totals(ledger_lines).withColumns(
        {
            "filer_id": F.col("reg_ans"),
            "filed_name": accounts.placeholder_name("reg_ans"),
        }
    )
    records = registry.select(
        "row_id", F.col("registro_operadora").alias("reg_ans"), "cnpj", "razao_social"
    )
    mapped = map_ids(totals, build_id_map(records, "row_id"))
    return flag_inconsistencies(
        mapped.drop("filed_name").withColumnRenamed("filer_id", "reg_ans")
    )
