"""Data quality checks on consolidated rows. Invalid rows are flagged and counted, never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import numbers, periods, tax_ids
from quarterlens.functions.text import digits, fold, is_filled, trim

FLAG_COLUMNS = (
    "cnpj_digits",
    "cnpj_valid",
    "is_positive",
    "is_zero",
    "is_negative",
    "name_valid",
    "row_valid",
)


def add_validation_flags(consolidated: DataFrame) -> DataFrame:
    """Add the `FLAG_COLUMNS` that validate tax ID, amount and name. Supports streaming."""
    sign = F.col("_sign")
    return (
        consolidated.withColumns(
            {
                "cnpj_digits": tax_ids.tax_id_join_key("cnpj"),
                "_sign": numbers.sign("valor_despesas"),
            }
        )
        .withColumns(
            {
                "cnpj_valid": tax_ids.is_valid("cnpj_digits"),
                "is_positive": sign.eqNullSafe(1),
                "is_zero": sign.eqNullSafe(0),
                "is_negative": sign.eqNullSafe(-1),
                "name_valid": is_filled("razao_social"),
            }
        )
        .withColumn(
            "row_valid",
            F.col("cnpj_valid") & F.col("is_positive") & F.col("name_valid"),
        )
        .drop("_sign")
    )


def quality_counts() -> dict[str, Column]:
    """Return aggregate expressions for data quality metrics over flagged rows."""
    return {
        "total_rows": F.count("*"),
        "valid_ids": F.count_if("cnpj_valid"),
        "invalid_ids": F.count_if(~F.col("cnpj_valid")),
        "negative_values": F.count_if("is_negative"),
        "zero_values": F.count_if("is_zero"),
        "blank_names": F.count_if(~F.col("name_valid")),
        "valid_rows": F.count_if("row_valid"),
    }


def validate_tax_ids(df: DataFrame) -> DataFrame:
    """Validate each distinct ``cnpj``'s format and check digits, and restore lost leading zeros."""
    by_raw_id = df.filter(F.col("cnpj").isNotNull()).groupBy("cnpj")
    return (
        by_raw_id.agg(F.count("*").alias("occurrences"))
        .withColumn("digits", digits("cnpj"))
        .withColumns(
            {
                "loadable": tax_ids.has_shape(tax_ids.plain("cnpj")),
                "is_valid": tax_ids.is_valid("digits"),
                "repaired": tax_ids.with_leading_zeros("digits"),
            }
        )
    )


def normalize_periods(consolidated: DataFrame) -> DataFrame:
    """Parse each row's quarter into a file label and a number, and flag valid periods."""
    period_cols = ("year_no", "quarter_no")
    return (
        consolidated.select(
            "row_id",
            periods.file_label("trimestre").alias("label"),
            periods.quarter_number("trimestre").alias("quarter_no"),
            numbers.integer("ano").alias("year_no"),
        )
        .withColumn("in_range", periods.is_valid_period(*period_cols))
        .withColumn(
            "period_label",
            F.when(F.col("in_range"), periods.period_label(*period_cols)),
        )
    )


def find_name_conflicts(consolidated: DataFrame) -> DataFrame:
    """Find tax IDs filed under multiple names.

    ``folded_count`` is 1 when the names differ only in case, accents or surrounding whitespace.
    """
    name_counts = (
        consolidated.groupBy(digits("cnpj").alias("cnpj"), "razao_social")
        .agg(F.count("*").alias("rows"), F.min("row_id").alias("first_row_id"))
        .filter((F.col("cnpj") != "") & F.col("razao_social").isNotNull())
    )
    most_frequent_first = F.struct(-F.col("rows"), "first_row_id")
    return (
        name_counts.groupBy("cnpj")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("name_count"),
            F.count_distinct(fold(trim("razao_social"))).alias("folded_count"),
            F.min_by("razao_social", most_frequent_first).alias("commonest_name"),
        )
        .filter(F.col("name_count") > 1)
    )
