"""Registry enrichment of consolidated rows, and aggregation of totals by name and state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import numbers, tax_ids
from quarterlens.operators.joins import lookup_join
from quarterlens.operators.ordering import deduplicate_by_key, top
from quarterlens.operators.panels import stack_panels
from quarterlens.reporting import alias_columns

REGISTRY_FIELDS = ("registro_ans", "modalidade", "uf")


def enrich(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """Left-join `REGISTRY_FIELDS` from the first registry row with the same normalized tax id."""
    join_key = tax_ids.tax_id_join_key("cnpj")
    keyed_registry = (
        registry.withColumnRenamed("registro_operadora", "registro_ans")
        .select(join_key.alias("_key"), "row_id", *REGISTRY_FIELDS)
        .filter(F.col("_key").isNotNull())
    )
    lookup = deduplicate_by_key(keyed_registry, ["_key"], "row_id", keep="first").drop(
        "row_id"
    )
    return lookup_join(
        consolidated.withColumn("_key", join_key), lookup, "_key", "left"
    ).select(
        *consolidated.columns,
        *REGISTRY_FIELDS,
        F.col("registro_ans").isNotNull().alias("has_registry"),
    )


def count_registry_duplicates(registry: DataFrame) -> DataFrame:
    """Return a single-row count of registry rows that repeat an earlier normalized tax id."""
    keys = registry.select(tax_ids.tax_id_join_key("cnpj").alias("key"))
    return keys.agg(
        (F.count("key") - F.count_distinct("key")).alias("registry_duplicates")
    )


def compute_registry_coverage(
    consolidated: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return a single row with registry match counts and rates, and the duplicate count."""
    tax_id_counts = consolidated.groupBy("cnpj").agg(F.count("*").alias("rows"))

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    counts = enrich(tax_id_counts, registry).agg(
        count_rows_where(F.lit(True)).alias("total_rows"),
        count_rows_where(F.col("has_registry")).alias("with_registry"),
        count_rows_where(~F.col("has_registry")).alias("without_registry"),
    )
    return counts.select(
        "*",
        numbers.percent("with_registry", "total_rows").alias("with_pct"),
        numbers.percent("without_registry", "total_rows").alias("without_pct"),
        count_registry_duplicates(registry).scalar().alias("registry_duplicates"),
    )


def group_by_name_and_state(
    enriched: DataFrame, value: Column, **counts: Column
) -> DataFrame:
    """Aggregate the quarter count and the min and max of ``value`` by name and state.

    Groups with null keys are included. ``counts`` are extra aggregates computed in the same pass.
    """
    return (
        enriched.withColumn("_value", value)
        .groupBy("razao_social", "uf")
        .agg(
            F.count("trimestre").alias("qtd_trimestres"),
            F.min("_value").alias("min_despesa"),
            F.max("_value").alias("max_despesa"),
            *alias_columns(counts),
        )
    )


def totals(groups: DataFrame) -> DataFrame:
    """Build the rows of the totals file from the output of `group_by_name_and_state`.

    Values are year-to-date, so the total is their maximum rather than their sum, and the mean is
    that total divided by the quarter count. Their dispersion is not meaningful and is set to 0;
    see `quarterlens.operators.growth.compute_volatility` for the actual quarterly dispersion.
    """
    return groups.dropna(subset=["razao_social", "uf"]).select(
        "razao_social",
        "uf",
        F.col("max_despesa").alias("total_despesas"),
        "qtd_trimestres",
        "min_despesa",
        "max_despesa",
        F.try_divide("max_despesa", "qtd_trimestres").alias("media_despesas"),
        F.lit(0.0).alias("desvio_padrao"),
        F.lit(0.0).alias("coef_variacao"),
    )


def build_summary_panels(df: DataFrame, *tie_breakers: str, k: int = 5) -> DataFrame:
    """Build the summary report for a totals file: overall metrics, top operators and top states."""
    df = df.withColumnRenamed("total_despesas", "total")
    df = df.dropna(subset=["razao_social", "uf", "total"])
    state_totals = df.groupBy("uf").agg(
        F.sum("total").alias("total"), F.count("*").alias("rows")
    )
    summary = state_totals.agg(
        F.lit(1).alias("place"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.count("*").alias("state_count"),
        F.sum("total").alias("total"),
        F.try_divide(F.sum("total"), F.sum("rows")).alias("mean"),
    )
    return stack_panels(
        ("place", "razao_social", "uf", "row_count", "state_count", "total", "mean"),
        summary=summary,
        operator=top(df, k, F.desc("total"), *tie_breakers),
        state=top(state_totals, k, F.desc("total"), "uf"),
    )
