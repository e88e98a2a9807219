"""Integrity checks for the stored tables, and duplicate and change detection for the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import periods, tax_ids
from quarterlens.functions.text import digits, trim
from quarterlens.operators.joins import lookup_join, skew_join
from quarterlens.operators.merging import EXPENSE_KEY, OPERATOR_FIELDS
from quarterlens.operators.ordering import add_group_row_number
from quarterlens.operators.panels import union_all
from quarterlens.session import materialize


def find_integrity_violations(
    operators: DataFrame, expenses: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return one row per record and violation, e.g. orphans, duplicate periods, invalid values."""
    operator_lookup = operators.select(
        "cnpj", F.col("uf").alias("operator_uf"), F.lit(True).alias("known")
    )
    duplicates = (
        expenses.groupBy(*EXPENSE_KEY)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    expense_tax_ids = (
        expenses.select("cnpj").distinct().withColumn("spends", F.lit(True))
    )
    orphans = expense_tax_ids.join(operators, "cnpj", "left_anti").withColumnRenamed(
        "spends", "is_orphan"
    )
    expense_violations = _run_checks(
        "expenses",
        lookup_join(
            lookup_join(expenses, orphans, "cnpj", "left"),
            duplicates,
            EXPENSE_KEY,
            "left",
        ),
        "id",
        no_operator=F.col("is_orphan"),
        bad_year=~periods.is_valid_year(),
        bad_quarter=~periods.is_valid_quarter(),
        repeated_period=F.col("id") > F.col("first_id"),
    )
    totals_violations = _run_checks(
        "expense_totals",
        skew_join(totals, operator_lookup, "cnpj", "left"),
        "id",
        no_tax_id=F.isnull("cnpj"),
        no_operator=F.isnotnull("cnpj") & F.isnull("known"),
        state_differs=F.col("operator_uf") != F.col("uf"),
    )
    operator_violations = _run_checks(
        "operators",
        operators.join(expense_tax_ids, "cnpj", "left"),
        "cnpj",
        bad_tax_id=~tax_ids.is_valid("cnpj"),
        no_expenses=F.isnull("spends"),
    )
    return union_all([expense_violations, totals_violations, operator_violations])


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Find duplicate tax ids and regulator numbers; flag those whose first and last rows differ."""
    entry = F.struct(
        digits("cnpj").alias("cnpj"),
        trim("registro_operadora").alias("registro"),
        *(trim(name).alias(name) for name in ("razao_social", "modalidade", "uf")),
    )
    keys = F.create_map(
        F.lit("cnpj"), "entry.cnpj", F.lit("registro"), "entry.registro"
    )
    return (
        registry.select("row_id", entry.alias("entry"))
        .select("*", F.explode(keys).alias("key_kind", "key_value"))
        .filter(F.col("key_value") != "")
        .groupBy("key_kind", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            (F.min_by("entry", "row_id") != F.max_by("entry", "row_id")).alias(
                "choice_matters"
            ),
        )
        .filter(F.col("row_count") > 1)
    )


def build_registry_versions(batch: DataFrame) -> DataFrame:
    """Build each operator's version history (SCD Type 2) from accepted registry rows."""
    entry = F.struct(*OPERATOR_FIELDS).alias("entry")
    entries = materialize(batch.select("cnpj", "row_id", entry))
    lagged = add_group_row_number(
        entries, ["cnpj"], ["row_id"], "row_no", {"before": ("entry", 1)}
    )
    is_change = ~F.col("entry").eqNullSafe(F.col("before"))
    changes = materialize(lagged.filter(is_change).select(*entries.columns))
    lead_cols = {"until_row_id": ("row_id", -1)}
    return add_group_row_number(
        changes, ["cnpj"], ["row_id"], "version_no", lead_cols
    ).select(
        "cnpj",
        F.col("version_no").cast("int"),
        F.col("entry.registro_ans").alias("registro_operadora"),
        "entry.razao_social",
        "entry.modalidade",
        "entry.uf",
        F.col("row_id").alias("from_row_id"),
        "until_row_id",
    )


def _run_checks(
    table_name: str, df: DataFrame, key_col: str, **checks: Column
) -> DataFrame:
    violations = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        df.withColumn("found", violations)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key_col).cast("string").alias("row_key"),
            F.explode_outer("found").alias("problem"),
        )
        .filter(F.isnotnull("problem"))
    )
