"""Set-based upserts, inserts and deletes, each returning the new state of the table.

Incoming batches are the rows accepted by `quarterlens.operators.constraints`. Their ``row_id``
defines the order, so the result is the same as applying the rows sequentially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import tax_ids
from quarterlens.functions.numbers import money_or_zero, money_sum
from quarterlens.functions.periods import PERIOD
from quarterlens.functions.text import fold
from quarterlens.operators.joins import lookup_join, skew_join
from quarterlens.schemas import MONEY_SUM, OPERATORS
from quarterlens.session import materialize

OPERATOR_FIELDS = ("registro_ans", "razao_social", "modalidade", "uf")
EXPENSE_KEY = ("cnpj", *PERIOD)
TOTAL_METRIC_COLUMNS = (
    "total_despesas",
    "media_despesas",
    "desvio_padrao",
    "total_trimestres",
)


def latest_operator_fields(incoming: DataFrame) -> DataFrame:
    """Return the latest non-null value of each field per tax id. Supports streaming input."""

    def last_non_null(field: str) -> Column:
        return F.max_by(field, F.when(F.isnotnull(field), F.col("row_id"))).alias(field)

    return incoming.groupBy("cnpj").agg(
        *map(last_non_null, OPERATOR_FIELDS),
        F.max("row_id").alias("last_row_id"),
        F.count("*").alias("rows"),
    )


def apply_operator_updates(
    stored: DataFrame, updates: DataFrame, how: str = "full"
) -> DataFrame:
    """Merge the output of `latest_operator_fields` into the stored operators.

    With ``how="right"``, return only the operators present in ``updates``.
    """
    existing = stored.select("cnpj", F.struct(*OPERATOR_FIELDS).alias("before"))
    fields = (
        F.coalesce(field, f"before.{field}").alias(field) for field in OPERATOR_FIELDS
    )
    return existing.join(updates, "cnpj", how).select("cnpj", *fields, "last_row_id")


def upsert_operators(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a registry batch into the operator table; nulls do not overwrite stored values."""
    return apply_operator_updates(stored, latest_operator_fields(incoming)).drop(
        "last_row_id"
    )


def infer_missing_operators(operators: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build a placeholder operator for each unknown incoming tax id, using its earliest name."""
    names = incoming.groupBy("cnpj").agg(
        F.min_by("razao_social", "row_id").alias("razao_social")
    )
    return names.join(operators, "cnpj", "left_anti").to(OPERATORS)


def upsert_max_expenses(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert expenses by operator and quarter, keeping the maximum value and the earliest name.

    Both inputs must have the expense table's columns, with incoming ids greater than stored ids.
    """
    value = F.col("valor_despesas")
    stored_value = F.col("stored_value")
    combined = stored.withColumn("stored_value", value).unionByName(
        incoming, allowMissingColumns=True
    )
    merged = combined.groupBy(*EXPENSE_KEY).agg(
        F.min("id").alias("id"),
        F.min_by("razao_social", "id").alias("razao_social"),
        F.max(value).alias("valor_despesas"),
        F.max(stored_value).alias("stored_value"),
    )
    outcome = F.when(stored_value.isNull(), "inserted").when(
        value > stored_value, "raised"
    )
    return merged.withColumn("outcome", outcome.otherwise("kept")).drop("stored_value")


def compare_expenses(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare stored and incoming values per operator for the quarters in the incoming batch."""

    def max_per_key(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*EXPENSE_KEY).agg(F.max("valor_despesas").alias(alias))

    incoming_max = materialize(max_per_key(incoming, "delivered_value"))
    quarters = incoming_max.select(*PERIOD).distinct()
    stored_max = max_per_key(
        lookup_join(stored, quarters, PERIOD, "left_semi"), "stored_value"
    )
    old = F.col("stored_value")
    new = F.col("delivered_value")
    status = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "undelivered")
        .when(new > old, "raised")
        .when(new < old, "lowered")
        .otherwise("same")
    )
    return stored_max.join(incoming_max, list(EXPENSE_KEY), "full").withColumns(
        {"difference": (new - old).cast(MONEY_SUM), "status": status}
    )


def summarize_reloaded_periods(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize each period after a reload, labeling it as kept, replaced or added.

    ``after`` must have an ``origin`` column with the value ``stored`` or ``loaded``.
    """
    period_stats = after.groupBy(*PERIOD, "origin").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("cnpj").alias("operator_count"),
        money_sum("valor_despesas").alias("value_sum"),
    )
    stored_periods = (
        before.select(*PERIOD).distinct().withColumn("was_stored", F.lit(True))
    )
    outcome = F.when(F.col("origin") == "stored", "kept").when(
        F.col("was_stored"), "replaced"
    )
    return (
        period_stats.join(stored_periods, list(PERIOD), "left")
        .withColumn("outcome", outcome.otherwise("added"))
        .select(*PERIOD, "outcome", "row_count", "operator_count", "value_sum")
    )


def link_by_name(
    totals: DataFrame, operators: DataFrame, output_column: str = "cnpj"
) -> DataFrame:
    """Add the minimum tax id matching each row's name and state, ignoring case and accents."""
    keys = _name_state_join_keys()
    tax_id_lookup = (
        operators.withColumns(keys)
        .groupBy(*keys)
        .agg(F.min("cnpj").alias(output_column))
    )
    return skew_join(totals.withColumns(keys), tax_id_lookup, list(keys), "left").drop(
        *keys
    )


def upsert_totals(
    stored: DataFrame, incoming: DataFrame, operators: DataFrame
) -> DataFrame:
    """Upsert totals by name and state, keeping the earliest spelling and the latest metrics.

    ``incoming`` must have the totals columns except ``cnpj``, with ids greater than stored ids.
    """
    keys = _name_state_join_keys()
    is_stored = F.col("is_stored")
    combined = stored.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False)), allowMissingColumns=True
    )
    first_record = F.min(F.struct("id", "razao_social", "uf", "cnpj", "is_stored"))
    merged = (
        combined.withColumns(keys)
        .groupBy(*keys)
        .agg(
            first_record.alias("first"),
            F.max_by(F.struct(*TOTAL_METRIC_COLUMNS), "id").alias("last"),
            F.bool_or(~is_stored).alias("is_delivered"),
        )
        .select("first.*", "last.*", "is_delivered")
    )
    outcome = F.when(~is_stored, "inserted").when(F.col("is_delivered"), "replaced")
    return link_by_name(merged, operators, "namesake").select(
        "id",
        "razao_social",
        "uf",
        F.when(is_stored, F.col("cnpj")).otherwise(F.col("namesake")).alias("cnpj"),
        *TOTAL_METRIC_COLUMNS,
        outcome.otherwise("kept").alias("outcome"),
    )


def mark_inactive(operators: DataFrame, registry: DataFrame) -> DataFrame:
    """Add a ``deleted`` flag that is true for operators missing from the registry."""
    active_ids = registry.select(tax_ids.plain("cnpj").alias("cnpj")).distinct()
    flagged = operators.join(
        active_ids.withColumn("deleted", F.lit(False)), "cnpj", "left"
    )
    return flagged.fillna(True, "deleted")


def compute_deletion_impact(
    flagged: DataFrame, expenses: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute the per-operator impact of `mark_inactive` deletions on expenses and totals."""
    expense_stats = expenses.groupBy("cnpj").agg(
        F.count("*").alias("expenses"), money_sum("valor_despesas").alias("value")
    )
    totals_counts = totals.groupBy("cnpj").agg(F.count("*").alias("totals"))
    is_deleted = F.col("deleted")

    def value_or_zero(condition: Column, column: str) -> Column:
        return F.coalesce(F.when(condition, F.col(column)), F.lit(0))

    return (
        flagged.join(expense_stats, "cnpj", "left")
        .join(totals_counts, "cnpj", "left")
        .select(
            "cnpj",
            "deleted",
            value_or_zero(~is_deleted, "expenses").alias("expenses_left"),
            value_or_zero(is_deleted, "expenses").alias("expenses_removed"),
            money_or_zero(value_or_zero(is_deleted, "value")).alias("value_removed"),
            value_or_zero(is_deleted, "totals").alias("totals_orphaned"),
        )
    )


def summarize_operators(
    operators: DataFrame,
    expenses: DataFrame,
    totals: DataFrame,
    stored: DataFrame,
    registered: DataFrame,
) -> DataFrame:
    """Return each operator with the count and sum of its expenses and totals, and its ``origin``.

    The origin is "stored" if the operator is in ``stored``, otherwise "registry" if it is in
    ``registered``, otherwise "expenses".
    """

    def tag_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.select("cnpj", F.lit(origin).alias(origin)).distinct()

    def aggregate_by_operator(df: DataFrame, column: str, prefix: str) -> DataFrame:
        aggs = F.count("*").alias(f"{prefix}_rows"), money_sum(column).alias(
            f"{prefix}_sum"
        )
        return df.groupBy("cnpj").agg(*aggs)

    return (
        operators.join(tag_origin(stored, "stored"), "cnpj", "left")
        .join(tag_origin(registered, "registry"), "cnpj", "left")
        .join(
            aggregate_by_operator(expenses, "valor_despesas", "expense"), "cnpj", "left"
        )
        .join(aggregate_by_operator(totals, "total_despesas", "total"), "cnpj", "left")
        .select(
            "cnpj",
            "razao_social",
            "uf",
            F.coalesce("stored", "registry", F.lit("expenses")).alias("origin"),
            F.zeroifnull("expense_rows").alias("expense_rows"),
            money_or_zero("expense_sum").alias("expense_sum"),
            F.zeroifnull("total_rows").alias("total_rows"),
            money_or_zero("total_sum").alias("total_sum"),
        )
    )


def _name_state_join_keys() -> dict[str, Column]:
    return {"_name": fold("razao_social"), "_state": fold("uf")}
