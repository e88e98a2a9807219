"""Dashboard metrics over the totals table, unfiltered or filtered by batches of search terms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions import numbers
from quarterlens.functions.text import fold
from quarterlens.operators import directory, search
from quarterlens.operators.joins import skew_join
from quarterlens.operators.ordering import top, top_k_per_group
from quarterlens.operators.panels import stack_panels
from quarterlens.session import materialize

TOP_OPERATOR_COUNT = 5
SEARCHED = ("folded_own_name", "folded_name", "folded_id")
DISPLAY_COLUMNS = ("cnpj", "razao_social", "uf", "total_despesas")


def build_display_totals(totals: DataFrame, operators: DataFrame) -> DataFrame:
    """Enrich totals with the operator's name and state, falling back to the row's own values."""
    operator_lookup = operators.select(
        "cnpj", F.struct("razao_social", "uf").alias("operator")
    )
    return skew_join(totals, operator_lookup, "cnpj", "left").select(
        "id",
        "cnpj",
        F.col("razao_social").alias("own_name"),
        F.coalesce("operator.razao_social", "razao_social").alias("razao_social"),
        F.coalesce("operator.uf", "uf").alias("uf"),
        "total_despesas",
    )


def with_search_columns(display_totals: DataFrame) -> DataFrame:
    """Add the `SEARCHED` columns; ``own_name`` is used only if it differs from the display name."""
    own_name = F.nullif("own_name", "razao_social")
    return directory.add_search_columns(display_totals).withColumn(
        "folded_own_name", fold(own_name)
    )


def aggregate_by_state(display_totals: DataFrame, *keys: str) -> DataFrame:
    """Sum and count display totals per state within ``keys``, ranked by descending total."""
    states = display_totals.groupBy(*keys, "uf").agg(
        numbers.money_sum("total_despesas").alias("total_despesas"),
        F.count("*").alias("row_count"),
    )
    return _rank_states(states, *keys)


def headline_metrics(total: Column, row_count: Column) -> list[Column]:
    """Return the ``total`` and per-row ``mean`` columns, both 0 when there are no rows."""
    mean = F.coalesce(numbers.ratio(total, row_count), F.lit(0.0))
    return [numbers.money_or_zero(total).alias("total"), mean.alias("mean")]


def compute_summary(operators: DataFrame, totals: DataFrame) -> DataFrame:
    """Return a single row with ``operator_count`` and the `headline_metrics` of the totals."""
    metrics = totals.agg(*headline_metrics(F.sum("total_despesas"), F.count("*")))
    return metrics.select(
        operators.agg(F.count("*")).scalar().alias("operator_count"), "*"
    )


def build_panels(
    summary: DataFrame, top_candidates: DataFrame, display_totals: DataFrame
) -> DataFrame:
    """Union the summary, the highest ``top_candidates`` and the state totals into one table."""
    column_mapping = {"total_despesas": "total", "operator_count": "row_count"}
    return stack_panels(
        ("place", "cnpj", "razao_social", "uf", "row_count", "total", "mean"),
        summary=summary.withColumn("place", F.lit(1)).withColumnsRenamed(
            column_mapping
        ),
        top=top(
            top_candidates, TOP_OPERATOR_COUNT, *_order_by_total_desc()
        ).withColumnsRenamed(column_mapping),
        state=aggregate_by_state(display_totals).withColumnsRenamed(column_mapping),
    )


def build_unfiltered_panels(operators: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the dashboard panels without a search filter, looking up names for top rows only."""
    top_totals = totals.orderBy(*_order_by_total_desc()).limit(TOP_OPERATOR_COUNT)
    top_display_totals = build_display_totals(
        top_totals, operators.join(F.broadcast(top_totals), "cnpj", "left_semi")
    )
    return build_panels(
        compute_summary(operators, totals),
        top_display_totals,
        build_display_totals(totals, operators),
    )


def compute_state_shares(display_totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` states by total, each with its share of the grand total."""
    states = display_totals.groupBy("uf").agg(
        F.count_distinct("cnpj").alias("operator_count"),
        numbers.money_sum("total_despesas").alias("total_despesas"),
    )
    share = numbers.percent(
        "total_despesas", F.sum("total_despesas").over(Window.partitionBy())
    )
    ranked = _rank_states(states.withColumn("share_pct", share))
    return ranked.filter(F.col("place") <= k).select(
        "place", *states.columns, "share_pct"
    )


def extract_search_terms(requests: DataFrame) -> DataFrame:
    """Return the distinct terms of statistics requests, with their request count and pattern."""
    return (
        requests.filter(F.col("route") == "statistics")
        .groupBy(search.clean_search_term("busca").alias("term"))
        .agg(F.count("*").alias("requests"))
        .withColumn("pattern", search.to_search_pattern("term"))
    )


def summarize_by_term(
    terms: DataFrame, operators: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute summary metrics for the operators matching each term from `extract_search_terms`.

    Totals without an operator are included only for the empty term, which applies no filter.
    """
    has_term = F.col("term") != ""
    per_operator = totals.groupBy("cnpj").agg(
        F.sum("total_despesas").alias("sum"), F.count("*").alias("rows")
    )
    searchable = directory.add_search_columns(operators).select(
        "cnpj", *directory.SEARCH_COLUMNS
    )
    searchable = materialize(searchable.join(per_operator, "cnpj", "left"))
    matches = search.find_matches(
        terms.filter(has_term), searchable, directory.SEARCH_COLUMNS
    )
    per_pattern = matches.groupBy("pattern").agg(
        F.count("*").alias("operators"),
        F.sum("sum").alias("sum"),
        F.sum("rows").alias("rows"),
    )
    filtered_summary = F.struct(
        F.coalesce("operators", F.lit(0)).alias("operator_count"),
        *headline_metrics(F.col("sum"), F.col("rows")),
    )
    overall_summary = compute_summary(operators, totals).select(F.struct("*")).scalar()
    return (
        skew_join(terms, per_pattern, "pattern", "left")
        .withColumn(
            "figures", F.when(has_term, filtered_summary).otherwise(overall_summary)
        )
        .select("term", "requests", "figures.*")
    )


def top_totals_by_term(
    terms: DataFrame, display_totals: DataFrame, k: int = TOP_OPERATOR_COUNT
) -> DataFrame:
    """Return the top ``k`` display totals matching each non-empty term."""
    terms = terms.filter(F.col("term") != "")
    matches = _find_matching_totals(terms, display_totals)
    top_totals = top_k_per_group(matches, ["pattern"], k, *_order_by_total_desc())
    return skew_join(terms, top_totals, "pattern").select(
        "term", "place", *DISPLAY_COLUMNS
    )


def state_totals_by_term(terms: DataFrame, display_totals: DataFrame) -> DataFrame:
    """Aggregate the display totals matching each non-empty term by state."""
    terms = terms.filter(F.col("term") != "")
    states = aggregate_by_state(_find_matching_totals(terms, display_totals), "pattern")
    joined = skew_join(terms, states, "pattern")
    return joined.select("term", "uf", "place", "total_despesas", "row_count")


def build_panels_by_term(
    terms: DataFrame, operators: DataFrame, totals: DataFrame
) -> DataFrame:
    """Build the summary, ``top`` and ``states`` panels for each term from `extract_search_terms`.

    Both arrays are sorted by rank. The empty term gives the unfiltered dashboard.
    """

    def collect_by_rank(df: DataFrame, name: str, *fields: str) -> DataFrame:
        entries = F.sort_array(F.collect_list(F.struct("place", *fields)))
        return df.groupBy("pattern").agg(entries.alias(name))

    matches = _find_matching_totals(terms, build_display_totals(totals, operators))
    top_totals = collect_by_rank(
        top_k_per_group(
            matches, ["pattern"], TOP_OPERATOR_COUNT, *_order_by_total_desc()
        ),
        "top",
        *DISPLAY_COLUMNS,
    )
    states = collect_by_rank(
        aggregate_by_state(matches, "pattern"),
        "states",
        "uf",
        "total_despesas",
        "row_count",
    )
    summaries = summarize_by_term(terms, operators, totals).drop("requests")
    with_pattern = summaries.withColumn("pattern", search.to_search_pattern("term"))
    return (
        skew_join(with_pattern, top_totals.join(states, "pattern"), "pattern", "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in ("top", "states")})
        .drop("pattern")
    )


def _find_matching_totals(terms: DataFrame, display_totals: DataFrame) -> DataFrame:
    return search.find_matches(
        terms, materialize(with_search_columns(display_totals)), SEARCHED
    )


def _order_by_total_desc() -> list[Column]:
    return [F.desc("total_despesas"), F.asc("id")]


def _rank_states(states: DataFrame, *keys: str) -> DataFrame:
    """Rank states by descending total. Windows are bounded: one row per two-character state."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("total_despesas"), "uf")
    return states.withColumn("place", F.row_number().over(rank_window))
