"""Paginated operator listings and per-operator details, computed for batches of requests."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.functions import periods, tax_ids
from quarterlens.functions.numbers import money_or_zero, money_sum
from quarterlens.functions.text import fold, is_filled, trim
from quarterlens.operators import search
from quarterlens.operators.joins import Lookup, lookup_join, skew_join
from quarterlens.operators.ordering import (
    add_global_row_number,
    add_group_row_number,
    deduplicate_by_key,
)
from quarterlens.schemas import MONEY
from quarterlens.session import materialize

PAGE_SIZE = 10
MAX_PAGE_SIZE = 100
LISTING_COLUMNS = ("cnpj", "razao_social", "modalidade", "uf")
SEARCH_COLUMNS = ("folded_name", "folded_id")
LISTING_ORDER = ("folded_name", "cnpj")


def add_search_columns(operators: DataFrame) -> DataFrame:
    """Add the normalized `SEARCH_COLUMNS`; the first is also the listing's primary sort key."""
    return operators.withColumns(
        {"folded_name": fold("razao_social"), "folded_id": fold("cnpj")}
    )


def page_count(num_items: Column, page_size: Column | int) -> Column:
    """Return the page count for ``num_items``, which is also the page number of that position."""
    return F.ceil(num_items / page_size)


def parse_listing_requests(requests: DataFrame) -> DataFrame:
    """Select listing requests, apply defaults and set ``refusal`` for out-of-range pagination."""
    listing_requests = requests.filter(F.col("route") == "list").fillna(
        {"page": 1, "page_limit": PAGE_SIZE}
    )
    rejection_reason = F.when(F.col("page") < 1, "page").when(
        ~F.col("page_limit").between(1, MAX_PAGE_SIZE), "page size"
    )
    pattern = search.to_search_pattern(search.clean_search_term("busca"))
    return listing_requests.withColumns(
        {"pattern": pattern, "refusal": rejection_reason}
    )


def build_listing_responses(
    requests: DataFrame, operators: DataFrame, same: Sequence[str] = ()
) -> DataFrame:
    """Return the requested page for each valid request from `parse_listing_requests`.

    An empty page is a single row with ``place`` 0. The listing is sorted once and split into range
    buckets. Per-bucket match counts locate the pages of each distinct search, and only the buckets
    they overlap are ranked. Shuffle volume therefore scales with the requested pages, regardless
    of search selectivity or page depth.
    """
    keys = ["pattern", *same]
    page_size = F.col("page_limit")
    offset = ((F.col("page").cast("long") - 1) * page_size).alias("skipped")
    requests = requests.filter(F.isnull("refusal")).select(
        "request_id", *keys, offset, page_size
    )
    matches = search.find_matches(
        requests,
        _assign_range_buckets(add_search_columns(operators.select(*LISTING_COLUMNS))),
        SEARCH_COLUMNS,
        same,
    )

    pages = Lookup.of(
        _locate_pages(requests.drop("request_id").distinct(), matches, keys)
    )
    required_buckets = replace(
        pages, rows=pages.rows.select(*keys, "stretch", "before").distinct()
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*keys, "stretch").orderBy("serial")
    )
    ranked = required_buckets.join_to(matches, [*keys, "stretch"]).select(
        *keys,
        (F.col("before") + local_rank).alias("position"),
        F.struct(*LISTING_COLUMNS).alias("operator"),
    )
    positions = pages.join_to(requests, [*keys, "skipped", "page_limit"]).withColumn(
        "position", F.explode_outer(F.sequence("first", "last"))
    )
    return skew_join(positions, ranked, [*keys, "position"], "left").select(
        "request_id",
        F.coalesce(F.col("position") - F.col("skipped"), F.lit(0))
        .cast("int")
        .alias("place"),
        "operator.*",
        "total_items",
        page_count(F.col("total_items"), page_size).alias("total_pages"),
    )


def _assign_range_buckets(listing: DataFrame) -> DataFrame:
    """Add an id that increases in listing order (``serial``) and its range bucket (``stretch``).

    Buckets hold about sqrt(n) rows, which keeps both the bucket counts and the ranking windows small.
    """
    bucket_size = math.isqrt(listing.count()) + 1
    ordered = listing.repartitionByRange(*LISTING_ORDER).sortWithinPartitions(
        *LISTING_ORDER
    )
    numbered = materialize(
        ordered.withColumn("serial", F.monotonically_increasing_id())
    )
    return numbered.withColumn("stretch", F.expr(f"serial div {bucket_size}"))


def _locate_pages(
    pages: DataFrame, matches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per page and overlapping bucket, with the search's ``total_items``.

    ``before`` counts the matches in earlier buckets; ``first`` and ``last`` bound the page's
    positions that fall in this bucket. An empty page has one row with a null bucket.
    """
    bucket_counts = matches.groupBy(*keys, "stretch").agg(F.count("*").alias("matches"))
    running_total = F.sum("matches").over(Window.partitionBy(*keys).orderBy("stretch"))
    bucket = F.struct(
        "stretch", (F.col("through") - F.col("matches")).alias("before"), "through"
    )
    search_stats = (
        bucket_counts.withColumn("through", running_total)
        .groupBy(*keys)
        .agg(
            F.sum("matches").alias("total_items"),
            F.collect_list(bucket).alias("stretches"),
        )
    )
    start = F.col("skipped")
    end = F.col("skipped") + F.col("page_limit")
    overlapping = F.filter(
        "stretches", lambda b: (b["through"] > start) & (b["before"] < end)
    )
    is_nonempty_page = F.isnotnull("stretch")
    return (
        skew_join(pages, search_stats, keys, "left")
        .select(*pages.columns, "total_items", F.inline_outer(overlapping))
        .fillna(0, "total_items")
        .withColumns(
            {
                "first": F.when(is_nonempty_page, F.greatest("before", start) + 1),
                "last": F.least("through", end),
            }
        )
    )


def build_state_listing_responses(
    requests: DataFrame, operators: DataFrame
) -> DataFrame:
    """Return one row per listing request with a state filter, with its page's tax ids in order."""
    state_requests = requests.filter(is_filled("uf")).withColumn(
        "uf", F.upper(trim("uf"))
    )
    return aggregate_page_contents(
        build_listing_responses(state_requests, operators, same=["uf"])
    )


def aggregate_page_contents(responses: DataFrame) -> DataFrame:
    """Aggregate `build_listing_responses` output into an ordered array of tax ids per request."""
    page_items = F.sort_array(
        F.collect_list(F.when(F.col("place") > 0, F.struct("place", "cnpj")))
    )
    pages = responses.groupBy("request_id", "total_items", "total_pages")
    return pages.agg(page_items["cnpj"].alias("cnpjs"))


def paginate(operators: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each operator its page and position on that page in the unfiltered listing."""
    names = add_search_columns(operators).select("cnpj", "razao_social", "folded_name")
    position = F.col("position")
    total = operators.agg(F.count("*")).scalar()
    return add_global_row_number(names, LISTING_ORDER, "position").select(
        "cnpj",
        "razao_social",
        page_count(position, page_size).alias("page"),
        ((position - 1) % page_size + 1).cast("int").alias("place"),
        page_count(total, page_size).alias("total_pages"),
    )


def parse_operator_requests(requests: DataFrame, route: str) -> DataFrame:
    """Return the ``request_id`` and normalized ``cnpj`` of each request on ``route``."""
    route_requests = requests.filter(F.col("route") == route)
    return route_requests.select("request_id", tax_ids.plain("cnpj").alias("cnpj"))


def get_operator_details(
    operators: DataFrame, totals: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Join each operator to its totals row with the highest total.

    A null or zero quarter count falls back to the operator's number of expense rows.
    """
    sort_key = F.struct(-F.col("total_despesas"), "uf", "id")
    metrics = totals.drop("razao_social", "desvio_padrao")
    top_totals = deduplicate_by_key(metrics, ["cnpj"], sort_key, keep="first").drop(
        "uf", "id"
    )
    filing_counts = expenses.groupBy("cnpj").agg(F.count("*").alias("filings"))
    quarter_count = F.coalesce(
        F.nullif("total_trimestres", F.lit(0)), "filings", F.lit(0)
    )
    return (
        operators.join(top_totals, "cnpj", "left")
        .join(filing_counts, "cnpj", "left")
        .select(
            *operators.columns,
            money_or_zero("total_despesas", MONEY).alias("total_despesas"),
            money_or_zero("media_despesas", MONEY).alias("media_despesas"),
            quarter_count.alias("qtd_trimestres"),
        )
    )


def build_detail_responses(
    requests: DataFrame, operators: DataFrame, totals: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Look up details for `parse_operator_requests` output; all null where ``found`` is false."""
    requested_ids = Lookup.of(requests.select("cnpj").distinct())
    tables = (operators, totals, expenses)
    details = get_operator_details(
        *(requested_ids.join_to(df, "cnpj", "left_semi") for df in tables)
    )
    return skew_join(requests, details, "cnpj", "left").select(
        "request_id",
        "cnpj",
        F.isnotnull("qtd_trimestres").alias("found"),
        *details.drop("cnpj").columns,
    )


def history(operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each operator's expense rows with its name, ranked newest first from ``place`` 1."""
    filings = expenses.select("id", "cnpj", "ano", "trimestre", "valor_despesas")
    enriched = materialize(
        lookup_join(filings, operators.select("cnpj", "razao_social"), "cnpj")
    )
    return add_group_row_number(enriched, ["cnpj"], _newest_first(), "place").select(
        F.col("place").cast("int"),
        "cnpj",
        "razao_social",
        "ano",
        "trimestre",
        "valor_despesas",
        periods.period_label().alias("period_label"),
        periods.is_valid_period().alias("in_range"),
    )


def summarize_histories(operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return the row count and expense total of each non-empty `history`, without ranking it."""
    aggregates = F.count("*").alias("entries"), money_sum("valor_despesas").alias(
        "total"
    )
    return (
        expenses.groupBy("cnpj").agg(*aggregates).join(operators, "cnpj", "left_semi")
    )


def get_requested_histories(
    requests: DataFrame, operators: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return the `history` of each distinct operator in `parse_operator_requests` output."""
    return history(operators.join(requests.select("cnpj").distinct(), "cnpj"), expenses)


def build_operator_documents(
    operators: DataFrame, totals: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Build one row per operator with its highest total and its full ``history``, newest first.

    A row cannot be split, so the longest history must fit in one task. Entries are shuffled as
    unformatted numbers to keep them small; use `build_document_parts` to avoid the limit.
    """
    histories = expenses.groupBy("cnpj").agg(_collect_history())
    return _format_documents(
        _build_document_headers(operators, totals).join(histories, "cnpj", "left")
    )


def build_document_parts(
    operators: DataFrame,
    totals: DataFrame,
    expenses: DataFrame,
    entries_per_part: int = 500,
) -> DataFrame:
    """Build operator documents as numbered parts of bounded size.

    Concatenating the parts in order gives the same documents as `build_operator_documents`.
    """
    ranked = add_group_row_number(
        expenses.drop("razao_social"), ["cnpj"], _newest_first(), "place"
    )
    part = page_count(F.col("place"), entries_per_part).alias("part")
    histories = ranked.groupBy("cnpj", part).agg(_collect_history())
    headers = _build_document_headers(operators, totals)
    without_expenses = headers.join(
        expenses.select("cnpj").distinct(), "cnpj", "left_anti"
    )
    parts = skew_join(headers, histories, "cnpj").unionByName(
        without_expenses, allowMissingColumns=True
    )
    return _format_documents(parts.fillna(1, "part"))


def _newest_first() -> list[Column]:
    return [F.desc("ano"), F.desc("trimestre"), F.asc("id")]


def _build_document_headers(operators: DataFrame, totals: DataFrame) -> DataFrame:
    max_totals = totals.groupBy("cnpj").agg(F.max("total_despesas").alias("total"))
    total = money_or_zero("total", MONEY).alias("total_despesas")
    return operators.join(max_totals, "cnpj", "left").select(*LISTING_COLUMNS, total)


def _collect_history() -> Column:
    entry = F.struct("ano", "trimestre", F.bitwise_not("id"), "valor_despesas")
    return F.sort_array(F.collect_list(entry), asc=False).alias("history")


def _format_documents(documents: DataFrame) -> DataFrame:
    def format_entry(entry: Column) -> Column:
        return F.struct(
            periods.period_label(entry["ano"], entry["trimestre"]).alias(
                "period_label"
            ),
            entry["valor_despesas"].alias("valor_despesas"),
        )

    return documents.withColumn(
        "history", F.coalesce(F.transform("history", format_entry), F.array())
    )
