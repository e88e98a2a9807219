"""Case- and accent-insensitive substring search, for a single term or a batch of millions.

In a term, ``%`` matches any sequence of characters and ``_`` matches exactly one.

Batch search avoids a cross join of terms and rows. Each term is assigned an *anchor*, a short
literal n-gram that every match must contain. Rows are exploded into n-grams of the same sizes, an
equi-join on the n-gram finds the candidates, and only those are checked against the full term.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions.text import ColumnOrName, as_column, fold, strip_punctuation
from quarterlens.operators.joins import Lookup, skew_join
from quarterlens.reporting import materialize_with_metrics
from quarterlens.session import ensure_parallelism

# Size 0 handles wildcard-only terms, which any row may match.
NGRAM_SIZES = (0, 1, 2, 3, 5, 8)

# Roughly the number of n-grams per row. With fewer searches than this, counting n-gram frequencies
# to find the rarest anchors costs more than using the least selective anchors would.
FEW_SEARCHES = 200


def clean_search_term(text: ColumnOrName) -> Column:
    """Strip tax ID punctuation from the search input; null becomes an empty string."""
    return F.coalesce(strip_punctuation(text), F.lit(""))


def to_search_pattern(term: ColumnOrName) -> Column:
    """Normalize a term by folding case and accents and removing redundant ``%`` wildcards."""
    pattern = F.btrim(F.regexp_replace(fold(term), "%+", "%"), F.lit("%"))
    # Wildcard-only terms just require a minimum length, so collapse them into a few patterns.
    return F.when(pattern.rlike("[^%_]"), pattern).otherwise(
        F.replace(pattern, F.lit("%"))
    )


def matches(pattern: ColumnOrName, *search_cols: ColumnOrName) -> Column:
    """Check whether any of the normalized ``search_cols`` contains ``pattern``; nulls never do."""
    return _matches_any_column(
        as_column(pattern), _wildcard_regex(as_column(pattern)), search_cols
    )


def find_matches(
    searches: DataFrame,
    rows: DataFrame,
    search_cols: Sequence[str],
    same: Sequence[str] = (),
) -> DataFrame:
    """Return each row once per distinct search it matches, with that search's ``pattern``.

    ``search_cols`` must already be case- and accent-folded. ``same`` lists additional equi-join
    keys present in both DataFrames. ``rows`` may be scanned twice, so it should be materialized.
    """
    pattern = F.col("pattern")
    search_keys = ["pattern", *same]
    join_keys = ["_hash", *same]
    max_length = F.array_max(
        F.transform(_literal_segments(), lambda segment: F.length(segment))
    )
    width = F.greatest(
        *(F.when(F.col("longest") >= size, size) for size in NGRAM_SIZES)
    )
    patterns = (
        searches.select(*search_keys).distinct().withColumn("longest", max_length)
    )
    patterns, metrics = materialize_with_metrics(
        patterns.withColumn("width", width),
        searches=F.count("*"),
        widths=F.collect_set("width"),
    )
    ngrams = _explode_ngrams(
        ensure_parallelism(rows), search_cols, sorted(metrics["widths"])
    )
    if metrics["searches"] <= FEW_SEARCHES:
        anchors = patterns.select(
            *search_keys, F.element_at(_candidate_ngrams(), -1).alias("_anchor")
        )
    else:
        anchor_candidates = patterns.select(
            *search_keys, F.explode(_candidate_ngrams()).alias("_anchor")
        )
        anchors = _select_rarest_ngram(anchor_candidates, ngrams, search_keys)

    lookup = Lookup.of(
        anchors.withColumns(
            {"_hash": F.xxhash64("_anchor"), "_regex": _wildcard_regex(pattern)}
        )
    )
    if lookup.is_small:
        # No shuffle is needed. Deduplicate by keeping the anchor's first occurrence in each row.
        prefix = F.substring("_bytes", 1, F.col("_start") + F.col("_width") - 2)
        is_first_occurrence = (F.col("_start") == 1) | ~F.contains(prefix, "_anchor")
        candidates = lookup.join_to(ngrams, join_keys).filter(is_first_occurrence)
    else:
        # Shuffle only a hash of the row's text with each n-gram, then join back to the rows on it.
        hits = lookup.join_to(ngrams.select(*join_keys, "_text"), join_keys)
        hits = hits.select(*search_keys, "_regex", "_text").distinct()
        candidates = skew_join(
            hits, _with_search_text(rows, search_cols), ["_text", *same]
        )
    is_match = _matches_any_column(pattern, F.col("_regex"), search_cols)
    return candidates.filter(is_match).select("pattern", *rows.columns)


def _with_search_text(rows: DataFrame, search_cols: Sequence[str]) -> DataFrame:
    with_bytes = rows.withColumn(
        "_bytes", F.concat_ws("\n", *search_cols).cast("binary")
    )
    return with_bytes.withColumn("_text", F.xxhash64("_bytes"))


def _explode_ngrams(
    rows: DataFrame, search_cols: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Explode each row into n-grams of UTF-8 bytes, which can be sliced in constant time."""
    width = F.col("_width")
    last_start = F.when(width == 0, 1).otherwise(F.length("_bytes") - width + 1)
    return (
        _with_search_text(rows, search_cols)
        .withColumn("_width", F.explode(F.lit(widths).cast("array<int>")))
        .withColumn(
            "_start",
            F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start))),
        )
        .withColumn("_hash", F.xxhash64(F.substring("_bytes", F.col("_start"), width)))
    )


def _literal_segments() -> Column:
    """Split ``pattern`` on wildcards and return the literal segments as bytes."""
    return F.split("pattern", "[%_]+").cast("array<binary>")


def _candidate_ngrams() -> Column:
    """Return all n-grams of size ``width`` in the literal segments of ``pattern``."""
    width = F.col("width")

    def extract_ngrams(segment: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(segment) - width + 1)
        return F.transform(starts, lambda start: F.substring(segment, start, width))

    eligible_segments = F.filter(
        _literal_segments(), lambda segment: F.length(segment) >= width
    )
    return F.flatten(F.transform(eligible_segments, extract_ngrams))


def _select_rarest_ngram(
    candidates: DataFrame, ngrams: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    """Anchor each search on its rarest n-gram, so common name prefixes do not inflate the join."""
    candidates = candidates.withColumn("_hash", F.xxhash64("_anchor"))
    hash_lookup = Lookup.of(candidates.select("_hash").distinct())
    if hash_lookup.is_small:
        ngrams = hash_lookup.join_to(ngrams, "_hash", "left_semi")
    counts = ngrams.groupBy("_hash").count()
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "_hash")
    return (
        skew_join(candidates, counts, "_hash", "left")
        .groupBy(*search_keys)
        .agg(F.min_by("_anchor", sort_key).alias("_anchor"))
    )


def _matches_any_column(
    pattern: Column, regex: Column, search_cols: Sequence[ColumnOrName]
) -> Column:
    def matches_column(text: ColumnOrName) -> Column:
        return F.when(regex.isNull(), F.contains(text, pattern)).otherwise(
            F.rlike(text, regex)
        )

    return functools.reduce(operator.or_, map(matches_column, search_cols))


def _wildcard_regex(pattern: Column) -> Column:
    """Convert a pattern to a regular expression, or return null if it has no wildcards.

    Atomic groups bind each ``%``-separated segment to its first occurrence. LIKE would backtrack
    through all combinations, and a term such as ``a%a%a%a%a%a%b`` could stall a task.
    """
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    body = F.replace(
        F.replace(escaped, F.lit("_"), F.lit(".")), F.lit("%"), F.lit(")(?>.*?")
    )
    return F.when(
        pattern.rlike("[%_]"), F.concat(F.lit(r"(?s)\A(?>.*?"), body, F.lit(")"))
    )
