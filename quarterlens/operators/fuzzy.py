"""Exact similarity join of names within an edit distance of two, without a cross join.

Two blocking strategies generate candidate pairs, and neither produces false negatives:

* Segment blocking: when a name is split into three segments, two edits leave at least one intact
  and near its original offset. Joining on segments requires few keys per name.
* Deletion neighborhoods: company names share long boilerplate phrases, so some segments are hot
  keys. Those names are joined on the variants obtained by deleting up to two characters. This
  requires many more keys per name, but yields only near-identical pairs, however many names share
  the phrase.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions.text import fold
from quarterlens.operators.joins import Lookup, skew_join
from quarterlens.session import materialize, ensure_parallelism

MAX_DISTANCE = 2

# Above this many names per segment, pairwise comparison costs more than deletion variants.
HOT_KEY_THRESHOLD = 256

# A segment with few names on the left may have very many on the right. Salting distributes those
# comparisons, which are too small in bytes for Spark to detect as skew.
_NUM_SALTS = 16

# Possible alignments of an intact segment in the other name, as (segment index, how much longer
# that name is, segment shift). The first segment is anchored to the start and the last to the end.
# If both were edited, the middle one has shifted by at most one position relative to either end.
_LENGTH_DIFFS = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
_INDEX_SEGMENTS = [(index, 0, 0) for index in range(3)]
_PROBE_SEGMENTS = [
    *((0, diff, 0) for diff in _LENGTH_DIFFS),
    *(
        (1, head_diff + tail_diff, head_diff)
        for head_diff in (-1, 0, 1)
        for tail_diff in (-1, 0, 1)
    ),
    *((2, diff, diff) for diff in _LENGTH_DIFFS),
]


def fuzzy_match_operators(totals: DataFrame, operators: DataFrame) -> DataFrame:
    """Match each totals row without a tax id to the most similarly named operator in its state."""
    normalized_name = fold("razao_social").alias("name")
    unlinked = totals.filter(F.isnull("cnpj")).select("id", "uf", normalized_name)
    operator_names = materialize(
        operators.filter(F.isnotnull("uf"))
        .groupBy("uf", normalized_name)
        .agg(F.count("*").alias("operators"), F.min("cnpj").alias("cnpj"))
    )
    pairs = find_similar_names(
        unlinked.select("uf", "name").distinct(), operator_names, ["uf"]
    )
    best_matches = (
        skew_join(
            pairs, operator_names.withColumnRenamed("name", "other"), ["uf", "other"]
        )
        .groupBy("uf", "name")
        .agg(
            F.sum("operators").alias("found"),
            F.min(F.struct("distance", "cnpj")).alias("best"),
        )
    )
    return skew_join(unlinked, best_matches, ["uf", "name"], "left").select(
        "id",
        F.coalesce("found", F.lit(0)).alias("candidates"),
        "best.cnpj",
        "best.distance",
    )


def find_similar_names(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return the left ``name``, right ``other`` and ``distance`` of pairs within `MAX_DISTANCE`.

    Pairs must match exactly on ``block_keys``. Both inputs must be unique on ``block_keys`` plus
    ``name``.
    """
    bucket_keys = [*block_keys, "part"]
    left_segments = materialize(
        _with_segment_keys(left.select(*block_keys, "name"), _INDEX_SEGMENTS)
    )
    right_segments = _with_segment_keys(
        right.select(*block_keys, "name"), _PROBE_SEGMENTS
    )
    hot_buckets = Lookup.of(
        left_segments.groupBy(*bucket_keys)
        .count()
        .filter(F.col("count") > hot_key_threshold),
        buckets=F.count("*"),
    )

    def build_hot_variants(segments: DataFrame) -> DataFrame:
        names = (
            hot_buckets.join_to(segments, bucket_keys, "left_semi")
            .drop("part")
            .distinct()
        )
        return _deletion_variants(ensure_parallelism(materialize(names), "name"))

    cold_segments = hot_buckets.join_to(left_segments, bucket_keys, "left_anti")
    matches = _join_within_distance(
        cold_segments.withColumn("salt", F.explode(F.lit(list(range(_NUM_SALTS))))),
        right_segments.withColumn("salt", F.pmod(F.hash("name"), F.lit(_NUM_SALTS))),
        block_keys,
        ["part", "salt"],
    )
    if hot_buckets.figures["buckets"]:
        variants = build_hot_variants(left_segments), build_hot_variants(right_segments)
        matches = matches.unionByName(
            _join_within_distance(*variants, block_keys, ["variant"])
        )
    return matches.distinct()


def _join_within_distance(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    join_keys: Sequence[str],
) -> DataFrame:
    """Join names on the given keys and keep the pairs within `MAX_DISTANCE`.

    The ``tally`` parity bitmasks prune most pairs before the edit distance is computed.
    """
    right = right.withColumnsRenamed({"name": "other", "tally": "other_tally"})
    is_candidate = (
        F.bit_count(F.col("tally").bitwiseXOR(F.col("other_tally"))) <= 2 * MAX_DISTANCE
    )
    distance = F.when(is_candidate, F.levenshtein("name", "other", MAX_DISTANCE)).alias(
        "distance"
    )
    # Spark estimates an exploded side's size from its input, and might broadcast one far too large.
    pairs = skew_join(left.hint("merge"), right, [*block_keys, *join_keys])
    return pairs.select(*block_keys, "name", "other", distance).filter(
        F.col("distance") >= 0
    )


def _with_segment_keys(
    names: DataFrame, alignments: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Explode each name into one row per alignment, with the segment's hash key in ``part``.

    ``tally`` is a parity bitmask with a bit set for each character that occurs an odd number of
    times, so a single edit flips at most two bits.
    """

    def toggle_char_bit(mask: Column, character: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.ascii(character) % 64
        )
        return mask.bitwiseXOR(bit)

    index, length_diff, shift = (F.col("placement")[i] for i in range(3))
    length = F.length("name") - length_diff
    start = F.floor(length * index / 3)
    end = F.floor(length * (index + 1) / 3)
    segment = F.substring(
        "name", (start + shift + 1).cast("int"), (end - start).cast("int")
    )
    return (
        names.withColumn(
            "tally",
            F.aggregate(F.split("name", ""), F.lit(0).cast("long"), toggle_char_bit),
        )
        .withColumn(
            "placement", F.explode(F.lit([list(alignment) for alignment in alignments]))
        )
        .select(
            *names.columns, "tally", F.xxhash64(length, index, segment).alias("part")
        )
    )


def _deletion_variants(names: DataFrame) -> DataFrame:
    """Explode each name into the hash of every ``variant`` with up to two characters deleted."""
    text = F.col("text")
    start = F.col("first")
    pos = F.col("place")
    # Deleting any character of a repeated run gives the same text, so only the first is deleted.
    # The position past the end deletes nothing.
    is_run_start = (pos == start) | (
        F.substring(text, pos, 1) != F.substring(text, pos - 1, 1)
    )
    variants = names.withColumns({"text": F.col("name"), "first": F.lit(1)})
    for _ in range(MAX_DISTANCE):
        variants = (
            variants.withColumn(
                "place", F.explode(F.sequence(start, F.length(text) + 1))
            )
            .filter(is_run_start)
            .withColumns({"text": F.overlay(text, F.lit(""), pos, 1), "first": pos})
        )
    return variants.select(*names.columns, F.xxhash64(text).alias("variant"))
