"""Bottom-k sketches: the ``k`` smallest hashes of a text's word shingles, in pure Spark SQL.

A sketch is a uniform sample of the distinct shingles, using the same hash function for all texts.
Merging sketches therefore gives exactly the sketch of the union, and comparing two estimates how
much their texts overlap. Estimates are exact for fewer than ``k`` shingles, and otherwise have a
relative error of about ``1 / sqrt(k)``. Sketches must use the same ``k`` to be compared or merged.
A null sketch is treated as empty.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.llm.frames import column, text_or_empty

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def compute_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text as an ascending array of longs.

    Words are split on whitespace, and case is ignored. A text with fewer than ``shingle_size``
    words forms a single shingle; a null text or one without words has an empty sketch.
    """

    def sketch_words(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, start + offset) for offset in range(shingle_size))
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_size, F.lit(0))
        )
        hashes = F.transform(starts, hash_shingle)
        return F.when(F.size(words) > 0, _bottom_k(hashes, k))

    return _null_to_empty_array(
        _evaluate_once(F.array_remove(F.split(F.lower(text), r"\s+"), ""), sketch_words)
    )


def merge_sketches(*sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge sketches into the sketch of the union of their shingle sets."""
    return _bottom_k(F.concat(*map(_null_to_empty_array, sketches)), k)


def distinct_shingles(sketched: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash."""
    hashes = _null_to_empty_array(sketched)
    normalized_kth_hash = (F.get(hashes, k - 1).cast("double") + 2.0**63 + 1) / 2.0**64
    return F.coalesce((k - 1) / normalized_kth_hash, F.size(hashes).cast("double"))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    left_size, right_size, intersection_size = _overlap_sizes(left, right, k)
    similarity = _evaluate_once(
        intersection_size,
        lambda overlap: F.try_divide(overlap, left_size + right_size - overlap),
    )
    return F.coalesce(similarity, F.lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; 1 if ``query`` is empty.

    Returns null if ``reference`` is so much larger that no ``query`` hash is in its sketch's range.
    """
    query_size, _, intersection_size = _overlap_sizes(query, reference, k)
    return F.when(F.size(_null_to_empty_array(query)) == 0, 1.0).otherwise(
        F.try_divide(intersection_size, query_size)
    )


def to_hex(sketched: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    hex_hashes = F.transform(
        _null_to_empty_array(sketched), lambda value: F.lpad(F.hex(value), 16, "0")
    )
    return F.lower(F.array_join(hex_hashes, ""))


def sketch_documents(
    docs: DataFrame,
    text_col: str = "text",
    k: int = SKETCH_SIZE,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``sketch`` and ``distinct_shingles`` columns without a shuffle.

    Identical texts get identical sketches, and null or empty texts get an empty sketch.
    """
    sketched = docs.withColumn(
        "sketch", compute_sketch(text_or_empty(text_col), k, shingle_size)
    )
    return sketched.withColumn(
        "distinct_shingles", distinct_shingles(F.col("sketch"), k)
    )


def merge_sketches_by_key(
    sketched: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged ``sketch`` per group of ``keys``, such as a source, including null keys.

    Spark applies the rank limit before the shuffle, so a task sends at most ``k`` hashes per group.
    """
    group_key = F.struct(*map(column, keys)).alias("group")
    hashes = sketched.select(
        group_key, F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    smallest_hashes = hashes.withColumn("rank", rank).filter(F.col("rank") <= k)
    merged_sketches = smallest_hashes.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged_sketches.select("group.*", "sketch")


def _overlap_sizes(
    left: Column, right: Column, k: int
) -> tuple[Column, Column, Column]:
    """Return both sketch sizes and their intersection size, in the hash range both fully cover."""
    left = _null_to_empty_array(left)
    right = _null_to_empty_array(right)

    def count_in_range(sketch: Column, other_sketch: Column) -> Column:
        max_hash = F.coalesce(F.get(other_sketch, k - 1), F.lit(2**63 - 1))
        return _evaluate_once(
            max_hash,
            lambda threshold: F.size(
                F.filter(sketch, lambda value: value <= threshold)
            ),
        )

    return (
        count_in_range(left, right),
        count_in_range(right, left),
        F.size(F.array_intersect(left, right)),
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _null_to_empty_array(sketched: Column) -> Column:
    return F.coalesce(sketched, F.array().cast("array<long>"))


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``fn``. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda x: fn(x))[0]
