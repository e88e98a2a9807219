"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages of about 256 bytes. Passage features cover character classes,
word lengths, repetition and hashed words. The network in `attention` learns which passages matter
from document-level labels. Scoring processes every passage and requires no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlens.llm.attention import Bags, Network, fit_network
from quarterlens.llm.frames import (
    bounded_sample,
    bytes_or_empty,
    column,
    document_key,
    map_chunks,
)
from quarterlens.llm.texts import (
    NON_ASCII,
    WHITE_SPACE,
    Texts,
    Tokens,
    sizes_to_bounds,
    byte_classes,
    iter_chunk_slices,
    is_run_start,
    bounds_to_group_ids,
)
from quarterlens.operators.joins import skew_join
from quarterlens.session import materialize

PASSAGE_BYTES = 256

# Character classes, including one per punctuation mark. Control characters get the default class.
_CHARACTER_KINDS = (
    *(
        group.encode()
        for group in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ),
    NON_ASCII,
    *(char.encode() for char in " \n" + string.punctuation),
)
_CHARACTERS = byte_classes(*_CHARACTER_KINDS, others=len(_CHARACTER_KINDS))
_WORDS = byte_classes(WHITE_SPACE, others=1)
_LENGTH_BIN_EDGES = (1, 2, 3, 5, 8, 12, 20, 40)
_WORD_BUCKETS = 64
# Down-weight hashed words: they are less informative than structural features and overfit more.
_WORD_WEIGHT = 0.25


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_docs: int = 4000,
    max_bytes: int = 24 << 20,
) -> Network:
    """Train on a hash-based sample of labelled documents, capped at ``max_docs`` and ``max_bytes``.

    ``labels`` holds the document id and a 0/1 label. Null ids and labels are ignored, conflicting
    labels are averaged, and rows are deduplicated. If all labels belong to one class, every text
    gets the same score, on that class's side of 0.5. With no labels, every score is exactly 0.5.
    """
    targets = labels.groupBy(column(id_col).cast("string").alias("id"))
    targets = targets.agg(
        F.avg(column(label_col).cast("double")).alias("label")
    ).dropna()
    key = document_key(id_col, text_col)
    content = bytes_or_empty(text_col)
    doc_sizes = docs.select(column(id_col).cast("string"), key, F.length(content))
    labelled = materialize(
        skew_join(doc_sizes.toDF("id", "key", "size"), targets, "id").distinct()
    )
    sample = bounded_sample(
        labelled.filter(F.col("size") <= max_bytes), max_docs, F.xxhash64("key")
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy("key"))
    selected = sample.withColumn("filled", cumulative_bytes).filter(
        F.col("filled") <= max_bytes
    )
    texts = docs.select(key.alias("key"), content.alias("text"))
    examples = texts.join(
        F.broadcast(selected.select("key", "label")), "key"
    ).distinct()
    table = examples.toArrow().sort_by("key")

    contents = table["text"].combine_chunks()
    batches = [
        extract_passage_features(Texts.of(contents[chunk]))
        for chunk in [*iter_chunk_slices(contents), slice(0)]
    ]
    bag_sizes = np.concatenate([np.diff(batch.bounds) for batch in batches])
    bags = Bags(
        np.concatenate([batch.passages for batch in batches]),
        sizes_to_bounds(bag_sizes),
    )
    return fit_network(bags, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: Network, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if >= 0.5), ``n_passages`` and ``key_passage``.

    ``key_passage`` is the index of the passage with the highest attention weight; ties go to the
    first. Scores depend only on the text, so identical texts get identical scores. A null or empty
    text is treated as a single empty passage.
    """
    prediction = _predict_quality(model, text_col)
    return docs.withColumns(
        {
            "score": prediction["score"],
            "predicted": (prediction["score"] >= 0.5).cast("int"),
            "n_passages": prediction["passages"],
            "key_passage": prediction["key"],
        }
    )


def filter_by_quality(
    docs: DataFrame, model: Network, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, without adding columns."""
    return docs.filter(_predict_quality(model, text_col)["score"] >= threshold)


def extract_passage_features(texts: Texts) -> Bags:
    """Split each text into equal-sized passages and compute their feature vectors.

    Each word is assigned to the passage containing its first byte.
    """
    sizes = np.diff(texts.bounds)
    counts = np.maximum(1, (sizes + PASSAGE_BYTES // 2) // PASSAGE_BYTES)
    bounds = sizes_to_bounds(counts)
    doc = bounds_to_group_ids(bounds)
    total = bounds[-1]
    starts = (
        texts.bounds[doc] + (np.arange(total) - bounds[doc]) * sizes[doc] // counts[doc]
    )
    byte_to_passage = bounds_to_group_ids(np.append(starts, len(texts.data)))

    def sqrt_histogram(rows: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
        hist = np.bincount(rows * n_bins + bins, minlength=total * n_bins).reshape(
            total, n_bins
        )
        return np.sqrt(hist / np.maximum(hist.sum(axis=1, keepdims=True), 1))

    words = Tokens.of(texts.lower(), _WORDS)
    passage_ids = byte_to_passage[words.starts]
    length_bins = np.searchsorted(_LENGTH_BIN_EDGES, words.ends - words.starts)
    hash_buckets = (words.vocabulary_hashes() % _WORD_BUCKETS).astype(np.int64)[
        words.ids
    ]
    is_first_occurrence = is_run_start(
        np.sort(passage_ids * len(words.vocabulary) + words.ids)
    )
    features = [
        sqrt_histogram(
            byte_to_passage, texts.classes(_CHARACTERS), len(_CHARACTER_KINDS) + 1
        ),
        sqrt_histogram(passage_ids, length_bins, len(_LENGTH_BIN_EDGES) + 1),
        sqrt_histogram(passage_ids, is_first_occurrence, 2),
        sqrt_histogram(passage_ids, is_run_start(passage_ids, words.ids), 2),
        sqrt_histogram(passage_ids, hash_buckets, _WORD_BUCKETS) * _WORD_WEIGHT,
    ]
    return Bags(np.hstack(features, dtype=np.float32), bounds)


def _predict_quality(model: Network, text_col: str) -> Column:
    def predict_chunk(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(Texts.of(texts))
        output = model.read(bags)
        starts = bags.bounds[:-1]
        # Round off floating-point noise, which depends on which rows are batched together.
        by_attention = np.lexsort(
            (-output.attention.round(9), bounds_to_group_ids(bags.bounds))
        )
        columns = [
            output.scores.round(9),
            np.diff(bags.bounds),
            by_attention[starts] - starts,
        ]
        return pa.StructArray.from_arrays(columns, ["score", "passages", "key"])

    return map_chunks(
        predict_chunk, bytes_or_empty(text_col), "score double, passages long, key long"
    )
