"""Score documents by the cross-entropy difference of Moore and Lewis (2010).

One n-gram model is trained on the target documents and one on the background. To make their
losses comparable, both use the same order, smoothing and vocabulary (every token in the corpus),
and the counts of the larger model are scaled down to the token total of the smaller.

    P(word | history) = (count(history, word) + prior * P(word | shorter history))
                        / (count(history) + prior)

Unigrams use add-one smoothing. Nothing is pruned, and n-grams are identified by 63-bit hashes.
Scoring is leave-one-out: a document's own n-grams are subtracted from the counts. Otherwise the
score would mostly reflect whether the document was in the training set.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.frames import (
    join_results,
    bytes_or_empty,
    document_key,
    checkpoint_to_parquet,
)
from quarterlens.llm.gram_counts import (
    NUM_MODELS,
    COUNT_REQUEST_SCHEMA,
    Counts,
    resolve_count_requests,
    pack,
    unpack_global_counts,
    unpack,
)
from quarterlens.llm.texts import (
    WHITE_SPACE,
    WORD_BYTES,
    Texts,
    Tokens,
    sizes_to_bounds,
    byte_classes,
    iter_chunk_slices,
    extend_hashes,
    bounds_to_group_ids,
)

_TOKEN_CLASSES = byte_classes(WHITE_SPACE, WORD_BYTES, others=2)
_BLOCK_SCHEMA = (
    "block long, keys array<binary>, sizes binary, roles binary, vocabulary binary, tokens binary,"
    " target_docs long, background_docs long, target_tokens long, background_tokens long"
)
_LOSS_SCHEMA = "key binary, n_tokens long, target_loss double, background_loss double"


class _CorpusStats(NamedTuple):
    """Vocabulary size, plus document and token counts for the target and background sets."""

    vocabulary: int
    docs: np.ndarray
    tokens: np.ndarray


class _Block(NamedTuple):
    """Whole documents as token hashes, with each document's target and background weights."""

    words: np.ndarray
    bounds: np.ndarray
    roles: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "_Block":
        doc_weights = unpack(row["roles"]).reshape(-1, NUM_MODELS).astype(float)
        token_hashes = unpack(row["vocabulary"])[unpack(row["tokens"])]
        return cls(token_hashes, sizes_to_bounds(unpack(row["sizes"])), doc_weights)

    def grams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token, one row per length. Only unigram hashes are odd."""
        ngram_hashes = [self.words | 1]
        while len(ngram_hashes) < order:
            history_hashes = np.roll(ngram_hashes[-1], 1)
            history_hashes[self.bounds[:-1]] = len(ngram_hashes)
            ngram_hashes.append(
                extend_hashes(history_hashes, self.words) & ~np.uint64(1)
            )
        return np.stack(ngram_hashes)


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    in_background: Column | None = None,
    order: int = 2,
    prior: float = 100.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 3 << 20,
    fan_out: int = 1024,
) -> DataFrame:
    """Add ``n_tokens``, ``target_loss``, ``background_loss`` and their ``loss_difference``.

    Losses are in bits per token; a lower difference means a document is more similar to the
    target. Tokens are words (with A-Z lowercased), runs of punctuation, and an end-of-document
    marker, which is the only token of a null or empty text. The background is all of ``docs``
    unless filtered by ``in_background``; null conditions are treated as false. Duplicate rows are
    counted each time. If the target or background is empty, both models are uniform and every
    difference is 0.

    ``block_bytes`` and ``fan_out`` (see `gram_counts`) do not affect the result.
    """
    if order < 1 or prior <= 0 or fan_out < 2:
        raise ValueError(
            "order must be at least 1, prior positive and fan_out at least 2"
        )
    conditions = (in_target, F.lit(True) if in_background is None else in_background)
    membership_flags = [
        F.coalesce(condition, F.lit(False)).cast("int") for condition in conditions
    ]
    key = F.concat(
        document_key(id_col, text_col),
        F.concat_ws("", *membership_flags).cast("binary"),
    )
    texts = docs.select(key, bytes_or_empty(text_col), *membership_flags).toDF(
        "key", "text", "target", "background"
    )
    blocks = checkpoint_to_parquet(
        texts.mapInArrow(partial(_tokenize, block_bytes=block_bytes), _BLOCK_SCHEMA)
    )

    sum_exprs = (F.coalesce(F.sum(name), F.lit(0)) for name in blocks.columns[-4:])
    num_blocks, *totals = blocks.agg(
        F.greatest(F.count("*"), F.lit(1)), *sum_exprs
    ).first()
    num_ranges = min(num_blocks, fan_out)
    requests = blocks.drop("keys").mapInArrow(
        partial(_count_ngrams, order=order, ranges=num_ranges), COUNT_REQUEST_SCHEMA
    )
    responses, vocabulary_size = resolve_count_requests(
        requests, num_blocks, num_ranges, fan_out
    )
    corpus_stats = _CorpusStats(
        vocabulary_size, *np.array(totals, float).reshape(2, -1)
    )

    def score_group(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _score_block(
            block.to_pylist()[0],
            unpack_global_counts(block_responses),
            corpus_stats,
            order,
            prior,
        )

    losses = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(score_group, _LOSS_SCHEMA)
    )
    difference = F.col("target_loss") - F.col("background_loss")
    scores = checkpoint_to_parquet(losses.dropDuplicates(["key"])).withColumn(
        "loss_difference", difference
    )
    return join_results(docs, key, scores)


def _tokenize(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"], block_bytes)
    )
    for block_id, docs in enumerate(chunks, TaskContext.get().partitionId() << 32):
        tokens = Tokens.of(Texts.of(docs["text"]).lower(), _TOKEN_CLASSES)
        vocabulary = np.append(tokens.vocabulary_hashes(), np.uint64(0))
        token_ids = np.insert(tokens.ids, tokens.bounds[1:], len(vocabulary) - 1)
        # Give frequent tokens the smallest IDs to improve compression.
        frequency_order = np.argsort(-np.bincount(token_ids))
        doc_weights = np.stack(
            [docs["target"].to_numpy(), docs["background"].to_numpy()], axis=1
        )
        doc_lengths = np.diff(tokens.bounds) + 1
        row = {
            "block": block_id,
            "keys": docs["key"].to_pylist(),
            "sizes": pack(doc_lengths),
            "roles": pack(doc_weights),
            "vocabulary": pack(vocabulary[frequency_order]),
            "tokens": pack(np.argsort(frequency_order)[token_ids]),
            **dict(
                zip(
                    ("target_docs", "background_docs"), doc_weights.sum(axis=0).tolist()
                )
            ),
            **dict(
                zip(
                    ("target_tokens", "background_tokens"),
                    (doc_lengths @ doc_weights).tolist(),
                )
            ),
        }
        yield pa.RecordBatch.from_pylist([row])


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            (row,) = batch.slice(i, 1).to_pylist()
            block = _Block.of(row)
            weights = np.tile(
                block.roles.repeat(np.diff(block.bounds), axis=0).T, order
            ).T
            counts, _ = Counts.of(block.grams(order).ravel(), weights)
            yield from counts.questions(row["block"], ranges).to_batches()


def _score_block(
    row: dict,
    global_counts: np.ndarray,
    corpus_stats: _CorpusStats,
    order: int,
    prior: float,
) -> pa.Table:
    """Compute per-document losses for one block. Two-column arrays are (target, background)."""
    block = _Block.of(row)
    doc_starts = block.bounds[:-1]
    doc_lengths = np.diff(block.bounds)
    doc_indices = bounds_to_group_ids(block.bounds)
    token_weights = block.roles.repeat(doc_lengths, axis=0)
    scale = corpus_stats.tokens.min() / np.maximum(corpus_stats.tokens, 1)

    probabilities = 1 / corpus_stats.vocabulary
    prior_weight = corpus_stats.vocabulary
    history_counts = (
        corpus_stats.tokens - token_weights * doc_lengths[doc_indices, None]
    )
    for ngram_ids in np.unique(block.grams(order), return_inverse=True)[1].reshape(
        order, -1
    ):
        _, pair_indices, in_doc_counts = np.unique(
            doc_indices * len(global_counts) + ngram_ids,
            return_inverse=True,
            return_counts=True,
        )
        counts = (
            global_counts.take(ngram_ids, axis=0)
            - token_weights * in_doc_counts[pair_indices, None]
        )
        probabilities = (scale * counts + prior_weight * probabilities) / (
            scale * history_counts + prior_weight
        )
        history_counts = np.roll(counts, 1, axis=0)
        prior_weight = prior
        history_counts[doc_starts] = corpus_stats.docs - block.roles

    target_loss, background_loss = (
        np.add.reduceat(-np.log2(probabilities), doc_starts).T / doc_lengths
    )
    losses = {"target_loss": target_loss, "background_loss": background_loss}
    return pa.table({"key": row["keys"], "n_tokens": doc_lengths, **losses})
