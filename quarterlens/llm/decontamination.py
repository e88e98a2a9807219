"""Detect benchmark contamination in training documents, using one suffix array per shard.

Each task splits its documents into shards and builds a word-level suffix array for each. Every
suffix of every benchmark item is then binary-searched one word at a time to find its longest
exact match and all occurrences of that match. The search does not shuffle the documents.

The benchmark is broadcast in blocks sized by byte count, with one pass over the corpus per block.
Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.frames import (
    join_results,
    bytes_or_empty,
    column,
    document_key,
    checkpoint_to_parquet,
)
from quarterlens.llm.texts import (
    WORD_BYTES,
    Texts,
    Tokens,
    sizes_to_bounds,
    byte_classes,
    iter_chunk_slices,
    is_run_start,
    merged,
    bounds_to_group_ids,
)
from quarterlens.operators.joins import lookup_join, unique_column_name

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_WORD_CLASSES = byte_classes(b"", WORD_BYTES)
_HIT_SCHEMA = (
    "key binary, n_words long, longest_match long, items array<string>,"
    " spans array<struct<start: long, end: long>>"
)
_MATCH_SCHEMA = (
    "item_id string, item_offset long, n_words long, doc_id string, doc_offset long"
)


class _BenchmarkBlock(NamedTuple):
    """Item IDs and tokenized text for one block of the benchmark."""

    ids: pa.Array
    words: Tokens


class _SuffixMatches(NamedTuple):
    """Query suffixes whose first ``depth`` words match the suffix array range ``low:high``."""

    depth: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _Shard:
    """A suffix array over training documents' word IDs, with a unique sentinel after each document."""

    def __init__(self, texts: pa.Array):
        self.words = words = _words(texts)
        sentinels = len(words.vocabulary) + np.arange(len(texts))
        self.text = np.insert(words.ids.astype(np.int64), words.bounds[1:], sentinels)
        self.starts = words.bounds[:-1] + np.arange(len(texts))
        self.order = _sort_suffixes(self.text, sentinels[-1] + 1)

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document indices and word offsets of the suffixes at ``ranks``."""
        positions = self.order[ranks]
        doc_indices = np.searchsorted(self.starts, positions, "right") - 1
        return doc_indices, positions - self.starts[doc_indices]

    def search(self, queries: Tokens) -> Iterator[_SuffixMatches]:
        """Yield match ranges for all query suffixes, word by word, until each ends or mismatches."""
        shard_word_ids = pc.index_in(
            queries.vocabulary, self.words.vocabulary
        ).fill_null(-1)
        query_word_ids = shard_word_ids.to_numpy()[queries.ids]
        query_ends = queries.bounds[1:].repeat(np.diff(queries.bounds))
        suffixes = np.flatnonzero(query_word_ids >= 0)
        depth = 0
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        while len(suffixes):
            word_ids = query_word_ids[suffixes + depth]
            low = self._first_rank(word_ids, depth, low, high)
            high = self._first_rank(word_ids + 1, depth, low, high)
            depth, has_match = depth + 1, low < high
            yield _SuffixMatches(
                depth, suffixes[has_match], low[has_match], high[has_match]
            )
            can_extend = has_match & (suffixes + depth < query_ends[suffixes])
            suffixes = suffixes[can_extend]
            low = low[can_extend]
            high = high[can_extend]

    def _first_rank(
        self, word_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose word at ``depth`` is >= ``word_ids``."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_below = self.text[self.order[middle] + depth] < word_ids[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return low


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag spans in ``docs`` that match at least ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; items shorter than ``window`` must match in full.
    Adds ``n_words``, ``hit_spans`` (word offsets, end-exclusive), ``n_hit``, ``longest_match`` in
    words (0 without a hit), ``item_ids`` (distinct, sorted strings) and ``contaminated``.

    Null and empty texts in either input have no words. An item with a null ID produces hits but
    is not listed. Duplicate rows get the same result, and duplicate items count once.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    key = document_key(id_col, text_col)
    texts = docs.select(key, bytes_or_empty(text_col))
    hits = _search_shards(
        texts,
        benchmark,
        functools.partial(_find_shard_hits, window=window),
        _HIT_SCHEMA,
        block_bytes,
    )
    spans = F.flatten(F.collect_set("spans"))
    hits_by_doc = hits.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        *(F.sort_array(spans[field]).alias(f"{field}s") for field in ("start", "end")),
        F.max("longest_match").alias("longest_match"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "item_ids"
        ),
    )
    merged_spans = _merge_spans(F.col("starts"), F.col("ends"))
    results = hits_by_doc.withColumn("hit_spans", merged_spans).drop("starts", "ends")
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    summary_cols = {"n_hit": n_hit, "contaminated": F.col("longest_match") > 0}
    return join_results(docs, key, results.withColumns(summary_cols))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that `find_contamination` would flag, leaving the rest unchanged."""
    key = document_key(id_col, text_col)
    key_col = unique_column_name("key", docs)
    texts = docs.select(key, bytes_or_empty(text_col))
    hits = _search_shards(
        texts,
        benchmark,
        functools.partial(_find_shard_hits, window=window),
        _HIT_SCHEMA,
        block_bytes,
    )
    contaminated_keys = (
        hits.filter("longest_match > 0").select(F.col("key").alias(key_col)).distinct()
    )
    return lookup_join(
        docs.withColumn(key_col, key), contaminated_keys, key_col, "left_anti"
    ).drop(key_col)


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """For each benchmark item suffix, find one occurrence of its longest prefix present in ``docs``.

    Returns ``item_id``, ``item_offset``, ``n_words``, ``doc_id`` and ``doc_offset``, with IDs as
    strings and offsets in words. Suffixes whose first word is not in any document are omitted.
    """
    texts = docs.select(column(id_col).cast("string"), bytes_or_empty(text_col))
    matches = _search_shards(
        texts, benchmark, _find_shard_longest_matches, _MATCH_SCHEMA, block_bytes
    )
    longest_match = F.max(F.struct("n_words", "doc_id", "doc_offset")).alias("best")
    suffix_cols = ("item_id", "item_offset")
    return (
        matches.groupBy(*suffix_cols).agg(longest_match).select(*suffix_cols, "best.*")
    )


def _search_shards(
    texts: DataFrame,
    benchmark: DataFrame,
    search_fn: Callable[[pa.Array, _Shard, _BenchmarkBlock], pa.RecordBatch],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Run ``search_fn`` on every shard of ``texts`` (key, text bytes) for each benchmark block."""
    items = benchmark.select(
        F.col("item_id").cast("string"), bytes_or_empty("text").alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        item_ids, item_texts = (
            values.combine_chunks() for values in block.toArrow().columns
        )
        block_broadcast = texts.sparkSession.sparkContext.broadcast(
            (item_ids, item_texts)
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            benchmark_block = _BenchmarkBlock(
                block_broadcast.value[0], _words(block_broadcast.value[1])
            )
            for keys, contents in (batch.columns for batch in batches):
                for shard_slice in iter_chunk_slices(contents, SHARD_BYTES):
                    yield search_fn(
                        keys[shard_slice],
                        _Shard(contents[shard_slice]),
                        benchmark_block,
                    )

        results = checkpoint_to_parquet(
            texts.toDF("name", "content").mapInArrow(search_partition, schema)
        )
        block_broadcast.destroy()
        return results

    return functools.reduce(DataFrame.unionByName, map(search_block, range(num_blocks)))


def _words(texts: pa.Array) -> Tokens:
    return Tokens.of(Texts.of(texts).lower(), _WORD_CLASSES)


def _sort_suffixes(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The last symbol must be unique."""
    ranks = sizes_to_bounds(np.bincount(text, minlength=alphabet_size))[text]
    suffix_array = np.arange(len(text))
    tied_slots = np.arange(len(text))
    depth = 1
    while len(tied_slots):
        tied_suffixes = suffix_array[tied_slots]
        sort_keys = ranks[tied_suffixes] * len(text) + ranks.take(
            tied_suffixes + depth, mode="clip"
        )
        sort_order = np.argsort(sort_keys)
        suffix_array[tied_slots] = tied_suffixes = tied_suffixes[sort_order]
        is_group_start = is_run_start(sort_keys[sort_order])
        ranks[tied_suffixes] = np.maximum.accumulate(
            np.where(is_group_start, tied_slots, 0)
        )
        tied_slots = tied_slots[~(is_group_start & np.append(is_group_start[1:], True))]
        depth = 2 * depth
    return suffix_array


def _find_shard_hits(
    keys: pa.Array, shard: _Shard, items: _BenchmarkBlock, window: int
) -> pa.RecordBatch:
    item_indices = bounds_to_group_ids(items.words.bounds)
    min_lengths = np.minimum(np.diff(items.words.bounds), window)[item_indices]
    match_lengths = np.zeros(len(shard.order), np.int32)
    items_by_range: dict[tuple[int, int], set[int]] = {}
    for depth, suffixes, low, high in shard.search(items.words):
        is_hit = min_lengths[suffixes] <= depth
        for start, stop in {*zip(low[is_hit].tolist(), high[is_hit].tolist())}:
            match_lengths[start:stop] = depth
        for i in np.flatnonzero(min_lengths[suffixes] == depth):
            items_by_range.setdefault((low[i], high[i]), set()).add(
                item_indices[suffixes[i]]
            )

    items_by_doc = [set() for _ in keys]
    spans_by_doc = [[] for _ in keys]
    for (start, stop), matched_items in items_by_range.items():
        for doc_index in np.unique(shard.locate(np.arange(start, stop))[0]):
            items_by_doc[doc_index] |= matched_items
    ranks = np.flatnonzero(match_lengths)
    for doc_index, offset, length in zip(
        *(v.tolist() for v in (*shard.locate(ranks), match_lengths[ranks]))
    ):
        spans_by_doc[doc_index].append((offset, offset + length))

    item_ids_by_doc = [
        {items.ids[item_index].as_py() for item_index in matched_items} - {None}
        for matched_items in items_by_doc
    ]
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.record_batch(
        {
            "key": keys,
            "n_words": np.diff(shard.words.bounds),
            "longest_match": [
                max((end - start for start, end in spans), default=0)
                for spans in spans_by_doc
            ],
            "items": pa.array(map(sorted, item_ids_by_doc), pa.list_(pa.string())),
            "spans": pa.array(map(merged, spans_by_doc), pa.list_(span_type)),
        }
    )


def _find_shard_longest_matches(
    doc_ids: pa.Array, shard: _Shard, items: _BenchmarkBlock
) -> pa.RecordBatch:
    match_lengths, ranks = (np.zeros(len(items.words.ids), np.int64) for _ in range(2))
    for depth, suffixes, low, _ in shard.search(items.words):
        match_lengths[suffixes], ranks[suffixes] = depth, low
    suffixes = np.flatnonzero(match_lengths)
    item_indices = bounds_to_group_ids(items.words.bounds)[suffixes]
    doc_indices, offsets = shard.locate(ranks[suffixes])
    return pa.record_batch(
        {
            "item_id": items.ids.take(item_indices),
            "item_offset": suffixes - items.words.bounds[item_indices],
            "n_words": match_lengths[suffixes],
            "doc_id": doc_ids.take(doc_indices),
            "doc_offset": offsets,
        }
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans. ``starts`` and ``ends`` must be sorted independently."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
