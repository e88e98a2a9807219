"""Exact substring deduplication across the corpus, using per-shard suffix arrays.

A suffix array only finds repeats within its own shard, so the text is partitioned such that
identical windows are always co-located:

1. Every window has an anchor (see `anchors`). A window with a unique anchor cannot repeat.
2. Each remaining anchor is routed to the shard of one of its occurrences. The anchors of a
   duplicated passage mostly map to the same shard, so the passage is shuffled as one segment,
   and identical segments are deduplicated first.
3. A suffix array is built for each shard with `induced_sorting`. A window repeats where adjacent
   suffixes have a longest common prefix (LCP) of at least the window length.

A single anchor in boilerplate could send a third of the corpus to one shard. To limit this skew,
segments around hot anchors are repartitioned with progressively longer anchors, up to the full
window, which splits them by context. Anchors only determine where bytes are compared.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.anchors import GRAM_SIZE, anchor_lengths, find_anchors
from quarterlens.llm.frames import (
    join_results,
    bytes_or_empty,
    digest,
    document_key,
    checkpoint_to_parquet,
)
from quarterlens.llm.induced_sorting import Spill, build_suffix_array
from quarterlens.llm.texts import (
    Texts,
    sizes_to_bounds,
    iter_chunk_slices,
    is_run_start,
    merged,
)
from quarterlens.operators.joins import skew_join

_ANCHOR_SCHEMA = "key binary, first int, end int, anchor long, occurrences long"
_SEGMENT_SCHEMA = "parent binary, offset int, shard long, content binary, copies long"
_REPEAT_START_SCHEMA = "key binary, first int, end int"
_REMOVAL_SCHEMA = "spans array<struct<start: int, end: int>>, kept binary, text string"

# Each block of this many bytes in a long text is a separate candidate shard for its anchors.
_HOME_BYTES = 1 << 16
_HOT_ANCHOR_MARKER = -1


def remove_repeats(
    docs: DataFrame,
    window: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 8 << 20,
    crowd: int = 1024,
    spill: Spill = Spill(),
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Adds ``removed_spans`` (maximal removed byte ranges, end-exclusive), ``kept_bytes`` and
    ``kept_text``, which also drops partial characters left at span boundaries.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross documents. Null, empty and short texts have nothing removed. Duplicate rows
    count as repeats, and rows that only share an id, or have a null id, are separate documents.

    ``shard_bytes`` is the target shard size, and an anchor with more than ``crowd`` occurrences is
    treated as a hot key. These two settings and ``spill`` do not affect the result.
    """
    if window < GRAM_SIZE:
        raise ValueError(f"a window has at least {GRAM_SIZE} bytes")
    key = document_key(id_col, text_col)
    texts = docs.select(key, bytes_or_empty(text_col), F.lit(1).cast("long"))
    texts = texts.toDF("key", "content", "copies")
    find_repeats = partial(
        _find_repeats_in_shards, window=window, shard_bytes=shard_bytes, spill=spill
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def find_start_ranges(
        texts: DataFrame, length: int, *longer_lengths: int
    ) -> DataFrame:
        segments = _shard_segments(
            texts, window, length, crowd if longer_lengths else math.inf
        )
        deduped = segments.groupBy("shard", "key", "content").agg(
            F.sum("copies").alias("copies")
        )
        # Suffix sorting costs far more per byte than Spark expects, so prevent AQE coalescing.
        shards = deduped.filter(F.col("shard") != _HOT_ANCHOR_MARKER).repartition(
            num_partitions, "shard"
        )
        repeats = shards.sortWithinPartitions("shard").mapInArrow(
            find_repeats, _REPEAT_START_SCHEMA
        )
        if (
            longer_lengths
            and not segments.filter(F.col("shard") == _HOT_ANCHOR_MARKER).isEmpty()
        ):
            hot_segments = checkpoint_to_parquet(
                deduped.filter(F.col("shard") == _HOT_ANCHOR_MARKER).drop("shard")
            )
            repeats = repeats.unionByName(
                find_start_ranges(hot_segments, *longer_lengths)
            )
        joined = skew_join(segments.select("parent", "offset", "key"), repeats, "key")
        return joined.selectExpr(
            "parent AS key", "offset + first AS first", "offset + end AS end"
        )

    span = F.struct(
        F.col("first").alias("start"), (F.col("end") + window - 1).alias("end")
    )
    spans = (
        find_start_ranges(texts, *anchor_lengths(window))
        .groupBy("key")
        .agg(F.collect_set(span))
    )
    docs_with_spans = join_results(
        docs, key, checkpoint_to_parquet(spans.toDF("key", "removed_spans"))
    )
    result = F.arrow_udf(_remove_spans, _REMOVAL_SCHEMA)(
        bytes_or_empty(text_col), "removed_spans"
    )
    return docs_with_spans.withColumns(
        {
            "removed_spans": result["spans"],
            "kept_bytes": result["kept"],
            "kept_text": result["text"],
        }
    )


def _shard_segments(
    texts: DataFrame, window: int, length: int, crowd: float
) -> DataFrame:
    """Return the segments of ``texts`` that may contain repeated windows, each with its shard."""
    extract_anchors = partial(_extract_anchors, window=window, length=length)
    anchors = checkpoint_to_parquet(texts.mapInArrow(extract_anchors, _ANCHOR_SCHEMA))
    candidate_shard = F.shiftrightunsigned(
        F.xxhash64("key", F.floor(F.col("first") / _HOME_BYTES)), 1
    )
    shard = F.when(F.count("*") > crowd, _HOT_ANCHOR_MARKER).otherwise(
        F.min(candidate_shard)
    )
    anchor_shards = anchors.groupBy("anchor").agg(
        shard.alias("shard"), F.sum("occurrences").alias("n")
    )
    routes = checkpoint_to_parquet(
        skew_join(
            anchors,
            checkpoint_to_parquet(anchor_shards.filter("n > 1").drop("n")),
            "anchor",
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("first", "end", "shard"))).alias(
                "routes"
            )
        )
    )
    split_segments = partial(_split_into_segments, window=window)
    segments = skew_join(texts, routes, "key").mapInArrow(
        split_segments, _SEGMENT_SCHEMA
    )
    return checkpoint_to_parquet(segments.withColumn("key", digest(F.col("content"))))


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window: int, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["content"]):
            texts = batch[chunk]
            for anchors in find_anchors(Texts.of(texts["content"]), window, length):
                yield pa.record_batch(
                    {
                        "key": texts["key"].take(anchors.row),
                        "first": anchors.first.astype(np.int32),
                        "end": anchors.end.astype(np.int32),
                        "anchor": anchors.anchor,
                        "occurrences": anchors.places
                        * texts["copies"].to_numpy()[anchors.row],
                    }
                )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent same-shard windows. Hot-anchor ranges stay separate, as most are duplicates."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["content"]):
            texts = batch[chunk]
            row = texts["routes"].value_parent_indices().to_numpy()
            first, end, shard = (
                field.to_numpy() for field in texts["routes"].flatten().flatten()
            )
            is_start = is_run_start(row, shard) | (shard == _HOT_ANCHOR_MARKER)
            is_start[1:] |= first[1:] != end[:-1]
            is_end = np.append(is_start[1:], True)
            row, first, stop = row[is_start], first[is_start], end[is_end] + window - 1
            contents = texts["content"].to_pylist()
            segments = [contents[i][low:high] for i, low, high in zip(row, first, stop)]
            yield pa.record_batch(
                {
                    "parent": texts["key"].take(row),
                    "offset": first,
                    "shard": shard[is_start],
                    "content": pa.array(segments, pa.binary()),
                    "copies": texts["copies"].take(row),
                }
            )


def _find_repeats_in_shards(
    batches: Iterable[pa.RecordBatch], window: int, shard_bytes: int, spill: Spill
) -> Iterator[pa.RecordBatch]:
    """Spill shard-sorted segments and find repeats. Small shards share a file and suffix array."""
    segments = (
        segment
        for batch in batches
        for chunk in iter_chunk_slices(batch["content"])
        for segment in batch[chunk].to_pylist()
    )
    shards = itertools.groupby(segments, itemgetter("shard"))
    while True:
        with spill.file() as file:
            metadata = []
            for _, group in shards:
                metadata += [
                    (s["key"], file.write(s["content"]), s["copies"]) for s in group
                ]
                if file.tell() >= shard_bytes:
                    break
            if not metadata:
                return
            file.flush()
            keys, sizes, copies = zip(*metadata)
            bounds = sizes_to_bounds(np.array(sizes))
            data = np.memmap(file, np.uint8, "r")
            first, end = _find_repeat_starts(data, bounds, copies, window, spill)
        row = np.searchsorted(bounds, first, "right") - 1
        yield pa.record_batch(
            {
                "key": pa.array(keys, pa.binary()).take(row),
                "first": (first - bounds[row]).astype(np.int32),
                "end": (end - bounds[row]).astype(np.int32),
            }
        )


def _find_repeat_starts(
    data: np.ndarray,
    bounds: np.ndarray,
    copies: Iterable[int],
    window: int,
    spill: Spill,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of offsets in ``data`` at which a repeated window starts."""
    text = spill.zeros(len(data) + 1, np.uint16)
    np.add(data, 1, out=text[:-1], dtype=np.uint16)
    is_valid_start = spill.zeros(len(text), bool)
    padded_mask = spill.zeros(len(text) + 1, bool)
    is_repeat = padded_mask[1:]
    for (start, stop), num_copies in zip(itertools.pairwise(bounds), copies):
        is_valid_start[start : stop - window + 1] = True
        is_repeat[start : stop - window + 1] = num_copies > 1

    suffix_array, lcp = build_suffix_array(text, 257, window, spill)
    starts = np.zeros(0, np.int64)
    group_ids = np.zeros(0, np.int64)
    last_id = 0
    for block in spill.blocks(len(suffix_array)):
        ids = last_id + np.cumsum(lcp[block] < window)
        valid = is_valid_start[suffix_array[block]]
        starts = np.concatenate([starts[-1:], suffix_array[block][valid]])
        group_ids = np.concatenate([group_ids[-1:], ids[valid]])
        last_id = ids[-1]
        duplicates = np.flatnonzero(group_ids[1:] == group_ids[:-1])
        is_repeat[starts[duplicates]] = is_repeat[starts[duplicates + 1]] = True

    boundaries = np.concatenate(
        [
            b.start + np.flatnonzero(is_repeat[b] != padded_mask[b])
            for b in spill.blocks(len(is_repeat))
        ]
    )
    return boundaries[::2], boundaries[1::2]


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    result_type = pa.struct(
        [("spans", pa.list_(span_type)), ("kept", pa.binary()), ("text", pa.string())]
    )

    def remove_from_text(content: bytes, raw_spans: list[dict] | None) -> tuple:
        spans = merged([(span["start"], span["end"]) for span in raw_spans or []])
        boundaries = [0, *itertools.chain.from_iterable(spans), len(content)]
        parts = [content[start:end] for start, end in itertools.batched(boundaries, 2)]
        return (
            spans,
            b"".join(parts),
            "".join(part.decode(errors="ignore") for part in parts),
        )

    for contents, spans in batches:
        for chunk in iter_chunk_slices(contents):
            rows = map(
                remove_from_text, contents[chunk].to_pylist(), spans[chunk].to_pylist()
            )
            yield pa.array(list(rows), result_type)
