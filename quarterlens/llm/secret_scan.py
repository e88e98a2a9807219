"""Credential detection and redaction.

A conditional random field (CRF) assigns each token a BIO tag (begin, inside or outside a secret)
based on its shape, its context words and the file type. Three fixed regex patterns provide a
baseline: their matches are always reported, and the CRF adds secrets that they miss.
"""

import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.frames import (
    bounded_sample,
    bytes_or_empty,
    column,
    map_chunks,
    broadcast_with_worker_cache,
    text_or_empty,
)
from quarterlens.llm.secret_examples import generate_synthetic_examples
from quarterlens.llm.secret_tagger import Tagger
from quarterlens.llm.texts import Texts, merged

PLACEHOLDER = "[SECRET]"

# Baseline (regex, minimum secret length) pairs. The last capture group is the secret.
BASE_PATTERNS = {
    "assign": (
        rb"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 18),
    "hex": (rb"([0-9a-f]{16,})", 16),
}
CRF_KIND = "crf"
SECRET_KINDS = (*BASE_PATTERNS, CRF_KIND)

# Regex group indices. The groups differ for assignments, where the match includes the key name.
_WHOLE_MATCH, _SECRET = 0, 1

_PASSAGE_CHARS = 200
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)

# (start byte offset, index into SECRET_KINDS, end byte offset)
Span = tuple[int, int, int]


def train_tagger(
    docs: DataFrame, text_col: str = "text", examples: int = 2000
) -> Tagger:
    """Train the CRF on ``examples`` passages of 200 characters, sampled by hash from ``docs``.

    Labels combine the baseline pattern matches with the secrets injected by `secret_examples`.
    If the corpus has no text, the model is trained on the synthetic lines alone.
    """
    text = text_or_empty(text_col)
    start = (
        F.pmod(F.hash(text), F.greatest(F.length(text) - _PASSAGE_CHARS, F.lit(1))) + 1
    )
    passage = F.make_valid_utf8(F.substring(text, start, _PASSAGE_CHARS))
    passages = docs.select(passage, F.xxhash64(text)).toDF("passage", "draw")
    sample = bounded_sample(passages, examples, F.col("draw")).collect()
    synthetic = generate_synthetic_examples(
        [row.passage for row in sample], examples, PLACEHOLDER
    )
    contents, spans = zip(*synthetic)
    pattern_spans = _find_pattern_spans(pa.array(contents, pa.binary()), _SECRET)
    labels = (
        merged([*injected, *((s, e) for s, _, e in matched)])
        for injected, matched in zip(spans, pattern_spans)
    )
    return Tagger.fit(zip(contents, labels))


def find_secrets(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are ordered by start, then by `SECRET_KINDS` order, and different kinds may overlap. A
    pattern span covers the whole match, including an assignment's key name, and CRF spans
    contained in it are omitted. Null and empty texts have no secrets. Rows are processed
    independently, without a shuffle.
    """

    def build_span_array(texts: pa.Array, spans: list[list[Span]]) -> pa.Array:
        rows = (
            _to_code_point_spans(texts[i].as_py(), s) if s else []
            for i, s in enumerate(spans)
        )
        return pa.array(rows, pa.list_(_SPAN_TYPE))

    result_type = "array<struct<kind: string, start: long, end: long>>"
    secrets = _scan(docs, tagger, text_col, _WHOLE_MATCH, build_span_array, result_type)
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame,
    tagger: Tagger,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each secret `find_secrets` detects with `PLACEHOLDER`, keeping assignment key names.

    ``length_col`` is set to the new length of each redacted text. Rows without secrets, including
    those with null text, are unchanged.
    """

    def redact(content: bytes, spans: list[Span]) -> bytes:
        starts, ends = zip(*merged([(start, end) for start, _, end in spans]))
        parts = (content[low:high] for low, high in zip((0, *ends), (*starts, None)))
        return PLACEHOLDER.encode().join(parts)

    def redact_batch(texts: pa.Array, spans: list[list[Span]]) -> pa.Array:
        rows = (redact(texts[i].as_py(), s) if s else None for i, s in enumerate(spans))
        return pa.array(rows, pa.binary())

    redacted = _scan(docs, tagger, text_col, _SECRET, redact_batch, "binary").cast(
        "string"
    )
    updates = {text_col: redacted} | (
        {length_col: F.length(redacted)} if length_col else {}
    )
    return docs.withColumns(
        {name: F.coalesce(new, column(name)) for name, new in updates.items()}
    )


def _scan(
    docs: DataFrame,
    tagger: Tagger,
    text_col: str,
    group: int,
    build_result: Callable[[pa.Array, list[list[Span]]], pa.Array],
    result_type: str,
) -> Column:
    get_tagger = broadcast_with_worker_cache(docs.sparkSession, Tagger._make, tagger)

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans = _find_pattern_spans(texts, group)
        for row_spans, crf_spans in zip(spans, get_tagger().spans(Texts.of(texts))):
            max_end = 0
            candidates = [
                (start, SECRET_KINDS.index(CRF_KIND), end) for start, end in crf_spans
            ]
            sorted_spans, row_spans[:] = sorted(row_spans + candidates), []
            for start, kind, end in sorted_spans:
                if SECRET_KINDS[kind] != CRF_KIND or end > max_end:
                    row_spans.append((start, kind, end))
                max_end = max(max_end, end)
        return build_result(texts, spans)

    return map_chunks(scan_batch, bytes_or_empty(text_col), result_type)


def _find_pattern_spans(texts: pa.Array, group: int) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_len) in enumerate(BASE_PATTERNS.values()):
        # Use Arrow as a fast prefilter, then extract offsets only from the matching texts.
        matching_rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        for row in matching_rows.to_pylist():
            matches = (
                m
                for m in re.finditer(pattern, texts[row].as_py())
                if len(m[1]) >= min_len
            )
            spans[row] += [(m.start(group), kind, m.end(group)) for m in matches]
    return spans


def _to_code_point_spans(
    content: bytes, spans: list[Span]
) -> list[tuple[str, int, int]]:
    char_offsets, prev = {0: 0}, 0
    for pos in sorted({pos for start, _, end in spans for pos in (start, end)}):
        char_offsets[pos], prev = (
            char_offsets[prev] + len(content[prev:pos].decode(errors="replace")),
            pos,
        )
    return [
        (SECRET_KINDS[kind], char_offsets[start], char_offsets[end])
        for start, kind, end in spans
    ]
