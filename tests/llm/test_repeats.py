import hashlib
import itertools
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterlens.llm import queries, repeats
from quarterlens.llm.induced_sorting import Spill, build_suffix_array
from quarterlens.llm.repeats import remove_repeats
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_documents, generate_text
from tests.support import assert_same_rows, collect_dicts

_REPEAT_RUN_STRATEGY = st.tuples(
    st.lists(st.integers(1, 3), min_size=1, max_size=4), st.integers(1, 20)
)


def brute_force_repeated_spans(texts: list[str | None], window: int) -> dict:
    """Map each text to its removed spans and remaining bytes by counting every byte window."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        c[i : i + window] for c in encoded_texts for i in range(len(c) - window + 1)
    )
    results = {}
    for text, content in zip(texts, encoded_texts):
        removed_mask = np.zeros(len(content) + 1, bool)
        for i in range(len(content) - window + 1):
            if counts[content[i : i + window]] > 1:
                removed_mask[i : i + window] = True
        boundaries = np.flatnonzero(np.diff(removed_mask, prepend=False)).tolist()
        results[text] = list(itertools.batched(boundaries, 2)), bytes(
            itertools.compress(content, ~removed_mask)
        )
    return results


def assert_matches_brute_force(actual: list[dict], docs: list, window: int) -> None:
    expected = brute_force_repeated_spans([text for _, text in docs], window)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(docs)
    for row in actual:
        spans = [(span["start"], span["end"]) for span in row["removed_spans"]]
        assert (spans, row["kept_bytes"]) == expected[row["text"]]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(_REPEAT_RUN_STRATEGY, min_size=1, max_size=12),
    st.sampled_from([1, 3, 200]),
    st.sampled_from([Spill(), Spill(16, 2), Spill(1 << 20, 7)]),
)
def test_suffix_array_matches_naive_sort(runs, max_lcp, spill):
    text = b"".join(bytes(symbols) * count for symbols, count in runs) + b"\0"
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), 4, max_lcp, spill
    )
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    prefixes = (
        os.path.commonprefix([text[a:], text[b:]])
        for a, b in itertools.pairwise(suffix_array)
    )
    assert lcp.tolist() == [0, *(min(len(prefix), max_lcp) for prefix in prefixes)]


def test_spilling_keeps_suffix_array_peak_memory_below_input_size():
    text = np.frombuffer(generate_text(1, 20_000).encode() * 10 + b"\0", np.uint8)
    tracemalloc.start()
    suffix_array, lcp = build_suffix_array(
        text, 256, 200, Spill(resident=4096, block=4096)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(text) and np.array_equal(
        np.sort(suffix_array), np.arange(len(text))
    )
    assert (lcp == 200).mean() > 0.89


def test_edge_case_documents(spark):
    full_window = "x" + "0123456789" * 19 + "abcdefghi"
    below_window = generate_text(20, 60).encode()[:199].hex()[:199]
    docs = [
        *edge_case_documents(),
        (20, f"<{full_window}>"),
        (21, full_window),
        (22, f"({below_window})"),
        (23, f"[{below_window}]"),
        (24, full_window[:100]),
        (25, full_window[100:]),
    ]
    output_cols = ("removed_spans", "kept_bytes", "kept_text")
    actual = collect_dicts(
        remove_repeats(
            corpus.with_conflicting_columns(
                create_documents_df(spark, docs), *output_cols
            )
        )
    )
    assert_matches_brute_force(actual, docs, 200)
    corpus.assert_passed_through(actual, *output_cols)
    kept_text = {row["doc_id"]: row["kept_text"] for row in actual}
    assert (
        kept_text[20],
        kept_text[21],
        kept_text[22],
        kept_text[5],
        kept_text[1],
    ) == ("<>", "", f"({below_window})", "", "")


@pytest.mark.parametrize("window, crowd", [(9, 1000), (31, 2)])
def test_removes_shared_fragments_across_shards_with_disk_spill(spark, window, crowd):
    rng = random.Random(window)
    fragments = [generate_text(seed, rng.randint(1, 25)) for seed in range(40)] + [
        "ab" * 40,
        "é" * 50,
    ]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 4))))
        for doc_id in range(60)
    ]
    low_limits = {"shard_bytes": 1, "crowd": crowd, "spill": Spill(64, 64)}
    assert_matches_brute_force(
        collect_dicts(
            remove_repeats(create_documents_df(spark, docs), window, **low_limits)
        ),
        docs,
        window,
    )


def test_shared_boilerplate_does_not_skew_shards(spark):
    boilerplate = generate_text(0, 40)
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 20)} {boilerplate} {generate_text(n + 999, 20)}")
            for n in range(900)
        ],
    )
    texts_df = docs_df.selectExpr(
        "binary(string(doc_id)) key", "binary(text) content", "1L copies"
    )
    segments_df = repeats._shard_segments(
        texts_df, window=200, length=200, crowd=900
    ).dropDuplicates(["key"])
    max_shard_size = segments_df.groupBy("shard").count().agg(F.max("count")).first()[0]
    assert max_shard_size < 900 / 5


def test_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, data_root):
    docs = corpus.read_sample_documents(data_root / "sf0.001")
    results = brute_force_repeated_spans([text for _, text in docs], 200)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_removed": len(text.encode()) - len(results[text][1]),
            "n_spans": len(results[text][0]),
            "kept_sha256": hashlib.sha256(results[text][1]).hexdigest(),
        }
        for doc_id, text in docs
    ]
    assert_same_rows(
        collect_dicts(queries.repeated_passages(spark, str(data_root / "sf0.001"))),
        expected,
    )
