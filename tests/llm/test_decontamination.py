import os
import random

import pyarrow.parquet as pq

from quarterlens.llm import queries
from quarterlens.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_documents, generate_text
from tests.support import assert_same_rows, collect_dicts

WORDS = generate_text(100, 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(WORDS[:20])),
    (9, " ".join(WORDS[8:])),
    (9, " ".join(WORDS[8:])),
    (3, "Short, item"),
    (None, "nameless"),
    (4, None),
    (5, "?!"),
    (6, "no " * 15),
]
CONTAMINATED_DOCS = [
    (20, "before " + ",\n".join(WORDS) + " after"),
    (21, " ".join(WORDS[:9])),
    (22, " ".join(WORDS[9:18])),
    (23, "a SHORT_item and a nameless one"),
    (23, "a SHORT_item and a nameless one"),
    (None, "no " * 5000),
]


def test_handles_edge_case_rows_with_one_or_many_benchmark_blocks(spark):
    output_cols = (
        "n_words",
        "hit_spans",
        "n_hit",
        "longest_match",
        "item_ids",
        "contaminated",
    )
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, edge_case_documents() + CONTAMINATED_DOCS),
        *output_cols
    )
    benchmark_df = create_documents_df(spark, BENCHMARK_ITEMS, "item_id")
    rows = collect_dicts(find_contamination(docs_df, benchmark_df))
    assert_same_rows(
        collect_dicts(find_contamination(docs_df, benchmark_df, block_bytes=150)), rows
    )
    assert len(rows) == len(edge_case_documents() + CONTAMINATED_DOCS)
    corpus.assert_passed_through(rows, *output_cols)

    def summarize_matches(row: dict) -> tuple:
        spans = [(span["start"], span["end"]) for span in row["hit_spans"]]
        return spans, row["longest_match"], row["item_ids"]

    assert {
        row["doc_id"]: summarize_matches(row) for row in rows if row["contaminated"]
    } == {
        20: ([(1, 31)], 22, ["10", "9"]),
        23: ([(1, 3), (5, 6)], 2, ["3"]),
        None: ([(0, 5000)], 15, ["6"]),
    }

    decontaminated_df = decontaminate(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    expected_df = create_documents_df(
        spark, edge_case_documents() + CONTAMINATED_DOCS[1:3]
    )
    assert_same_rows(
        collect_dicts(decontaminated_df.select("doc_id", "text")),
        collect_dicts(expected_df),
    )


def test_finds_longest_matches_and_their_offsets(spark):
    rng = random.Random(1)
    docs, items = (
        [rng.choices("abc", k=rng.randrange(40)) for _ in range(n)] for n in (25, 6)
    )
    items[0] += ["z", "a"]
    expected = {
        (str(item_id), item_offset): max(
            len(os.path.commonprefix([item[item_offset:], doc[doc_offset:]]))
            for doc in docs
            for doc_offset in range(len(doc))
        )
        for item_id, item in enumerate(items)
        for item_offset in range(len(item))
        if item[item_offset] != "z"
    }
    benchmark_df = create_documents_df(
        spark, enumerate(map(" ".join, items)), "item_id"
    )
    matches = find_longest_matches(
        create_documents_df(spark, enumerate(map(" ".join, docs))), benchmark_df
    ).collect()
    assert {(row.item_id, row.item_offset): row.n_words for row in matches} == expected
    for item_id, item_offset, n_words, doc_id, doc_offset in matches:
        assert (
            items[int(item_id)][item_offset : item_offset + n_words]
            == docs[int(doc_id)][doc_offset : doc_offset + n_words]
        )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_documents_df(spark, BENCHMARK_ITEMS, "item_id"),
        ).collect()
        == []
    )
    (row,) = find_contamination(
        create_documents_df(spark, [(1, "a b")]),
        create_documents_df(spark, [], "item_id"),
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_query_matches_reference_sql(spark, data_root, tmp_path):
    short_docs = [
        doc
        for doc in edge_case_documents() + CONTAMINATED_DOCS
        if len(doc[1] or "") < 5000
    ]
    pq.write_table(
        corpus.create_arrow_table(short_docs), tmp_path / "documents.parquet"
    )
    pq.write_table(
        corpus.create_arrow_table(BENCHMARK_ITEMS, "item_id"),
        tmp_path / "benchmark.parquet",
    )
    for data_dir in (data_root / "sf0.001", tmp_path):
        corpus.assert_matches_reference_sql(spark, queries.benchmark_overlap, data_dir)
