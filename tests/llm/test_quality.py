import statistics
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarterlens.llm import queries
from quarterlens.llm.attention import Bags, fit_network
from quarterlens.llm.quality import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_documents, generate_text
from tests.support import assert_same_rows, collect_dicts, read_rows

# Synthetic spam.
SPAM = "WIN $$$ NOW!!! " * 20


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([1.0, 0.0, 1.0])
    bags = Bags(rng.normal(size=(8, 5)), np.array([0, 1, 5, 8]))
    network = fit_network(bags, labels, steps=5)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.read(bags).scores)).mean()

    for params, gradient in zip(network, network.gradients(bags, labels)):
        delta = rng.normal(0, 1e-7, params.shape)
        base_loss = compute_loss()
        params += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )


def test_attention_locates_spam_passage_from_document_labels(spark):
    docs = [
        (
            n,
            f"{generate_text(n, 20 * (n % 9))} {SPAM * (n % 2)}{generate_text(-n, 200)}",
        )
        for n in range(120)
    ]
    labels_df = create_labels_df(spark, [(n, 1 - n % 2) for n, _ in docs])
    model = train_quality_model(
        create_documents_df(spark, docs), labels_df, max_docs=100
    )
    test_df = create_documents_df(
        spark, [(1, generate_text(500, 900)), (2, f"{generate_text(501, 900)} {SPAM}")]
    )
    clean_row, spam_row = score_quality(test_df, model).orderBy("doc_id").collect()
    assert (clean_row.predicted, spam_row.predicted) == (1, 0)
    assert spam_row.n_passages > 20 and spam_row.key_passage >= spam_row.n_passages - 2
    assert [row.doc_id for row in filter_by_quality(test_df, model).collect()] == [1]


def test_handles_edge_case_rows_and_labels(spark):
    output_cols = ("score", "predicted", "n_passages", "key_passage")
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, edge_case_documents()), *output_cols
    )
    labels = [(1, 0), (4, 1), (4, 0), (5, 1), (5, 1), (6, None), (None, 1), (99, 0)]
    rows = collect_dicts(
        score_quality(
            docs_df, train_quality_model(docs_df, create_labels_df(spark, labels))
        )
    )
    assert len(rows) == len(edge_case_documents())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    texts = {row["text"] or "" for row in rows}
    assert len({(row["text"] or "", row["score"]) for row in rows}) == len(texts)
    corpus.assert_passed_through(rows, *output_cols)


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 0), (2, 0)], 0.25)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "some text"), (2, SPAM)])
    model = train_quality_model(docs_df, create_labels_df(spark, labels))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([score] * 2)
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    rows = collect_dicts(queries.quality_scores(spark, samples))
    labels = read_rows(samples, "labels")
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in rows
    )
    predictions = {row["doc_id"]: row["predicted"] for row in rows if row["held_out"]}
    held_out_labels = [label for label in labels if label["doc_id"] in predictions]
    for quality in (0, 1):
        class_doc_ids = [
            label["doc_id"] for label in held_out_labels if label["quality"] == quality
        ]
        assert (
            statistics.fmean(predictions[doc_id] == quality for doc_id in class_doc_ids)
            > 0.94
        )

    for label in held_out_labels:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    documents = corpus.create_arrow_table(corpus.read_sample_documents(samples))
    pq.write_table(documents, tmp_path / "documents.parquet")
    assert_same_rows(collect_dicts(queries.quality_scores(spark, str(tmp_path))), rows)
