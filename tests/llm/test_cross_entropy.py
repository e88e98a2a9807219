import math
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarterlens.llm import queries
from quarterlens.llm.cross_entropy import cross_entropy_difference
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_documents, generate_text
from tests.support import collect_dicts, read_rows


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    """Return the n-gram ending at each token, including the end-of-text token."""
    words = re.findall(
        rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+", (text or "").encode().lower()
    )
    padded = ["start"] * (order - 1) + words + ["end"]
    return [tuple(padded[i : i + order]) for i in range(len(words) + 1)]


def count_ngrams_and_contexts(
    texts: list[str | None], order: int
) -> tuple[Counter, Counter]:
    ngrams = [
        ngram[n:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for n in range(order)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def assert_matches_reference_model(
    rows: list[dict], order: int, prior: float, **train_filters
) -> None:
    """Compare losses with pure-Python n-gram models.

    ``train_filters`` maps each loss column to a predicate that selects its training rows.
    """
    models = {
        name: count_ngrams_and_contexts(
            [row["text"] for row in rows if train_filter(row)], order
        )
        for name, train_filter in train_filters.items()
    }
    vocab_size = len(count_ngrams_and_contexts([row["text"] for row in rows], 1)[0])
    min_tokens = min(contexts[()] for _, contexts in models.values())
    for name, (ngrams, contexts) in models.items():
        scale = min_tokens / max(contexts[()], 1)
        for row in rows:
            doc_ngrams, doc_contexts = count_ngrams_and_contexts(
                [row["text"]] * train_filters[name](row), order
            )
            losses = []
            for ngram in extract_ngrams(row["text"], order):
                prob = 1 / vocab_size
                for suffix in (ngram[-n:] for n in range(1, order + 1)):
                    weight = prior if len(suffix) > 1 else vocab_size
                    prob = scale * (ngrams[suffix] - doc_ngrams[suffix]) + weight * prob
                    prob /= (
                        scale * (contexts[suffix[:-1]] - doc_contexts[suffix[:-1]])
                        + weight
                    )
                losses.append(-math.log2(prob))
            assert row[name] == pytest.approx(statistics.fmean(losses))
            assert row["n_tokens"] == len(losses)


def is_odd(row: dict) -> bool:
    return (row["doc_id"] or 0) & 1 == 1


def test_edge_case_rows_match_reference_model(spark):
    output_cols = ("n_tokens", "target_loss", "background_loss", "loss_difference")
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, edge_case_documents()), *output_cols
    )
    rows = collect_dicts(cross_entropy_difference(docs_df, F.expr("doc_id & 1 = 1")))
    assert len(rows) == len(edge_case_documents())
    assert_matches_reference_model(
        rows, 2, 100, target_loss=is_odd, background_loss=lambda row: True
    )
    assert all(
        r["loss_difference"] == r["target_loss"] - r["background_loss"] for r in rows
    )
    corpus.assert_passed_through(rows, *output_cols)


def test_multi_hop_trigram_counts_match_reference_model(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n % 20, 30)}, Ta ri! {generate_text(n, 9)}")
            for n in range(40)
        ],
    )
    scored_df = cross_entropy_difference(
        docs_df,
        F.expr("doc_id & 1 = 1"),
        F.expr("doc_id < 9"),
        3,
        2.0,
        block_bytes=1000,
        fan_out=3,
    )
    assert_matches_reference_model(
        collect_dicts(scored_df),
        3,
        2,
        target_loss=is_odd,
        background_loss=lambda r: r["doc_id"] < 9,
    )


def test_handles_empty_target_and_empty_corpus(spark):
    scored_df = cross_entropy_difference(
        create_documents_df(spark, [(1, "a b a"), (2, "c")]), F.lit(False)
    )
    assert [(row.target_loss, row.loss_difference) for row in scored_df.collect()] == [
        (2, 0)
    ] * 2
    assert (
        cross_entropy_difference(create_documents_df(spark, []), F.lit(True)).collect()
        == []
    )


def test_low_quality_documents_have_higher_loss_difference_than_unlabelled(
    spark, samples
):
    scores = dict(
        queries.target_likeness(spark, samples)["doc_id", "loss_difference"].collect()
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(samples, "labels")}
    unlabelled_median = statistics.median(
        score for doc_id, score in scores.items() if doc_id not in labels
    )
    low_quality_scores = [
        scores[doc_id] for doc_id, quality in labels.items() if quality == 0
    ]
    assert (
        statistics.fmean(score > unlabelled_median for score in low_quality_scores)
        > 0.8
    )
