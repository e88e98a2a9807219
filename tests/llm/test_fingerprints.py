import pytest
from pyspark.sql import functions as F

from quarterlens.llm import fingerprints
from quarterlens.llm.fingerprints import (
    estimate_containment,
    distinct_shingles,
    estimate_jaccard,
    compute_sketch,
)
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_documents, generate_text
from tests.support import collect_dicts


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compare_sketches(spark, pairs: list[tuple], k: int) -> list[tuple]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    sketches_df = pairs_df.select(
        *(compute_sketch(F.col(name), k).alias(name) for name in pairs_df.columns)
    )
    left, right = F.col("one"), F.col("other")
    estimates = (
        estimate_jaccard(left, right, k),
        estimate_containment(left, right, k),
        distinct_shingles(left, k),
    )
    return [tuple(row) for row in sketches_df.select(*estimates).collect()]


@pytest.mark.parametrize("words, k, error", [(30, 128, 1e-12), (3000, 1024, 0.09)])
def test_estimates_approximate_exact_overlap(spark, words, k, error):
    left = f"{generate_text(1, words)} {generate_text(2, words)}"
    right_texts = [
        left.upper(),
        generate_text(1, words),
        generate_text(3, words),
        f"{generate_text(4, words)}\n{left}",
    ]
    for right, estimates in zip(
        right_texts,
        compare_sketches(spark, [(left, right) for right in right_texts], k),
    ):
        left_set = shingles(left)
        right_set = shingles(right)
        exact_ratios = len(left_set & right_set) / len(left_set | right_set), len(
            left_set & right_set
        ) / len(left_set)
        assert estimates[:2] == pytest.approx(exact_ratios, abs=error)
        assert estimates[2] == pytest.approx(len(left_set), rel=error)


def test_handles_empty_texts_and_text_too_short_to_estimate_containment(spark):
    pairs = [
        (None, " "),
        ("", "a"),
        ("a", None),
        ("a b", "A\tb"),
        ("a", generate_text(1, 9000)),
    ]
    assert compare_sketches(spark, pairs, 4) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, None, 1),
    ]


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    words = generate_text(1, 900).split()
    chunks = [" ".join(words[start : start + 304]) for start in (0, 300, 600)]
    docs_df = create_documents_df(
        spark, [*((None, chunk) for chunk in chunks), (1, " ".join(words)), (2, None)]
    )
    sketches_df = fingerprints.sketch_documents(docs_df)
    sketch_by_id = dict(
        fingerprints.merge_sketches_by_key(sketches_df, ["doc_id"]).collect()
    )
    merged = fingerprints.merge_sketches(
        *(compute_sketch(F.lit(chunk)) for chunk in chunks), F.lit(None)
    )
    assert (
        sketch_by_id[None]
        == sketch_by_id[1]
        == spark.range(1).select(merged).first()[0]
    )
    assert len(sketch_by_id[1]) == fingerprints.SKETCH_SIZE and sketch_by_id[2] == []


def test_handles_edge_case_rows(spark):
    output_cols = ("sketch", "distinct_shingles")
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, edge_case_documents()), *output_cols
    )
    rows = collect_dicts(fingerprints.sketch_documents(docs_df))
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        assert len(row["sketch"]) == min(
            len(shingles(row["text"])), fingerprints.SKETCH_SIZE
        )
        assert row["sketch"] == sorted(set(row["sketch"]))
    corpus.assert_passed_through(rows, *output_cols)
    assert fingerprints.sketch_documents(create_documents_df(spark, [])).collect() == []
