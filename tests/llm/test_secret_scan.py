import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarterlens.llm import queries
from quarterlens.llm.crf import OUTSIDE, NUM_TAGS, Crf
from quarterlens.llm.secret_examples import generate_synthetic_examples
from quarterlens.llm.secret_scan import (
    PLACEHOLDER,
    find_secrets,
    redact_secrets,
    train_tagger,
)
from quarterlens.llm.tables import read_corpus_table
from quarterlens.llm.texts import Texts
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_documents, generate_text
from tests.support import collect_dicts

# All credentials in this file are fake test values.
HEX = "0123456789abcdef0123"
UNMATCHED_SECRETS = (
    "ghp_Zx81LmQ0aT7vB2nK9sD4fG6hJ3wE5rY1uI0o",
    "q7Lm2Xv9Kd41Rt8Bn3Zs6Wc5",
    "Tr0ub4dor7",
)


@pytest.fixture(scope="module")
def tagger(spark, samples):
    return train_tagger(read_corpus_table(spark, samples, "documents"))


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def score_tag_paths(crf: Crf, emissions: np.ndarray) -> dict[tuple, float]:
    return {
        tags: emissions[range(len(tags)), tags].sum()
        + sum(
            crf.transitions[transition]
            for transition in itertools.pairwise((OUTSIDE, *tags, OUTSIDE))
        )
        for tags in itertools.product(range(NUM_TAGS), repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 1, 1, 6, 9])
    crf = Crf(None, rng.normal(size=(NUM_TAGS, NUM_TAGS)))
    emissions = rng.normal(size=(9, NUM_TAGS))
    emissions[rng.random(9) < 0.3, OUTSIDE] += 9
    tags, (marginals, _) = crf.decode(emissions, offsets), crf.expectations(
        emissions, offsets
    )
    for start, end in [(0, 1), (1, 6), (6, 9)]:
        scores = score_tag_paths(crf, emissions[start:end])
        assert tuple(tags[start:end]) == max(scores, key=scores.get)
        tag_weights = sum(
            np.exp(score) * np.eye(NUM_TAGS)[list(path)]
            for path, score in scores.items()
        )
        assert marginals[start:end] == pytest.approx(tag_weights / tag_weights[0].sum())


def test_precision_and_recall_on_unseen_secrets_in_another_language(tagger):
    examples = generate_synthetic_examples(
        [generate_text(seed, 40) for seed in range(300)], 2600, PLACEHOLDER
    )
    texts, expected = zip(*list(examples)[2000:])
    predicted = tagger.spans(Texts.of(pa.array(texts, pa.binary())))
    true_positives = sum(
        len({*pred_spans} & {*true_spans})
        for pred_spans, true_spans in zip(predicted, expected)
    )
    assert (
        true_positives / sum(map(len, expected)) > 0.9
        and true_positives / sum(map(len, predicted)) > 0.9
    )


def test_crf_detects_secrets_missed_by_regexes(spark, tagger):
    templates = [
        "émile put {} on the wiki",
        "Authorization: Bearer {}",
        'and pwd = "{}" in the file',
    ]
    benign_text = "Call +1 (301) 555-0346 or mail jo.27@mail6.example.com from 43.21.141.162 today."
    docs = [*enumerate(map(str.format, templates, UNMATCHED_SECRETS)), (3, benign_text)]
    rows = (
        find_secrets(create_documents_df(spark, docs), tagger)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.secrets
    ]
    assert actual == [("crf", secret) for secret in UNMATCHED_SECRETS]


def test_edge_case_documents_and_regex_boundaries(spark, tagger):
    texts = [
        f'😀é Token" : "{HEX}" AKIA{"A1" * 7} AKIA{"B" * 13} {HEX[:15]} x{HEX[:16]}',
        f"API_KEY=AKIA{'7' * 16} secret=short token=a=token:{'z' * 12} to\u212aen={'y' * 12}",
    ]
    docs = [*edge_case_documents(), *enumerate(texts, 30)]
    rows = collect_dicts(
        find_secrets(
            corpus.with_conflicting_columns(
                create_documents_df(spark, docs), "secrets"
            ),
            tagger,
        )
    )
    assert len(rows) == len(docs)
    for row in rows:
        regex_spans = [
            tuple(span.values()) for span in row["secrets"] if span["kind"] != "crf"
        ]
        assert regex_spans == find_pattern_spans(row["text"])
        assert bool(row["secrets"]) == (row["text"] in texts)
    corpus.assert_passed_through(rows, "secrets")


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(1, f'😀 Token = "{HEX}" password={"x" * 11}')]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    [row] = queries.secret_spans(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert row.base_sha256 == hashlib.sha256(b"assign:2:31,hex:11:31").hexdigest()


def test_redaction_changes_only_texts_with_secrets(spark, tagger):
    docs_df = create_documents_df(
        spark,
        [(1, f'é token = "{HEX}" and {UNMATCHED_SECRETS[0]}'), (2, None), (3, "plain")],
    )
    redacted_df = redact_secrets(
        docs_df.withColumn("n", F.lit(-1)), tagger, length_col="n"
    )
    redacted_text = 'é token = "[SECRET]" and [SECRET]'
    expected = [(1, redacted_text, len(redacted_text)), (2, None, -1), (3, "plain", -1)]
    assert (
        sorted(redacted_df.collect())
        == sorted(redact_secrets(redacted_df, tagger).collect())
        == expected
    )


def test_empty_table_and_all_null_texts(spark):
    tagger = train_tagger(create_documents_df(spark, []), examples=50)
    assert find_secrets(create_documents_df(spark, []), tagger).collect() == []
    assert find_secrets(create_documents_df(spark, [(1, None)]), tagger).collect() == [
        (1, None, [])
    ]


def test_query_on_sample_data(spark, samples):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.secret_spans(spark, samples))
    }
    for doc_id, text in corpus.read_sample_documents(samples):
        spans = find_pattern_spans(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = {
            f"n_{k}": [s[0] for s in spans].count(k)
            for k in ("assign", "access", "hex")
        }
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        assert rows_by_id[doc_id] == {
            "doc_id": doc_id,
            **counts,
            "base_sha256": digest,
            "spans": serialized,
        }
