import functools
import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlens.llm import pieces, queries
from quarterlens.llm.piece_model import (
    BYTE,
    DEFAULT_MODEL_FILE,
    NORMAL,
    PieceModel,
    load_model,
)
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_documents
from tests.support import collect_dicts


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(str(path))


@pytest.fixture(scope="module")
def codec():
    return pieces.Codec(load_model())


def encode_texts(codec: pieces.Codec, *texts: str) -> list[list[int]]:
    return codec.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("ab the  ing=-*.\né0語") | st.text(), min_size=1, max_size=5))
def test_token_ids_match_sentencepiece(codec, library, texts):
    texts = [text.replace("\u2581", "") for text in texts]
    assert encode_texts(codec, *texts) == library.encode(texts)


def test_repeated_characters_match_sentencepiece(codec, library):
    texts = [f"x{char * length}y" for char in " =a-" for length in range(1, 70)]
    assert encode_texts(codec, *texts) == library.encode(texts)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=4), st.integers(-20, -1), max_size=25
    ),
    st.text("abc", max_size=30),
)
def test_unigram_model_finds_highest_scoring_segmentation(multi_char_scores, text):
    scores = {"a": -5, "b": -6, "c": -7} | multi_char_scores
    model = PieceModel(
        pieces=[*scores, *(f"<0x{byte:02X}>" for byte in range(256))],
        scores=[*scores.values(), *[0] * 256],
        kinds=[NORMAL] * len(scores) + [BYTE] * 256,
        merges=False,
        leading_space=False,
    )

    @functools.cache
    def best_score(suffix: str) -> int:
        prefixes = filter(suffix.startswith, scores)
        return max(
            (scores[piece] + best_score(suffix[len(piece) :]) for piece in prefixes),
            default=0,
        )

    (ids,) = encode_texts(pieces.Codec(model), text)
    assert "".join(model.pieces[token_id] for token_id in ids) == text
    assert sum(model.scores[token_id] for token_id in ids) == best_score(text)


def test_output_links_list_every_pattern_ending_at_a_position():
    patterns = ["he", "she", "e", "hers"]
    automaton = pieces.AhoCorasickAutomaton(patterns)
    pattern_id = automaton.output[functools.reduce(automaton.step, "ushe", 0)]
    matches = []
    while pattern_id >= 0:
        matches.append(patterns[pattern_id])
        pattern_id = automaton.output_link[pattern_id]
    assert matches == ["she", "he", "e"]


def test_edge_case_rows_round_trip(spark):
    model = load_model()
    output_cols = ("token_ids", "round_trip", "decoded_text")
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, edge_case_documents()), *output_cols
    )
    rows = collect_dicts(
        pieces.decode(pieces.encode(docs_df, model, verify=True), model)
    )
    assert len(rows) == len(edge_case_documents())
    assert all(
        row["decoded_text"] == (row["text"] or "") and row["round_trip"] for row in rows
    )
    assert all(bool(row["token_ids"]) == bool(row["text"]) for row in rows)
    corpus.assert_passed_through(rows, *output_cols)
    assert (
        pieces.decode(
            pieces.encode(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    hello_ids = library.encode("hello")
    sequences = [
        None,
        [1, *hello_ids, 2],
        [*hello_ids, None, 0, -1, 10**12],
        [library.piece_to_id("<0xFF>")],
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in sequences], "token_ids array<long>"
    )
    decoded = [
        row.decoded_text for row in pieces.decode(tokens_df, load_model()).collect()
    ]
    assert decoded == ["", "hello", "hello" + " ⁇ " * 4, "\ufffd"]


def test_query_matches_sentencepiece_on_sample_data(spark, samples, library):
    row_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.piece_tokens(spark, samples))
    }
    for doc_id, text in corpus.read_sample_documents(samples):
        assert (
            row_by_id[doc_id]["token_ids"] == library.encode(text)
            and row_by_id[doc_id]["round_trip"]
        )
