import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarterlens.llm import pieces
from quarterlens.llm.frames import checkpoint_to_parquet
from quarterlens.llm.piece_model import load_model
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_documents, generate_text
from tests.support import collect_dicts

BENCHMARK_ITEM = generate_text(999, 15)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 400)) for doc_id in range(100, 130)]
# The spam and the credential are synthetic.
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 90).upper().replace(" ", "!! "))
    for doc_id in range(200, 212)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, CLEAN_DOCS[1][1].replace(" ", "  ", 3)),
]
CONTAMINATED_DOC = (
    400,
    f"{generate_text(400, 50)} {BENCHMARK_ITEM} {generate_text(401, 50)}",
)
DOC_WITH_SECRET = (
    500,
    f'{generate_text(500, 150)} token = "0123456789abcdef0123" {generate_text(501, 150)}',
)


@pytest.fixture
def folder(tmp_path):
    labels = [
        {"doc_id": n, "quality": int(n < 200)}
        for n, _ in CLEAN_DOCS[5:] + LOW_QUALITY_DOCS[3:]
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        corpus.create_arrow_table([(1, BENCHMARK_ITEM)], "item_id"),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    input_docs = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        DOC_WITH_SECRET,
    ]
    docs_df = create_documents_df(spark, input_docs).withColumn(
        "n_chars", F.length("text")
    )
    remaining, dropped_by_stage = dict(input_docs), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "n_chars"]
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, folder))
        stage_output = {row.doc_id: row.text for row in docs_df.collect()}
        dropped_by_stage.append(sorted(remaining.keys() - stage_output.keys()))
        remaining = stage_output
    assert dropped_by_stage == [
        sorted(dict(LOW_QUALITY_DOCS)),
        [300, 301],
        [400],
        [],
        [],
    ]
    assert remaining == dict(CLEAN_DOCS) | {
        500: DOC_WITH_SECRET[1].replace("0123456789abcdef0123", "[SECRET]")
    }
    for row in pieces.decode(docs_df, load_model()).collect():
        assert (row.decoded_text, row.n_chars) == (row.text, len(row.text))


@pytest.mark.parametrize(
    "docs", [[], [*CLEAN_DOCS, *edge_case_documents()]], ids=["empty", "odd"]
)
def test_run_handles_empty_and_edge_case_tables(spark, folder, docs):
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, docs), "token_ids"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    rows = collect_dicts(corpus_pipeline.run(spark, folder))
    assert {row["doc_id"] for row in rows} == dict(docs).keys() - {2, 3}
    corpus.assert_passed_through(rows, "token_ids")
