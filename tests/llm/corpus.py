"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.crosscheck import sql_for
from tests.support import assert_same_table

Document = tuple[int | None, str | None]

_SYLLABLES = "ta ri mo ne sul ka vé do an pli gu öst be la 語 fen".split()

# Names of the operators' intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "content",
    "place",
    "root",
    "_route",
    "_input0",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, duplicate rows and IDs, a long text and a long word."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "One"),
        (5, generate_text(5, 90)),
        (5, generate_text(5, 90)),
        (6, generate_text(6, 70)),
        (6, generate_text(7, 70)),
        (None, generate_text(8, 80)),
        (None, None),
        (-7, "É\u212a😀\0 a\u00a0b\x0bC\x1cd \u2581 \ufffd"),
        (2**62, generate_text(9, 30_000)),
        (10, "z" * 70_000),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    id_col: str = "doc_id",
    text_col: str = "text",
):
    return spark.createDataFrame(
        create_arrow_table(rows, id_col, text_col)
    ).repartition(3)


def create_arrow_table(
    rows: Iterable[tuple], id_col: str = "doc_id", text_col: str = "text"
) -> pa.Table:
    schema = pa.schema({id_col: pa.int64(), text_col: pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns named after intermediate columns and, in upper case, after ``output_cols``."""
    names = (*CONFLICTING_COLUMNS, *(name.upper() for name in output_cols))
    extra_cols = [F.lit(name).alias(name) for name in names]
    return df.select(
        "*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("a_map")
    )


def assert_passed_through(rows: list[dict], *output_cols: str) -> None:
    for row in rows:
        assert [row[name] for name in CONFLICTING_COLUMNS] == list(CONFLICTING_COLUMNS)
        assert all(name in row and name.upper() not in row for name in output_cols)


def read_sample_documents(data_dir: Path | str) -> list[Document]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_matches_reference_sql(
    spark: SparkSession, query, data_dir: Path | str
) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                conn.register(name, pq.read_table(path))
        expected = conn.sql(sql_for(query)).to_arrow_table()
    assert_same_table(query(spark, str(data_dir)).toArrow(), expected)
