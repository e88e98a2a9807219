"""Test helpers for building small tables, comparing results and injecting failures."""

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quarterlens import schemas
from quarterlens.crosscheck import sql_for
from quarterlens.sources.versioned import Versions


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def write_table(
    data_dir: Path | str, name: str, rows: Iterable[Mapping], part: str = "0"
) -> None:
    """Write ``rows`` as a Parquet part file of table ``name``, filling missing columns with null."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))
    pq.write_table(table, table_dir / f"part-{part}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def read_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in schemas.TABLES:
                conn.register(path.stem, pq.read_table(path))
        return conn.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, query, data_dir: Path | str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, sql_for(query)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _normalize_type(pa.struct(actual.schema)) == _normalize_type(
        pa.struct(expected.schema)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _normalize_type(data_type: pa.DataType) -> str | list:
    """Drop integer and decimal widths, which differ between Spark and DuckDB for sums and counts."""
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type):
        return f"exact to {getattr(data_type, 'scale', 0)} places"
    return str(data_type)


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""

    def non_float_sort_key(row: Mapping) -> str:
        return repr(
            [row[name] for name in sorted(row) if not isinstance(row[name], float)]
        )

    actual = sorted(actual, key=non_float_sort_key)
    expected = sorted(expected, key=non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        within_tolerance = {
            name: value
            for name, value in actual_row.items()
            if isinstance(value, float)
            and isinstance(expected_row.get(name), float)
            and math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9)
        }
        assert actual_row == {**expected_row, **within_tolerance}
    assert len(actual) == len(expected)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and make its last task fail, simulating an interrupted job."""
    should_succeed = F.spark_partition_id() < 3
    return df.repartition(4).where(
        F.assert_true(should_succeed, "stopped for the test").isNull()
    )


@contextmanager
def stopping_at(folder_name: str, after: int = 0) -> Iterator[None]:
    """Fail writes to ``folder_name`` once ``after`` versions are written, and expect the error."""
    original_write = Versions.write
    attempts = itertools.count()

    def write_or_fail(versions: Versions, *args) -> str:
        if Path(versions.path).name == folder_name and next(attempts) >= after:
            raise RuntimeError("stopped for the test")
        return original_write(versions, *args)

    with mock.patch.object(Versions, "write", write_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
