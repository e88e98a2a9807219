import gzip
import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from quarterlens.schemas import INT, LONG, TEXT, schema
from quarterlens.session import (
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    create_small_df,
    ensure_parallelism,
)
from quarterlens.sources.columns import MissingColumnsError, resolve_columns
from quarterlens.sources.csv_files import CONSOLIDATED_CSV, CsvFormat
from quarterlens.sources.skipping import build_range_filter
from quarterlens.sources.tables import read_table
from quarterlens.sources.versioned import (
    CompactingTable,
    KeyedTable,
    PeriodTable,
    VersionedTable,
)
from tests.support import inject_task_failure, settings, collect_tuples

HEADER = "CNPJ,RazaoSocial,Trimestre,Ano,ValorDespesas"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), schema(id=LONG))
    table.replace(spark.range(3))
    table.append(spark.range(3, 5), tag="done")
    for write_fn in (table.replace, lambda df: table.append(df, tag="stopped")):
        with pytest.raises(Exception, match="stopped for the test"):
            write_fn(inject_task_failure(spark.range(100)))
    assert sorted(collect_tuples(table.read())) == [(i,) for i in range(5)]
    assert table.versions.has("done") and not table.versions.has("stopped")


def test_read_snapshot_is_isolated_from_later_writes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), schema(id=LONG))
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.truncate()
    assert (snapshot_df.count(), table.read().count()) == (3, 0)


def test_replace_periods_overwrites_only_matching_periods(spark, tmp_path):
    table_schema = schema(ano=INT, trimestre=INT, source=TEXT)
    table = PeriodTable(spark, str(tmp_path), table_schema)

    def make_df(source, *periods):
        return create_small_df(
            spark,
            [dict(zip(table_schema.names, (*period, source))) for period in periods],
            table_schema,
        )

    table.replace(make_df("a", (2024, 1), (2024, 2), (2025, 1), (-(2**31), -5)))
    table.replace_periods(make_df("b", (2024, 1), (2025, 2), (-(2**31), -5)))
    table.append(make_df("c", (2024, 1), (2025, 2)))
    table.replace_periods(make_df("d", (2025, 2)))
    table.replace_periods(make_df("nothing"))
    assert sorted(collect_tuples(table.read())) == [
        (-(2**31), -5, "b"),
        (2024, 1, "b"),
        (2024, 1, "c"),
        (2024, 2, "a"),
        (2025, 1, "a"),
        (2025, 2, "d"),
    ]


def test_repeated_upserts_compact_without_rewriting_base_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), schema(id=LONG, step=INT), ["id"])
    table.seed(spark.range(100_000).withColumn("step", F.lit(-1)))
    expected, [base_path] = dict.fromkeys(range(100_000), -1), table.live_paths()
    for step in range(50):
        table.append(spark.range(-step, 3 - step, 1, 1).withColumn("step", F.lit(step)))
        expected |= dict.fromkeys(range(-step, 3 - step), step)
        assert len(table.live_paths()) <= 8 and table.live_paths()[0] == base_path
    assert sorted(collect_tuples(table.read())) == sorted(expected.items())


@pytest.mark.parametrize("key", ["id", "lpad(id * 9973, 14, '0')"])
def test_range_filter_skips_most_data_despite_late_arriving_key(spark, tmp_path, key):
    def make_keys_df(start, end):
        return spark.range(start, end).select(F.expr(key).alias("key"))

    table = CompactingTable(
        spark, str(tmp_path), make_keys_df(0, 1).schema, sort_by=["key"]
    )
    table.append(make_keys_df(0, 1_000_000))
    batch_df = make_keys_df(999_000, 1_002_000).union(make_keys_df(7, 8))
    filtered_df = table.read().filter(build_range_filter(batch_df, "key"))
    assert len(filtered_df.collect()) == 1_001
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_ensure_parallelism_uses_all_cores_and_never_reduces_partitions(spark):
    num_cores = spark.sparkContext.defaultParallelism
    for num_partitions in (1, 8 * num_cores):
        df = ensure_parallelism(
            materialize(spark.range(0, 1_000, 1, num_partitions)), "id"
        )
        assert df.rdd.getNumPartitions() == max(num_partitions, num_cores)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng, alphabet = (
        random.Random(1),
        "a0é ,;\"\\'#\n\r\t\0\N{ZERO WIDTH NO-BREAK SPACE}",
    )
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3_000)]
    texts += [None, "NaN", "null", "x" * 100_000]
    records = [{"a": text, "n": str(i), "b": text} for i, text in enumerate(texts)]
    csv_format = CsvFormat({"a": "A", "n": "N", "b": "B"})
    csv_format.write(
        create_small_df(spark, records, schema(a=TEXT, n=TEXT, b=TEXT)), str(tmp_path)
    )
    actual = csv_format.read(spark, str(tmp_path), keep_empty_text=True).collect()
    assert [
        row.asDict() for row in sorted(actual, key=lambda row: int(row.n))
    ] == records


def test_external_csv_files_are_read_in_file_order(spark, tmp_path):
    csv_dir = tmp_path / "a folder ç" / "consolidated_rows.csv"
    csv_dir.mkdir(parents=True)
    body = "".join(f"{i:05d},x,1T,2025,1\r\n" for i in range(1, 5_000))
    (csv_dir / "a.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n00000,,,,\n".encode("utf-8-sig"))
    )
    (csv_dir / "b 1.csv").write_bytes(f"{HEADER}\r\n{body}".encode("utf-8-sig"))
    (csv_dir / "c.csv").write_text(f"{HEADER}\n05000\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_table(spark, str(csv_dir.parent), "consolidated_rows")
        rows = df.orderBy("row_id").collect()
    assert [row.cnpj for row in rows] == [f"{i:05d}" for i in range(5_001)]
    assert len({row.row_id for row in rows}) == len(rows)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "ano,Extra,ValorDespesas,Trimestre,RazaoSocial,CNPJ\n1,2,3,4,5,06\n"
    )
    df = CONSOLIDATED_CSV.read(spark, str(tmp_path / "a.csv"))
    assert collect_tuples(df) == [("06", "5", "4", "1", "3")]


def test_csv_missing_required_column_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CNPJ,RazaoSocial,Trimestre,Ano\n1,2,3,4\n")
    with pytest.raises(MissingColumnsError, match="valor_despesas"):
        CONSOLIDATED_CSV.read(spark, str(tmp_path))
    (tmp_path / "b.csv").write_text(f"{HEADER}\n1,2,3,4,5\n")
    with pytest.raises(Exception, match="lacks|header"):
        CONSOLIDATED_CSV.read(spark, str(tmp_path)).collect()


def test_resolve_columns_prefers_first_alias_and_last_duplicate_header(spark):
    df = spark.sql("SELECT 1 AS estado, 2 AS UF, 3 AS uf, 4 AS `a.b`")
    resolved_df = resolve_columns(
        df, {"state": ["uf", "estado"], "dotted": ["A.B"], "absent": ["x"]}
    )
    assert resolved_df.first().asDict() == {"state": 3, "dotted": 4}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path and Path(first_path).parent == Path(
        get_checkpoint_dir(spark)
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)

    session.sparkContext.master = "local[2]"
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
