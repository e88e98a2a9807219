"""Tests for batch job outputs, reports, failure recovery and idempotency."""

import csv
import gzip
import json
import shutil
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark import TaskContext

from quarterlens import cli
from quarterlens.catalog import QUERIES
from quarterlens.crosscheck import sql_for
from quarterlens.operators.panels import union_all
from quarterlens.plans.analytics.jobs import Analysis, publish_analyses
from quarterlens.plans.ledger.jobs import consolidate
from quarterlens.plans.loading import jobs as loading
from quarterlens.plans.loading.delivery import Delivery
from quarterlens.plans.loading.refresh import refresh
from quarterlens.plans.quality.jobs import transform
from quarterlens.sources.columns import MissingColumnsError
from quarterlens.sources.tables import read_table, read_tables
from quarterlens.sources.warehouse import Warehouse
from tests.intake_model import IntakeReferenceModel
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    inject_task_failure,
    read_rows,
    run_sql,
    settings,
    stopping_at,
    collect_tuples,
    write_tables,
)

# Sample tax IDs with valid check digits; the associated operators are fictional.
TAX_ID = "00000000000191"
OTHER_ID = "11444777000161"


@pytest.fixture
def warehouse(spark, awkward, tmp_path):
    return Warehouse(spark, str(tmp_path), base=awkward)


@pytest.fixture
def three_quarters(tmp_path):
    """Write year-to-date filings for two operators (100/250/400, 900) and an unknown one (-1)."""
    filings = [
        ("000001", 1, 100),
        ("000001", 2, 250),
        ("000001", 3, 400),
        ("000002", 3, 900),
        ("9", 3, -1),
    ]
    registry = [
        ("000001", TAX_ID, "Ágil", "SP"),
        ("000002", OTHER_ID, "Vida", "RJ"),
        ("000003", TAX_ID, "Ágil", None),
    ]
    columns = ("registro_operadora", "cnpj", "razao_social", "uf")
    tables = {
        "ledger_lines": [
            {
                "reg_ans": reg_ans,
                "ano": 2025,
                "trimestre": quarter,
                "cd_conta_contabil": "41",
                "vl_saldo_final": f"{value},00",
            }
            for reg_ans, quarter, value in filings
        ],
        "registry_rows": [
            dict(zip(columns, row), row_id=row_id)
            for row_id, row in enumerate(registry)
        ],
    }
    return write_tables(tmp_path / "work", tables)


def test_cli_chains_stages_through_shared_directory(spark, three_quarters, capsys):
    io_args = ["--input", three_quarters, "--output", three_quarters]
    assert cli.main(["run", "transform", *io_args]) == 1
    for job in ("consolidate", "transform", "rebuild", "report"):
        assert cli.main(["run", job, *io_args]) == 0

    totals_df = (
        read_table(spark, three_quarters, "expense_totals").orderBy("id").drop("id")
    )
    assert collect_tuples(totals_df) == [
        (OTHER_ID, "Vida", "RJ", 900, 900, 0, 1),
        (TAX_ID, "Ágil", "SP", 400, Decimal("133.33"), 0, 3),
    ]
    report = json.loads(Path(three_quarters, "reports", "rebuild.json").read_text())
    assert report["states_with_most_rows"][0] == {
        "place": 1,
        "uf": "SP",
        "row_count": 3,
    }
    assert cli.main(["query", "growth_top5", "--input", three_quarters]) == 0
    assert "2025-Q2" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        ("load-operators", "operators", "load_operators"),
        ("load-expenses", "expenses", "load_expenses"),
        ("load-expenses", "operators", "insert_missing_operators"),
        ("load-totals", "expense_totals", "load_totals"),
        ("merge-expenses", "expenses", "upsert_expenses_keep_greater"),
        ("merge-totals", "expense_totals", "upsert_totals_replace"),
        ("merge-delivery", "expenses", "upsert_expenses_keep_greater"),
        ("reload-periods", "operators", "insert_missing_operators"),
        ("delete-inactive", "operators", "cascade_delete_inactive"),
    ],
)
def test_load_updates_existing_tables_in_place(
    spark, awkward, tmp_path, job, table, query
):
    work_dir = str(shutil.copytree(awkward, tmp_path / "work"))
    assert cli.main(["run", job, "--input", work_dir, "--output", work_dir]) == 0
    stored_df = read_table(spark, work_dir, table)
    sql_result = run_sql(awkward, sql_for(QUERIES[query]))
    common_columns = [
        name for name in stored_df.columns if name in sql_result.column_names
    ]
    remaining_rows = (row for row in sql_result.to_pylist() if not row.get("deleted"))
    expected = ({name: row[name] for name in common_columns} for row in remaining_rows)
    assert_same_rows(collect_dicts(stored_df.select(common_columns)), expected)


def test_load_to_separate_output_writes_complete_tables(spark, awkward, tmp_path):
    assert (
        cli.main(
            ["run", "load-expenses", "--input", awkward, "--output", str(tmp_path)]
        )
        == 0
    )
    for table, query in (
        ("expenses", "load_expenses"),
        ("operators", "insert_missing_operators"),
    ):
        expected = run_sql(awkward, sql_for(QUERIES[query]))
        assert read_table(spark, str(tmp_path), table).count() == len(expected)


def test_job_output_takes_precedence_over_input_table(spark, three_quarters):
    write_tables(
        three_quarters, {"consolidated_rows": [{"row_id": 1, "cnpj": "stale"}]}
    )
    io_args = ["--input", three_quarters, "--output", three_quarters]
    assert cli.main(["run", "consolidate", *io_args]) == 0
    assert read_table(spark, three_quarters, "consolidated_rows").count() == 5


def test_transform_and_load_read_published_registry_csv(spark, tmp_path):
    row = {"row_id": 1, "cnpj": TAX_ID, "razao_social": "Á", "valor_despesas": "5"}
    input_dir = write_tables(tmp_path, {"consolidated_rows": [row]})
    output_dir = f"{tmp_path}/output"
    registry_path = tmp_path / "registry_rows.csv"
    io_args = ["--input", input_dir, "--output", output_dir]

    registry_path.write_bytes(
        f"Estado,cd_cnpj,registro,situação\nSP,{TAX_ID},1,a".encode("latin-1")
    )
    assert cli.main(["run", "transform", *io_args]) == 0
    assert collect_tuples(
        read_table(spark, output_dir, "aggregated_rows").select("uf")
    ) == [("SP",)]

    registry_path.write_text(
        f"a;b;c;d;e;f;g;h;i;j;k\n000001;{TAX_ID};Ágil;;Plano;;;;;;rj"
    )
    assert cli.main(["run", "load-operators", *io_args]) == 0
    loaded_df = read_table(spark, output_dir, "operators")
    assert collect_tuples(loaded_df) == [(TAX_ID, "000001", "Ágil", "Plano", "RJ")]

    registry_path.write_text("a;b\n1;2")
    assert cli.main(["run", "load-operators", *io_args]) == 1


@pytest.mark.parametrize(
    ("name", "reader", "from_rows"),
    [
        ("load_registry_files", "read_registry_by_position", "stream_registry_upsert"),
        (
            "transform_with_registry_files",
            "read_registry_by_alias",
            "validate_enrich_aggregate",
        ),
    ],
)
def test_raw_registry_files_match_ordered_parsed_records(
    spark, samples, tmp_path, name, reader, from_rows
):
    records = sorted(
        getattr(IntakeReferenceModel(samples), reader)(),
        key=itemgetter("url", "record_no"),
    )
    registry_rows = [
        {"row_id": i, "registro_operadora": record.get("registro_ans"), **record}
        for i, record in enumerate(records)
    ]
    other_tables = {
        table: read_rows(samples, table) for table in ("operators", "consolidated_rows")
    }
    input_dir = write_tables(tmp_path, {"registry_rows": registry_rows, **other_tables})
    expected = run_sql(input_dir, sql_for(QUERIES[from_rows])).to_pylist()
    for row in (row for row in expected if "last_row_id" in row):
        last_record = dict(enumerate(records)).get(row.pop("last_row_id"), {})
        row |= {
            "url": last_record.get("url"),
            "record_no": last_record.get("record_no"),
        }
    assert_same_rows(collect_dicts(QUERIES[name](spark, samples)), expected)


def test_rerun_overwrites_consolidated_file(spark, three_quarters):
    ledger_df, registry_df = read_tables(
        spark, three_quarters, "ledger_lines", "registry_rows"
    )
    report = consolidate(ledger_df, registry_df, three_quarters).report
    assert (report["rows"], report["invalid_ids"], report["negative_sums"]) == (5, 1, 1)
    consolidate(ledger_df.filter("trimestre = 1"), registry_df, three_quarters)
    consolidated_df = read_table(spark, three_quarters, "consolidated_rows").drop(
        "row_id", "received_at"
    )
    assert collect_tuples(consolidated_df) == [(TAX_ID, "Ágil", "1T", "2025", "100.00")]


def test_totals_file_is_sorted_and_report_matches_queries(spark, awkward, tmp_path):
    result = transform(spark, awkward, str(tmp_path))
    totals = []
    for part_file in sorted(Path(result.report["written_to"]).glob("*.csv.gz")):
        with gzip.open(part_file, "rt", encoding="utf-8", newline="") as csv_file:
            totals += [
                float(row["Total_Despesas"] or "-inf")
                for row in csv.DictReader(csv_file)
            ]
    assert totals == sorted(totals, reverse=True) and len(totals) == result.rows.count()

    [quality], [coverage] = (
        collect_dicts(QUERIES[name](spark, awkward))
        for name in ("quality_counters", "enrichment_coverage")
    )
    assert quality.items() <= result.report.items()
    assert result.report["with_registry_pct"] == pytest.approx(coverage["with_pct"])
    assert result.report["registry_duplicates"] == coverage["registry_duplicates"]
    assert len(result.report["summary"]) == 11


def test_refresh_resumes_at_first_unfinished_stage(spark, awkward, tmp_path):
    with stopping_at("aggregated_rows.csv"):
        refresh(spark, awkward, str(tmp_path))
    with stopping_at("expense_totals"):
        refresh(spark, awkward, str(tmp_path))
    result = refresh(spark, awkward, str(tmp_path))

    assert_matches_sql(result.rows, QUERIES["refresh_end_to_end"], awkward)
    assert list(result.report) == ["consolidate", "aggregate", "load"]
    assert len(list(tmp_path.glob("runs/*/*.csv/*-full"))) == 2
    refresh(spark, awkward, str(tmp_path))
    assert sorted(run.name for run in (tmp_path / "runs").iterdir()) == [
        "000001",
        "000002",
    ]


def test_interrupted_refresh_does_not_resume_with_different_input(
    spark, three_quarters, awkward, tmp_path
):
    with stopping_at("aggregated_rows.csv"):
        refresh(spark, three_quarters, str(tmp_path))
    result_df = refresh(spark, awkward, str(tmp_path)).rows
    assert_matches_sql(result_df, QUERIES["refresh_end_to_end"], awkward)


def test_rebuild_requires_only_consolidated_rows_with_full_schema(spark, tmp_path):
    row = {
        "row_id": 1,
        "cnpj": TAX_ID,
        "trimestre": "1T",
        "ano": "2025",
        "valor_despesas": "1",
    }
    input_dir = write_tables(tmp_path / "source", {"consolidated_rows": [row]})
    output_dir = str(tmp_path)
    loading.rebuild(spark, input_dir, output_dir)

    read_table(spark, input_dir, "consolidated_rows").drop("ano").write.parquet(
        f"{tmp_path}/bad/consolidated_rows.parquet"
    )
    with pytest.raises(MissingColumnsError, match="ano"):
        loading.rebuild(spark, f"{tmp_path}/bad", output_dir)
    with pytest.raises(FileNotFoundError):
        loading.rebuild(spark, f"{tmp_path}/nowhere", output_dir)

    Warehouse(spark, output_dir).create_views()
    joined_df = spark.sql(
        "SELECT o.razao_social, ano FROM operators o JOIN expenses USING (cnpj)"
    )
    assert collect_tuples(joined_df) == [("NÃO INFORMADO", 2025)]


@pytest.mark.parametrize(
    ("job", "delivered", "table"),
    [
        (loading.load_operators, "registry_rows", "operators"),
        (loading.insert_missing_operators, "consolidated_rows", "operators"),
        (loading.merge_expenses, "consolidated_rows", "expenses"),
        (loading.reload_periods, "consolidated_rows", "expenses"),
        (loading.merge_totals, "aggregated_rows", "expense_totals"),
    ],
)
def test_load_is_atomic_and_idempotent(
    spark, awkward, warehouse, job, delivered, table
):
    def snapshot_warehouse():
        return collect_dicts(
            union_all(stored.read().drop("id") for stored in warehouse.tables.values())
        )

    delivery = Delivery.read(spark, awkward, delivered)
    initial_rows = snapshot_warehouse()
    with stopping_at(table):
        job(warehouse, delivery)
    assert_same_rows(snapshot_warehouse(), initial_rows)
    job(warehouse, delivery)
    first_run_rows = snapshot_warehouse()
    job(warehouse, delivery)
    assert_same_rows(snapshot_warehouse(), first_run_rows)
    assert len(first_run_rows) != len(initial_rows)


def test_loaded_expenses_have_unique_ids_and_matching_operators(
    spark, awkward, warehouse
):
    delivery = Delivery.read(spark, awkward, "consolidated_rows")
    existing_df = warehouse.expenses.read()
    with stopping_at("expenses"):
        loading.load_expenses(warehouse, delivery)
    assert_same_rows(
        collect_dicts(warehouse.operators.read()), read_rows(awkward, "operators")
    )
    rerun_df = loading.load_expenses(warehouse, delivery).rows
    assert_matches_sql(rerun_df, QUERIES["load_expenses"], awkward)
    loading.load_expenses(warehouse, delivery)
    inserted_df = warehouse.expenses.read().join(existing_df, "id", "left_anti")
    ids = collect_tuples(inserted_df.select("id"))
    assert len(set(ids)) == len(ids) == 2 * delivery.counts["accepted"]
    assert inserted_df.join(warehouse.operators.read(), "cnpj", "left_anti").isEmpty()


def test_load_supports_row_ids_across_full_int64_range(spark, tmp_path):
    row = {"cnpj": TAX_ID, "trimestre": "1", "ano": "2025"}
    ids = [-(2**63), 5, 2**63 - 1]
    rows = [
        row | {"row_id": row_id, "valor_despesas": str(i)}
        for i, row_id in enumerate(ids)
    ]
    work_dir = write_tables(tmp_path, {"consolidated_rows": rows[::-1]})
    warehouse = Warehouse(spark, work_dir)
    result = loading.load_expenses(
        warehouse, Delivery.read(spark, work_dir, "consolidated_rows")
    )
    assert sorted(row.source_id for row in result.rows.collect()) == ids
    loaded_df = warehouse.expenses.read().select("id", "valor_despesas")
    assert sorted(collect_tuples(loaded_df)) == [(1, 0), (2, 1), (3, 2)]


def test_interrupted_merge_delivery_recovers_on_rerun(spark, awkward, warehouse):
    with stopping_at("expense_totals"):
        loading.merge_delivery(warehouse, awkward)
    result = loading.merge_delivery(warehouse, awkward)
    expected = run_sql(awkward, sql_for(QUERIES["merge_delivery"])).drop_columns(
        "origin"
    )
    assert_same_rows(collect_dicts(result.rows.drop("origin")), expected.to_pylist())
    assert all(result.report[name]["accepted"] for name in warehouse.tables)


def test_load_counts_are_exact_after_task_retries(spark, awkward, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost, made up for the test")

    input_dfs = read_tables(
        spark, awkward, "registry_rows", "consolidated_rows", "aggregated_rows"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        flaky_dfs = [df.mapInArrow(fail_first_attempt, df.schema) for df in input_dfs]
        result = loading.load_all(Warehouse(spark, str(tmp_path)), *flaky_dfs)
    assert_matches_sql(result.rows, QUERIES["rebuild_database"], awkward)


def test_cascade_delete_removes_expenses_before_operators(spark, samples, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), samples)
    registry_df = read_table(spark, samples, "registry_rows")

    def get_row_counts():
        return [table.read().count() for table in warehouse.tables.values()]

    num_operators, num_expenses, num_totals = get_row_counts()
    cascade_rows = collect_dicts(QUERIES["cascade_delete_inactive"](spark, samples))
    deleted_operators, deleted_expenses = (
        sum(row[name] for row in cascade_rows)
        for name in ("deleted", "expenses_removed")
    )
    with stopping_at("operators"):
        loading.delete_inactive(warehouse, registry_df)
    assert deleted_expenses and get_row_counts() == [
        num_operators,
        num_expenses - deleted_expenses,
        num_totals,
    ]
    loading.delete_inactive(warehouse, registry_df)
    assert get_row_counts() == [
        num_operators - deleted_operators,
        num_expenses - deleted_expenses,
        num_totals,
    ]


def test_each_input_row_is_either_accepted_or_quarantined(spark, awkward, tmp_path):
    consolidated_df = read_table(spark, awkward, "consolidated_rows")
    result = loading.quarantine(consolidated_df, str(tmp_path))
    output_ids_df = result.rows.select("row_id").union(result.skipped.select("row_id"))
    assert sorted(collect_tuples(output_ids_df)) == sorted(
        collect_tuples(consolidated_df.select("row_id"))
    )
    assert result.report == {
        "accepted": result.rows.count(),
        "quarantined": result.skipped.count(),
    }


def test_failed_analysis_does_not_abort_report(spark, tmp_path):
    analyses = [
        Analysis("fails", lambda: inject_task_failure(spark.range(100)), "id"),
        Analysis("works", lambda: spark.range(4), "id"),
    ]
    result = publish_analyses(spark, analyses, str(tmp_path))
    assert collect_tuples(result.rows) == [(1, "fails", None, None), (2, "works", 4, 6)]
    assert result.report["failed"] == ["fails"]
    assert spark.read.parquet(f"{tmp_path}/works/*").count() == 4
