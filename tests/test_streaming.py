"""Tests that streaming output is unaffected by arrival order, batching, restarts and replays."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarterlens import cli, session
from quarterlens.plans.loading.queries import quarantine_expense_rows
from quarterlens.sources.tables import read_tables
from quarterlens.sources.versioned import CompactingTable, Versions
from quarterlens.streaming import jobs, queries
from quarterlens.streaming.flow import read_table_stream
from tests.intake_model import IntakeReferenceModel
from tests.portal import build_portal_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    read_rows,
    stopping_at,
    write_table,
    write_tables,
)


@pytest.fixture(autouse=True)
def early_merges(monkeypatch):
    """Lower the compaction threshold so that three micro-batches trigger a compaction."""
    monkeypatch.setattr(CompactingTable, "MERGE_AT", 3)


def stream_with_restarts(
    spark, stream_name: str, input_dir: str, work_dir: Path, fail_at_table: str
):
    """Stream a table's rows in random order across three files, simulating two job failures."""
    job, table, *static_tables = cli.STREAMS[stream_name]
    rows = read_rows(input_dir, table)
    random.Random(1).shuffle(rows)

    def process_available_files():
        stream_df = read_table_stream(spark, str(work_dir), table, files_per_batch=1)
        return job(
            stream_df,
            *read_tables(spark, input_dir, *static_tables),
            str(work_dir / "output"),
        ).catch_up()

    write_table(work_dir, table, rows[0::3], part="0")
    process_available_files()
    write_table(work_dir, table, rows[1::3], part="1")
    with stopping_at(fail_at_table):
        process_available_files()
    process_available_files()

    # Delete the second batch's commit log entry to simulate a failure after all of its writes.
    for commit_file in work_dir.glob("output/progress/*/commits/*1*"):
        commit_file.unlink()
    write_table(work_dir, table, rows[2::3], part="2")
    os.utime(work_dir / f"{table}.parquet" / "part-2.parquet", (1e9, 1e9))
    return process_available_files()


def read_live_versions(spark, path: Path):
    return spark.read.parquet(*Versions(spark, str(path)).live())


def test_expense_upsert_quarantines_each_invalid_row_once(spark, awkward, tmp_path):
    merged_df = stream_with_restarts(
        spark, "expense-upsert", awkward, tmp_path, "merged_expenses"
    )
    assert_matches_sql(merged_df, queries.stream_expense_upsert, awkward)
    quarantined_df = read_live_versions(
        spark, tmp_path / "output" / "refused_rows"
    ).drop("received_at")
    assert_matches_sql(quarantined_df, quarantine_expense_rows, awkward)


def test_each_archive_is_ingested_exactly_once(spark, tmp_path):
    portal_dir = write_tables(tmp_path / "site", build_portal_tables())
    model = IntakeReferenceModel(portal_dir)
    intake_log_df = stream_with_restarts(
        spark, "archive-intake", portal_dir, tmp_path, "intake_log"
    )
    assert_same_rows(collect_dicts(intake_log_df), model.stream_archive_intake())
    assert_same_rows(
        collect_dicts(
            read_live_versions(spark, tmp_path / "output" / "archive_expenses")
        ),
        model.expenses,
    )


def test_lines_are_deduplicated_and_compacted_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", 200)
    for part, num_lines in enumerate([1_000, 2_000, 4_000]):
        ids = [*range(num_lines), *range(0, num_lines, 3)]
        lines = [{"line_id": n, "descricao": f"line {n}"} for n in ids]
        write_table(tmp_path, "ledger_lines", lines, part=str(part))
        stream_df = read_table_stream(spark, str(tmp_path), "ledger_lines")
        landed_df = jobs.land_lines_once(stream_df, f"{tmp_path}/output").catch_up()
        rows = landed_df.select("line_id", "descricao").collect()
        assert sorted(rows) == [(n, f"line {n}") for n in range(num_lines)]
        file_row_counts = landed_df.groupBy(F.input_file_name()).count().collect()
        assert max(row["count"] for row in file_row_counts) <= 300
    assert len(Versions(spark, f"{tmp_path}/output/landed_lines").live()) == 1


def test_run_without_new_files_writes_nothing(spark, awkward, tmp_path):
    command = ["stream", "ledger-totals", "--input", awkward, "--output", str(tmp_path)]
    for _ in range(2):
        assert cli.main(command) == 0
    assert len(list((tmp_path / "ledger_totals").iterdir())) == 1


def test_running_stream_processes_new_files_and_totals_can_decrease(spark, tmp_path):
    line = {"reg_ans": "1", "ano": 2025, "trimestre": 1, "cd_conta_contabil": "41"}
    write_table(tmp_path, "ledger_lines", [line | {"vl_saldo_final": "10,00"}])
    write_table(
        tmp_path / "later",
        "ledger_lines",
        [line | {"vl_saldo_final": "-4,00"}],
        part="1",
    )
    flow = jobs.ledger_totals(
        read_table_stream(spark, str(tmp_path), "ledger_lines"), f"{tmp_path}/output"
    )
    query = flow.keep_running("100 milliseconds")
    try:
        query.processAllAvailable()
        new_file = "ledger_lines.parquet/part-1.parquet"
        (tmp_path / new_file).hardlink_to(tmp_path / "later" / new_file)
        # Wait twice: the first call may return after a listing that began before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        (row.valor_despesas, row.line_count) for row in flow.table.read().collect()
    ] == [(6, 2)]
