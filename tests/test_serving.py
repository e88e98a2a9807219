"""Tests that single-request reads match batch results and rejected requests are reported."""

import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarterlens import cli, schemas
from quarterlens.operators import directory, joins
from quarterlens.plans.serving import dashboard, jobs, queries
from quarterlens.plans.serving.dashboard import Dashboard
from quarterlens.session import create_small_df
from quarterlens.sources.tables import read_tables
from tests.awkward import TAX_IDS
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_tuples,
    write_table,
)


@pytest.fixture(scope="module")
def reads(spark, awkward):
    return Dashboard.open(spark, awkward)


def test_pagination_covers_full_listing_in_order(spark, awkward, reads, monkeypatch):
    def collect_operators(df):
        return collect_tuples(df.select("razao_social", "cnpj"))

    expected = collect_operators(
        queries.operator_directory_pages(spark, awkward).orderBy("page", "place")
    )
    monkeypatch.setattr(dashboard, "SHALLOW_ROWS", 10)
    pages = [reads.listing(page=page_number) for page_number in (1, 2, 3, 4)]
    assert [row for page in pages for row in collect_operators(page.rows)] == expected
    assert (pages[-1].total_items, pages[-1].total_pages) == (len(expected), 3)
    assert collect_operators(reads.listing(after=expected[6]).rows) == expected[7:17]


def test_listing_filters_by_search_term_and_state(awkward, reads):
    names = ("SAÚDE ÁGIL", "Saude Agil", "SAUDE AGIO")
    actual = collect_dicts(reads.listing("s.a_DE ag", uf=" sp", page_size=100).rows)
    expected = [
        row
        for row in read_rows(awkward, "operators")
        if row["uf"] == "SP" and row["razao_social"] in names
    ]
    assert expected and all(row in actual for row in expected)
    assert all(
        row["uf"] == "SP" and "de " in row["razao_social"].lower() for row in actual
    )


@pytest.mark.parametrize("asked", [{"page": 0}, {"page_size": 0}, {"page_size": 101}])
def test_listing_rejects_invalid_pagination(reads, asked):
    with pytest.raises(ValueError):
        reads.listing(**asked)


def test_detail_and_history_match_batch_results(spark, awkward, reads):
    for read_fn, query in (
        (reads.detail, queries.serve_operator_detail),
        (reads.history, queries.serve_operator_history),
    ):
        expected_df = query(spark, awkward).filter(f"cnpj = '{TAX_IDS[0]}'")
        expected_df = expected_df.drop("request_id", "found").distinct()
        assert_same_rows(
            collect_dicts(read_fn(" 00.000.000/0001-91")), collect_dicts(expected_df)
        )
        assert not expected_df.isEmpty() and read_fn("unknown").isEmpty()


def test_statistics_match_batch_results(spark, awkward, reads):
    assert_same_rows(
        collect_dicts(reads.statistics("./-")),
        collect_dicts(queries.dashboard_statistics(spark, awkward)),
    )
    panels_df = reads.statistics("SAÚDE")
    for panel, query, panel_columns, query_columns in [
        (
            "summary",
            queries.serve_searched_statistics,
            ["row_count", "total"],
            ["operator_count", "total"],
        ),
        ("top", queries.searched_top_operators, ["place", "cnpj"], ["place", "cnpj"]),
        (
            "state",
            queries.searched_state_totals,
            ["place", "total"],
            ["place", "total_despesas"],
        ),
    ]:
        expected = sorted(
            collect_tuples(
                query(spark, awkward).filter("term = 'SAÚDE'").select(query_columns)
            )
        )
        assert (
            sorted(
                collect_tuples(
                    panels_df.filter(f"panel = '{panel}'").select(panel_columns)
                )
            )
            == expected
            != []
        )


def test_every_request_is_served_or_reported_as_skipped(spark, awkward, tmp_path):
    requests_df, operators_df, expenses_df = read_tables(
        spark, awkward, "api_requests", "operators", "expenses"
    )
    results = {
        "list": jobs.serve_listings(requests_df, operators_df, str(tmp_path)),
        "history": jobs.serve_histories(
            requests_df, operators_df, expenses_df, str(tmp_path)
        ),
    }
    for route, result in results.items():
        request_ids, served_ids, skipped_ids = (
            set(collect_tuples(df.select("request_id")))
            for df in (
                requests_df.filter(f"route = '{route}'"),
                result.rows,
                result.skipped,
            )
        )
        assert skipped_ids == request_ids - served_ids
        assert list(result.report.values()) == [len(skipped_ids)]


def test_health_check_handles_missing_and_corrupt_tables(spark, tmp_path):
    write_table(tmp_path, "operators", [{"cnpj": "1"}])
    (tmp_path / "expenses.parquet").write_text(
        "deliberately not Parquet, made up for the test"
    )
    assert collect_tuples(queries.table_health_counts(spark, str(tmp_path))) == [
        ("operators", 1, "healthy"),
        ("expenses", None, "unhealthy"),
        ("expense_totals", None, "unhealthy"),
    ]


def test_corrupt_parquet_pages_and_type_mismatches_fail_health_check_and_serving(
    spark, tmp_path
):
    write_table(tmp_path, "operators", [])
    write_table(tmp_path, "expenses", ({"id": i, "cnpj": str(i)} for i in range(5_000)))
    # Corrupt the data pages but leave the footer intact, so a row count still succeeds.
    [part_file] = tmp_path.glob("expenses.parquet/*")
    part_file.write_bytes(
        part_file.read_bytes()[:100] + bytes(20_000) + part_file.read_bytes()[20_100:]
    )
    string_table = pa.table({name: ["1"] for name in schemas.EXPENSE_TOTALS.names})
    pq.write_table(string_table, tmp_path / "expense_totals.parquet")

    health = collect_tuples(queries.table_health_counts(spark, str(tmp_path)))
    assert [row[1:] for row in health] == [
        (0, "healthy"),
        (None, "unhealthy"),
        (None, "unhealthy"),
    ]
    assert (
        cli.main(["run", "serve", "--input", str(tmp_path), "--output", str(tmp_path)])
        == 1
    )
    report = json.loads((tmp_path / "reports" / "health.json").read_text())
    assert report["checked_at"] and [
        bool(t.get("cause")) for t in report["tables"]
    ] == [0, 1, 1]


def test_serving_job_writes_all_results_to_output_directory(spark, awkward, tmp_path):
    def read_request_ids(name: str) -> set[int]:
        return {
            row.request_id
            for row in spark.read.parquet(f"{tmp_path}/{name}/*").collect()
        }

    assert (
        cli.main(["run", "serve", "--input", awkward, "--output", str(tmp_path)]) == 0
    )
    requests = read_rows(awkward, "api_requests")
    rejected_ids = read_request_ids("refused_requests")
    for route in ("list", "detail", "history", "statistics"):
        request_ids = {row["request_id"] for row in requests if row["route"] == route}
        assert (
            set()
            < request_ids - rejected_ids
            <= read_request_ids(f"answers/{route}")
            <= request_ids
        )
    documents_df = spark.read.json(f"{tmp_path}/operator_documents/*")
    assert documents_df.filter("part = 1").count() == len(
        read_rows(awkward, "operators")
    )


def test_listing_ranks_only_ranges_covering_requested_pages(spark, monkeypatch):
    operators_df = spark.range(10_000).selectExpr(
        "string(id) cnpj", "'a' || (id + 10000) razao_social"
    )
    pages = [("a", 1), ("A1", 700), ("_", 1_429), ("a", 1_430)]
    request_log = [
        {"request_id": i, "route": "list", "busca": term, "page": page, "page_limit": 7}
        for i, (term, page) in enumerate(pages)
    ]
    ranked_row_counts = []
    original_join_to = joins.Lookup.join_to

    def spy_join_to(lookup, left, on, how="inner"):
        joined_df = original_join_to(lookup, left, on, how)
        ranked_row_counts.extend([joined_df.count()] if "stretch" in on else [])
        return joined_df

    monkeypatch.setattr(joins.Lookup, "join_to", spy_join_to)
    requests_df = directory.parse_listing_requests(
        create_small_df(spark, request_log, schemas.API_REQUESTS)
    )
    responses_df = directory.aggregate_page_contents(
        directory.build_listing_responses(
            requests_df, operators_df.to(schemas.OPERATORS)
        )
    )
    assert sorted(collect_tuples(responses_df)) == [
        (i, 10_000, 1_429, [str(n) for n in range(10_000)[7 * page - 7 : 7 * page]])
        for i, (_, page) in enumerate(pages)
    ]
    assert 0 < sum(ranked_row_counts) < 700


def test_dashboard_falls_back_to_name_and_state_from_totals(spark):
    operators = [
        {"cnpj": "1", "razao_social": "Novo"},
        {"cnpj": "2", "razao_social": "B", "uf": "RJ"},
    ]
    filings = [
        ("1", "Velho", "SP", 30),
        ("2", "B", "SP", 20),
        (None, "Velho Solto", "AM", 40),
    ]
    totals = [
        {
            "id": i,
            "cnpj": cnpj,
            "razao_social": name,
            "uf": uf,
            "total_despesas": Decimal(total),
        }
        for i, (cnpj, name, uf, total) in enumerate(filings)
    ]
    tables = zip(
        (operators, [], totals), map(schemas.TABLES.get, schemas.STORED_TABLES)
    )
    sample_dashboard = Dashboard(*(create_small_df(spark, *table) for table in tables))

    def collect_panels(term):
        df = sample_dashboard.statistics(term).orderBy("panel", "place")
        return collect_tuples(df.select("panel", "razao_social", "uf", "total"))

    assert collect_panels(None)[:4] == [
        ("state", None, "AM", 40),
        ("state", None, "SP", 30),
        ("state", None, "RJ", 20),
        ("summary", None, None, 90),
    ]
    # A former name still matches its totals rows but no operator, so the summary total is zero.
    assert collect_panels("velho")[2:] == [
        ("summary", None, None, 0),
        ("top", "Velho Solto", "AM", 40),
        ("top", "Novo", "SP", 30),
    ]
