import csv
import gzip
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarterlens import schemas
from quarterlens.catalog import QUERIES
from quarterlens.crosscheck import sql_for
from quarterlens.plans.intake import jobs
from quarterlens.plans.loading.refresh import refresh_from_archives
from quarterlens.session import create_small_df
from quarterlens.sources import archives, encodings, listings, registry_files, unpack
from quarterlens.sources.tables import read_table, read_tables
from tests import portal
from tests.intake_model import IntakeReferenceModel
from tests.portal import (
    ACCOUNTING_HEADER,
    BASE_URL,
    build_portal_tables,
    build_workbook,
    build_zip,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    stopping_at,
    collect_tuples,
    write_tables,
)

MODELLED_QUERIES = [name for name in QUERIES if hasattr(IntakeReferenceModel, name)]


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("site"), build_portal_tables())


@pytest.fixture(scope="module")
def garbled(tmp_path_factory):
    """Write synthetic archives with random text and randomly corrupted bytes for fuzz tests."""
    rng = random.Random(1)
    tokens = [*'1;;;"""\n\n\r,\0 é', "41", "\r\n"]
    rows = []
    for i in range(600):
        text = "cnpj;operadora;valor\n" + "".join(rng.choices(tokens, k=60))
        content = bytearray(
            build_zip(("a.csv", text.encode(rng.choice(["utf-8", "latin-1"]))))
        )
        if i % 2:
            content[rng.randrange(len(content))] = rng.randrange(256)
        rows.append({"url": str(i), "content": bytes(content)})
    return write_tables(
        tmp_path_factory.mktemp("garbled"), build_portal_tables() | {"archives": rows}
    )


@pytest.fixture(scope="module", params=["samples", "site"])
def modelled(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, IntakeReferenceModel(data_dir)


@pytest.mark.parametrize("name", MODELLED_QUERIES)
def test_query_matches_reference_model(spark, modelled, name):
    data_dir, model = modelled
    expected = list(getattr(model, name)())
    assert expected
    assert_same_rows(collect_dicts(QUERIES[name](spark, data_dir)), expected)


@pytest.mark.parametrize(
    "name", ["read_expense_members", "detect_member_layouts", "skipped_archive_files"]
)
def test_query_matches_reference_model_on_corrupt_archives(spark, garbled, name):
    assert_same_rows(
        collect_dicts(QUERIES[name](spark, garbled)),
        getattr(IntakeReferenceModel(garbled), name)(),
    )


def test_ragged_csv_preserves_record_numbers(spark, site):
    df = QUERIES["read_expense_members"](spark, site).filter(
        "member = 'deep/er/ragged.CSV'"
    )
    assert sorted(collect_tuples(df.select("record_no", "filer_id", "amount"))) == [
        (1, "000001", Decimal("1.50")),
        (2, "000001", Decimal("1.50")),
        (3, "000002", Decimal("2.01")),
        (4, "000001", Decimal("-3.00")),
        (6, "000003", 0),
        (11, "000004", 0),
    ]


def fetched(spark, *members):
    return create_small_df(
        spark, [{"url": "u", "content": build_zip(*members)}], schemas.ARCHIVES
    )


def test_streamed_members_preserve_record_numbers_across_blocks(
    spark, garbled, monkeypatch
):
    monkeypatch.setattr(unpack, "BLOCK_CHARACTERS", 7)
    monkeypatch.setattr(unpack, "_KEPT_BYTES", 0)
    df = QUERIES["read_expense_members"](spark, garbled)
    assert_same_rows(
        collect_dicts(df), IntakeReferenceModel(garbled).read_expense_members()
    )


def test_large_member_is_parsed_across_multiple_partitions(spark):
    body = "".join(
        f'\n"{n:06d}";411;"line\nbreak {n**3}";{n},00' for n in range(1, 200_001)
    )
    entries_df = archives.extract_expense_entries(
        fetched(spark, ("large.csv", ACCOUNTING_HEADER + body))
    )
    valid_df = entries_df.filter(
        "record_no = amount AND filer_id = lpad(record_no, 6, '0')"
    )
    partition_sizes = [
        size for _, size in valid_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 150_000


def test_members_are_decoded_with_detected_encoding(spark, tmp_path):
    text = "cnpj;operadora;valor\r\n1;Saúde e Ação;2,5"
    charsets = "utf-8 utf-16le utf-16be".split()
    members = [
        (f"{name}.csv", text.encode(name))
        for name in (*charsets, "windows-1252", "cp850")
    ]
    members += [(f"{name}.txt", f"\ufeff{text}".encode(name)) for name in charsets]
    # Deliberately corrupted: a truncated UTF-16 code unit and a byte undefined in Windows-1252.
    members += [
        ("a.csv", text.encode("utf-16le")[:-1]),
        ("b.csv", text.encode("cp1252") + b"\x81"),
    ]
    result = jobs.land_rows_in_any_encoding(fetched(spark, *members), str(tmp_path))
    assert sorted(
        collect_tuples(result.rows.select("member", "encoding", "filed_name", "amount"))
    ) == [(name, name[:-4], "Saúde e Ação", 2.5) for name, _ in sorted(members[:-2])]
    assert result.report["undecodable_members"] == result.skipped.count() == 2


def test_interrupted_ingest_resumes_from_completed_batches(
    spark, samples, tmp_path, monkeypatch
):
    baseline = jobs.ingest(spark, samples, f"{tmp_path}/whole")
    monkeypatch.setattr(
        jobs, "ARCHIVES_PER_CORE", 16 / spark.sparkContext.defaultParallelism
    )
    with stopping_at("taken_in", after=1):
        jobs.ingest(spark, samples, str(tmp_path))
    resumed = jobs.ingest(spark, samples, str(tmp_path))
    assert 0 < resumed.report["reused_expense_rows"] < baseline.report["expense_rows"]
    assert_same_rows(collect_dicts(resumed.rows), collect_dicts(baseline.rows))


def test_batched_ingest_reads_each_input_row_once(
    spark, samples, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        jobs, "ARCHIVES_PER_CORE", 16 / spark.sparkContext.defaultParallelism
    )
    tables = read_tables(spark, samples, *jobs.PORTAL_TABLES)
    accumulators = [spark.sparkContext.accumulator(0) for _ in tables]

    def track_reads(df, rows_read):
        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(
        jobs, "read_tables", lambda *_: map(track_reads, tables, accumulators)
    )
    result = jobs.ingest(spark, samples, str(tmp_path))
    assert_same_rows(
        collect_dicts(result.rows),
        IntakeReferenceModel(samples).ingest_latest_quarters(),
    )
    assert len(list((tmp_path / "taken_in").iterdir())) > 1
    assert [rows_read.value for rows_read in accumulators] == [
        df.count() for df in tables
    ]


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_batching_preserves_results_for_missing_malformed_or_duplicate_archives(
    spark, tmp_path, monkeypatch, copies
):
    tables = build_portal_tables()
    data_dir = write_tables(
        tmp_path, tables | {"archives": tables["archives"] * copies}
    )
    baseline = jobs.ingest(spark, data_dir, f"{tmp_path}/whole")
    monkeypatch.setattr(
        jobs, "ARCHIVES_PER_CORE", 4 / spark.sparkContext.defaultParallelism
    )
    batched = jobs.ingest(spark, data_dir, f"{tmp_path}/waves")
    assert_same_rows(collect_dicts(batched.rows), collect_dicts(baseline.rows))
    assert batched.report | {"written_to": None} == baseline.report | {
        "written_to": None
    }


@pytest.mark.parametrize(
    "links_of", [listings.listed_archives, listings.registry_links]
)
def test_parsed_and_raw_pages_yield_same_links_with_nulls_and_duplicates(
    spark, links_of
):
    rows = build_portal_tables()["listing_pages"] * 2
    rows += [{"html": '<a href="a.csv">'}, {"url": f"{BASE_URL}/cadastro/"}]
    pages_df = create_small_df(spark, rows, schemas.LISTING_PAGES)
    parsed_df = listings.parse_portal_pages(pages_df)
    assert_same_rows(
        collect_dicts(links_of(parsed_df)), collect_dicts(links_of(pages_df))
    )


def test_ingest_writes_consolidated_csv_and_reports_metrics(spark, site, tmp_path):
    result = jobs.ingest(spark, site, str(tmp_path))

    records = []
    for part_path in Path(result.report["written_to"]).glob("*.csv.gz"):
        with gzip.open(part_path, "rt", encoding="utf-8", newline="") as csv_file:
            header, *body = csv.reader(csv_file)
        assert header == ["CNPJ", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas"]
        records += body
    assert len(records) == result.rows.count() == result.report["rows"]
    assert ["00000000000191", "Last", "3T", "2024", "10.00"] in records
    assert result.report["periods"] == [(2025, 1), (2024, 4), (2024, 3)]
    assert result.report["unreadable_archives"] == 4
    assert result.report["unreadable_spreadsheets"] == 1
    assert result.report["members_of_unknown_layout"] == 4
    assert result.report["empty_names"] == 1
    assert result.skipped.count() == 9


def test_restarted_ingest_reuses_archives_and_retries_unreadable_ones(
    spark, site, tmp_path
):
    output_dir = str(tmp_path / "output")
    first_run = jobs.ingest(spark, site, output_dir)
    rerun = jobs.ingest(spark, site, output_dir)
    assert_same_rows(collect_dicts(rerun.rows), collect_dicts(first_run.rows))
    assert first_run.report["reused_expense_rows"] == 0
    assert rerun.report["reused_expense_rows"] == first_run.report["expense_rows"]

    # The source now has only the refetched archive, so the others must be reused from earlier runs.
    refetched = build_zip(("a.csv", f"{ACCOUNTING_HEADER}\n000009;41;a;5,00"))
    archive_rows = [
        {"url": f"{BASE_URL}/contabil/2025/cut_1T2025.zip", "content": refetched}
    ]
    retry_dir = write_tables(
        tmp_path / "later", build_portal_tables() | {"archives": archive_rows}
    )
    added = set(collect_tuples(jobs.ingest(spark, retry_dir, output_dir).rows)) ^ set(
        collect_tuples(first_run.rows)
    )
    assert added == {
        ("000009", "Operadora 000009", 2025, "1T", "000009", "Operadora 000009", 5)
    }


@pytest.mark.parametrize(("periods", "changes"), [(9, {}), (3, {"archives": []})])
def test_ingest_writes_nothing_without_enough_periods_or_rows(
    spark, tmp_path, periods, changes
):
    data_dir = write_tables(tmp_path / "source", build_portal_tables() | changes)
    result = jobs.ingest(spark, data_dir, str(tmp_path / "output"), periods)
    assert result.rows.collect() == [] and "stopped" in result.report
    assert not (tmp_path / "output").exists()


def test_ingest_reads_local_portal_mirror(spark, site, tmp_path):
    pages = {
        f"{path}index.html": (html or "").encode()
        for path, html in portal.LISTING_PAGES.items()
    }
    for path, content in (
        pages | portal.build_archives() | portal.registry_files()
    ).items():
        target = tmp_path / "portal" / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content or b"")
    ingest = QUERIES["ingest_latest_quarters"]
    assert_same_rows(
        collect_dicts(ingest(spark, str(tmp_path))), collect_dicts(ingest(spark, site))
    )


def test_id_map_reports_skipped_pages_and_files(spark, site):
    result = jobs.build_current_id_map(
        *read_tables(spark, site, "listing_pages", "registry_files")
    )
    assert sorted(collect_tuples(result.skipped)) == [
        (f"{BASE_URL}/failed/cadastro/", "no registry link"),
        (f"{BASE_URL}/narrow/cadastro/narrow.csv", "missing columns"),
    ]


def test_registry_reader_reports_column_mapping_and_rejected_files(
    spark, site, tmp_path
):
    entries_df = registry_files.parse_operator_entries(
        read_table(spark, site, "registry_files")
    )
    result = jobs.land_registry(entries_df, str(tmp_path))
    rejected = {
        url.removeprefix(BASE_URL): rest
        for url, *rest in collect_tuples(result.skipped)
    }
    assert rejected["/narrow/cadastro/narrow.csv"] == [
        ["reg_ans", "cnpj"],
        "missing columns",
    ]
    assert rejected["/mirror/cadastro/latin.csv"][1] == "not UTF-8"
    assert rejected["/cadastro/null.csv"] == [[], "empty"]
    mapping_df = spark.read.parquet(f"{tmp_path}/registry_columns/*").filter(
        "url LIKE '%old.csv'"
    )
    assert collect_tuples(mapping_df.select(*registry_files.LOAD_COLUMNS)) == [
        ("a", " CNPJ ", "RAZAO_SOCIAL", "e", "UF ")
    ]


def test_spreadsheet_has_no_row_limit_and_is_rejected_if_truncated(spark):
    header = "".join(
        f'<c t="inlineStr"><is><t>{name}</t></is></c>'
        for name in ("cnpj", "operadora", "valor")
    )
    rows_xml = (
        f"<row>{header}</row>" + "<row><c><v>1</v></c><c/><c><v>2</v></c></row>" * 1_500
    )
    rows_xml += '<row r="5000000"><c><v>1</v></c><c/><c><v>7</v></c></row>'
    members = ("whole.xlsx", build_workbook(rows_xml)), (
        "cut.xlsx",
        build_workbook(rows_xml + "<row>"),
    )
    entries_df = archives.extract_expense_entries(fetched(spark, *members))
    assert sorted(
        collect_tuples(entries_df.groupBy("member", "problem").sum("amount"))
    ) == [
        ("cut.xlsx", "unreadable spreadsheet", None),
        ("whole.xlsx", None, 3_007),
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ('<a href="?a&copy=1&amp">', ["?a&copy=1&"]),
        ('<a href="x"><!-- <a href="y">', ["x"]),
        ('<a href=" it\'s "><a hreflang=en href=a=b>', [" it's ", "a=b"]),
        ("<a " + "x='1' " * 20_000 + "href=z>" + "<a b " * 50_000, ["z"]),
        (
            f'<a href="&#{"9" * 5_000};&#x{"0" * 5_000}41;&#{"0" * 5_000}66">',
            ["\ufffdAB"],
        ),
    ],
    ids=[
        "query string",
        "open comment",
        "spaces and equals",
        "huge tags",
        "huge references",
    ],
)
def test_link_extraction_matches_browser_parsing(spark, html, expected):
    pages_df = create_small_df(
        spark, [{"url": "u", "html": html}], schemas.LISTING_PAGES
    )
    links = listings.extract_links(pages_df).orderBy("place").collect()
    assert [link.href for link in links] == expected


def test_encoding_is_detected_from_prefix_and_validated_on_full_file(spark):
    text = "razão;ação\nSAÚDE MÉDICA;não há opção\n"
    charsets = "utf-8 utf-8-sig utf-16 utf-16-le utf-16-be utf-32 latin-1 cp850 mac-roman".split()
    cases = {name: (text.encode(name), name, True) for name in charsets}
    padding = b"a" * (encodings.HEAD_BYTES - 1)
    cases |= {
        "quotes": (f"“{text}”".encode("cp1252"), "windows-1252", True),
        "empty": (b"", "utf-8", True),
        "letter cut by the head": (padding + "ção".encode(), "utf-8", True),
        "accents only past the head": (
            padding + "ação".encode("latin-1"),
            "utf-8",
            False,
        ),
    }
    zip_bytes = build_zip(
        *((f"{name}.csv", content) for name, (content, _, _) in cases.items())
    )
    registry_file_rows = [
        {"url": f"{name}.csv", "content": content}
        for name, (content, _, _) in cases.items()
    ]
    files_df = encodings.sample_text_files(
        create_small_df(spark, [{"url": "u", "content": zip_bytes}], schemas.ARCHIVES),
        create_small_df(
            spark, [*registry_file_rows, {"url": "null"}], schemas.REGISTRY_FILES
        ),
    )
    guesses = encodings.guess_encodings(files_df).collect()
    assert len(guesses) == 2 * len(cases)
    for guess in guesses:
        name = (guess.member or guess.url).removesuffix(".csv")
        assert (guess.encoding, guess.confirmed) == cases[name][1:], name
        assert 0.5 <= guess.confidence <= 1


def test_refresh_from_portal_reuses_archives_across_runs(spark, site, tmp_path):
    # Filers with this tax ID get the state from its first registry record, with one row per name.
    max_by_name = {}
    for row in IntakeReferenceModel(site).ingest_latest_quarters():
        if row["cnpj"] == "00000000000191":
            name = row["razao_social"]
            max_by_name[name] = max(max_by_name.get(name, 0), row["valor_despesas"])

    first_run, rerun = (
        refresh_from_archives(spark, site, str(tmp_path)) for _ in range(2)
    )
    assert (
        collect_tuples(first_run.rows)
        == collect_tuples(rerun.rows)
        == [("SP", max_by_name["Last"], 1, 1, 4)]
    )
    assert (
        rerun.report["ingest"]["reused_expense_rows"]
        == first_run.report["ingest"]["expense_rows"]
    )
    assert sorted(collect_tuples(read_table(spark, str(tmp_path), "operators"))) == [
        ("00000000000191", "000001", "Last", "M", "SP"),
        ("11444777000161", "000002", "Second", None, None),
    ]


def test_refresh_from_sample_portals_matches_reference_model(spark, samples, tmp_path):
    result = refresh_from_archives(spark, samples, f"{tmp_path}/output")
    consolidated = [
        {column: str(value) for column, value in row.items()} | {"row_id": i}
        for i, row in enumerate(IntakeReferenceModel(samples).ingest_latest_quarters())
    ]
    registry = collect_dicts(
        read_table(spark, f"{tmp_path}/output/runs/000001", "registry_rows")
    )
    data_dir = write_tables(
        tmp_path, {"consolidated_rows": consolidated, "registry_rows": registry}
    )
    expected = Counter()
    for row in run_sql(
        data_dir, sql_for(QUERIES["validate_enrich_aggregate"])
    ).to_pylist():
        if (
            len(state := row["uf"].strip().upper()) <= 2
            and len(row["razao_social"].strip()) <= 255
        ):
            expected[state] += row["total_despesas"]
    totals = {row.uf: float(row.total_despesas) for row in result.rows.collect()}
    assert len(totals) > 10 and totals == pytest.approx(dict(expected))
