"""The ingestion job, and the readers that land archives and registry files as tables."""

import itertools
import math
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions.numbers import money_sum
from quarterlens.functions.periods import PERIOD
from quarterlens.operators import consolidation
from quarterlens.operators.joins import Lookup, lookup_join, skew_join
from quarterlens.operators.panels import union_all
from quarterlens.plans.ledger.jobs import publish_consolidated
from quarterlens.reporting import (
    JobResult,
    log_report,
    materialize_with_metrics,
    publish_report,
)
from quarterlens.schemas import INT, LONG, MONEY_SUM, TEXT, schema
from quarterlens.session import (
    run_concurrently,
    materialize,
    memoize,
    new_scratch_path,
    create_small_df,
)
from quarterlens.sources import archives as archive_files
from quarterlens.sources import listings, registry_files, unpack
from quarterlens.sources.csv_files import REGISTRY_CSV
from quarterlens.sources.outputs import publish_parquet
from quarterlens.sources.tables import read_tables
from quarterlens.sources.versioned import VersionedTable

PERIODS_PER_RUN = 3
# Checkpoint progress after roughly this many archives have been extracted per core.
ARCHIVES_PER_CORE = 64
PORTAL_TABLES = ("listing_pages", "archives", "registry_files")

# Archives are incompressible and unique, and each of these features would copy them in memory.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

# Checkpointed state of a processed archive: its totals per filer and its skipped members.
PROCESSED_ARCHIVES_SCHEMA = schema(
    url=TEXT,
    member=TEXT,
    problem=TEXT,
    filer_id=TEXT,
    filed_name=TEXT,
    records=LONG,
    amount=MONEY_SUM,
)
INGESTED_SCHEMA = schema(
    filer_id=TEXT,
    filed_name=TEXT,
    ano=INT,
    trimestre=TEXT,
    cnpj=TEXT,
    razao_social=TEXT,
    valor_despesas=MONEY_SUM,
)


def ingest(
    spark: SparkSession,
    source: str,
    output: str,
    periods: int = PERIODS_PER_RUN,
    memory: str | None = None,
) -> JobResult:
    """Consolidate the archives of the newest quarters into ``consolidated_rows.csv``.

    Each archive's sums are kept in the folder ``memory``, by default the output, so a restart or
    next quarter's run unpacks only the archives that are new or were unreadable. Nothing is
    written if too few periods are listed or no expense is found.
    """
    pages, archives, files = read_tables(spark, source, *PORTAL_TABLES)
    get_parsed_pages = memoize(lambda: materialize(listings.parse_portal_pages(pages)))
    checkpoint = VersionedTable(
        spark, f"{memory or output}/taken_in", PROCESSED_ARCHIVES_SCHEMA
    )
    ingested, id_map = run_concurrently(
        spark,
        lambda: _ingest_latest_archives(
            get_parsed_pages(), archives, checkpoint, periods
        ),
        lambda: build_current_id_map(get_parsed_pages(), files),
    )
    if "stopped" in ingested.report:
        return JobResult(
            create_small_df(spark, [], INGESTED_SCHEMA),
            log_report("ingest", ingested.report),
        )

    totals = (
        ingested.rows.filter(F.col("records") > 0)
        .groupBy("filer_id", "filed_name", *PERIOD)
        .agg(money_sum("amount").alias("valor_despesas"))
    )
    flagged = consolidation.flag_inconsistencies(
        consolidation.map_ids(totals, id_map.rows)
    )
    report = ingested.report | id_map.report | flagged.report
    result = JobResult(
        flagged.rows.select(*INGESTED_SCHEMA.names), report, ingested.skipped
    )
    return publish_consolidated(result, output, "ingest")


def build_current_id_map(pages: DataFrame, files: DataFrame) -> JobResult:
    """Map each registration number to the tax ID and name in its last registry record."""
    registry = _read_current_registry_files(pages, files, registry_files.id_map_entries)
    id_map = consolidation.build_id_map(registry.rows, F.struct("url", "record_no"))
    return replace(
        registry, rows=id_map.select("reg_ans", "cnpj", "razao_social", "url")
    )


def publish_registry(pages: DataFrame, files: DataFrame, output: str) -> JobResult:
    """Write the current registry files as one ``registry_rows.csv``, for the later stages."""
    registry = _read_current_registry_files(pages, files, registry_files.full_entries)
    sorted_rows = registry.rows.orderBy("url", "record_no")
    output_path = REGISTRY_CSV.write(sorted_rows, f"{output}/registry_rows.csv")
    report = registry.report | {"written_to": output_path}
    return replace(
        registry, report=publish_report(pages.sparkSession, output, "registry", report)
    )


def catalogue_archives(archives: DataFrame, output: str) -> JobResult:
    """List the data files of all archives; unreadable archives are skipped and reported."""
    entries, counts = publish_parquet(
        archive_files.catalogue_members(archives),
        f"{output}/archive_members",
        members=F.count("member"),
        unreadable_archives=F.count("problem"),
    )
    return JobResult(
        entries.filter(F.isnotnull("member")).drop("problem"),
        publish_report(archives.sparkSession, output, "catalogue_archives", counts),
        _filter_problem_entries(entries).select("url", "problem"),
    )


def land_expense_rows(
    archives: DataFrame, output: str, kinds: Collection[str] = unpack.DATA_KINDS
) -> JobResult:
    """Load archive members into one table; unreadable ones are skipped and reported."""
    result = _land_entries(
        archive_files.extract_expense_entries(archives, kinds), output
    )
    return replace(result, rows=result.rows.select(*archive_files.EXPENSE_COLUMNS))


def land_rows_in_any_encoding(archives: DataFrame, output: str) -> JobResult:
    """Load text members like `land_expense_rows`, detecting each member's encoding.

    Members with bytes that are invalid in that encoding are also skipped and reported.
    """
    read_options = archive_files.DEFAULT_READ_OPTIONS._replace(any_charset=True)
    entries = archive_files.extract_expense_entries(
        archives, unpack.TEXT_KINDS, read_options
    )
    undecodable_count = F.count_if(F.col("problem") == unpack.UNDECODABLE_MEMBER)
    return _land_entries(entries, output, undecodable_members=undecodable_count)


def land_registry(entries: DataFrame, output: str) -> JobResult:
    """Write the entries from a `quarterlens.sources.registry_files` reader to Parquet.

    ``registry_columns`` records each file's header, the columns selected from it, and the
    rejection reason, if any.
    """
    is_record = F.col("record_no") > 0
    entries, counts = publish_parquet(
        entries,
        f"{output}/registry_entries",
        records=F.count_if(is_record),
        files=F.count_if(~is_record),
        refused_files=F.count("problem"),
    )
    headers, _ = publish_parquet(
        entries.filter(~is_record).drop("record_no"), f"{output}/registry_columns"
    )
    return JobResult(
        entries.filter(is_record).drop("header", "problem"),
        publish_report(entries.sparkSession, output, "land_registry", counts),
        _filter_problem_entries(headers).select("url", "header", "problem"),
    )


def _land_entries(
    entries: DataFrame, output: str, **extra_metrics: Column
) -> JobResult:
    is_record = F.col("record_no") > 0
    entries, counts = publish_parquet(
        entries,
        f"{output}/expense_entries",
        expense_rows=F.count_if(is_record),
        **archive_files.problem_counts(),
        **extra_metrics,
    )
    return JobResult(
        entries.filter(is_record).drop("problem"),
        publish_report(entries.sparkSession, output, "land_expense_rows", counts),
        _filter_problem_entries(entries).select("url", "member", "problem"),
    )


def _read_current_registry_files(
    pages: DataFrame, files: DataFrame, reader: Callable[[DataFrame], DataFrame]
) -> JobResult:
    """Read the records of each portal's current registry file.

    Pages without a registry link and files missing required columns are skipped.
    """
    links, link_metrics = materialize_with_metrics(
        listings.registry_links(pages),
        pages_without_registry_link=F.count_if(F.isnull("url")),
    )
    entries, read_metrics = materialize_with_metrics(
        reader(lookup_join(files, links.select("url"), "url", "left_semi")),
        refused_registry_files=F.count("problem"),
    )
    pages_without_link = links.filter(F.isnull("url")).select(
        "page", F.lit("no registry link")
    )
    return JobResult(
        entries.filter(F.col("record_no") > 0).drop("header", "problem"),
        log_report("current_registry", link_metrics | read_metrics),
        _filter_problem_entries(entries)
        .select("url", "problem")
        .union(pages_without_link),
    )


def _ingest_latest_archives(
    pages: DataFrame, archives: DataFrame, checkpoint: VersionedTable, periods: int
) -> JobResult:
    """Return the `PROCESSED_ARCHIVES_SCHEMA` rows for the latest periods' archives.

    Unprocessed archives are extracted in batches, and each batch that contains expenses is
    checkpointed immediately.
    """
    listed_archives = materialize(listings.listed_archives(pages))
    processed = checkpoint.read()
    latest_periods = consolidation.get_latest_periods(listed_archives, periods)
    if len(latest_periods) < periods:
        return JobResult(
            processed.limit(0),
            {"periods": latest_periods, "stopped": "too few periods listed"},
        )

    target_archives = listed_archives.filter(
        consolidation.is_in_or_after_period(latest_periods[-1])
    )
    metrics = {
        "expense_rows": F.zeroifnull(F.sum("records")),
        **archive_files.problem_counts(),
    }
    result_dfs = []
    counts = Counter(dict.fromkeys(metrics, 0))

    if checkpoint.live_paths():
        reusable = processed.filter(
            ~F.col("problem").eqNullSafe(unpack.UNREADABLE_ARCHIVE)
        )
        reused, batch_counts = materialize_with_metrics(
            skew_join(reusable, target_archives, "url"), **metrics
        )
        result_dfs.append(reused)
        counts.update(batch_counts)
        target_archives = target_archives.join(
            reusable.select("url").distinct(), "url", "left_anti"
        )
    report = {"periods": latest_periods, "reused_expense_rows": counts["expense_rows"]}

    pending = Lookup.of(target_archives, archives=F.count("*"))
    batch_dfs = []
    for batch in _split_into_batches(
        pending.join_to(archives, "url", "left_semi"), pending.figures["archives"]
    ):
        batch_totals, batch_counts = materialize_with_metrics(
            archive_files.extract_expense_entries(batch)
            .groupBy("url", "member", "problem", "filer_id", "filed_name")
            .agg(
                F.count("amount").alias("records"), money_sum("amount").alias("amount")
            ),
            **metrics,
        )
        batch_dfs.append(batch_totals)
        counts.update(batch_counts)
        if batch_counts["expense_rows"]:
            checkpoint.append(batch_totals)
    result_dfs.append(pending.join_to(union_all(batch_dfs), "url"))

    if not counts["expense_rows"]:
        report["stopped"] = "no expense row was found"
    rows = union_all(result_dfs)
    return JobResult(
        rows,
        report | counts,
        _filter_problem_entries(rows).select("url", "member", "problem"),
    )


def _split_into_batches(archives: DataFrame, listed_count: int) -> Iterable[DataFrame]:
    """Split the available ``archives`` into one or more batches, based on ``listed_count``.

    Selecting each batch with a filter would rescan all archives per batch. Instead they are staged
    in small scratch files in a single scan, and each batch reads only its own files.
    """
    spark = archives.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_batches = math.ceil(listed_count / (num_cores * ARCHIVES_PER_CORE))
    if num_batches <= 1:
        return [archives]

    staging_path = new_scratch_path(spark, "waves")
    payloads = archives.select("url", "content")
    writer = payloads.write.options(
        **_PLAIN_PARQUET_OPTIONS, maxRecordsPerFile=math.ceil(ARCHIVES_PER_CORE)
    )
    writer.parquet(staging_path)
    read_parquet = spark.read.schema(payloads.schema).parquet
    staged = read_parquet(staging_path)
    if not staged.groupBy("url").count().filter("count > 1").isEmpty():
        # A restart skips every checkpointed URL, so rows with the same URL must share a batch.
        batch_id = F.pmod(F.xxhash64("url"), F.lit(num_batches))
        return (staged.filter(batch_id == index) for index in range(num_batches))
    files = sorted(staged.inputFiles())
    files_per_core = max(1, round(len(files) / (num_batches * num_cores)))
    return (
        read_parquet(*paths)
        for paths in itertools.batched(files, num_cores * files_per_core)
    )


def _filter_problem_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(F.isnotnull("problem"))
