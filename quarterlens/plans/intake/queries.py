"""Queries on ``listing_pages``, ``archives`` and ``registry_files``."""

from pyspark.sql import DataFrame, SparkSession

from quarterlens.plans.intake import jobs
from quarterlens.session import new_scratch_path
from quarterlens.sources import archives, encodings, listings, registry_files, unpack
from quarterlens.sources.tables import read_table, read_tables


def ingest_latest_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Return expenses per filer from the latest three quarters' archives, with tax id and name."""
    return jobs.ingest(spark, folder, new_scratch_path(spark, "ingest")).rows


def listing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract links from listing pages, flagging year folders and each page's first CSV file."""
    return listings.extract_links(read_table(spark, folder, "listing_pages"))


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List available archives, ranked newest first by the period parsed from their names."""
    pages = read_table(spark, folder, "listing_pages")
    return listings.rank_periods(listings.listed_archives(pages))


def pending_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Find listed archives that need downloading because they are missing, empty or corrupt."""
    pages, archives_df = read_tables(spark, folder, "listing_pages", "archives")
    return archives.find_pending(listings.listed_archives(pages), archives_df)


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the data files in each archive with their size, checksum and encoding."""
    archives_df = read_table(spark, folder, "archives")
    return jobs.catalogue_archives(
        archives_df, new_scratch_path(spark, "catalogue")
    ).rows


def detect_member_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each text member's delimiter, layout, column mapping and malformed records."""
    return archives.member_layouts(read_table(spark, folder, "archives"))


def read_expense_members(spark: SparkSession, folder: str) -> DataFrame:
    """Read expense rows from UTF-8 or Latin-1 text members with any delimiter and layout."""
    archives_df = read_table(spark, folder, "archives")
    output = new_scratch_path(spark, "members")
    return jobs.land_expense_rows(archives_df, output, unpack.TEXT_KINDS).rows


def read_members_any_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Read expense rows and their encoding from text members, including UTF-16, Windows and DOS."""
    archives_df = read_table(spark, folder, "archives")
    output = new_scratch_path(spark, "members")
    return jobs.land_rows_in_any_encoding(archives_df, output).rows


def read_spreadsheet_members(spark: SparkSession, folder: str) -> DataFrame:
    """Read expense rows from the first sheet of each spreadsheet member."""
    archives_df = read_table(spark, folder, "archives")
    output = new_scratch_path(spark, "members")
    return jobs.land_expense_rows(archives_df, output, unpack.SPREADSHEET_KINDS).rows


def skipped_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List unreadable archives and members with the reason, so they can be requested again."""
    return archives.find_skipped_files(read_table(spark, folder, "archives"))


def registry_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each regulator id to the tax id and name of its last record in the current registry."""
    return jobs.build_current_id_map(
        *read_tables(spark, folder, "listing_pages", "registry_files")
    ).rows


def read_registry_by_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four enrichment fields from all registry files, resolving header aliases."""
    entries = registry_files.parse_enrichment_entries(
        read_table(spark, folder, "registry_files")
    )
    return jobs.land_registry(entries, new_scratch_path(spark, "registry")).rows


def read_registry_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Read operator fields from all registry files by exact header, falling back to position."""
    entries = registry_files.parse_operator_entries(
        read_table(spark, folder, "registry_files")
    )
    return jobs.land_registry(entries, new_scratch_path(spark, "registry")).rows


def guess_file_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each text file's encoding from its first bytes and validate it on the full file."""
    archives_df, registry_df = read_tables(spark, folder, "archives", "registry_files")
    return encodings.guess_encodings(
        encodings.sample_text_files(archives_df, registry_df)
    )
