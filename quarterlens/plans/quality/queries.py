"""Queries on ``consolidated_rows``, ``registry_rows`` and ``aggregated_rows``."""

from pyspark.sql import DataFrame, SparkSession

from quarterlens.functions import numbers
from quarterlens.operators import audits, enrichment, identity, validation
from quarterlens.operators.panels import union_all
from quarterlens.plans.quality import jobs
from quarterlens.reporting import alias_columns
from quarterlens.session import new_scratch_path
from quarterlens.sources.tables import read_table, read_tables


def validate_enrich_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Build the totals file by aggregating year-to-date values by legal name and registry state."""
    return jobs.transform(spark, folder, new_scratch_path(spark, "transform")).rows


def transform_with_registry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute totals by name and state, reading states directly from the raw registry files."""
    return jobs.transform_with_files(
        spark, folder, new_scratch_path(spark, "transform")
    ).rows


def flag_consolidated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each consolidated row's tax id, value and name are valid; no row is dropped."""
    consolidated = read_table(spark, folder, "consolidated_rows")
    flagged = jobs.flag(consolidated, new_scratch_path(spark, "flag")).rows
    return flagged.select("row_id", *validation.FLAG_COLUMNS)


def quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row of data quality metrics for the consolidated rows."""
    flagged = validation.add_validation_flags(
        read_table(spark, folder, "consolidated_rows")
    )
    return flagged.agg(*alias_columns(validation.quality_counts()))


def check_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each raw tax id string in the inputs and restore missing leading zeros."""
    source_dfs = read_tables(spark, folder, "registry_rows", "consolidated_rows")
    return validation.validate_tax_ids(
        union_all(df.select("cnpj") for df in source_dfs)
    )


def normalize_quarter_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each row's quarter to a file label and a number, and range-check its period."""
    return validation.normalize_periods(read_table(spark, folder, "consolidated_rows"))


def tax_ids_with_many_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find tax ids with multiple names, distinguishing spelling variants from real conflicts."""
    return validation.find_name_conflicts(
        read_table(spark, folder, "consolidated_rows")
    )


def enrich_with_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Add the regulator number, plan type and state to each consolidated row by tax id."""
    consolidated, registry = read_tables(
        spark, folder, "consolidated_rows", "registry_rows"
    )
    return enrichment.enrich(consolidated.drop("received_at"), registry)


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count consolidated rows with a registry match, and duplicate registry rows."""
    return enrichment.compute_registry_coverage(
        *read_tables(spark, folder, "consolidated_rows", "registry_rows")
    )


def registry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate registry keys and flag whether keep-first and keep-last results differ."""
    return audits.registry_duplicates(read_table(spark, folder, "registry_rows"))


def operator_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve tax ids linked by shared regulator numbers into a single business entity."""
    return identity.resolve_identity_groups(read_table(spark, folder, "registry_rows"))


def aggregated_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a totals file: overall metrics, top five operators and states."""
    totals = read_table(spark, folder, "aggregated_rows")
    typed_totals = totals.withColumn("total_despesas", numbers.number("total_despesas"))
    return enrichment.build_summary_panels(typed_totals, "row_id")


def export_and_reread_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the consolidated rows through a compressed CSV export."""
    consolidated = read_table(spark, folder, "consolidated_rows")
    return jobs.export(consolidated, new_scratch_path(spark, "export")).rows
