"""The transformation job: validate, enrich, aggregate and publish the totals file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions import numbers
from quarterlens.operators import enrichment, validation
from quarterlens.plans.intake.jobs import land_registry
from quarterlens.reporting import JobResult, materialize_with_metrics, publish_report
from quarterlens.schemas import MONEY_SUM
from quarterlens.session import run_concurrently
from quarterlens.sources import registry_files
from quarterlens.sources.csv_files import NUMBERED_CONSOLIDATED_CSV, TOTALS_CSV
from quarterlens.sources.outputs import publish_parquet
from quarterlens.sources.tables import read_delivery, read_table


def transform(spark: SparkSession, source: str, output: str) -> JobResult:
    """Run `aggregate` on the two input datasets in ``source``; fail if either is missing."""
    consolidated = read_delivery(spark, source, "consolidated_rows")
    return aggregate(
        consolidated, read_delivery(spark, source, "registry_rows"), output
    )


def transform_with_files(spark: SparkSession, source: str, output: str) -> JobResult:
    """Like `transform`, but build the registry from all raw registry files in ``source``.

    Files with too few recognized headers are skipped and reported with their actual headers.
    """
    consolidated = read_delivery(spark, source, "consolidated_rows")
    entries = registry_files.parse_enrichment_entries(
        read_table(spark, source, "registry_files")
    )
    landed = land_registry(entries, output)
    totals = aggregate(
        consolidated, registry_files.to_registry_rows(landed.rows), output
    )
    return JobResult(totals.rows, landed.report | totals.report, landed.skipped)


def aggregate(
    consolidated: DataFrame, registry: DataFrame, output: str, exact_cents: bool = False
) -> JobResult:
    """Write the totals per name and state to ``aggregated_rows.csv``, the greatest first.

    Invalid rows are counted but not dropped. The quality and match counts ride along in the one
    pass over the rows. Values are unrounded doubles or, with ``exact_cents``, decimals.
    """
    spark = consolidated.sparkSession
    value_column = "valor_despesas"
    value = (
        numbers.money(value_column, MONEY_SUM)
        if exact_cents
        else numbers.number(value_column)
    )
    counts = {
        **validation.quality_counts(),
        "with_registry": F.count_if("has_registry"),
    }
    enriched = enrichment.enrich(
        validation.add_validation_flags(consolidated), registry
    )
    (groups, report), duplicate_counts = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            enrichment.group_by_name_and_state(enriched, value, **counts),
            **{name: F.coalesce(F.sum(name), F.lit(0)) for name in counts},
        ),
        enrichment.count_registry_duplicates(registry).first,
    )
    totals = enrichment.totals(groups)
    group_keys = ("razao_social", "uf")
    sorted_totals = totals.orderBy(F.desc("total_despesas"), *group_keys)
    csv_path, panels = run_concurrently(
        spark,
        lambda: TOTALS_CSV.write(sorted_totals, f"{output}/aggregated_rows.csv"),
        enrichment.build_summary_panels(totals, *group_keys).collect,
    )
    row_count = report["total_rows"]
    report |= {
        "with_registry_pct": (
            100 * report["with_registry"] / row_count if row_count else None
        ),
        **duplicate_counts.asDict(),
        "summary": [row.asDict() for row in panels],
        "written_to": csv_path,
    }
    return JobResult(totals, publish_report(spark, output, "aggregate", report))


def flag(consolidated: DataFrame, output: str) -> JobResult:
    """Write every consolidated row with its validation flags to ``flagged_rows``."""
    flagged, counts = publish_parquet(
        validation.add_validation_flags(consolidated),
        f"{output}/flagged_rows",
        **validation.quality_counts(),
    )
    return JobResult(
        flagged, publish_report(consolidated.sparkSession, output, "flag", counts)
    )


def export(consolidated: DataFrame, output: str) -> JobResult:
    """Write the rows with their ids as compressed CSV and return the rows read back from it."""
    spark = consolidated.sparkSession
    csv_path = NUMBERED_CONSOLIDATED_CSV.write(
        consolidated, f"{output}/consolidated_export.csv"
    )
    reloaded = NUMBERED_CONSOLIDATED_CSV.read(spark, csv_path)
    report = publish_report(spark, output, "export", {"written_to": csv_path})
    return JobResult(
        reloaded.withColumn("row_id", F.col("row_id").cast("long")), report
    )
