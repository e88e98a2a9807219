"""Ledger consolidation job."""

from dataclasses import replace

from pyspark.sql import DataFrame

from quarterlens.operators import consolidation
from quarterlens.reporting import JobResult, publish_report
from quarterlens.sources.csv_files import CONSOLIDATED_CSV


def consolidate(lines: DataFrame, registry: DataFrame, output: str) -> JobResult:
    """Sum the ledger per filer and quarter into ``consolidated_rows.csv``, and flag the sums."""
    return publish_consolidated(
        consolidation.consolidate(lines, registry), output, "consolidate"
    )


def publish_consolidated(result: JobResult, output: str, job: str) -> JobResult:
    """Overwrite the consolidated CSV, which omits the flag columns, and report counts per flag."""
    csv_path = CONSOLIDATED_CSV.write(result.rows, f"{output}/consolidated_rows.csv")
    report = result.report | {"written_to": csv_path}
    return replace(
        result, report=publish_report(result.rows.sparkSession, output, job, report)
    )
