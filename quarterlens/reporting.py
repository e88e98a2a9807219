"""Job results and reporting: output rows, metrics and skipped input."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quarterlens.session import materialize
from quarterlens.sources.folders import Folder

log = logging.getLogger("quarterlens")

Report = dict[str, Any]


@dataclass(frozen=True)
class JobResult:
    """A job's output and report. ``skipped`` holds skipped input, for jobs that can skip any."""

    rows: DataFrame
    report: Report
    skipped: DataFrame | None = None


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``rows`` so that the write action also computes ``metrics``.

    Call this directly before the write. Spark counts final-stage tasks exactly once, whereas
    an earlier stage is double-counted if it is rerun after executor loss.
    """
    observation = Observation()
    return rows.observe(observation, *alias_columns(metrics)), observation


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Report]:
    """Materialize ``rows`` and compute ``metrics`` in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), dict(observation.get)


def log_report(job: str, report: Report) -> Report:
    log.info("%s: %s", job, _to_json(report))
    return report


def save_report(spark: SparkSession, output: str, job: str, report: Report) -> None:
    Folder(spark, f"{output}/reports").write_text(f"{job}.json", _to_json(report))


def publish_report(
    spark: SparkSession, output: str, job: str, report: Report
) -> Report:
    """Log a job's report and save it as ``reports/<job>.json`` under ``output``."""
    save_report(spark, output, job, report)
    return log_report(job, report)


def load_saved_report(spark: SparkSession, output: str, job: str) -> Report | None:
    """Load the report for ``job`` from ``output``, or return None if it is missing or malformed."""
    reports_dir = Folder(spark, f"{output}/reports")
    if not reports_dir.has(f"{job}.json"):
        return None
    try:
        return json.loads(reports_dir.read_text(f"{job}.json"))
    except json.JSONDecodeError:
        return None


def _to_json(report: Report) -> str:
    return json.dumps(report, default=str, ensure_ascii=False)
