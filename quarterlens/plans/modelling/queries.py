"""Queries that fit a model to the tables and apply it."""

from pyspark.sql import DataFrame, SparkSession

from quarterlens.plans.modelling import anomalies, forecast, peer_groups, plan_types
from quarterlens.sources.tables import read_table, read_tables


def forecast_half_year(
    spark: SparkSession, folder: str, base_year: int = 2024
) -> DataFrame:
    """Return each operator's next mid-year forecast with its baseline and actual filed value."""
    return forecast.forecast_half_year(
        read_table(spark, folder, "expenses"), base_year
    ).rows


def infer_plan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each operator's plan type, training on the names and states of other operators."""
    return plan_types.infer_plan_types(read_table(spark, folder, "operators")).rows


def cluster_cost_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster filers into five peer groups by their expense distribution across account groups."""
    return peer_groups.cluster_cost_profiles(
        read_table(spark, folder, "ledger_lines"), clusters=5
    )


def score_suspicious_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank filed values by anomaly score, based on each operator's history and its peers."""
    return anomalies.score_filings(*read_tables(spark, folder, "expenses", "operators"))
