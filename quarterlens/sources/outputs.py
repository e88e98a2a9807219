"""Writers for job output. A rerun atomically replaces the output with a new version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.reporting import Report, observe_metrics
from quarterlens.sources.versioned import Versions


def publish_parquet(
    rows: DataFrame, path: str, /, **metrics: Column
) -> tuple[DataFrame, Report]:
    """Write ``rows`` as Parquet and return the written rows and ``metrics`` (default: row count)."""
    spark = rows.sparkSession
    observed_df, observation = observe_metrics(
        rows, **(metrics or {"rows": F.count("*")})
    )
    version_path = Versions(spark, path).write(observed_df.write.format("parquet"))
    return spark.read.schema(rows.schema).parquet(version_path), dict(observation.get)


def publish_json(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as JSON Lines, including null fields, and return the written rows."""
    spark = rows.sparkSession
    writer = rows.write.format("json").option("ignoreNullFields", False)
    version_path = Versions(spark, path).write(writer)
    return spark.read.schema(rows.schema).json(version_path)
