"""Reader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read one of ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, ...),
    ``benchmark`` (item_id, text) or ``pages`` (page_id, url, ...), including any extra columns.
    """
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")
