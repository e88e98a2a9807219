"""Readers for a mirror of the source portal, as created by a recursive download.

Each directory's listing page is its ``index.html``. File paths serve as URLs, so appending a
link's href to the page URL gives the linked file's URL, just as on the live site.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.schemas import TIME


def decode_text(column_name: str) -> Column:
    """Decode a binary column as UTF-8, falling back to Latin-1 for invalid values."""
    text = F.col(column_name).cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.decode(column_name, "ISO-8859-1")
    )


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Read the mirror's index pages as the ``listing_pages`` table."""
    return _files(spark, root, "index.html").select(
        F.regexp_replace("path", r"index\.html\z", "").alias("url"),
        decode_text("content").alias("html"),
    )


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Read the mirror's ZIP files as the ``archives`` table."""
    return _files(spark, root, "*.[zZ][iI][pP]").select(
        F.col("path").alias("url"),
        "content",
        F.col("modificationTime").cast(TIME).alias("received_at"),
    )


def read_registry_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the mirror's CSV files as the ``registry_files`` table."""
    return read_files(spark, root, "*.csv")


def read_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read ``url`` and ``content`` for a file, or for all matching files under a directory."""
    return _files(spark, root, pattern).select(F.col("path").alias("url"), "content")


def _files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    return spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )


READERS = {
    "listing_pages": read_pages,
    "archives": read_archives,
    "registry_files": read_registry_files,
}
