"""Readers for the named tables in an input directory, in any supported format.

A table ``name`` is resolved from these sources, in order of precedence:

* versioned job output in ``name/`` (operators, expenses and totals), layered on top of
  ``name.parquet``, or in ``name.csv/`` (registry, consolidated and aggregated rows);
* ``name.parquet``, a Parquet file or directory;
* ``name.csv``, an externally produced CSV file or directory;
* ``name/``, a directory of raw files (archives and registry files);
* ``portal/``, a mirror of the source portal (listing pages, archives and registry files).
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens import schemas
from quarterlens.operators.ordering import add_global_row_number
from quarterlens.reporting import Report, log
from quarterlens.session import materialize, create_small_df
from quarterlens.sources import csv_files, mirror, registry_files
from quarterlens.sources.columns import MissingColumnsError, require_columns
from quarterlens.sources.folders import Folder
from quarterlens.sources.versioned import Versions
from quarterlens.sources.warehouse import Warehouse

CSV_FORMATS = {
    "registry_rows": csv_files.REGISTRY_CSV,
    "consolidated_rows": csv_files.CONSOLIDATED_CSV,
    "aggregated_rows": csv_files.TOTALS_CSV,
}

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def read_table(
    spark: SparkSession, folder: str, name: str, required: Collection[str] = ()
) -> DataFrame:
    """Read the table ``name`` with its declared schema.

    Raises FileNotFoundError if the table does not exist, and MissingColumnsError if a ``required``
    column is missing. Other missing columns are read as null.
    """
    schema = schemas.TABLES[name]
    input_dir = Folder(spark, folder)
    parquet_path = f"{folder}/{name}.parquet"
    csv_path = f"{folder}/{name}.csv"
    if name in schemas.STORED_TABLES and input_dir.has(name):
        table = Warehouse(spark, folder).tables[name]
        if paths := table.live_paths():
            _require_parquet_columns(
                spark, paths[0], required if paths[0] == parquet_path else ()
            )
            return table.read()
    has_csv = name in CSV_FORMATS and input_dir.has(f"{name}.csv")
    has_versioned_csv = has_csv and bool(Versions(spark, csv_path).live())
    if input_dir.has(f"{name}.parquet") and not has_versioned_csv:
        _require_parquet_columns(spark, parquet_path, required)
        return spark.read.schema(schema).parquet(parquet_path)
    if has_csv and name == "registry_rows" and not has_versioned_csv:
        return _read_raw_registry(spark, csv_path).to(schema)
    if has_csv:
        return with_file_order(
            CSV_FORMATS[name].read(spark, csv_path, keep_empty_text=True)
        ).to(schema)
    for subdir in (name, "portal"):
        if name in mirror.READERS and input_dir.has(subdir):
            return mirror.READERS[name](spark, f"{folder}/{subdir}")
    raise FileNotFoundError(f"no table {name} in {folder}")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_delivery(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read registry, consolidated or aggregated rows, raising if a required column is missing."""
    return read_table(spark, folder, name, ["row_id", *CSV_FORMATS[name].required])


def read_optional_delivery(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like `read_delivery`, but warn and return an empty DataFrame if the table is missing."""
    try:
        return read_delivery(spark, folder, name)
    except FileNotFoundError as error:
        log.warning("%s; going on without it", error)
        return create_small_df(spark, [], schemas.TABLES[name])


def fingerprint(spark: SparkSession, folder: str, *names: str) -> Report:
    """Return a file count and hash that detect added, removed or rewritten files in these tables.

    Only paths, sizes and modification times are used; no file is opened.
    """
    candidates = [
        name + suffix for name in names for suffix in ("", ".parquet", ".csv")
    ]
    candidates += ["portal"] * any(name in mirror.READERS for name in names)
    paths = [
        f"{folder}/{candidate}"
        for candidate in filter(Folder(spark, folder).has, candidates)
    ]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return (
        files.agg(F.count("*").alias("files"), metadata_hash.alias("state"))
        .first()
        .asDict()
    )


def with_file_order(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` ordered by file name, then position in the file, without sorting the rows.

    ``df`` must be a scan that does not split files, as is the case for multi-line CSV.
    """
    files = [
        {"_file": path, "_rank": rank}
        for rank, path in enumerate(sorted(df.inputFiles()))
    ]
    file_ranks = create_small_df(
        df.sparkSession, files, schemas.schema(_file=schemas.TEXT, _rank=schemas.LONG)
    )
    row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    indexed_df = df.withColumns({"_file": F.input_file_name(), "_serial": row_index})
    row_id = F.col("_rank") * _ROWS_PER_PARTITION + F.col("_serial")
    return indexed_df.join(file_ranks, "_file", "left").select(
        row_id.alias("row_id"), *df.columns
    )


def _require_parquet_columns(
    spark: SparkSession, path: str, required: Collection[str]
) -> None:
    if required:
        require_columns(spark.read.parquet(path), required)


def _read_raw_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read registry rows from raw source files with any supported delimiter and header aliases."""
    entries = materialize(registry_files.full_entries(mirror.read_files(spark, path)))
    if rejected := entries.filter(F.isnotnull("problem")).first():
        raise MissingColumnsError(
            f"{rejected.url} is no registry file; it has {rejected.header}"
        )
    return add_global_row_number(
        entries.filter(F.col("record_no") > 0), ["url", "record_no"], "row_id"
    )
