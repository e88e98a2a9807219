"""Read a folder as a stream, and write streams to tables with checkpoint recovery."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarterlens import schemas
from quarterlens.sources.folders import Folder
from quarterlens.sources.versioned import KeyedTable, VersionedTable

# Approximate input limit per core, so that a backlog is processed in bounded micro-batches.
_BATCH_BYTES_PER_CORE = 1 << 30


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``<folder>/<table_name>.parquet`` with the declared schema."""
    if not Folder(spark, folder).has(f"{table_name}.parquet"):
        raise FileNotFoundError(f"no table {table_name} in {folder}")
    reader = spark.readStream.schema(schemas.TABLES[table_name])
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    # By default Spark ignores a file whose timestamp is a week older than the newest one's.
    reader.option("maxFileAge", "36500d")
    # Use a glob so that the path can be either a single file or a folder.
    return reader.parquet(posixpath.join(folder, f"{{{table_name}.parquet}}"))


@dataclass(frozen=True)
class Flow:
    """A source stream, its micro-batch handler, and the target table.

    Checkpoints are stored in ``output`` alongside the tables and must stay with them. After a
    restart Spark replays the last batch to ``absorb`` with the same tag, so ``absorb`` must either
    be idempotent or skip the writes already committed with that tag.
    """

    stream: DataFrame
    absorb: Callable[[DataFrame, str], None]
    table: VersionedTable
    output: str

    @classmethod
    def upserting(
        cls, aggregate: DataFrame, keys: list[str], output: str, table_name: str
    ) -> "Flow":
        """Create a flow that upserts the updated rows of a streaming aggregate into a table."""
        table = KeyedTable(
            aggregate.sparkSession, f"{output}/{table_name}", aggregate.schema, keys
        )
        return cls(aggregate, table.append, table, output)

    def catch_up(self) -> DataFrame:
        """Process all available new files, then stop and return the table."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.table.read()

    def keep_running(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll for new files every ``interval`` until the returned query is stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def _writer(self) -> DataStreamWriter:
        table_name = posixpath.basename(self.table.versions.path)
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/progress/{table_name}")
            .foreachBatch(
                lambda batch, batch_id: self.absorb(batch, f"batch{batch_id}")
            )
        )
