"""Spark session setup and the shared checkpoint directory for intermediate results."""

import functools
import math
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle sizing: the maximum average rows per task, and the minimum rows that justify a task.
TASK_ROWS = 250_000
_MIN_ROWS_PER_TASK = 10_000

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. They also run on a session with Spark's defaults."""
    builder = SparkSession.builder.appName("quarterlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quarterlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, for a run with no output location."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def ensure_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an under-partitioned input across all cores before expensive per-row work.

    The input is unchanged if a file or checkpoint scan already has at least one partition per
    core. Only leaf scans are inspected: inspecting ``rows`` would run its joins and shuffles.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    scans = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    scan_partitions = max(
        scans.apply(i).execute().getNumPartitions() for i in range(scans.size())
    )
    return (
        rows if scan_partitions >= parallelism else rows.repartition(parallelism, *keys)
    )


def estimate_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate shuffle partitions from the row count ``rows``, for tasks that hold rows in memory.

    Before an aggregation, adaptive execution only coalesces the session's fixed number of
    partitions, so partition size would grow with the input. This scales the count instead.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(rows / TASK_ROWS), usable_cores, 1)


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return tuple(future.result() for future in futures)


def memoize[T](step: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that runs ``step`` on the first call and caches its result."""
    lock = threading.Lock()
    cached_step = functools.cache(step)

    def wrapper() -> T:
        with lock:
            return cached_step()

    return wrapper


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's task functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
