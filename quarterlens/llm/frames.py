"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.llm.texts import iter_chunk_slices
from quarterlens.operators.joins import skew_join
from quarterlens.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHECKPOINT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def bytes_or_empty(name: str) -> Column:
    return text_or_empty(name).cast("binary")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, for use as a compact join key for long values."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that is equal only for rows with the same ID and text."""
    return digest(F.concat_ws("\0", text_or_empty(id_col), text_or_empty(text_col)))


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left-join ``results``, which must have at most one row per ``key``, onto ``df``.

    Unmatched rows get nulls. Handles skewed keys in ``df``.
    """
    result_cols = [name for name in results.columns if name != "key"]
    aliases = {f"_input{i}": name for i, name in enumerate(df.columns)}
    joined = skew_join(
        df.select(key, "*").toDF("key", *aliases), results, "key", "left"
    )
    input_cols = (
        F.col(alias).alias(name)
        for alias, name in aliases.items()
        if name.lower() not in result_cols
    )
    return joined.select(*input_cols, *result_cols)


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that the data survives executor loss.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs enough local
    disk for its largest step.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus-step")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_CHECKPOINT_WRITE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, max_rows: int, sample_hash: Column) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the smallest 64-bit ``sample_hash``.

    Rows whose hash is very unlikely to qualify are filtered out first, so only a small multiple of
    ``max_rows`` is shuffled, regardless of task count. The sample is independent of partitioning.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def map_chunks(
    fn: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply ``fn`` to ``values`` (non-null bytes or arrays) in chunks of a few megabytes."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch):
                yield fn(batch[chunk_slice])

    return F.arrow_udf(apply_to_chunks, result_type)(values)


def broadcast_with_worker_cache[S, T](
    spark: SparkSession, build_fn: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Broadcast ``source`` and return a getter that caches ``build_fn(source)`` per Python worker."""
    source_broadcast = spark.sparkContext.broadcast(
        {"source": cloudpickle.dumps(source)}
    )

    def get_or_build() -> T:
        cache = source_broadcast.value
        if "built" not in cache:
            cache["built"] = build_fn(cloudpickle.loads(cache["source"]))
        return cache["built"]

    return get_or_build
