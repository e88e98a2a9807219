"""Versioned outputs and tables with atomic commits, so a failed job cannot corrupt them.

Plain files have no transactions: an overwrite first deletes the old output, and an interrupted
append may leave partial data. Every write therefore goes to a new numbered folder, and is committed
only once Spark writes its ``_SUCCESS`` marker there. Versions are never modified or deleted. An
output supports one writer at a time and any number of readers.
"""

import functools
import posixpath
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterlens.functions.periods import PERIOD
from quarterlens.session import create_small_df, estimate_shuffle_partitions
from quarterlens.sources.folders import Folder

# Version kinds: full snapshot, append, and overwrite of individual period partitions.
FULL, MORE, PERIODS = "full", "more", "periods"

# A version of kind ``from12`` supersedes the earlier versions numbered 12 and up.
_FROM = "from"

_VERSION_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>[a-z]+)(?P<first>\d+)?(?:-(?P<tag>.+))?"
)
_MARKER, _CONFIRMED = "_SUCCESS", "_CONFIRMED"


def _parse_version(path: str) -> re.Match | None:
    return _VERSION_PATTERN.fullmatch(posixpath.basename(path))


class Versions:
    """The numbered version folders under ``path``.

    With a ``partner``, a tagged version becomes visible only once the partner has committed a later
    one with the same tag. This lets a single marker commit a change to two tables atomically.
    """

    def __init__(
        self, spark: SparkSession, path: str, partner: "Versions | None" = None
    ):
        self.path, self._partner = path, partner
        self._folder = Folder(spark, path)

    def write(
        self, writer: DataFrameWriter, kind: str = FULL, tag: str | None = None
    ) -> str:
        """Save ``writer`` as the next version and return its path."""
        path = f"{self.path}/{self._next_name(kind, tag)}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    def write_empty(self) -> None:
        """Commit an empty full snapshot."""
        self._folder.write_text(f"{self._next_name(FULL)}/{_MARKER}", "")

    def live(self, origin: Sequence[str] = ()) -> list[str]:
        """Return the paths of the latest committed snapshot and the live versions after it.

        If there is no snapshot, ``origin`` is used in its place.
        """
        paths, superseded_from = [], None
        for version in reversed(self._all()):
            is_superseded = (
                superseded_from is not None
                and int(version["number"]) >= superseded_from
            )
            if not is_superseded and self._is_complete(version):
                paths.insert(0, f"{self.path}/{version.string}")
                if version["kind"] == FULL:
                    return paths
                if version["kind"] == _FROM:
                    superseded_from = int(version["first"])
        return [*origin, *paths]

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(
            version["tag"] == tag and self._is_complete(version)
            for version in self._all()
        )

    def confirm(self, tag: str) -> None:
        """Record that the partner has committed ``tag``, so that its version can be cleaned up."""
        for name in self._folder.names(f"*-{tag}"):
            self._folder.write_text(f"{name}/{_CONFIRMED}", "")

    def _all(self) -> list[re.Match]:
        return list(
            filter(
                None, map(_VERSION_PATTERN.fullmatch, self._folder.names("[0-9]*-*"))
            )
        )

    def _is_complete(self, version: re.Match) -> bool:
        if self._partner and version["tag"]:
            is_confirmed = self._folder.has(f"{version.string}/{_CONFIRMED}")
            return is_confirmed or self._partner.has(version["tag"])
        return self._folder.has(f"{version.string}/{_MARKER}")

    def _next_name(self, kind: str, tag: str | None = None) -> str:
        latest_number = max(
            (int(version["number"]) for version in self._all()), default=0
        )
        return "-".join(filter(None, [f"{latest_number + 1:08d}", kind, tag]))


class VersionedTable:
    """A Parquet table with a declared schema, stored as `Versions`.

    ``origin`` is existing data that serves as the initial version. It is never modified, which
    makes the table a shallow clone of it. Each file is sorted by ``sort_by`` to enable data
    skipping for lookups on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        origin: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        partner: Versions | None = None,
    ):
        self.spark = spark
        self.schema = schema.toNullable()
        self._origin, self._sort_by = origin, sort_by
        self.versions = Versions(spark, path, partner)

    def live_paths(self) -> list[str]:
        """Return the folders that make up the table, oldest first."""
        return self.versions.live(self._origin)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table; later writes do not affect it."""
        return self._scan(self.live_paths())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.versions.write(self._writer(rows), FULL)

    def replace_and_reread(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table and read ``rows`` back, including columns outside its schema."""
        fields = {field.name: field for field in (*rows.schema, *self.schema)}
        merged_schema = StructType(list(fields.values()))
        path = self.versions.write(self._writer(rows, merged_schema), FULL, tag)
        return self.spark.read.schema(merged_schema).parquet(path)

    def compact(self) -> None:
        """Rewrite the table as a full snapshot that supersedes all earlier versions."""
        self.replace(self.read())

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append ``rows`` atomically."""
        self.versions.write(self._writer(rows), MORE, tag)

    def append_once(self, rows: DataFrame, tag: str) -> None:
        """Append ``rows`` idempotently, skipping the write if ``tag`` is already committed."""
        if not self.versions.has(tag):
            self.append(rows, tag)

    def truncate(self) -> None:
        self.versions.write_empty()

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _writer(
        self, rows: DataFrame, write_schema: StructType | None = None
    ) -> DataFrameWriter:
        write_schema = write_schema or self.schema
        conformed = rows.select(*write_schema.names).to(write_schema)
        if self._sort_by:
            conformed = conformed.sortWithinPartitions(*self._sort_by)
        return conformed.write.format("parquet")


class PeriodTable(VersionedTable):
    """A table that supports overwriting individual periods (``ano``, ``trimestre``)."""

    def replace_periods(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the period partitions present in ``rows``, leaving the others unchanged."""
        # Rebalancing avoids small files and splits a skewed period across many tasks.
        writer = self._writer(rows.hint("rebalance", *PERIOD))
        self.versions.write(writer.partitionBy(*PERIOD), PERIODS, tag)

    def read(self) -> DataFrame:
        paths = self.live_paths()
        overwrite_paths = {
            path
            for path in filter(_parse_version, paths)
            if _parse_version(path)["kind"] == PERIODS
        }
        if not overwrite_paths:
            return self._scan(paths)
        partition_path = F.concat(
            F.lit("ano="), "ano", F.lit("/trimestre="), "trimestre"
        )
        scans, overwritten_partitions = [], set()
        for path in reversed(paths):
            scans.append(
                self._scan([path]).filter(~partition_path.isin(overwritten_partitions))
            )
            if path in overwrite_paths:
                overwritten_partitions |= self._period_folders(path)
        return functools.reduce(DataFrame.unionByName, scans).select(*self.schema.names)

    def _period_folders(self, version_path: str) -> set[str]:
        return {
            f"{year}/{quarter}"
            for year in Folder(self.spark, version_path).names("ano=*")
            for quarter in Folder(self.spark, f"{version_path}/{year}").names(
                "trimestre=*"
            )
        }


class CompactingTable(VersionedTable):
    """A table for frequent appends, with size-tiered compaction of its latest versions.

    `MERGE_AT` or more versions are compacted once the oldest of them is no larger than the rest
    combined. Write amplification and the number of live folders thus grow only logarithmically,
    and a small append never rewrites a large table.
    """

    MERGE_AT = 4

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        super().append(rows, tag)
        paths = self.versions.live()
        if len(paths) < self.MERGE_AT:
            return
        sizes = [Folder(self.spark, path).size() for path in paths]
        for start in range(len(paths) - self.MERGE_AT + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                return self._merge(paths[start:])

    def read(self) -> DataFrame:
        return self._combined(self.live_paths())

    def _combined(self, paths: Sequence[str]) -> DataFrame:
        return self._scan(paths)

    def _merge(self, paths: Sequence[str]) -> None:
        rows = self._combined(paths)
        if self._sort_by:
            num_partitions = estimate_shuffle_partitions(
                self.spark, self._scan(paths).count()
            )
            rows = rows.repartitionByRange(num_partitions, *self._sort_by)
        # The compacted version also supersedes whatever its oldest input had superseded.
        oldest_version = _parse_version(paths[0])
        superseded_from = int(oldest_version["first"] or oldest_version["number"])
        kind = FULL if oldest_version["kind"] == FULL else f"{_FROM}{superseded_from}"
        self.versions.write(self._writer(rows), kind)


class KeyedTable(CompactingTable):
    """A merge-on-read table with one row per key, for frequent small upserts. Keys are never null.

    Appending one row per key upserts without reading the table. Rows that share a key are merged on
    read and during compaction, keeping the latest unless ``combine`` is given. ``combine`` receives
    rows with an increasing ``version`` column, returns one row per key, and must be associative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path, schema, sort_by=keys)
        self.keys, self._combine = list(keys), combine or self._newest

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it has never been written."""
        if not self.live_paths():
            self.replace(rows)

    def _combined(self, paths: Sequence[str]) -> DataFrame:
        if len(paths) < 2:
            return self._scan(paths)
        base, changes = (
            self._scan(version_paths).withColumn(
                "version", F.col("_metadata.file_path")
            )
            for version_paths in (paths[:1], paths[1:])
        )
        matched, unmatched = (
            base.join(changes.select(*self.keys), self.keys, join_type)
            for join_type in ("left_semi", "left_anti")
        )
        merged = self._combine(matched.unionByName(changes)).to(self.schema)
        return merged.unionByName(unmatched.drop("version"))

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.schema.names), "version")
        return rows.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")
