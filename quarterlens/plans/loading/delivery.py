"""Input batches, validated and cast once for reuse across load steps."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.operators import constraints
from quarterlens.operators.ordering import add_global_row_number
from quarterlens.reporting import Report, materialize_with_metrics
from quarterlens.sources.columns import require_columns
from quarterlens.sources.tables import (
    CSV_FORMATS,
    read_delivery,
    read_optional_delivery,
)

CHECKS_BY_TABLE = {
    "registry_rows": constraints.check_operators,
    "consolidated_rows": constraints.check_expenses,
    "aggregated_rows": constraints.check_totals,
}


@dataclass(frozen=True)
class NewRows:
    """Incoming rows with their ``row_id`` and a surrogate ``id`` above ``last_stored_id``."""

    rows: DataFrame
    last_stored_id: int

    def with_origin(self, table: DataFrame) -> DataFrame:
        """Add an ``origin`` column (``stored`` or ``loaded``) to the post-load table."""
        is_loaded = F.col("id") > self.last_stored_id
        return table.withColumn(
            "origin", F.when(is_loaded, "loaded").otherwise("stored")
        )

    def trace(self, table: DataFrame, *extra_cols: str) -> DataFrame:
        """Replace ``id`` with ``origin`` and ``source_id`` (the stored id or incoming row id).

        ``extra_cols`` are additional incoming columns to include; they are null for stored rows.
        """
        is_loaded = F.col("id") > self.last_stored_id
        lineage = self.rows.select(
            "id", F.col("row_id").alias("source_id"), *extra_cols
        )
        stored = table.filter(~is_loaded).withColumn("source_id", F.col("id"))
        loaded = table.filter(is_loaded).join(lineage, "id")
        combined = self.with_origin(
            stored.unionByName(loaded, allowMissingColumns=True)
        )
        return combined.select(
            "origin", "source_id", *table.drop("id").columns, *extra_cols
        )


@dataclass(frozen=True)
class Delivery:
    """A validated input batch with counts of rows read, accepted, skipped and rejected."""

    checked: DataFrame
    counts: Report
    row_id_span: tuple

    @property
    def rows(self) -> DataFrame:
        """The accepted rows, cast to their target types."""
        return constraints.get_accepted_rows(self.checked)

    @classmethod
    def check(cls, name: str, df: DataFrame) -> "Delivery":
        """Validate the rows of input ``name``, raising if a required column is missing."""
        require_columns(df, CSV_FORMATS[name].required)
        validated, counts = materialize_with_metrics(
            CHECKS_BY_TABLE[name](df).select("row_id", "clean", "reasons"),
            first=F.min("row_id"),
            last=F.max("row_id"),
            **constraints.validation_counts(),
        )
        row_id_span = counts.pop("first") or 0, counts.pop("last") or 0
        return cls(validated, counts, row_id_span)

    @classmethod
    def read(cls, spark: SparkSession, folder: str, name: str) -> "Delivery":
        """Read and validate an input. Totals are optional; all other inputs are required."""
        reader = read_optional_delivery if name == "aggregated_rows" else read_delivery
        return cls.check(name, reader(spark, folder, name))

    def after(self, stored: DataFrame) -> NewRows:
        """Assign surrogate ids by ``row_id`` rank, offset by the maximum id in ``stored``."""
        last_id, (min_row_id, max_row_id) = (
            stored.agg(F.max("id")).first()[0] or 0,
            self.row_id_span,
        )
        if max_row_id - min_row_id < max(self.counts["rows_read"], 1):
            # Contiguous row ids can be ranked without a sort.
            ranked = self.checked.withColumn("rank", F.col("row_id") - min_row_id + 1)
        else:
            ranked = add_global_row_number(self.checked, ["row_id"], "rank")
        clean = F.col("clean").withField("id", F.col("rank") + last_id)
        return NewRows(
            constraints.get_accepted_rows(ranked.withColumn("clean", clean)), last_id
        )
