"""The warehouse tables: operators, their quarterly expenses, and totals by name and state."""

from pyspark.sql import SparkSession

from quarterlens import schemas
from quarterlens.session import new_scratch_path
from quarterlens.sources.folders import Folder
from quarterlens.sources.versioned import PeriodTable, VersionedTable, Versions


class Warehouse:
    """The catalog of tables stored under ``path``, shared by all readers and writers.

    A table's initial data is ``<name>.parquet`` in that folder, falling back to the table under
    ``base``. Neither is ever modified: writes are layered on top as versions in ``<name>/``.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark, self.path = spark, path
        self._base = Warehouse(spark, base) if base not in (None, path) else None
        self.expenses = self._open(PeriodTable, "expenses")
        # Operators added during an expense load are committed atomically with that load.
        self.operators = self._open(
            VersionedTable, "operators", partner=self.expenses.versions
        )
        self.totals = self._open(VersionedTable, "expense_totals")
        self.tables = dict(
            zip(schemas.STORED_TABLES, (self.operators, self.expenses, self.totals))
        )

    @classmethod
    def copy_of(cls, spark: SparkSession, base: str) -> "Warehouse":
        """Create a shallow clone of the tables in ``base`` under the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"), base)

    @classmethod
    def continuing(cls, spark: SparkSession, path: str, base: str) -> "Warehouse":
        """Open the warehouse at ``path``, first copying any table that exists only in ``base``,
        so that readers of ``path`` see the complete data."""
        target = cls(spark, path)
        layered = cls(spark, path, base)
        for name, table in layered.tables.items():
            if table.live_paths() != target.tables[name].live_paths():
                table.compact()
        return target

    def state(self) -> list[list[str]]:
        """Return the live paths of all tables, which change with every committed write."""
        return [table.live_paths() for table in self.tables.values()]

    def recreate(self) -> None:
        """Truncate all tables, child tables first so that a failure leaves no orphaned expenses."""
        for table in (self.totals, self.expenses, self.operators):
            table.truncate()

    def create_views(self) -> None:
        """Register each table's current snapshot as a temp view of the same name."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def _open[T: VersionedTable](
        self, table_cls: type[T], name: str, partner: Versions | None = None
    ) -> T:
        path = f"{self.path}/{name}"
        schema = schemas.TABLES[name]
        return table_cls(
            self.spark, path, schema, self._origin(name), ["cnpj"], partner
        )

    def _origin(self, name: str) -> list[str]:
        if Folder(self.spark, self.path).has(f"{name}.parquet"):
            return [f"{self.path}/{name}.parquet"]
        return self._base.tables[name].live_paths() if self._base else []
