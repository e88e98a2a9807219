"""Single-request dashboard queries for notebooks and services."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.functions import tax_ids
from quarterlens.functions.text import fold, trim
from quarterlens.operators import directory, search, statistics
from quarterlens.operators.joins import skew_join
from quarterlens.operators.ordering import add_global_row_number
from quarterlens.schemas import STORED_TABLES
from quarterlens.sources.tables import read_tables
from quarterlens.sources.warehouse import Warehouse

# Maximum offset for top-k pagination; larger offsets would collect too many rows in one task.
SHALLOW_ROWS = 10_000


@dataclass(frozen=True)
class Page:
    """One page of a listing, with the total item and page counts."""

    rows: DataFrame
    total_items: int
    total_pages: int


@dataclass(frozen=True)
class Dashboard:
    """Dashboard queries. Tax id filters are literals, so Parquet statistics allow data skipping."""

    operators: DataFrame
    expenses: DataFrame
    totals: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Dashboard":
        """Open a consistent snapshot of the tables, retrying if a concurrent load completes."""
        warehouse = Warehouse(spark, folder)
        while True:
            state = warehouse.state()
            tables = read_tables(spark, folder, *STORED_TABLES)
            if warehouse.state() == state:
                return cls(*tables)

    def listing(
        self,
        term: str | None = None,
        uf: str | None = None,
        page: int = 1,
        page_size: int = directory.PAGE_SIZE,
        after: tuple[str, str] | None = None,
    ) -> Page:
        """Return a page of the operators that match ``term`` and ``uf``, sorted by name.

        ``after`` is a keyset pagination cursor: the name and tax id of the last operator seen.
        Pages are then relative to the cursor, which is cheaper for iterating over a long listing.
        """
        if page < 1 or not 1 <= page_size <= directory.MAX_PAGE_SIZE:
            raise ValueError(f"there is no page {page} of size {page_size}")
        rows = self._matching(term)
        if uf and uf.strip():
            rows = rows.filter(F.col("uf") == F.upper(trim(F.lit(uf))))
        total_items = rows.count()
        sort_keys = directory.LISTING_ORDER
        if after:
            name, cnpj = map(F.lit, after)
            rows = rows.filter(F.array(*sort_keys) > F.array(fold(name), cnpj))
        offset = (page - 1) * page_size
        if offset >= total_items:
            rows = rows.limit(0)
        elif offset <= SHALLOW_ROWS:
            rows = rows.orderBy(*sort_keys).offset(offset).limit(page_size)
        else:
            on_page = F.col("position").between(offset + 1, offset + page_size)
            rows = (
                add_global_row_number(rows, sort_keys, "position")
                .filter(on_page)
                .orderBy("position")
            )
        return Page(
            rows.select(*self.operators.columns),
            total_items,
            -(-total_items // page_size),
        )

    def detail(self, cnpj: str) -> DataFrame:
        """Return the operator with its totals and quarter count; empty for an unknown tax id."""
        return directory.get_operator_details(
            _filter_by_cnpj(cnpj, self.operators), self.totals, self.expenses
        )

    def history(self, cnpj: str) -> DataFrame:
        """Return the operator's expenses, newest first."""
        rows = directory.history(
            _filter_by_cnpj(cnpj, self.operators), _filter_by_cnpj(cnpj, self.expenses)
        )
        return rows.orderBy("place")

    def statistics(self, term: str | None = None) -> DataFrame:
        """Return the summary, top operators and state panels, optionally filtered by ``term``."""
        if not (term or "").strip("./-"):
            return statistics.build_unfiltered_panels(self.operators, self.totals)
        matched_operators = self._matching(term)
        summary = statistics.compute_summary(
            matched_operators,
            skew_join(self.totals, matched_operators, "cnpj", "left_semi"),
        )
        display_totals = statistics.with_search_columns(
            statistics.build_display_totals(self.totals, self.operators)
        )
        display_totals = display_totals.filter(
            _search_predicate(term, *statistics.SEARCHED)
        )
        return statistics.build_panels(summary, display_totals, display_totals)

    def _matching(self, term: str | None) -> DataFrame:
        return directory.add_search_columns(self.operators).filter(
            _search_predicate(term, *directory.SEARCH_COLUMNS)
        )


def _filter_by_cnpj(cnpj: str, rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("cnpj") == tax_ids.plain(F.lit(cnpj)))


def _search_predicate(term: str | None, *normalized_columns: str) -> Column:
    return search.matches(
        search.to_search_pattern(search.clean_search_term(F.lit(term or ""))),
        *normalized_columns,
    )
