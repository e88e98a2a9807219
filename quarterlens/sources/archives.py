"""Extract expense rows from quarterly archives, detecting each member's delimiter and layout."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import accounts
from quarterlens.functions.numbers import amount
from quarterlens.functions.text import trim
from quarterlens.sources import unpack
from quarterlens.sources.columns import find_alias_position, text_array
from quarterlens.sources.delimited import field_at

# Header aliases for each field, in order of preference, for the two layouts.
ACCOUNTING_HEADERS = {
    "id": ("reg_ans",),
    "label": ("descricao",),
    "value": ("vl_saldo_final", "vl_saldo_inicial"),
}
ACCOUNT_HEADERS = ("cd_conta_contabil",)
GENERIC_HEADERS = {
    "id": ("cnpj", "cd_cnpj", "num_cnpj", "cnpj_operadora", "reg_ans"),
    "name": (
        "razao_social",
        "razaosocial",
        "nome_operadora",
        "operadora",
        "nm_razao_social",
        "descricao",
    ),
    "value": (
        "valor",
        "vl_despesa",
        "despesa",
        "valor_despesa",
        "vl_saldo",
        "vl_saldo_final",
        "vl_saldo_inicial",
    ),
}

# Any header that matches the accounting layout also matches the generic layout.
DEFAULT_READ_OPTIONS = unpack.ReadOptions(needed=tuple(GENERIC_HEADERS.values()))

COLUMN_ROLES = ("id", "name", "value", "account")
UNKNOWN_LAYOUT = "unknown layout"
EXPENSE_COLUMNS = ("url", "member", "record_no", "filer_id", "filed_name", "amount")


def catalogue_members(archives: DataFrame) -> DataFrame:
    """List each data file's size, checksum and encoding; archives with no data files get one row."""
    encoding = F.when(F.col("kind").isin(*unpack.TEXT_KINDS), F.col("encoding"))
    return (
        unpack.archive_members(archives).drop("head").withColumn("encoding", encoding)
    )


def find_pending(listed: DataFrame, archives: DataFrame) -> DataFrame:
    """Return the ``listed`` archives that are missing, empty or corrupt, with the ``reason``."""
    failure_reason = F.when(F.col("size_bytes") == 0, "empty").otherwise("broken")
    status = (
        F.when(F.isnotnull("problem"), failure_reason)
        .otherwise("readable")
        .alias("reason")
    )
    fetched = unpack.archive_members(archives).select("url", status).distinct()
    statuses = listed.join(fetched, "url", "left").fillna("missing", "reason")
    return statuses.filter(F.col("reason") != "readable")


def member_layouts(archives: DataFrame) -> DataFrame:
    """Return the delimiter, layout, column roles and record counts of each text member."""
    blocks = _with_layout(
        unpack.read_archive_blocks(archives, unpack.TEXT_KINDS, DEFAULT_READ_OPTIONS)
    )
    is_known_layout = F.col("layout") != "unknown"
    width_diff = F.size("fields") - F.col("width")
    role_headers = {
        f"{role}_column": F.try_element_at("header", role) for role in COLUMN_ROLES
    }
    group_keys = ["url", "member", "layout", "delimiter", *role_headers]
    members = blocks.filter(F.col("member").isNotNull()).withColumns(role_headers)
    conditions = {
        "records": F.lit(True),
        "long_records": width_diff > 0,
        "short_records": width_diff < 0,
    }
    counts = (
        F.when(is_known_layout, F.count_if((F.col("record_no") > 0) & c))
        for c in conditions.values()
    )
    return (
        unpack.explode_records(members, *group_keys, "width")
        .groupBy(*group_keys)
        .agg(*(count.alias(name) for name, count in zip(conditions, counts)))
        .withColumn("delimiter", F.when(is_known_layout, F.col("delimiter")))
    )


def extract_expense_entries(
    archives: DataFrame,
    kinds: Collection[str] = unpack.DATA_KINDS,
    reading: unpack.ReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Extract expense rows and source file metadata in a single pass.

    Entries have `EXPENSE_COLUMNS`, ``encoding`` and ``problem``. Those with ``record_no`` 0 are
    metadata rows, not expenses: one per member, or one for the archive if it has no members.
    Their ``problem`` holds the reason if the file was skipped.
    """
    blocks = _with_layout(unpack.read_archive_blocks(archives, kinds, reading))
    layout, fields = F.col("layout"), F.col("fields")
    role_values = {role: field_at(fields, F.col(role)) for role in COLUMN_ROLES}
    records = unpack.explode_records(
        blocks, "url", "member", "encoding", "problem", "layout", "width", *COLUMN_ROLES
    ).withColumns(
        role_values | {"id": trim(role_values["id"]), "name": trim(role_values["name"])}
    )
    is_accounting = layout == "accounting"
    is_record = F.col("record_no") > 0
    is_expense = (
        (F.size(fields) <= F.col("width"))
        & (~is_accounting | accounts.is_expense("account"))
        & (F.col("id") != "")
    )
    name = F.when(is_accounting, accounts.placeholder_name("id")).otherwise(
        F.col("name")
    )
    return records.filter((F.col("record_no") == 0) | (is_record & is_expense)).select(
        "url",
        "member",
        "record_no",
        "encoding",
        F.when(is_record, F.col("id")).alias("filer_id"),
        F.when(is_record, F.coalesce(name, F.lit(""))).alias("filed_name"),
        F.when(is_record, amount("value")).alias("amount"),
        "problem",
    )


def find_skipped_files(archives: DataFrame) -> DataFrame:
    """Return the archives and members that extraction skips, and why. Only headers are read."""
    read_options = DEFAULT_READ_OPTIONS._replace(headers_only=True)
    header_blocks = _with_layout(
        unpack.read_archive_blocks(archives, unpack.DATA_KINDS, read_options)
    )
    return header_blocks.select("url", "member", "problem").dropna(subset="problem")


def problem_counts() -> dict[str, Column]:
    """Return aggregate expressions over entries that count skipped files by reason."""
    problem = F.col("problem")
    return {
        "unreadable_archives": F.count_if(problem == unpack.UNREADABLE_ARCHIVE),
        "unreadable_spreadsheets": F.count_if(problem == unpack.UNREADABLE_SPREADSHEET),
        "members_of_unknown_layout": F.count_if(problem == UNKNOWN_LAYOUT),
    }


def _with_layout(blocks: DataFrame) -> DataFrame:
    """Add each block's ``layout``, its ``width`` and the column position of each role."""

    def matches_layout(
        header_names: Column, field_aliases: dict[str, tuple[str, ...]]
    ) -> Column:
        alias_groups = F.array(*map(text_array, field_aliases.values()))
        return F.forall(
            alias_groups, lambda aliases: F.arrays_overlap(header_names, aliases)
        )

    header_names = F.col("names")
    layout = F.col("layout")
    is_accounting = layout == "accounting"
    is_generic = layout == "generic"
    layout_problem = F.when(
        F.col("member").isNotNull() & (layout == "unknown"), UNKNOWN_LAYOUT
    )

    def find_position(role: str) -> Column:
        position = F.when(
            is_accounting, find_alias_position(header_names, ACCOUNTING_HEADERS[role])
        )
        return position.when(
            is_generic, find_alias_position(header_names, GENERIC_HEADERS[role])
        )

    return (
        blocks.withColumn("names", F.transform("header", lambda name: F.lower(name)))
        .withColumn(
            "layout",
            F.when(matches_layout(header_names, ACCOUNTING_HEADERS), "accounting")
            .when(matches_layout(header_names, GENERIC_HEADERS), "generic")
            .otherwise("unknown"),
        )
        .withColumns(
            {
                "width": F.size("header"),
                "problem": F.coalesce("problem", layout_problem),
                "id": find_position("id"),
                "name": F.when(
                    is_generic,
                    find_alias_position(header_names, GENERIC_HEADERS["name"]),
                ),
                "value": find_position("value"),
                "account": F.when(
                    is_accounting, find_alias_position(header_names, ACCOUNT_HEADERS)
                ),
            }
        )
    )
