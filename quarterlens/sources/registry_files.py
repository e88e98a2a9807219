"""Registry file parsers for the intake, enrichment and load stages.

Every parser returns *entries*: ``url``, ``record_no``, its fields, ``header`` and ``problem``.
Each file has one header entry with ``record_no`` 0, containing the header matched to each field,
the full ``header``, and the ``problem`` if the file was rejected. All others are data records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import tax_ids
from quarterlens.functions.text import trim
from quarterlens.sources import unpack
from quarterlens.sources.columns import find_alias_position
from quarterlens.sources.delimited import field_at

# Header aliases for each field, in order of preference.
ID_MAP_HEADERS = {
    "reg_ans": ("registro_ans", "reg_ans", "cd_operadora", "registro_operadora"),
    "cnpj": ("cnpj", "nu_cnpj", "cd_cnpj"),
    "razao_social": ("razao_social", "nm_razao_social", "nome_fantasia"),
}
ENRICHMENT_HEADERS = {
    "cnpj": ("cnpj", "cd_cnpj", "num_cnpj", "cnpj_operadora"),
    "registro_ans": (
        "registro_ans",
        "cd_ans",
        "registro",
        "num_registro_ans",
        "registro_operadora",
    ),
    "modalidade": ("modalidade", "nm_modalidade", "tp_modalidade"),
    "uf": ("uf", "sg_uf", "estado", "sigla_uf"),
}

# Each field's exact header names and its 1-based position in the standard layout.
LOAD_COLUMNS = {
    "registro_operadora": (("REGISTRO_OPERADORA",), 1),
    "cnpj": (("CNPJ",), 2),
    "razao_social": (("Razao_Social", "RAZAO_SOCIAL"), 3),
    "modalidade": (("Modalidade",), 5),
    "uf": (("UF",), 11),
}


def id_map_entries(files: DataFrame) -> DataFrame:
    """Parse the ANS registration number, tax ID and name from files that have all three."""
    return _by_alias(files, ";,\t", ID_MAP_HEADERS, min_fields=3)


def parse_enrichment_entries(files: DataFrame) -> DataFrame:
    """Parse the tax ID digits, ANS registration number, plan type and state.

    Files must contain at least three of the four fields.
    """
    entries = _by_alias(files, unpack.DELIMITERS, ENRICHMENT_HEADERS, min_fields=3)
    cnpj = F.when(F.col("record_no") > 0, tax_ids.tax_id_join_key("cnpj")).otherwise(
        F.col("cnpj")
    )
    return entries.withColumn("cnpj", cnpj)


def full_entries(files: DataFrame) -> DataFrame:
    """Parse all five registry fields from files that contain at least three of them.

    Fields are resolved by any known header alias. If the file has enough columns for the standard
    layout, an unmatched field falls back to its default position, unless another field matched it.
    """
    aliases = {
        "registro_operadora": ID_MAP_HEADERS["reg_ans"]
        + ENRICHMENT_HEADERS["registro_ans"],
        "cnpj": ID_MAP_HEADERS["cnpj"] + ENRICHMENT_HEADERS["cnpj"],
        "razao_social": ID_MAP_HEADERS["razao_social"],
        "modalidade": ENRICHMENT_HEADERS["modalidade"],
        "uf": ENRICHMENT_HEADERS["uf"],
    }
    names = F.transform("header", lambda name: F.lower(trim(name)))
    matches = {
        field: find_alias_position(names, headers) for field, headers in aliases.items()
    }
    is_full_width = F.size("header") >= max(
        default for _, default in LOAD_COLUMNS.values()
    )
    used_positions = F.array_compact(F.array(*matches.values()))
    positions = {
        field: F.coalesce(
            matches[field],
            F.when(is_full_width & ~F.array_contains(used_positions, default), default),
        )
        for field, (_, default) in LOAD_COLUMNS.items()
    }
    return _parse_entries(unpack.read_file_blocks(files), positions, min_fields=3)


def parse_operator_entries(files: DataFrame) -> DataFrame:
    """Parse operator fields from semicolon-delimited UTF-8 files, by name or else by position."""
    names = F.transform("header", lambda name: trim(name))

    def resolve_position(headers: Sequence[str], default: int) -> Column:
        matches = [
            F.nullif(F.array_position(names, header), F.lit(0)) for header in headers
        ]
        return F.coalesce(*matches, F.when(F.size("header") >= default, default)).cast(
            "int"
        )

    positions = {field: resolve_position(*spec) for field, spec in LOAD_COLUMNS.items()}
    encoding_error = F.when(F.col("encoding") == "latin-1", "not UTF-8")
    blocks = unpack.read_file_blocks(files, ";").withColumn("problem", encoding_error)
    return _parse_entries(blocks, positions, len(positions))


def to_registry_rows(records: DataFrame) -> DataFrame:
    """Convert records to registry rows, with a ``row_id`` ordered by file, then record number."""
    return records.withColumn("row_id", F.struct("url", "record_no"))


def _by_alias(
    files: DataFrame,
    delimiters: str,
    aliases: Mapping[str, Sequence[str]],
    min_fields: int,
) -> DataFrame:
    names = F.transform("header", lambda name: F.lower(name))
    positions = {
        field: find_alias_position(names, headers) for field, headers in aliases.items()
    }
    return _parse_entries(
        unpack.read_file_blocks(files, delimiters), positions, min_fields
    )


def _parse_entries(
    blocks: DataFrame, positions: Mapping[str, Column], min_fields: int
) -> DataFrame:
    num_fields = F.size(F.array_compact(F.array(*positions)))
    error = F.when(F.size("header") == 0, "empty").when(
        num_fields < min_fields, "missing columns"
    )
    is_header = F.col("record_no") == 0
    fields = F.col("fields")
    resolved_df = blocks.withColumns(positions).withColumn(
        "problem", F.coalesce("problem", error)
    )
    return (
        unpack.explode_records(resolved_df, "url", "header", "problem", *positions)
        .filter(
            is_header
            | (F.col("problem").isNull() & (F.size(fields) <= F.size("header")))
        )
        .select(
            "url",
            "record_no",
            *(field_at(fields, F.col(field)).alias(field) for field in positions),
            F.when(is_header, F.col("header")).alias("header"),
            "problem",
        )
    )
