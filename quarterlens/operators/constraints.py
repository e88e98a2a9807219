"""Validate raw string batches against the target tables' constraints before loading.

Each ``check_*`` function keeps the input columns and adds two: ``clean``, a struct of the typed
values, and ``reasons``, a comma-separated list of violated constraints. All functions also support
streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import numbers, periods, tax_ids
from quarterlens.functions.text import ColumnOrName, trim
from quarterlens.reporting import alias_columns

# The 26 states and the federal district.
STATE_CODES = tuple(
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()
)
DEFAULT_NAME = "NÃO INFORMADO"

# Column widths, in characters.
NAME_WIDTH = 255
REGULATOR_NUMBER_WIDTH = 6
PLAN_TYPE_WIDTH = 100
STATE_WIDTH = 2


def state_code(text: ColumnOrName) -> Column:
    """Trim and uppercase ``text``, returning null if the result is not a valid state code."""
    code = F.upper(trim(text))
    return F.when(code.isin(*STATE_CODES), code)


def check_operators(registry: DataFrame) -> DataFrame:
    """Validate registry rows for the operator table. Tax id check digits are not verified."""
    clean_cols = {
        "cnpj": tax_ids.plain("cnpj"),
        "registro_ans": trim("registro_operadora"),
        "razao_social": _name_or_default(),
        "modalidade": trim("modalidade"),
        "uf": state_code("uf"),
    }
    violations = {
        "cnpj": ~tax_ids.has_shape("clean.cnpj"),
        "registro": F.length("clean.registro_ans") > REGULATOR_NUMBER_WIDTH,
        "name": F.length("clean.razao_social") > NAME_WIDTH,
        "plan_type": F.length("clean.modalidade") > PLAN_TYPE_WIDTH,
    }
    return _apply_constraints(registry, clean_cols, violations)


def check_expenses(consolidated: DataFrame) -> DataFrame:
    """Validate consolidated rows for the expense table. Signs and period ranges are not checked."""
    clean_cols = {
        "cnpj": tax_ids.plain("cnpj"),
        "razao_social": _name_or_default(),
        "ano": numbers.integer("ano"),
        "trimestre": periods.quarter_number("trimestre"),
        "valor_despesas": numbers.money("valor_despesas"),
    }
    cast_failed = F.isnull("clean.valor_despesas")
    is_number = numbers.is_number("valor_despesas")
    violations = {
        "cnpj": ~tax_ids.has_shape("clean.cnpj"),
        "name": F.length("clean.razao_social") > NAME_WIDTH,
        "quarter": F.isnull("clean.trimestre"),
        "year": F.isnull("clean.ano"),
        "value": cast_failed & ~is_number,
        "overflow": cast_failed & is_number,
    }
    return _apply_constraints(consolidated, clean_cols, violations)


def check_totals(aggregated: DataFrame) -> DataFrame:
    """Validate aggregated rows for the totals table. ``uf`` need not be a valid state code."""
    clean_cols = {
        "razao_social": trim("razao_social"),
        "uf": F.upper(trim("uf")),
        "total_despesas": numbers.money("total_despesas"),
        "media_despesas": numbers.money("media_despesas"),
        "desvio_padrao": numbers.money("desvio_padrao"),
        "total_trimestres": numbers.integer("qtd_trimestres"),
    }
    violations = {
        "name": F.isnull("razao_social")
        | (F.length("clean.razao_social") > NAME_WIDTH),
        "state": F.isnull("uf") | (F.length("clean.uf") > STATE_WIDTH),
        "total": F.isnull("clean.total_despesas"),
        "mean": F.isnull("clean.media_despesas"),
        "deviation": F.isnotnull("desvio_padrao") & F.isnull("clean.desvio_padrao"),
        "quarters": F.isnull("clean.total_trimestres"),
    }
    return _apply_constraints(aggregated, clean_cols, violations)


def is_accepted() -> Column:
    """Return whether a validated row satisfies all constraints."""
    return F.col("reasons") == ""


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return ``row_id`` and the typed columns of the rows that passed validation."""
    # A plain filter would be pushed down below the cleaning projection, evaluating it twice.
    clean_if_accepted = F.when(is_accepted(), F.array("clean"))
    return validated.select("row_id", F.inline(clean_if_accepted))


def get_invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the raw rows that failed validation, with their ``reasons`` as an array."""
    invalid = validated.filter(~is_accepted()).drop("clean")
    return invalid.withColumn("reasons", F.split("reasons", ","))


def validation_counts() -> dict[str, Column]:
    """Return count aggregates. Rows with a malformed tax id are skipped, other failures rejected."""
    is_skipped = F.col("reasons").startswith("cnpj")
    return {
        "rows_read": F.count("*"),
        "accepted": F.count_if(is_accepted()),
        "skipped": F.count_if(is_skipped),
        "rejected": F.count_if(~is_accepted() & ~is_skipped),
    }


def _name_or_default() -> Column:
    return F.coalesce(trim("razao_social"), F.lit(DEFAULT_NAME))


def _apply_constraints(
    df: DataFrame, clean_cols: Mapping[str, Column], violations: Mapping[str, Column]
) -> DataFrame:
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in violations.items())
    )
    return df.withColumn("clean", F.struct(*alias_columns(clean_cols))).withColumn(
        "reasons", reasons
    )
