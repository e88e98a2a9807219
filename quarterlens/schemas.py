"""Table schemas. Identifiers are always strings, to preserve leading zeros across the pipeline.

Column names follow the source filings: ``cnpj`` is the tax id, ``reg_ans`` or ``registro_*`` the
regulator number, ``razao_social`` the legal name, ``uf`` the state, ``modalidade`` the plan type,
``ano`` the year, ``trimestre`` the quarter and ``despesas`` expenses.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BYTES = BinaryType()
TIME = TimestampNTZType()
MONEY = DecimalType(15, 2)
MONEY_SUM = DecimalType(25, 2)


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LISTING_PAGES = schema(url=TEXT, html=TEXT)
ARCHIVES = schema(url=TEXT, content=BYTES, received_at=TIME)
REGISTRY_FILES = schema(url=TEXT, content=BYTES)
LEDGER_LINES = schema(
    line_id=LONG,
    source_file=TEXT,
    ano=INT,
    trimestre=INT,
    reg_ans=TEXT,
    cd_conta_contabil=TEXT,
    descricao=TEXT,
    vl_saldo_inicial=TEXT,
    vl_saldo_final=TEXT,
    received_at=TIME,
)
REGISTRY_ROWS = schema(
    row_id=LONG,
    registro_operadora=TEXT,
    cnpj=TEXT,
    razao_social=TEXT,
    nome_fantasia=TEXT,
    modalidade=TEXT,
    uf=TEXT,
    received_at=TIME,
)
CONSOLIDATED_ROWS = schema(
    row_id=LONG,
    cnpj=TEXT,
    razao_social=TEXT,
    trimestre=TEXT,
    ano=TEXT,
    valor_despesas=TEXT,
    received_at=TIME,
)
AGGREGATED_ROWS = schema(
    row_id=LONG,
    razao_social=TEXT,
    uf=TEXT,
    total_despesas=TEXT,
    qtd_trimestres=TEXT,
    min_despesa=TEXT,
    max_despesa=TEXT,
    media_despesas=TEXT,
    desvio_padrao=TEXT,
    coef_variacao=TEXT,
)
OPERATORS = schema(
    cnpj=TEXT, registro_ans=TEXT, razao_social=TEXT, modalidade=TEXT, uf=TEXT
)
EXPENSES = schema(
    id=LONG, cnpj=TEXT, razao_social=TEXT, ano=INT, trimestre=INT, valor_despesas=MONEY
)
EXPENSE_TOTALS = schema(
    id=LONG,
    cnpj=TEXT,
    razao_social=TEXT,
    uf=TEXT,
    total_despesas=MONEY,
    media_despesas=MONEY,
    desvio_padrao=MONEY,
    total_trimestres=INT,
)
API_REQUESTS = schema(
    request_id=LONG,
    route=TEXT,
    cnpj=TEXT,
    busca=TEXT,
    uf=TEXT,
    page=INT,
    page_limit=INT,
    requested_at=TIME,
)

TABLES = {
    "listing_pages": LISTING_PAGES,
    "archives": ARCHIVES,
    "registry_files": REGISTRY_FILES,
    "ledger_lines": LEDGER_LINES,
    "registry_rows": REGISTRY_ROWS,
    "consolidated_rows": CONSOLIDATED_ROWS,
    "aggregated_rows": AGGREGATED_ROWS,
    "operators": OPERATORS,
    "expenses": EXPENSES,
    "expense_totals": EXPENSE_TOTALS,
    "api_requests": API_REQUESTS,
}
STORED_TABLES = ("operators", "expenses", "expense_totals")
