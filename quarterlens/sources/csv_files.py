"""CSV formats exchanged between pipeline stages. Values round-trip losslessly."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.schemas import TEXT, schema
from quarterlens.sources.columns import require_columns, resolve_columns
from quarterlens.sources.versioned import Versions

# Gzip is not splittable, so cap the file size to bound the work per read task.
_RECORDS_PER_FILE = 5_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless nullValue is overridden. This sentinel
# consists of Unicode noncharacters.
_SENTINEL = chr(0xFDD0) + chr(0xFDEF)


@dataclass(frozen=True)
class CsvFormat:
    """A CSV layout that maps column names to headers, in file order."""

    headers: Mapping[str, str]
    optional: frozenset[str] = field(default_factory=frozenset)
    delimiter: str = ","

    @property
    def required(self) -> list[str]:
        return [name for name in self.headers if name not in self.optional]

    def write(self, df: DataFrame, path: str, compression: str = "gzip") -> str:
        """Replace the output at ``path`` with a new version in UTF-8 and return its directory."""
        output_df = df.select(
            *(F.col(name).alias(header) for name, header in self.headers.items())
        )
        writer = output_df.write.format("csv").options(
            **_CSV_OPTIONS,
            sep=self.delimiter,
            compression=compression,
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )
        return Versions(df.sparkSession, path).write(writer)

    def read(
        self, spark: SparkSession, path: str, keep_empty_text: bool = False
    ) -> DataFrame:
        """Read the output of `write`, or any file or directory in this format, as string columns.

        Any BOM is stripped. Column order comes from one file's header, which must contain the
        required columns; a file with a different header fails the read. Empty fields are read as
        null. With ``keep_empty_text``, quoted empty fields (how `write` serializes empty strings)
        are preserved as empty strings.
        """
        [path] = Versions(spark, path).live(origin=[path])

        def create_reader():
            return spark.read.options(
                **_CSV_OPTIONS, sep=self.delimiter, multiLine=True
            )

        csv_schema = schema(**dict.fromkeys(create_reader().csv(path).columns, TEXT))
        null_value = _SENTINEL if keep_empty_text else ""
        df = create_reader().csv(
            path, schema=csv_schema, enforceSchema=False, nullValue=null_value
        )
        resolved_df = resolve_columns(
            df, {name: [header] for name, header in self.headers.items()}
        )
        require_columns(resolved_df, self.required)
        return resolved_df.to(schema(**dict.fromkeys(self.headers, TEXT)))


CONSOLIDATED_CSV = CsvFormat(
    {
        "cnpj": "CNPJ",
        "razao_social": "RazaoSocial",
        "trimestre": "Trimestre",
        "ano": "Ano",
        "valor_despesas": "ValorDespesas",
    }
)
NUMBERED_CONSOLIDATED_CSV = CsvFormat({"row_id": "row_id", **CONSOLIDATED_CSV.headers})
TOTALS_CSV = CsvFormat(
    {
        "razao_social": "RazaoSocial",
        "uf": "UF",
        "total_despesas": "Total_Despesas",
        "qtd_trimestres": "Qtd_Trimestres",
        "min_despesa": "Min_Despesa",
        "max_despesa": "Max_Despesa",
        "media_despesas": "Media_Despesas",
        "desvio_padrao": "Desvio_Padrao",
        "coef_variacao": "Coef_Variacao",
    },
    optional=frozenset(
        {"min_despesa", "max_despesa", "desvio_padrao", "coef_variacao"}
    ),
)
REGISTRY_CSV = CsvFormat(
    {
        "registro_operadora": "REGISTRO_OPERADORA",
        "cnpj": "CNPJ",
        "razao_social": "Razao_Social",
        "modalidade": "Modalidade",
        "uf": "UF",
    },
    delimiter=";",
)
