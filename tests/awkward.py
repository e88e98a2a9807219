"""Small synthetic test tables with nulls, ties, duplicates and malformed strings."""

import random
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

TAX_IDS = ["00000000000191", "11444777000161", "11444777000162", "11111111111111"] + [
    f"2000000{number:07d}" for number in range(26)
]
NAMES = [
    "SAÚDE ÁGIL",
    "Saude Agil",
    unicodedata.normalize("NFD", "saúde ágil"),
    "SAUDE AGIO",
    " SAÚDE ÁGIL" + NBSP,
    "100% AÇÃO",
    "A_B (\\) [x]+",
    'O "MELHOR", PLANO\r\nDO SUL',
    "VIDA \N{HOSPITAL} LONGA",
    "NÃO INFORMADO",
    "NaN",
    "",
    "Z" * 255,
]
STATES = ["SP", "RJ", "MG", "AC", "BA", "TO", "DF"]
VALUES = [
    "0",
    "0.01",
    "-0.01",
    "100",
    "250",
    "400",
    "-499.99",
    "500",
    "999999.99",
    "1050000",
]
VALUE_TEXTS = [
    *VALUES,
    *"12.345 -12.345 0.004 -0.00 .5 5. +7 1.5e3 1E-2".split(),
    f" 8{EM_SPACE}",
    *"9999999999999.99 9999999999999.995 1e13 1,5 NaN inf 2.5d 1_0".split(),
    "",
    None,
]
BALANCES = [
    *f"100,00|250,50|-40,25|0,00|1.50|R$ 1,50|1{NBSP}234,56|1,20E+03|0,005".split("|"),
    *"1.234,56|-1.000.000,10|(1,50)|1,2,3|NaN|1e18|R$| |".split("|"),
    None,
]
ACCOUNTS = [
    *"4|41|411|411110011|411120024|412110011|42|4211|41x| 41|3".split("|"),
    None,
]
FILERS = [
    "000001",
    "000001",
    " 000001 ",
    "00002B",
    "000003",
    "000004",
    "1234567",
    " ",
    None,
]
QUARTER_TEXTS = ["1T", "2T", "3T", "4T", " T3 ", "5T", "3t", "2025-Q3", "x", None]
TERMS = [
    *(
        None,
        "",
        " ",
        "./-",
        "%",
        "_",
        "__",
        "%%",
        "saude",
        "SAÚDE",
        "sa_de",
        "s%l",
        "100%",
        "a_b",
    ),
    *(
        "\\",
        "(",
        "[x]+",
        "vida _ longa",
        "11.444",
        "0191",
        "agil%0",
        "z" * 9,
        "z" * 300,
        "nobody",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables except the downloads, using low-cardinality values so keys collide."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(-50, 5000), count)

    def random_timestamp() -> datetime:
        return datetime(2025, 1, 1, 23, 30) + timedelta(hours=rng.randrange(6) * 500)

    def random_tax_id() -> str:
        return TAX_IDS[0] if rng.random() < 1 / 3 else choice(TAX_IDS)

    def random_raw_tax_id() -> str | None:
        digits = random_tax_id()
        formatted = f"{digits[:2]}.{digits[2:8]}/{digits[8:12]}-{digits[12:]}"
        malformed = [
            f" {digits}{NBSP}",
            f"CNPJ {formatted}",
            digits.lstrip("0"),
            digits + "\n",
            "ISENTO",
            "",
            None,
        ]
        return choice([digits, digits, formatted, choice(malformed)])

    def random_raw_name() -> str | None:
        return choice([*NAMES, None, NBSP, "Y" * 256])

    def random_raw_state() -> str | None:
        return choice([*STATES, *STATES, " sp ", "XX", "SPX", "", None])

    def random_filer_id() -> str | None:
        return choice(FILERS)

    def random_raw_amount() -> str | None:
        return choice([choice(VALUES), choice(VALUE_TEXTS)])

    lines = [
        {
            "line_id": line_id,
            "source_file": choice(["a.csv", "b.csv"]),
            "ano": choice([2024, 2025]),
            "trimestre": choice([1, 4]),
            "reg_ans": choice([random_filer_id(), random_filer_id(), "999999", "ABC"]),
            "cd_conta_contabil": choice(ACCOUNTS),
            "vl_saldo_final": choice(BALANCES),
            "received_at": random_timestamp(),
        }
        for line_id in sample_ids(600)
    ]
    return {
        "ledger_lines": lines + rng.choices(lines, k=60) + [lines[0]] * 40,
        "registry_rows": [
            {
                "row_id": row_id,
                "registro_operadora": choice(
                    [random_filer_id(), f"{rng.randrange(100, 160):06d}"]
                ),
                "cnpj": random_raw_tax_id(),
                "razao_social": random_raw_name(),
                "modalidade": choice(["Médica", " Médica", "", None, None, "M" * 101]),
                "uf": random_raw_state(),
                "received_at": random_timestamp(),
            }
            for row_id in sample_ids(90)
        ],
        "consolidated_rows": [
            {
                "row_id": row_id,
                "cnpj": random_raw_tax_id(),
                "razao_social": random_raw_name(),
                "trimestre": choice(QUARTER_TEXTS),
                "ano": choice(
                    ["2024", "2024", "2025", "2026 ", "25", "-3", "2025.0", None]
                ),
                "valor_despesas": random_raw_amount(),
                "received_at": random_timestamp(),
            }
            for row_id in sample_ids(700)
        ],
        "aggregated_rows": [
            {
                "row_id": row_id,
                "razao_social": random_raw_name(),
                "uf": random_raw_state(),
                "total_despesas": random_raw_amount(),
                "qtd_trimestres": choice(["3", "3", " 0", "3.0", None]),
                "media_despesas": random_raw_amount(),
                "desvio_padrao": choice([None, random_raw_amount()]),
            }
            for row_id in sample_ids(300)
        ],
        "operators": [
            {
                "cnpj": cnpj,
                "registro_ans": choice(["000001", None]),
                "razao_social": choice(NAMES),
                "modalidade": choice(["Médica", "unknown", "*", None]),
                "uf": choice([*STATES, "SP", "SP", None]),
            }
            for cnpj in [*TAX_IDS[:-5], "123"]
        ],
        "expenses": [
            {
                "id": row_id,
                "cnpj": random_tax_id().replace(TAX_IDS[5], "12.3"),
                "razao_social": choice(NAMES[:5]),
                "ano": choice([2022, 2023, 2024, 2024, 2025, 24, 2204]),
                "trimestre": choice([1, 1, 2, 2, 3, 4, 0, 5]),
                "valor_despesas": Decimal(choice(VALUES)),
            }
            for row_id in sample_ids(500)
        ],
        "expense_totals": [
            {
                "id": row_id,
                "cnpj": choice([random_tax_id(), random_tax_id(), None]),
                "razao_social": choice(NAMES),
                "uf": choice([*STATES, "sp"]),
                "total_despesas": Decimal(choice(VALUES)),
                "media_despesas": Decimal(choice(VALUES)),
                "desvio_padrao": choice([None, Decimal(0)]),
                "total_trimestres": choice([0, 3]),
            }
            for row_id in sample_ids(70)
        ],
        "api_requests": [
            {
                "request_id": request_id,
                "route": choice(["list", "list", "detail", "history", "statistics"]),
                "cnpj": random_raw_tax_id(),
                "busca": choice(TERMS),
                "uf": random_raw_state(),
                "page": choice([None, None, 1, 2, 0, 2**31 - 1]),
                "page_limit": choice([None, 1, 3, 100, 0, 101]),
                "requested_at": random_timestamp(),
            }
            for request_id in sample_ids(600)
        ],
    }
