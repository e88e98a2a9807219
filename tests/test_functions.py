import random
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from quarterlens.functions import display, numbers, periods, tax_ids, text
from quarterlens.operators.constraints import state_code
from quarterlens.schemas import MONEY, MONEY_SUM, TEXT, schema
from quarterlens.session import create_small_df
from tests import intake_model
from tests.awkward import EM_SPACE, NBSP

CASES = {
    text.trim: {f"{NBSP}\t a b{EM_SPACE}\n": "a b", "": "", None: None},
    text.is_filled: {" a": True, NBSP: False, "": False, None: False},
    text.digits: {"CNPJ 0.1-9": "019", "\N{ARABIC-INDIC DIGIT ONE}x": "", None: None},
    text.fold: {
        "AÇÃO, S.A. ": "acao, s.a. ",
        "A\N{COMBINING TILDE}O": "ao",
        "Øß": "øß",
        None: None,
    },
    numbers.number: {
        " 1.5e3 ": 1500.0,
        "5.": 5.0,
        "-.5": -0.5,
        "NaN": None,
        "2.5d": None,
        ".": None,
    },
    numbers.sign: {
        "1e-999": 1,
        "-0.00": 0,
        "0e5": 0,
        "-0.01": -1,
        "1,5": None,
        None: None,
    },
    numbers.integer: {
        " +25": 25,
        "-3": -3,
        "2025.0": None,
        "1234567890": None,
        "": None,
    },
    numbers.money: {
        "12.345": Decimal("12.35"),
        "-12.345": Decimal("-12.35"),
        "1.00499999999999999999999999999999999999999999": Decimal("1.00"),
        "9999999999999.994": Decimal("9999999999999.99"),
        "9999999999999.995": None,
        "5e-3": Decimal("0.01"),
        "0e99": 0,
        "1e-999999999": 0,
        "1e2147483647": None,
        "inf": None,
    },
    numbers.amount: {
        "R$ 1234,56": Decimal("1234.56"),
        "1.234,56": 0,
        "1e18": 0,
        "1_0": 0,
        None: 0,
    },
    numbers.grouped_balance: {
        "1.234,56": Decimal("1234.56"),
        "1.5": Decimal("1.5"),
        "1,2,3": None,
    },
    tax_ids.plain: {" 11.444.777/0001-61 ": "11444777000161", ". 1": "1", None: None},
    tax_ids.has_shape: {
        "1" * 14: True,
        "1" * 14 + "\n": False,
        "1" * 13: False,
        None: False,
    },
    tax_ids.is_valid: {
        "00000000000191": True,
        "11444777000161": True,
        "11444777000162": False,
        "0" * 14: False,
        "191": False,
        "": False,
        None: False,
    },
    tax_ids.with_leading_zeros: {
        "191": "00000000000191",
        "192": None,
        "": None,
        "00000000000191": None,
    },
    periods.file_label: {
        "3-trimestre": "3T",
        "2025-Q3": "2T",
        " x5": " X5",
        None: None,
    },
    periods.quarter_number: {"4T": 4, "T3": 3, " 5 T": 5, "t4": None, None: None},
    state_code: {" sp ": "SP", "XX": None, None: None},
    display.tax_id_text: {
        "11444777000161": "11.444.777/0001-61",
        "1.2": "1.2",
        None: "",
    },
}
MONEY_CASES = {
    display.currency_text: {"-1234.56": f"-R${NBSP}1.234,56", None: f"R${NBSP}0,00"},
    display.report_text: {
        "-1234.5": "-1,234.50",
        "9999999999999.99": "9,999,999,999,999.99",
    },
    display.short_text: {
        "2450000": "R$ 2.5M",
        "999999.99": "R$ 1000K",
        "-1200000": "R$ -1200K",
        "-499.99": "R$ 0K",
        "-500": "R$ -1K",
    },
}


def apply(spark, function, values, data_type=TEXT) -> list:
    df = create_small_df(
        spark, [{"value": value} for value in values], schema(value=data_type)
    )
    return [result for (result,) in df.select(function("value")).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_cases(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, apply(spark, function, cases))) == cases


@pytest.mark.parametrize(
    "function", MONEY_CASES, ids=lambda function: function.__name__
)
def test_money_cases(spark, function):
    cases = MONEY_CASES[function]
    values = [value and Decimal(value) for value in cases]
    assert dict(zip(cases, apply(spark, function, values, MONEY))) == cases


def test_check_digit_validation_matches_reference_implementation(spark):
    def is_valid(tax_id: str) -> bool:
        for length in (12, 13):
            total = sum(
                int(digit) * (2 + i % 8)
                for i, digit in enumerate(tax_id[length - 1 :: -1])
            )
            if int(tax_id[length]) != (11 - total % 11 if total % 11 > 1 else 0):
                return False
        return len(set(tax_id)) > 1

    rng = random.Random(1)
    bases = [rng.randrange(10**12) for _ in range(60)]
    candidates = [
        f"{base:012d}{check_digits:02d}"
        for base in bases
        for check_digits in range(100)
    ]
    valid_flags = apply(spark, tax_ids.is_valid, candidates)
    assert valid_flags == [is_valid(tax_id) for tax_id in candidates]
    assert sum(valid_flags) == len(bases)


def test_amount_parsing_matches_reference_model_on_random_text(spark):
    rng = random.Random(2)
    alphabet = f"00112345599.,,-+eER$ {NBSP}d"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(20_000)]
    assert apply(spark, numbers.amount, texts) == [
        intake_model.parse_amount(value) for value in texts
    ]


def test_amount_parsing_supports_thousands_separators(spark):
    amounts = apply(
        spark, lambda value: numbers.amount(value, thousands=True), ["1.234,5", "x"]
    )
    assert amounts == [Decimal("1234.50"), 0]


def test_case_and_accent_folding_matches_unicode_decomposition(spark):
    def fold_char(char: str) -> str:
        decomposed = unicodedata.normalize("NFD", char.lower())
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )

    chars = [
        *map(chr, range(0x20, 0x370)),
        *map(chr, range(0x400, 0x500)),
        *map(chr, range(0x1E00, 0x1F00)),
    ]
    assert apply(spark, text.fold, chars) == [fold_char(char) for char in chars]


def test_rounded_quotient_is_exact_near_half_cent_boundary(spark):
    rng = random.Random(3)
    pairs = [
        (Decimal("0.01"), Decimal(2)),
        (Decimal("-0.01"), Decimal(2)),
        (Decimal(10**15), Decimal("0.01")),
    ]
    for _ in range(2_000):
        divisor = rng.randrange(1, 10 ** rng.randrange(1, 16))
        half_cents = 2 * rng.randrange(-(10**5), 10**5) + 1
        dividend = half_cents * divisor // 200 + rng.randrange(2)
        pairs.append((Decimal(dividend) / 100, Decimal(divisor) / 100))
    df = create_small_df(
        spark, [{"a": a, "b": b} for a, b in pairs], schema(a=MONEY_SUM, b=MONEY_SUM)
    )
    with localcontext(prec=80):
        expected = [(a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs]
    assert [
        row[0] for row in df.select(numbers.rounded_quotient("a", "b")).collect()
    ] == expected
