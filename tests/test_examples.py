"""Test year-to-date and account hierarchy rules against hand-computed examples."""

from decimal import Decimal

import pytest

from quarterlens import schemas
from quarterlens.operators import averages, growth, states
from quarterlens.session import create_small_df
from tests.support import collect_tuples


@pytest.fixture
def expenses(spark):
    """Return year-to-date expenses: 100, 250 and 700 in 2024 (no Q3), then 150 and 0 in 2025."""
    filings = [
        (2024, 1, 100),
        (2024, 2, 250),
        (2024, 4, 700),
        (2025, 1, 150),
        (2025, 2, 0),
    ]
    rows = [
        {
            "id": i,
            "cnpj": "1",
            "ano": year,
            "trimestre": quarter,
            "valor_despesas": Decimal(value),
        }
        for i, (year, quarter, value) in enumerate(filings)
    ]
    return create_small_df(spark, rows, schemas.EXPENSES)


@pytest.fixture
def lines(spark):
    """Return ledger lines without account 412, so its child rolls up directly to 41."""
    balances = {
        "41": "100,00",
        "411": "60,00",
        "41101": "60,00",
        "41201": "30,00",
        "31": "9,00",
    }
    filing = {"source_file": "f", "reg_ans": "1", "ano": 2025, "trimestre": 1}
    rows = [
        filing | {"line_id": i, "cd_conta_contabil": account, "vl_saldo_final": balance}
        for i, (account, balance) in enumerate(balances.items())
    ]
    return create_small_df(spark, rows, schemas.LEDGER_LINES)


def test_period_growth_spans_gaps_and_year_boundaries(expenses):
    growth_df = growth.compute_period_growth(expenses).orderBy("period_no")
    assert collect_tuples(growth_df.select("period_expense", "growth_pct")) == [
        (100, None),
        (150, 50),
        (450, 200),
        (-550, pytest.approx(-1000 / 4.5)),
    ]


def test_deaccumulation_restarts_every_year(expenses):
    quarterly_df = growth.deaccumulate(expenses).orderBy("ano", "trimestre")
    actual = collect_tuples(quarterly_df.select("quarter_expense", "quarters_covered"))
    assert actual == [(100, 1), (150, 1), (450, 2), (150, 1), (-150, 1)]


def test_annual_total_is_max_ytd_and_growth_compares_same_quarter(expenses):
    growth_df = growth.compute_annual_growth(expenses).orderBy("ano")
    assert collect_tuples(growth_df.select("total_despesas", "growth_pct")) == [
        (700, None),
        (150, -100),
    ]


def test_missing_quarter_is_reported_as_gap(expenses):
    assert collect_tuples(growth.find_filing_gaps(expenses)) == [
        ("1", "2024-Q3", "2024-Q3", 1, True)
    ]


def test_states_and_above_average_operators(spark):
    """Quarterly means are 30, 40 and 50. Operator 3 has no state and at best equals the mean."""
    amounts_by_cnpj = {"1": (60, 70, 40), "2": (10, 10, 60), "3": (20, 40)}
    rows = [
        {
            "cnpj": cnpj,
            "ano": 2025,
            "trimestre": quarter,
            "valor_despesas": Decimal(amount),
        }
        for cnpj, amounts in amounts_by_cnpj.items()
        for quarter, amount in enumerate(amounts, 1)
    ]
    expenses_df = create_small_df(spark, rows, schemas.EXPENSES)
    above_average_df = averages.find_above_average(expenses_df).drop("razao_social")
    assert collect_tuples(above_average_df) == [("1", 2, 3, Decimal("56.67"))]

    operators = [{"cnpj": "1", "uf": "SP"}, {"cnpj": "2", "uf": "SP"}, {"cnpj": "3"}]
    operators_df = create_small_df(spark, operators, schemas.OPERATORS)
    ranked_df = states.top_states_by_expenses(expenses_df, operators_df)
    assert collect_tuples(ranked_df) == [(1, "SP", 2, 250, Decimal("41.67"), 125)]
