"""Test sketches against exact results, and models against held-out or synthetic ground truth."""

import bisect
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterlens import schemas
from quarterlens.catalog import QUERIES
from quarterlens.operators import sketches
from quarterlens.plans.modelling import anomalies, forecast, plan_types
from quarterlens.session import create_small_df
from quarterlens.sources.tables import read_table
from tests.intake_model import parse_amount
from tests.support import collect_dicts, read_rows, collect_tuples, write_tables


@pytest.fixture(scope="module")
def huge_amounts(tmp_path_factory):
    base_line = {
        "ano": 2025,
        "trimestre": 1,
        "reg_ans": "1",
        "cd_conta_contabil": "411110011",
    }
    lines = [
        base_line | {"vl_saldo_final": f"{(i - 50) * 10**15 + 7},01"}
        for i in range(200)
    ]
    return write_tables(tmp_path_factory.mktemp("huge"), {"ledger_lines": lines})


@pytest.fixture(scope="module", params=["samples", "awkward", "huge_amounts"])
def ledger(request):
    """Return a data directory and its expense lines as (period, filer, account, amount) tuples."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, [
        (
            (row["ano"], row["trimestre"]),
            filer,
            account,
            parse_amount(row["vl_saldo_final"]),
        )
        for row in read_rows(data_dir, "ledger_lines")
        if (filer := (row["reg_ans"] or "").strip())
        and (account := row["cd_conta_contabil"] or "").startswith(("41", "42"))
    ]


def test_approx_distinct_filers_are_within_tolerance(spark, ledger):
    data_dir, lines = ledger
    filers = defaultdict(list)
    for period, filer, account, _ in lines:
        filers[*period, account[:3]].append(filer)
    estimates = collect_tuples(QUERIES["approx_filers_per_account"](spark, data_dir))
    assert len(estimates) == len(filers)
    for *key, line_count, estimate in estimates:
        assert line_count == len(filers[*key])
        assert estimate == pytest.approx(len(set(filers[*key])), rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, ledger):
    data_dir, lines = ledger
    amounts = defaultdict(list)
    for period, _, _, value in lines:
        bisect.insort(amounts[period], value)
    quantiles = collect_tuples(QUERIES["approx_amount_quantiles"](spark, data_dir))
    assert len(quantiles) == len(sketches.PERCENTILES) * len(amounts)
    for *period, percentile, count, value in quantiles:
        ordered = amounts[*period]
        tolerance = 0.001 * count + 1
        min_rank = bisect.bisect_left(ordered, value) + 1
        max_rank = bisect.bisect(ordered, value)
        assert count == len(ordered) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"third": 100_000, "just": 3_000, "too light": 1_499}
    counts |= {f"{i}": 1 for i in range(300_000 - sum(counts.values()))}
    filers = [*Counter(counts).elements(), None, " "]
    random.Random(1).shuffle(filers)
    lines_df = create_small_df(
        spark, [{"reg_ans": filer} for filer in filers], schemas.LEDGER_LINES
    )
    actual = {
        filer: rest
        for filer, *rest in collect_tuples(
            sketches.find_frequent_filers(lines_df.repartition(3))
        )
    }
    assert actual == {
        filer: [pytest.approx(counts[filer], abs=1_500), 300_000]
        for filer in ("third", "just")
    }


def test_clusters_are_compact_and_report_distance_to_centroid(spark, ledger):
    data_dir, lines = ledger
    totals = defaultdict(Counter)
    for _, filer, account, value in lines:
        if len(account) >= 9 and value > 0:
            totals[filer][account[:3]] += float(value)
    filers, labels, distances = map(
        np.array,
        zip(*collect_tuples(QUERIES["cluster_cost_profiles"](spark, data_dir))),
    )
    assert sorted(filers) == sorted(totals) and set(labels) <= set(range(5))

    groups = sorted(set().union(*totals.values()))
    profiles = np.array(
        [
            [totals[filer][group] / totals[filer].total() for group in groups]
            for filer in filers
        ]
    )
    centroid_distances = {
        label: np.linalg.norm(profiles - profiles[labels == label].mean(0), axis=1)
        for label in set(labels)
    }
    assert distances == pytest.approx(
        [centroid_distances[label][i] for i, label in enumerate(labels)], abs=1e-9
    )
    if len(filers) >= 50:
        assert (distances**2).sum() <= ((profiles - profiles.mean(0)) ** 2).sum() / 2
        assert (
            np.mean(
                distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9
            )
            >= 0.9
        )


def test_forecast_beats_prior_year_baseline_without_data_leakage(spark, samples):
    expenses_df = read_table(spark, samples, "expenses")
    result = forecast.forecast_half_year(expenses_df, 2024)
    rows = collect_dicts(result.rows)
    errors = {
        column: statistics.median(
            abs(float(row[column]) / float(row["actual"]) - 1)
            for row in rows
            if row["actual"]
        )
        for column in ("predicted", "baseline")
    }
    assert errors["predicted"] <= 0.8 * errors["baseline"]
    assert result.report["predicted_median_error"] == pytest.approx(
        errors["predicted"], rel=0.05
    )

    past_only_df = forecast.forecast_half_year(
        expenses_df.filter("ano <= 2024").repartition(7), 2024
    ).rows
    assert dict(collect_tuples(past_only_df.select("cnpj", "predicted"))) == {
        row["cnpj"]: row["predicted"] for row in rows
    }


def test_irregular_histories_get_finite_positive_forecasts(spark, awkward):
    expected_cnpjs = {
        row["cnpj"]
        for row in read_rows(awkward, "expenses")
        if (row["ano"], row["trimestre"]) == (2024, 2) and row["valor_despesas"] > 0
    }
    rows = collect_dicts(QUERIES["forecast_half_year"](spark, awkward))
    assert sorted(row["cnpj"] for row in rows) == sorted(expected_cnpjs)
    assert all(0 < row["predicted"] < math.inf for row in rows)


@pytest.mark.parametrize(
    ("first_year", "model", "growth"),
    [(2023, "regression", 1.2), (2024, "pooled growth", 1.2**forecast._DRIFT_WEIGHT)],
)
def test_forecast_fits_growth_from_few_short_histories(
    spark, first_year, model, growth
):
    def build_filing(operator: int, year: int, quarter: int) -> dict:
        ytd_total = sum(
            operator * 10**6 * 1.2 ** (year - 2024 + i / 4) for i in range(quarter)
        )
        period = {"ano": year, "trimestre": quarter}
        return {
            "cnpj": str(operator),
            **period,
            "valor_despesas": Decimal(round(ytd_total)),
        }

    keys = itertools.product(range(1, 6), range(first_year, 2025), range(1, 5))
    expenses_df = create_small_df(
        spark, list(itertools.starmap(build_filing, keys)), schemas.EXPENSES
    )
    result = forecast.forecast_half_year(expenses_df, 2024)
    ratios = [row.predicted / float(row.baseline) for row in result.rows.collect()]
    assert result.report["model"] == model and ratios == pytest.approx(
        [growth] * 5, rel=0.02
    )


def test_rare_token_in_large_vocabulary_determines_plan_type(spark):
    vocabulary = list(map("".join, itertools.product("abcdefghijklmnop", repeat=4)))
    names = [" ".join(vocabulary[start::100]) for start in range(100)] * 2
    rows = [
        {"razao_social": name, "modalidade": label} for name in names for label in "AB"
    ]
    rows += [{"razao_social": "zebra", "modalidade": "B"}, {"razao_social": "zebra"}]
    rows += [{"razao_social": "", "modalidade": "A"}] * 9
    operators = [row | {"cnpj": f"{i}0"} for i, row in enumerate(rows)]
    predictions_df = plan_types.infer_plan_types(
        create_small_df(spark, operators, schemas.OPERATORS)
    ).rows
    assert collect_tuples(
        predictions_df.filter("split = 'unlabelled'").select("predicted")
    ) == [("B",)]


def test_plan_type_classifier_beats_majority_class_on_test_split(spark, samples):
    operators_df = read_table(spark, samples, "operators")
    result = plan_types.infer_plan_types(operators_df)
    rows = collect_dicts(result.rows)
    majority_class = statistics.mode(
        row["modalidade"] for row in rows if row["split"] == "train"
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = statistics.mean(
        row["predicted"] == row["modalidade"] for row in test_rows
    )
    assert (
        accuracy
        >= statistics.mean(row["modalidade"] == majority_class for row in test_rows)
        + 0.25
    )
    assert result.report["test_accuracy"] == pytest.approx(accuracy)

    # Predictions must not depend on case or accents in names, or on the held-out labels.
    masked_label = F.when(F.col("cnpj").rlike("[789]$"), "hidden").otherwise(
        F.col("modalidade")
    )
    normalized_name = F.translate(F.lower("razao_social"), "éúç", "euc")
    rerun = plan_types.infer_plan_types(
        operators_df.withColumns(
            {"razao_social": normalized_name, "modalidade": masked_label}
        )
    )
    assert dict(collect_tuples(rerun.rows.select("cnpj", "predicted"))) == {
        row["cnpj"]: row["predicted"] for row in rows
    }


@pytest.mark.parametrize(("labelled", "expected"), [("1", "A"), ("7", None)])
def test_plan_types_with_one_or_no_training_row(spark, labelled, expected):
    rows = [
        {"cnpj": labelled, "razao_social": "", "modalidade": "A"},
        {"cnpj": "2", "razao_social": "other"},
    ]
    predictions_df = plan_types.infer_plan_types(
        create_small_df(spark, rows, schemas.OPERATORS)
    ).rows
    assert collect_tuples(predictions_df.select("predicted")) == [(expected,)] * 2


def test_injected_unit_errors_rank_as_top_anomalies(spark):
    rng, rows = random.Random(2), []
    for operator in range(60):
        size = rng.lognormvariate(12, 1)
        for year, quarter in (
            (year, quarter) for year in (2023, 2024) for quarter in (1, 2, 3, 4)
        ):
            value = Decimal(int(size * quarter * rng.uniform(0.95, 1.05)))
            rows.append(
                {
                    "cnpj": str(operator),
                    "ano": year,
                    "trimestre": quarter,
                    "valor_despesas": value,
                }
            )
    injected = {}
    for i, row in enumerate(rows[::49]):
        row["valor_despesas"] *= Decimal(100 if i % 2 else "0.01")
        reason = "above own history" if i % 2 else "below own history"
        injected[row["cnpj"], row["ano"], row["trimestre"]] = reason

    expenses_df = create_small_df(spark, rows, schemas.EXPENSES)
    operators_df = create_small_df(spark, [], schemas.OPERATORS)
    ranked = (
        anomalies.score_filings(expenses_df, operators_df).orderBy("place").collect()
    )
    assert [row.place for row in ranked] == list(range(1, len(rows) + 1))
    top_ranked = {
        (row.cnpj, row.ano, row.trimestre): row.reason
        for row in ranked[: len(injected)]
    }
    assert top_ranked == injected
    assert {row.reason for row in ranked[len(injected) :]} == {
        None,
        "falls within the year",
    }


def test_filings_are_scored_against_plan_type_peers(spark):
    """Operator 0 is a dental plan with stable expenses at a level typical of a hospital plan."""
    sizes = {str(n): (10**8 if n % 2 or n == 0 else 10**4) + n for n in range(40)}
    operators = [
        {"cnpj": str(n), "modalidade": "hospital" if n % 2 else "dental"}
        for n in range(40)
    ]
    rows = [
        {
            "cnpj": cnpj,
            "ano": 2024,
            "trimestre": quarter,
            "valor_despesas": Decimal(size * quarter),
        }
        for cnpj, size in sizes.items()
        for quarter in (1, 2, 3, 4)
    ]
    scored_df = anomalies.score_filings(
        create_small_df(spark, rows, schemas.EXPENSES),
        create_small_df(spark, operators, schemas.OPERATORS),
    )
    assert (
        collect_tuples(scored_df.select("cnpj", "reason").dropna())
        == [("0", "unlike peers")] * 4
    )
