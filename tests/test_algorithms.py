"""Compare distributed algorithms with brute force, using low thresholds to cover every code path."""

import itertools
import math
import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarterlens import schemas
from quarterlens.operators import clipping, fuzzy, identity, joins, ordering, search
from quarterlens.schemas import LONG, TEXT, schema
from quarterlens.session import create_small_df
from quarterlens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    settings,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def generate_random_texts(
    rng: random.Random, alphabet: str, max_length: int, count: int
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(max_length + 1)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("hot_group_rows", [1, 40, 10_000])
def test_row_numbers_and_lags_match_window_functions(
    spark, monkeypatch, hot_group_rows
):
    monkeypatch.setattr(ordering, "HOT_GROUP_ROWS", hot_group_rows)
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None] * 4 + list("abcdefghijkl")
    records = [
        {"key": rng.choice(keys), "rank": rng.randrange(9), "id": n} for n in range(600)
    ]
    df = create_small_df(spark, records, schema(key=TEXT, rank=LONG, id=LONG))
    order_by = [F.desc("rank"), "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = df.withColumns(
        {
            "n": F.row_number().over(window),
            "a": F.lag("id").over(window),
            "b": F.lag("rank", 2).over(window),
            "c": F.lead("id").over(window),
        }
    )
    lags = {"a": ("id", 1), "b": ("rank", 2), "c": ("id", -1)}
    actual_df = ordering.add_group_row_number(df, ["key"], order_by, "n", lags)
    assert_same_rows(collect_dicts(actual_df), collect_dicts(expected_df))


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    numbered_df = ordering.add_global_row_number(
        spark.range(1_000), [F.desc("id")], "n"
    )
    assert sorted(collect_tuples(numbered_df)) == [(i, 1_000 - i) for i in range(1_000)]


@pytest.mark.parametrize("few_searches", [0, 10_000])
@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_search_matches_brute_force(spark, monkeypatch, few_searches, broadcast_bytes):
    monkeypatch.setattr(search, "FEW_SEARCHES", few_searches)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    alphabet = "aaaabbb.\\\n\N{HOSPITAL}"
    patterns = generate_random_texts(rng, alphabet + "%_", 11, 400)
    names = generate_random_texts(rng, alphabet, 30, 150)
    records = [
        {"id": n, "a": name, "b": rng.choice([None, *names])}
        for n, name in enumerate(names)
    ]
    matches_df = search.find_matches(
        create_small_df(
            spark, [{"pattern": pattern} for pattern in patterns], schema(pattern=TEXT)
        ),
        create_small_df(spark, records, schema(id=LONG, a=TEXT, b=TEXT)),
        ["a", "b"],
    )

    def contains_pattern(text: str | None, pattern: str) -> bool:
        regex = re.escape(pattern).replace("%", ".*").replace("_", ".")
        return text is not None and bool(re.search(regex, text, re.DOTALL))

    expected = [
        (pattern, row["id"])
        for pattern, row in itertools.product(set(patterns), records)
        if contains_pattern(row["a"], pattern) or contains_pattern(row["b"], pattern)
    ]
    assert sorted(collect_tuples(matches_df.select("pattern", "id"))) == sorted(
        expected
    )


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    df = create_small_df(spark, [{"name": "a" * 255}], schema(name=TEXT))
    assert df.filter(search.matches(F.lit("a%" * 40 + "b"), "name")).count() == 0


@pytest.mark.parametrize("crowd", [0, 3, 10_000])
def test_similar_names_match_brute_force_edit_distance(spark, crowd):
    def edit_distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, char_a in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, char_b in enumerate(b):
                row.append(
                    min(
                        prev_row[j] + (char_a != char_b),
                        prev_row[j + 1] + 1,
                        row[j] + 1,
                    )
                )
        return row[-1]

    rng = random.Random(3)
    left, right = (
        {
            (rng.choice("XY"), name)
            for name in generate_random_texts(rng, "aabb \N{HOSPITAL}ø", 10, 300)
        }
        for _ in range(2)
    )
    dfs = (
        create_small_df(
            spark,
            [{"uf": uf, "name": name} for uf, name in side],
            schema(uf=TEXT, name=TEXT),
        )
        for side in (left, right)
    )
    expected = [
        (left_uf, left_name, right_name, distance)
        for (left_uf, left_name), (right_uf, right_name) in itertools.product(
            left, right
        )
        if left_uf == right_uf
        and (distance := edit_distance(left_name, right_name)) <= 2
    ]
    assert sorted(
        collect_tuples(fuzzy.find_similar_names(*dfs, ["uf"], crowd))
    ) == sorted(expected)


@pytest.mark.parametrize("chunk_edges", [1, identity.CHUNK_EDGES])
def test_connected_components_of_path_cycle_and_star_graphs(spark, chunk_edges):
    nodes = random.Random(4).sample(range(10**14), 700)
    path = nodes[:300]
    cycle = nodes[300:400]
    star = nodes[400:699]
    isolated_node = nodes[699]
    pairs = [
        *itertools.pairwise(path),
        *itertools.pairwise([*cycle, cycle[0]]),
        (isolated_node, isolated_node),
    ]
    pairs += [(star[0], node) for node in star] * 2
    edges_df = create_small_df(
        spark,
        [{"node": max(pair), "parent": min(pair)} for pair in pairs],
        schema(node=LONG, parent=LONG),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        roots_df = identity.connected_components(edges_df.repartition(8), chunk_edges)
    expected = [
        (node, min(component))
        for component in (path, cycle, star)
        for node in sorted(component)[1:]
    ]
    assert sorted(collect_tuples(roots_df)) == sorted(expected)


def reference_clip(rows: list[dict]) -> list[dict]:
    results = []
    for year, quarter in {(row["ano"], row["trimestre"]) for row in rows}:
        values = [
            Fraction(row["valor_despesas"])
            for row in rows
            if (row["ano"], row["trimestre"]) == (year, quarter)
        ]
        remaining = values
        for iteration in itertools.count():
            mean = sum(remaining) / len(remaining)
            variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
            inliers = [
                value for value in remaining if (value - mean) ** 2 <= 9 * variance
            ]
            if len(inliers) == len(remaining):
                break
            remaining = inliers
        results.append(
            {
                "ano": year,
                "trimestre": quarter,
                "rounds": iteration,
                "kept": len(remaining),
                "removed": len(values) - len(remaining),
                "plain_mean": float(sum(values) / len(values)),
                "clipped_mean": float(mean),
                "clipped_deviation": math.sqrt(variance),
            }
        )
    return results


@pytest.mark.parametrize("cell_bits", [2, clipping.CELL_BITS])
def test_sigma_clipping_is_exact_regardless_of_bin_size(spark, cell_bits):
    rng = random.Random(5)
    cents_by_period = [
        [
            int(rng.lognormvariate(15, 2)) * rng.choice([1, 1, 1, -1])
            for _ in range(3_000)
        ],
        [10**15 - 1 - int(rng.expovariate(0.01)) for _ in range(500)],
        [0] * 9 + [1_000],
        [0] * 10 + [1_000],
        [-5] * 3,
        [7],
    ]
    rows = [
        {"ano": 2024, "trimestre": quarter, "valor_despesas": Decimal(cents) / 100}
        for quarter, values in enumerate(cents_by_period)
        for cents in values
    ]
    clipped_df = clipping.compute_clipped_means(
        create_small_df(spark, rows, schemas.EXPENSES), cell_bits
    )
    assert_same_rows(collect_dicts(clipped_df), reference_clip(rows))


def test_sigma_clipping_matches_reference_on_sample_expenses(spark, samples):
    clipped_df = clipping.compute_clipped_means(read_table(spark, samples, "expenses"))
    assert_same_rows(
        collect_dicts(clipped_df), reference_clip(read_rows(samples, "expenses"))
    )
