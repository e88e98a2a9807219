"""Tests for the physical plan properties that the jobs rely on at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from quarterlens import session
from quarterlens.catalog import QUERIES
from quarterlens.operators import joins, ordering
from quarterlens.operators.joins import lookup_join, skew_join
from quarterlens.plans.serving.dashboard import Dashboard
from quarterlens.sources.tables import read_table
from tests.support import assert_matches_sql, settings, collect_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_columns(df) -> list[list[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df)
    )
    return [re.findall(r"(\w+)#\d+", columns) for columns in exchange_inputs]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 90_000, 1, 8).select("id", key.alias("key"))


def test_skew_join_splits_hot_key_between_aggregations(spark, skewed):
    def splits_skewed_partition(join_fn) -> bool:
        lookup_df = skewed.groupBy("key").agg(F.min("id").alias("first"))
        df = (
            join_fn(skewed, lookup_df, "key", "left")
            .groupBy("key")
            .agg(F.max("first"), F.max("id"))
        )
        df.collect()
        return "skew=true" in get_query_plan(df)

    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        assert splits_skewed_partition(skew_join)
        assert not splits_skewed_partition(type(skewed).join)


def test_skew_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError):
        skew_join(skewed, skewed.select(F.col("key").cast("int")), "key")


def test_row_numbering_splits_hot_group_across_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(ordering, "HOT_GROUP_ROWS", 1_000)
    with settings(spark, TINY_PARTITIONS_CONF):
        numbered_df = ordering.add_group_row_number(
            skewed, ["key"], ["id"], "n", {"before": ("id", 1)}
        )
        hot_row_count = F.count("before").alias("hot_rows")
        partition_counts = (
            numbered_df.groupBy(F.spark_partition_id()).agg(hot_row_count).collect()
        )
    assert sum(row.hot_rows for row in partition_counts) == 29_999
    assert max(row.hot_rows for row in partition_counts) <= 6_000


def test_hot_key_limit_scales_with_task_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "HOT_GROUP_ROWS", 3)
    df = spark.range(100).select((F.col("id") % 20).alias("key"))
    assert len(ordering.find_hot_key_hashes(df, ["key"])) == 8
    assert len(ordering.find_hot_key_hashes(df, ["key"], tasks=25)) == 20


def test_lookup_join_broadcasts_only_below_size_threshold(spark, skewed, monkeypatch):
    lookup_df = skewed.select("key").distinct()
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" in get_query_plan(lookup_join(skewed, lookup_df, "key"))
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
        assert "Broadcast" not in get_query_plan(lookup_join(skewed, lookup_df, "key"))


@pytest.mark.parametrize(
    "name",
    [
        "above_average_list",
        "compare_batch_with_stored",
        "period_growth_all",
        "registry_change_history",
        "serve_operator_history",
        "state_filtered_listing",
    ],
)
def test_results_match_sql_with_hot_groups_and_no_broadcast(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(ordering, "HOT_GROUP_ROWS", 3)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(QUERIES[name](spark, awkward), QUERIES[name], awkward)


def test_detail_lookup_pushes_filter_down_to_every_scan(spark, samples):
    plan = get_query_plan(Dashboard.open(spark, samples).detail("00.000.000/0001-91"))
    assert (
        len(re.findall(r"PushedFilters: .*EqualTo\(cnpj,00000000000191\)", plan)) == 3
    )


@pytest.mark.parametrize("name", ["top_operators_per_state", "searched_top_operators"])
def test_window_group_limit_is_applied_before_shuffle(spark, samples, name):
    assert re.search(
        r"row_number\(\), 5, Partial", get_query_plan(QUERIES[name](spark, samples))
    )
