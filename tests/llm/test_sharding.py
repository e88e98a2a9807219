import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarterlens.llm import queries
from quarterlens.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_documents
from tests.support import collect_dicts, settings

NUM_KEYS = 40_000


def count_shard_moves(spark, old_weights, new_weights) -> Counter:
    shards_df = spark.range(NUM_KEYS).select(
        shard_for_key(F.col("id"), old_weights), shard_for_key(F.col("id"), new_weights)
    )
    return Counter(map(tuple, shards_df.collect()))


def assert_contiguous_slots(rows: list[dict]) -> None:
    sizes = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_shard_sizes_are_proportional_to_weights(spark):
    fractions = {
        shard: n / NUM_KEYS
        for (shard, _), n in count_shard_moves(spark, [1, 0, 2, 5], 1).items()
    }
    assert fractions == pytest.approx({0: 1 / 8, 2: 2 / 8, 3: 5 / 8}, abs=0.01)


def test_adding_shard_reassigns_only_its_share_of_keys(spark):
    moved = {
        pair: n
        for pair, n in count_shard_moves(spark, 8, 9).items()
        if pair[0] != pair[1]
    }
    assert {new_shard for _, new_shard in moved} == {8}
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_removing_shard_reassigns_only_its_keys(spark):
    assert {
        old for old, new in count_shard_moves(spark, 3, {0: 1, 2: 1}) if old != new
    } == {1}


@pytest.mark.parametrize("weights", [0, [], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), weights)


def test_edge_case_assignments_are_independent_of_partitioning(spark):
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, edge_case_documents()), "shard", "slot"
    )
    rows, coalesced_rows = (
        collect_dicts(assign_shards(df, 3)) for df in (docs_df, docs_df.coalesce(1))
    )
    assert len(rows) == len(edge_case_documents()) and sorted(rows, key=str) == sorted(
        coalesced_rows, key=str
    )
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(
        dict(edge_case_documents())
    )
    assert_contiguous_slots(rows)
    corpus.assert_passed_through(rows, "shard", "slot")
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []


def test_slot_assignment_for_duplicate_rows_is_distributed_across_tasks(spark):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        (F.col("id") * 0).alias("doc_id")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_dicts(
            assign_shards(duplicates_df, 3).withColumn("task", F.spark_partition_id())
        )
    assert (
        len(rows) == 8000 and max(Counter(row["task"] for row in rows).values()) <= 3000
    )
    assert_contiguous_slots(rows)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(500), 2, "id"), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(slots) > 200 and slots == list(range(len(slots)))


def test_query_on_sample_data(spark, samples):
    rows = collect_dicts(queries.shard_slots(spark, samples))
    texts = dict(corpus.read_sample_documents(samples))
    assert len(rows) == len(texts) and {row["shard"] for row in rows} == set(range(8))
    assert_contiguous_slots(rows)
    for row in rows:
        content = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        assert row["grown_shard"] in (row["shard"], 8)
