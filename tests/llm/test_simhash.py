import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from quarterlens.llm import queries
from quarterlens.llm.simhash import (
    Ring,
    drop_near_duplicates,
    assign_buckets,
    link_fingerprints,
    find_near_duplicate_groups,
)
from quarterlens.operators.identity import connected_components
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, edge_case_documents, generate_text
from tests.support import assert_same_rows, collect_dicts, settings


def compute_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(
    fingerprints: set[int], max_distance: int
) -> dict[int, set[int]]:
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in itertools.combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def brute_force_components(docs: list) -> list[dict]:
    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in docs]
    groups = group_by_hamming_distance({fp for _, fp in doc_fingerprints}, 3)

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                i
                for i, fp in doc_fingerprints
                if fp in groups[fingerprint] and i is not None
            ),
            default=None,
        )

    return [
        {"doc_id": i, "fingerprint": f"{fp:016x}", "component_id": get_min_doc_id(fp)}
        for i, fp in doc_fingerprints
    ]


@pytest.mark.parametrize("distance", range(8))
def test_every_distribution_of_differing_bits_passes_key_and_chain_filters(distance):
    ring = Ring(distance)
    distributions = itertools.combinations_with_replacement(range(8), distance)
    for segments in distributions:
        diff_mask = sum(1 << 8 * segment + bit for bit, segment in enumerate(segments))
        keys = np.flatnonzero([not mask & diff_mask for mask in ring.masks])
        assert len(ring.close(np.full(len(keys), diff_mask, np.uint64), keys))


@pytest.mark.parametrize("distance", range(1, 8))
def test_some_refined_mask_matches_when_only_unmasked_bits_differ(distance):
    ring = Ring(distance)
    rng = random.Random(distance)
    for mask in ring.masks:
        refined_masks = ring.finer_masks(mask)
        unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        for _ in range(300):
            diff_mask = sum(rng.sample(unmasked_bits, distance))
            assert any(not refined_mask & diff_mask for refined_mask in refined_masks)


def test_refined_masks_leave_16_bits_unmasked_at_distance_3():
    ring = Ring(3)
    refined_masks = [
        refined_mask for mask in ring.masks for refined_mask in ring.finer_masks(mask)
    ]
    assert {
        (~refined_mask % 2**64).bit_count() for refined_mask in refined_masks
    } == {16}


def test_splitting_skewed_bucket_preserves_components(spark):
    ring = Ring(3)
    rng = random.Random(0)
    tile_size = 8
    unmasked_bits = [1 << bit for bit in range(63) if not ring.masks[0] >> bit & 1]
    fingerprints = {
        -1 ^ sum(rng.sample(unmasked_bits, rng.randint(3, 7))) for _ in range(600)
    }
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    bucket_sizes_df = (
        assign_buckets(df, ring, tile_size).filter("key = 0").groupBy("bucket").count()
    )
    assert (
        max(row["count"] for row in bucket_sizes_df.collect()) < len(fingerprints) / 5
    )

    roots = dict(connected_components(link_fingerprints(df, 3, tile_size)).collect())
    expected = {
        fp: min(group)
        for fp, group in group_by_hamming_distance(fingerprints, 3).items()
    }
    assert 50 < len(set(expected.values())) < len(fingerprints) - 50
    assert {fp: roots.get(fp, fp) for fp in fingerprints} == expected


@pytest.mark.parametrize("distance, tile", [(3, 4), (5, 1024)])
def test_components_of_clustered_fingerprints_match_brute_force(spark, distance, tile):
    rng = random.Random(distance)
    clusters = [
        (rng.getrandbits(64) - 2**63, rng.sample(range(63), 24)) for _ in range(3)
    ]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 9)))
        for center, variable_bits in clusters * 200
    }
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        roots = dict(
            connected_components(link_fingerprints(df, distance, tile)).collect()
        )
    expected = {
        fp: min(group)
        for fp, group in group_by_hamming_distance(fingerprints, distance).items()
    }
    assert {fp: roots.get(fp, fp) for fp in fingerprints} == expected


def test_edge_case_documents(spark):
    docs = [
        *edge_case_documents(),
        (0, generate_text(9, 30_000) + " more"),
        (None, generate_text(6, 70)),
        (11, "ONE"),
    ]
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, docs), "fingerprint"
    )
    expected = brute_force_components(docs)
    actual = collect_dicts(find_near_duplicate_groups(docs_df))
    actual_hex = [
        row | {"fingerprint": f"{row['fingerprint'] % 2**64:016x}"} for row in actual
    ]
    assert_same_rows(actual_hex, expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [row["doc_id"] for row in collect_dicts(deduplicated_df)]
    assert sorted(ids, key=str) == [-7, 0, 1, 10, 4, 5, 6, 6, None]


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, samples):
    expected = brute_force_components(corpus.read_sample_documents(samples))
    assert_same_rows(collect_dicts(queries.simhash_groups(spark, samples)), expected)
