"""Distributed lookup of corpus-wide counts for the hashed n-grams in each block of text.

The count table grows with the corpus, so it is never broadcast or collected. Each block
pre-aggregates its n-grams, which removes all skew, and sends them as packed arrays to the reducers
that own their hash ranges. Reducers sum the counts and respond in request order, so responses
need no keys.

A block sends to at most ``fan_out`` reducers, and a reducer serves about as many blocks. With more
blocks than that, reducers merge their requests and forward them over narrower hash ranges. This
keeps messages large and groups small at any scale: one level handles a thousand blocks, and three
levels handle a billion.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.frames import checkpoint_to_parquet
from quarterlens.llm.texts import sizes_to_bounds

COUNT_REQUEST_SCHEMA = "sender long, range long, hashes binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "sender long, range long, counts binary, marked long"

# Each n-gram has a separate count per model.
NUM_MODELS = 2


class Counts(NamedTuple):
    """Distinct hashes in ascending order, each with a row of per-model counts."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, weights: np.ndarray) -> tuple["Counts", np.ndarray]:
        """Sum ``weights`` by hash. Also return each input hash's index in the result."""
        unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
        sums = [
            np.bincount(inverse_indices, model_weights, len(unique_hashes))
            for model_weights in weights.T
        ]
        return (
            cls(unique_hashes, np.stack(sums, axis=1).astype(np.uint64)),
            inverse_indices,
        )

    def questions(self, sender: int, ranges: int) -> pa.Table:
        """Partition hashes into ``ranges`` equal ranges and build one request per non-empty range."""
        range_ids, starts = np.unique(
            (self.hashes >> 32) * ranges >> 32, return_index=True
        )
        deltas = (
            np.diff(part, prepend=np.uint64(0))
            for part in np.split(self.hashes, starts[1:])
        )
        return pa.table(
            {
                "sender": np.full(len(range_ids), sender, np.int64),
                "range": range_ids.astype(np.int64),
                "hashes": [pack(part) for part in deltas],
                "counts": [pack(part) for part in np.split(self.counts, starts[1:])],
            }
        )


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers as byte planes, least significant first, omitting unused high bytes."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").ravel().view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()


def unpack_counts(parts: Iterable[bytes]) -> np.ndarray:
    return np.concatenate([unpack(part) for part in parts]).reshape(-1, NUM_MODELS)


def unpack_global_counts(answers: pa.Table) -> np.ndarray:
    """Unpack the corpus-wide counts from one sender's responses, in the order of its `Counts`."""
    return unpack_counts(answers.sort_by("range")["counts"].to_pylist())


def resolve_count_requests(
    requests: DataFrame, num_senders: int, ranges: int, fan_out: int
) -> tuple[DataFrame, int]:
    """Look up corpus-wide counts for requests built by `Counts.questions` over ``ranges`` ranges.

    ``num_senders`` may be approximate. Also returns the number of distinct hashes that are
    marked, meaning their lowest bit is set.
    """
    reducers_per_range = math.ceil(num_senders / fan_out)
    reducer_id = F.col("range") * reducers_per_range + F.pmod(
        F.xxhash64("sender"), F.lit(reducers_per_range)
    )
    routed_requests = requests.withColumn("owner", reducer_id)
    if reducers_per_range == 1:
        responses = checkpoint_to_parquet(
            routed_requests.groupBy("owner").applyInArrow(
                _respond_from_local_sums, _COUNT_RESPONSE_SCHEMA
            )
        )
        return responses, responses.agg(F.sum("marked")).first()[0] or 0

    num_subranges = ranges * min(reducers_per_range, fan_out)

    def forward_requests(received: pa.Table) -> pa.Table:
        return _merge(received)[0].questions(
            received["owner"][0].as_py(), num_subranges
        )

    routed_requests = checkpoint_to_parquet(routed_requests).groupBy("owner")
    global_counts, num_marked = resolve_count_requests(
        routed_requests.applyInArrow(forward_requests, COUNT_REQUEST_SCHEMA),
        reducers_per_range,
        num_subranges,
        fan_out,
    )
    return (
        checkpoint_to_parquet(
            routed_requests.cogroup(global_counts.groupBy("sender")).applyInArrow(
                _relay_responses, _COUNT_RESPONSE_SCHEMA
            )
        ),
        num_marked,
    )


def _merge(received: pa.Table) -> tuple[Counts, list[np.ndarray]]:
    hashes = [np.cumsum(unpack(deltas)) for deltas in received["hashes"].to_pylist()]
    sums, inverse_indices = Counts.of(
        np.concatenate(hashes), unpack_counts(received["counts"].to_pylist())
    )
    return sums, np.split(
        inverse_indices, sizes_to_bounds([len(part) for part in hashes])[1:-1]
    )


def _respond_from_local_sums(received: pa.Table) -> pa.Table:
    sums, indices_by_request = _merge(received)
    return _build_responses(
        received,
        indices_by_request,
        sums.counts,
        int(np.count_nonzero(sums.hashes & 1)),
    )


def _relay_responses(received: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        received, _merge(received)[1], unpack_global_counts(answers), 0
    )


def _build_responses(
    received: pa.Table,
    indices_by_request: list[np.ndarray],
    global_counts: np.ndarray,
    num_marked: int,
) -> pa.Table:
    return pa.table(
        {
            "sender": received["sender"],
            "range": received["range"],
            "counts": [
                pack(global_counts.take(indices, axis=0))
                for indices in indices_by_request
            ],
            "marked": [num_marked] + [0] * (len(indices_by_request) - 1),
        }
    )
