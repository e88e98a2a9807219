"""A linear-chain conditional random field (CRF) for BIO tagging.

Sequences are concatenated and processed as a batch, one time step at a time. Each sequence has an
implicit OUTSIDE tag before its first token and after its last.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from quarterlens.llm.descent import optimize_adam

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3


class Crf(NamedTuple):
    """Emission weights per (feature, tag) and transition weights per (tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute emission scores per token and tag. Each array holds one feature id per token."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely tags using Viterbi decoding.

        If a token's emission margin for OUTSIDE exceeds the maximum gain from its two transitions,
        it is OUTSIDE on every optimal path. Only the spans between such tokens need decoding.
        """
        transitions = self.transitions
        two_step_scores = transitions[:, :, None] + transitions[None, :, :]
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(axis=(0, 2))
        best_entity_scores = np.maximum(
            *(emissions[:, tag] + max_gain[tag] for tag in (BEGIN, INSIDE))
        )
        candidate_idx = np.flatnonzero(best_entity_scores >= emissions[:, OUTSIDE])
        is_span_start = (np.diff(candidate_idx, prepend=-2) > 1) | np.isin(
            candidate_idx, bounds
        )
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        span_bounds = np.append(np.flatnonzero(is_span_start), len(candidate_idx))
        tags[candidate_idx] = self._viterbi(emissions[candidate_idx], span_bounds)
        return tags

    def _viterbi(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        starts, ends, batch_sizes = _sort_sequences_by_length(bounds)
        best_scores = emissions.astype(float)
        backpointers = np.zeros(emissions.shape, np.int8)
        best_scores[starts] += self.transitions[OUTSIDE]
        for step in range(1, len(batch_sizes)):
            idx = starts[: batch_sizes[step]] + step
            path_scores = best_scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        tags = np.zeros(len(emissions), np.int8)
        tags[ends] = (best_scores[ends] + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for step in reversed(range(1, len(batch_sizes))):
            idx = starts[: batch_sizes[step]] + step
            tags[idx - 1] = backpointers[idx, tags[idx]]
        return tags

    def expectations(
        self, emissions: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts using forward-backward."""
        starts, ends, batch_sizes = _sort_sequences_by_length(bounds)
        step_indices = [
            starts[:count] + step for step, count in enumerate(batch_sizes)
        ][1:]
        exp_trans = np.exp(self.transitions)
        exp_emit = np.exp(emissions)
        alpha = exp_emit * exp_trans[OUTSIDE]
        beta = np.tile(exp_trans[:, OUTSIDE], (len(exp_emit), 1))
        for idx in step_indices:
            alpha[idx] = _normalize_rows(alpha[idx - 1] @ exp_trans * exp_emit[idx])
        expected_counts = np.zeros((NUM_TAGS, NUM_TAGS))
        for idx in reversed(step_indices):
            weighted_beta = exp_emit[idx] * beta[idx]
            prev_alpha = alpha[idx - 1]
            prev_beta = weighted_beta @ exp_trans.T
            expected_counts += exp_trans * (
                (prev_alpha / ((prev_alpha * prev_beta) @ np.ones((NUM_TAGS, 1)))).T
                @ weighted_beta
            )
            beta[idx - 1] = _normalize_rows(prev_beta)
        marginals = _normalize_rows(alpha * beta)
        expected_counts[OUTSIDE] += marginals[starts].sum(axis=0)
        expected_counts[:, OUTSIDE] += marginals[ends].sum(axis=0)
        return marginals, expected_counts


def fit_crf(
    features: Sequence[np.ndarray],
    tags: np.ndarray,
    bounds: np.ndarray,
    num_features: int,
    steps: int = 60,
    l2_penalty: float = 0.3,
) -> Crf:
    """Fit a CRF by maximizing the log-likelihood of ``tags`` minus ``l2_penalty * ||w||^2 / 2``."""
    one_hot_tags = np.eye(NUM_TAGS)[tags]
    padded = np.insert(tags, np.unique(bounds), OUTSIDE)
    observed_counts = np.bincount(
        padded[:-1] * NUM_TAGS + padded[1:], minlength=NUM_TAGS**2
    ).reshape(NUM_TAGS, NUM_TAGS)

    def compute_gradients(crf: Crf) -> Crf:
        marginals, expected_counts = crf.expectations(crf.emissions(features), bounds)
        errors = np.ascontiguousarray((marginals - one_hot_tags).T)
        tag_grads = [
            sum(np.bincount(f, error, num_features) for f in features)
            for error in errors
        ]
        return Crf(
            np.stack(tag_grads, axis=1) + l2_penalty * crf.weights,
            expected_counts - observed_counts + l2_penalty * crf.transitions,
        )

    initial_crf = Crf(
        np.zeros((num_features, NUM_TAGS)), np.zeros((NUM_TAGS, NUM_TAGS))
    )
    return optimize_adam(initial_crf, compute_gradients, steps, rate=0.3)


def _sort_sequences_by_length(
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return first and last token indices, longest sequence first, and the batch size per step."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return bounds[order], bounds[order + 1] - 1, batch_sizes


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((NUM_TAGS, 1)))
