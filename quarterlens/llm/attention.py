"""Gated attention pooling over the passages of a document (Ilse, Tomczak and Welling, 2018).

Each passage is encoded and assigned a gated attention weight, and the weighted sum of the
encodings is classified. Training requires only document-level labels.
"""

from typing import NamedTuple

import numpy as np

from quarterlens.llm.descent import optimize_adam
from quarterlens.llm.texts import sizes_to_bounds, bounds_to_group_ids, concat_ranges

_ENCODING, _GATES, _BATCH = 32, 16, 64


class Bags(NamedTuple):
    """Passage features; document ``i`` spans the non-empty slice ``bounds[i]:bounds[i + 1]``."""

    passages: np.ndarray
    bounds: np.ndarray

    def take(self, doc_idx: np.ndarray) -> "Bags":
        sizes = self.bounds[doc_idx + 1] - self.bounds[doc_idx]
        return Bags(
            self.passages[concat_ranges(self.bounds[doc_idx], sizes)],
            sizes_to_bounds(sizes),
        )


class ForwardPass(NamedTuple):
    """Intermediate activations and document scores for a batch of bags."""

    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class Network(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    def read(self, bags: Bags) -> ForwardPass:
        starts = bags.bounds[:-1]
        doc_idx = bounds_to_group_ids(bags.bounds)
        encodings = np.tanh(bags.passages @ self.encoder + self.encoder_bias)
        signals = np.tanh(encodings @ self.signal)
        gates = _sigmoid(encodings @ self.gate)
        attn_logits = (signals * gates) @ self.relevance
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[doc_idx]
        )
        attention /= np.add.reduceat(attention, starts)[doc_idx]
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = _sigmoid(pooled @ self.classifier + self.bias)
        return ForwardPass(encodings, signals, gates, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean cross-entropy loss between scores and ``labels``."""
        encodings, signals, gates, attention, pooled, scores = self.read(bags)
        doc_idx = bounds_to_group_ids(bags.bounds)
        errors = (scores - labels) / len(labels)
        weighted_errors = attention * errors[doc_idx]
        grad_attn_logits = weighted_errors * (
            (encodings - pooled[doc_idx]) @ self.classifier
        )
        grad_gated = np.outer(grad_attn_logits, self.relevance)
        grad_signals = grad_gated * gates * (1 - signals**2)
        grad_gates = grad_gated * signals * gates * (1 - gates)
        grad_encodings = np.outer(weighted_errors, self.classifier)
        grad_encodings += grad_signals @ self.signal.T + grad_gates @ self.gate.T
        grad_encodings *= 1 - encodings**2
        return Network(
            encoder=bags.passages.T @ grad_encodings,
            encoder_bias=grad_encodings.sum(axis=0),
            signal=encodings.T @ grad_signals,
            gate=encodings.T @ grad_gates,
            relevance=grad_attn_logits @ (signals * gates),
            classifier=errors @ pooled,
            bias=errors.sum(keepdims=True),
        )


def fit_network(
    bags: Bags, labels: np.ndarray, steps: int = 600, weight_decay: float = 1e-3
) -> Network:
    """Train on labels in [0, 1]. If all are equal, the network predicts their smoothed mean."""
    rng = np.random.default_rng(0)

    def init_weights(input_dim: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, 0.5 * input_dim**-0.5, (input_dim, *output_dims))

    network = Network(
        encoder=init_weights(bags.passages.shape[1], _ENCODING),
        encoder_bias=np.zeros(_ENCODING),
        signal=init_weights(_ENCODING, _GATES),
        gate=init_weights(_ENCODING, _GATES),
        relevance=init_weights(_GATES),
        classifier=np.zeros(_ENCODING),
        bias=np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)]),
    )
    if len(np.unique(labels)) < 2:
        return network

    def compute_gradients(network: Network) -> Network:
        batch_idx = rng.integers(len(labels), size=_BATCH)
        grads = network.gradients(bags.take(batch_idx), labels[batch_idx])
        return grads._replace(encoder=grads.encoder + weight_decay * network.encoder)

    return optimize_adam(network, compute_gradients, steps, rate=0.02)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
