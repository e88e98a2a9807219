"""Feature extraction and training for the conditional random field (CRF) secret tagger."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterlens.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from quarterlens.llm.secret_examples import Example
from quarterlens.llm.texts import (
    NON_ASCII,
    WHITE_SPACE,
    WORD_BYTES,
    Texts,
    Tokens,
    byte_classes,
    bounds_to_group_ids,
)

# Shorter spans, such as one punctuation mark between unusual words, are not plausible secrets.
MIN_SECRET_LENGTH = 6

# Token classes for words and for punctuation that appears in or delimits secrets.
_TOKEN_CLASSES = byte_classes(
    WHITE_SPACE, WORD_BYTES, b"_-", b"+/", b".", b"=", b":", b"\"'`", b"@", others=9
)
_WORD, _EQUALS, _COLON, _MARKS = 1, 5, 6, 10

# Bit flags for the character classes in a word.
_LOWER, _UPPER, _DIGIT, _FOREIGN = 1, 2, 4, 8
_CHARACTERS = bytes(
    _LOWER * (chr(byte) in string.ascii_lowercase)
    + _UPPER * (chr(byte) in string.ascii_uppercase)
    + _DIGIT * (chr(byte) in string.digits)
    + _FOREIGN * (byte in NON_ASCII)
    for byte in range(256)
)
_LENGTH_BIN_EDGES = (3, 5, 8, 12, 16, 20, 28)
_CHANGE_RATE_BIN_EDGES = (0.2, 0.45)
_NUM_KINDS = _MARKS + 16
_NUM_SHAPES = (
    _NUM_KINDS * (len(_LENGTH_BIN_EDGES) + 1) * (len(_CHANGE_RATE_BIN_EDGES) + 1)
)
_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1)


class Tagger(NamedTuple):
    """A trained CRF and the lexicon of words it has weights for."""

    crf: Crf
    lexicon: pa.Array

    @classmethod
    def fit(cls, examples: Iterable[Example]) -> "Tagger":
        """Train on texts labelled with the byte spans of their secrets."""
        contents, spans = zip(*examples)
        texts = Texts.of(pa.array(contents, pa.binary()))
        tokens = Tokens.of(texts, _TOKEN_CLASSES)
        tags = np.full(len(tokens.ids), OUTSIDE)
        for offset, row_spans in zip(texts.bounds, spans):
            for start, end in row_spans:
                first = np.searchsorted(tokens.ends, offset + start, "right")
                tags[first : np.searchsorted(tokens.starts, offset + end)] = INSIDE
                tags[first] = BEGIN
        # Words seen once could only be memorized, so they train the out-of-vocabulary id instead.
        word_counts = pc.value_counts(_lowercase_vocabulary(tokens).take(tokens.ids))
        lexicon = word_counts.field("values").filter(
            pc.greater(word_counts.field("counts"), 1)
        )
        features, counts = zip(*_extract_features(tokens, lexicon))
        crf = fit_crf(features, tags, tokens.bounds, counts[-1])
        return cls(crf._replace(weights=crf.weights.astype(np.float32)), lexicon)

    def spans(self, texts: Texts) -> list[list[tuple[int, int]]]:
        """Predict the byte spans of the secrets in each text."""
        tokens = Tokens.of(texts, _TOKEN_CLASSES)
        features = (
            feature_ids for feature_ids, _ in _extract_features(tokens, self.lexicon)
        )
        tags = self.crf.decode(self.crf.emissions(features), tokens.bounds)
        secret_idx = np.flatnonzero(tags != OUTSIDE)
        spans = [[] for _ in texts.bounds[1:]]
        for i, row in zip(
            secret_idx, np.searchsorted(tokens.bounds, secret_idx, "right") - 1
        ):
            offset = texts.bounds[row]
            start = int(tokens.starts[i] - offset)
            end = int(tokens.ends[i] - offset)
            if tags[i] == INSIDE and i > tokens.bounds[row] and tags[i - 1] != OUTSIDE:
                start, _ = spans[row].pop()
            spans[row].append((start, end))
        return [
            [(s, e) for s, e in row_spans if e - s >= MIN_SECRET_LENGTH]
            for row_spans in spans
        ]


def _extract_features(
    tokens: Tokens, lexicon: pa.Array
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield per-token feature ids for each attribute, with the cumulative feature count."""
    offset = 0
    for values, cardinality in _extract_token_attributes(tokens, lexicon):
        yield offset + values, offset + cardinality
        offset += cardinality


def _extract_token_attributes(
    tokens: Tokens, lexicon: pa.Array
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each categorical token attribute with its cardinality."""
    kind, length_bin, rate_bin = (
        attr[tokens.ids] for attr in _compute_token_shapes(Texts.of(tokens.vocabulary))
    )
    num_length_bins = len(_LENGTH_BIN_EDGES) + 1
    num_rate_bins = len(_CHANGE_RATE_BIN_EDGES) + 1
    shape = (kind * num_length_bins + length_bin) * num_rate_bins + rate_bin
    lexicon_ids = pc.index_in(_lowercase_vocabulary(tokens), lexicon).fill_null(
        len(lexicon)
    )
    word_ids = lexicon_ids.to_numpy().astype(np.int64)[tokens.ids]

    def shift(values: np.ndarray, offset: int, fill_value: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead, or ``fill_value`` beyond the text's bounds."""
        shifted = np.roll(values, -offset)
        fill_idx = (
            tokens.bounds[:, None] + np.arange(min(0, -offset), max(0, -offset))
        ).ravel()
        shifted[fill_idx[(fill_idx >= 0) & (fill_idx < len(shifted))]] = fill_value
        return shifted

    for offset in _CONTEXT_OFFSETS:
        yield shift(word_ids, offset, len(lexicon) + 1), len(lexicon) + 2
    yield shape, _NUM_SHAPES
    yield length_bin * num_rate_bins + rate_bin, num_length_bins * num_rate_bins
    # Use a neighbouring token's shape only when no whitespace separates the two.
    touches_prev = shift(tokens.ends, -1, -1) == tokens.starts
    touches_next = shift(tokens.starts, 1, -1) == tokens.ends
    prev_shape = np.where(touches_prev, np.roll(shape, 1), _NUM_SHAPES)
    next_shape = np.where(touches_next, np.roll(shape, -1), _NUM_SHAPES)
    yield prev_shape, _NUM_SHAPES + 1
    yield next_shape, _NUM_SHAPES + 1
    yield np.where(touches_next, np.roll(next_shape, -1), _NUM_SHAPES), _NUM_SHAPES + 1
    yield kind * 4 + touches_prev * 2 + touches_next, _NUM_KINDS * 4
    yield _classify_files(tokens, kind) * _NUM_KINDS + kind, 8 * _NUM_KINDS


def _compute_token_shapes(
    vocabulary: Texts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's punctuation class or character mix, length bin and class-change rate bin."""
    starts = vocabulary.bounds[:-1]
    sizes = np.diff(vocabulary.bounds)
    char_classes = vocabulary.classes(_CHARACTERS)
    token_class = vocabulary.classes(_TOKEN_CLASSES)[starts].astype(np.int64)
    kind = np.where(
        token_class == _WORD,
        _MARKS + np.bitwise_or.reduceat(char_classes, starts),
        token_class,
    )
    changes = char_classes != np.roll(char_classes, 1)
    changes[starts] = False
    change_rate = np.add.reduceat(changes, starts, dtype=np.int64) / sizes
    length_bin = np.searchsorted(_LENGTH_BIN_EDGES, sizes, "right")
    return kind, length_bin, np.searchsorted(_CHANGE_RATE_BIN_EDGES, change_rate)


def _classify_files(tokens: Tokens, kind: np.ndarray) -> np.ndarray:
    """Return bit flags for each token's file: short, assignment-heavy and punctuation-heavy."""
    file_ids = bounds_to_group_ids(tokens.bounds)
    sizes = np.diff(tokens.bounds)
    assignments = np.bincount(
        file_ids[(kind == _EQUALS) | (kind == _COLON)], minlength=len(sizes)
    )
    punctuation = np.bincount(file_ids[kind < _MARKS], minlength=len(sizes))
    return (
        4 * (sizes < 16)
        + 2 * (assignments > 0.06 * sizes)
        + (punctuation > 0.4 * sizes)
    )[file_ids]


def _lowercase_vocabulary(tokens: Tokens) -> pa.Array:
    return Texts.of(tokens.vocabulary).lower().to_arrow()
