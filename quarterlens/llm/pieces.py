"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary scans the text in a single pass. At each position,
its output links list the pieces that end there, and each is used to update that position's
Viterbi score.

For a unigram model, the result is the segmentation with the highest total score. BPE scores are
merge priorities, so maximizing their sum would give token sequences that no model was trained on.
However, the BPE result is the only segmentation in which every pair of adjacent pieces is also
what BPE produces from that pair's characters alone. For BPE models, Viterbi therefore disallows
all other transitions and reproduces the BPE token ids exactly.
"""

import itertools
import math
from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.frames import (
    bytes_or_empty,
    column,
    map_chunks,
    broadcast_with_worker_cache,
)
from quarterlens.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel
from quarterlens.llm.texts import Texts, sizes_to_bounds

# Per-worker entry limit for each of the word and piece-pair caches.
_MAX_CACHE_SIZE = 400_000

_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10


def encode(
    docs: DataFrame, model: PieceModel, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Tokenize the text and add a ``token_ids`` column.

    With ``verify``, also add ``round_trip``, which is true if the ids decode to the original text.

    Null and empty texts produce an empty array. Out-of-vocabulary characters fall back to byte
    pieces. This includes the U+2581 marker, which the SentencePiece library would irreversibly
    convert to a space. Ties between segmentations go to the one with the longer last piece. Each
    row is encoded independently.
    """
    get_codec = broadcast_with_worker_cache(docs.sparkSession, Codec, model)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        decoded = get_codec().decode(ids) if verify else texts
        return pa.StructArray.from_arrays(
            [ids, pc.equal(decoded, texts)], ["ids", "exact"]
        )

    encoded = map_chunks(
        encode_chunk, bytes_or_empty(text_col), "ids array<int>, exact boolean"
    )
    check_cols = {"round_trip": encoded["exact"]} if verify else {}
    return docs.withColumns({"token_ids": encoded["ids"], **check_cols})


def decode(df: DataFrame, model: PieceModel, ids_col: str = "token_ids") -> DataFrame:
    """Decode token ids and add a ``decoded_text`` column.

    A null array decodes to an empty string, and control pieces are dropped. Null or out-of-range
    ids decode as the unknown piece. Byte pieces that form invalid UTF-8 decode as U+FFFD.
    """
    get_codec = broadcast_with_worker_cache(df.sparkSession, Codec, model)
    ids = F.coalesce(column(ids_col).cast("array<long>"), F.array().cast("array<long>"))
    decoded = map_chunks(lambda chunk: get_codec().decode(chunk), ids, "binary")
    return df.withColumn("decoded_text", F.make_valid_utf8(decoded.cast("string")))


class AhoCorasickAutomaton:
    """An Aho-Corasick automaton over distinct patterns. State 0 is the root.

    ``output[state]`` is the longest pattern ending at that state, and ``output_link[pattern_id]``
    is the next shorter match. Both are indices into the pattern list, or -1 if there is no match.
    """

    def __init__(self, patterns: list[str]):
        self.children: list[dict[str, int]] = [{}]
        terminals = {self._insert(pattern): i for i, pattern in enumerate(patterns)}
        self.failure, self.output = [0] * len(self.children), [-1] * len(self.children)
        self.output_link = [-1] * len(patterns)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, state in self.children[parent].items():
                self.failure[state] = (
                    self.step(self.failure[parent], char) if parent else 0
                )
                suffix_match = self.output[self.failure[state]]
                self.output[state] = terminals.get(state, suffix_match)
                if state in terminals:
                    self.output_link[terminals[state]] = suffix_match
                queue.append(state)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(char, 0)

    def _insert(self, pattern: str) -> int:
        state = 0
        for char in pattern:
            state = self.children[state].setdefault(char, len(self.children))
            if state == len(self.children):
                self.children.append({})
        return state


class MergeRule:
    """Checks whether two pieces can be adjacent in a BPE segmentation."""

    def __init__(self, priorities: dict[str, float]):
        self._priorities = priorities
        self._histories: dict[str, list[tuple[str, str, float]]] = {}

    def allows(self, left: str, right: str) -> bool:
        """Return whether both pieces are fully merged before any merge across their boundary.

        ``left`` must be a piece that BPE can produce, or empty at the start of a word.
        """
        right_steps = self._history(right)
        if right_steps[-1][0] != right or not left:
            return right_steps[-1][0] == right
        left_steps = iter(self._history(left))
        right_steps = iter(right_steps)
        (_, last, left_priority), (first, _, right_priority) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_priority = self._priorities.get(last + first, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority < right_priority:
                first, _, right_priority = next(right_steps)
            elif left_priority > -math.inf:
                _, last, left_priority = next(left_steps)
            else:
                return True

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge priority) at each BPE step of ``piece``."""
        if piece not in self._histories:
            symbols, history = list(piece), []
            while True:
                pairs = map("".join, itertools.pairwise(symbols))
                priorities = [self._priorities.get(pair, -math.inf) for pair in pairs]
                max_priority = max(priorities, default=-math.inf)
                history.append((symbols[0], symbols[-1], max_priority))
                if max_priority == -math.inf:
                    break
                i = priorities.index(max_priority)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self._histories[piece] = history
        return self._histories[piece]


class Codec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model: PieceModel):
        entries = list(enumerate(zip(model.pieces, model.kinds)))
        vocab = {piece: i for i, (piece, kind) in entries if kind == NORMAL}
        byte_ids = {
            int(piece[3:5], 16): i for i, (piece, kind) in entries if kind == BYTE
        }
        self._byte_codes = [np.int32(byte_ids[byte]).tobytes() for byte in range(256)]
        self._leading_space = model.leading_space

        # Characters that occur only inside longer pieces also need their own lattice arc.
        self._strings = [*vocab, *sorted({*"".join(vocab)} - {*vocab})]
        scores = {piece: model.scores[token_id] for piece, token_id in vocab.items()}
        unknown_score = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        self._automaton = AhoCorasickAutomaton(self._strings)
        self._arcs = [
            (len(piece), scores.get(piece, unknown_score), link)
            for piece, link in zip(self._strings, self._automaton.output_link)
        ]
        self._codes = [
            np.int32(vocab[piece]).tobytes() if piece in vocab else self._spell(piece)
            for piece in self._strings
        ]
        self._rule = MergeRule(scores) if model.merges else None
        self._transitions: dict[int, bool] = {}
        self._words: dict[bytes, bytes] = {}

        # A byte pair that occurs in no piece is a safe word boundary, since no piece can span it.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in vocab for pair in itertools.pairwise(piece.encode())
        }:
            self._joined[pair] = True

        id_to_bytes = {token_id: piece.encode() for piece, token_id in vocab.items()}
        id_to_bytes |= {token_id: bytes([byte]) for byte, token_id in byte_ids.items()}
        id_to_bytes |= {
            i: _UNKNOWN_TEXT.encode() for i, (_, kind) in entries if kind == UNKNOWN
        }
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(len(entries))
        ]
        self._surfaces = pa.array(
            [*token_bytes, _UNKNOWN_TEXT.encode()], pa.large_binary()
        )

    def encode(self, values: pa.Array) -> pa.Array:
        """Return the token ids for each UTF-8 text. Each distinct word is segmented once."""
        if self._leading_space:
            prefixed = pc.binary_replace_slice(values, 0, 0, b" ")
            values = pc.if_else(
                pc.greater(pc.binary_length(values), 0), prefixed, values
            )
        texts = Texts.of(values)
        data = np.frombuffer(texts.data, np.uint8)
        words = texts.cut(
            ~self._joined.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        )
        distinct = words.to_arrow().dictionary_encode()
        for cache in (self._words, self._transitions):
            if len(cache) > _MAX_CACHE_SIZE:
                cache.clear()
        word_cache = self._words
        codes = [
            word_cache.get(w) or self._segment(w)
            for w in distinct.dictionary.to_pylist()
        ]
        encoded = Texts.of(pa.array(codes, pa.large_binary()).take(distinct.indices))
        offsets = encoded.bounds[np.searchsorted(words.bounds, texts.bounds)] // 4
        ids = np.frombuffer(encoded.data, np.int32)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        is_out_of_range = (ids < 0) | (ids > unknown_id)
        token_bytes = Texts.of(
            self._surfaces.take(np.where(is_out_of_range, unknown_id, ids))
        )
        offsets = token_bytes.bounds[
            sizes_to_bounds(pc.list_value_length(id_lists).to_numpy())
        ]
        texts = Texts(token_bytes.data, offsets).to_arrow().cast(pa.binary())
        if not self._leading_space:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, b"")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    def _segment(self, word: bytes) -> bytes:
        """Segment one word with Viterbi, then cache and return its ids as packed int32 bytes."""
        text = word.decode(errors="surrogateescape")
        step = self._automaton.step
        output = self._automaton.output
        arcs = self._arcs
        transitions = self._transitions
        is_unigram = self._rule is None
        num_arcs = len(arcs)
        state, scores, backpointers = 0, [0.0], [-1]
        for char in text:
            state = step(state, char)
            piece = output[state]
            best_score = -math.inf if piece >= 0 else scores[-1]
            best_piece = -1
            while piece >= 0:
                size, score, suffix_match = arcs[piece]
                score += scores[-size]
                if score > best_score:
                    key = (backpointers[-size] + 1) * num_arcs + piece
                    allowed = is_unigram or transitions.get(key)
                    if allowed is None:
                        allowed = transitions[key] = self._may_follow(
                            backpointers[-size], piece
                        )
                    if allowed:
                        best_score, best_piece = score, piece
                        if not is_unigram:
                            break  # The BPE segmentation is unique, so no other arc can be valid.
                piece = suffix_match
            scores.append(best_score)
            backpointers.append(best_piece)

        codes, end = [], len(text)
        while end:
            piece = backpointers[end]
            codes.append(
                self._codes[piece] if piece >= 0 else self._spell(text[end - 1])
            )
            end -= arcs[piece][0] if piece >= 0 else 1
        self._words[word] = packed = b"".join(reversed(codes))
        return packed

    def _may_follow(self, prev_piece: int, piece: int) -> bool:
        left = self._strings[prev_piece] if prev_piece >= 0 else ""
        return self._rule.allows(left, self._strings[piece])

    def _spell(self, char: str) -> bytes:
        return b"".join(
            self._byte_codes[b] for b in char.encode(errors="surrogateescape")
        )
