"""Load the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

# The marker SentencePiece uses to represent a space.
SPACE_MARK = "▁"


class PieceModel(NamedTuple):
    """A vocabulary indexed by token id, with space markers replaced by spaces.

    ``merges`` is True for a BPE model and False for a unigram model.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges: bool
    leading_space: bool = True


def load_model(path: str | None = None) -> PieceModel:
    """Load the model at ``path``, or the default model from the TOKENIZER_DIR directory.

    Only lossless models are accepted: no normalization, and a fallback piece for every byte.
    """
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    ).read_bytes()
    messages = [
        (tag, dict(_parse_protobuf_fields(value)))
        for tag, value in _parse_protobuf_fields(content)
    ]
    entries = [fields for tag, fields in messages if tag == 1]
    trainer_spec, normalizer_spec = (dict(messages).get(tag, {}) for tag in (2, 3))
    model_type = trainer_spec.get(3, UNIGRAM)
    kinds = [entry.get(3, NORMAL) for entry in entries]
    normalizes_text = normalizer_spec.get(2) or normalizer_spec.get(4, True)
    if normalizes_text or kinds.count(BYTE) != 256:
        raise ValueError("the model loses text: it normalizes it or has no byte pieces")
    if model_type not in (UNIGRAM, BPE) or {*kinds} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError(
            "only unigram and BPE models without user-defined pieces are supported"
        )
    return PieceModel(
        pieces=[entry[1].decode().replace(SPACE_MARK, " ") for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        kinds=kinds,
        merges=model_type == BPE,
        leading_space=bool(normalizer_spec.get(3, True)),
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
