"""Read the vocabulary and settings from a SentencePiece model file."""

import struct
from collections import defaultdict
from typing import NamedTuple

SPACE = "▁"

# Piece type and model type enum values, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class PieceModel(NamedTuple):
    """A parsed SentencePiece model. `pieces`, `scores` and `kinds` are indexed by piece id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    adds_leading_space: bool
    keeps_text_as_is: bool


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while data[position] & 0x80:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | data[position] << shift, position + 1


def _fields(message: bytes) -> dict[int, list]:
    """Parse a Protocol Buffers message into lists of values keyed by field number."""
    fields, position = defaultdict(list), 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            value = message[position : position + size]
            position = position + size
        fields[field_number].append(value)
    return fields


def read_piece_model(content: bytes) -> PieceModel:
    """Parse the content of a `.model` file."""

    def get_last(values: list, default: object) -> object:
        return values[-1] if values else default

    model = _fields(content)
    entries = [_fields(entry) for entry in model[1]]
    trainer = _fields(b"".join(model[2]))
    normalizer = _fields(b"".join(model[3]))
    charsmap = get_last(normalizer[2], b"")
    collapses_spaces = get_last(normalizer[4], True)
    return PieceModel(
        pieces=[entry[1][-1].decode() for entry in entries],
        scores=[
            struct.unpack("<f", get_last(entry[2], bytes(4)))[0] for entry in entries
        ],
        kinds=[get_last(entry[3], NORMAL) for entry in entries],
        algorithm=get_last(trainer[3], UNIGRAM),
        adds_leading_space=bool(get_last(normalizer[3], True)),
        keeps_text_as_is=not (charsmap or collapses_spaces),
    )
