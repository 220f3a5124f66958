"""Read the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values from the public SentencePiece protobuf schema.
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
BPE = 2
# Protobuf wire types, and the size in bytes of each fixed-width type.
VARINT = 0
LENGTH_PREFIXED = 2
FIXED_WIDTHS = {1: 8, 5: 4}


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Merges that produce a higher-scoring piece are applied first."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary in id order, whether to add a leading space, and the decoded form of the unknown piece."""

    pieces: tuple[Piece, ...]
    adds_prefix: bool
    unknown_surface: bytes


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE model that uses byte fallback and no input normalisation.

    Raises ``ValueError`` for any other model, since text would be encoded incorrectly.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (TRAINER, NORMALIZER, DENORMALIZER)
    )
    pieces = tuple(
        _parse_piece(dict(_iter_protobuf_fields(value)))
        for field_number, value in fields
        if field_number == PIECES
    )
    unsupported = {
        "an algorithm other than byte-pair encoding": trainer.get(MODEL_TYPE) != BPE,
        "no byte fallback": not trainer.get(BYTE_FALLBACK),
        "spaces at the ends of pieces": trainer.get(SPACE_AS_SUFFIX),
        "a character map": normalizer.get(CHARACTER_MAP)
        or denormalizer.get(CHARACTER_MAP),
        "collapsed or unescaped spaces": normalizer.get(REMOVE_EXTRA_SPACES, 1)
        or not normalizer.get(ESCAPE_SPACES, 1),
        "user-defined or unused pieces": any(
            piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
        ),
    }
    if found := [feature for feature, is_present in unsupported.items() if is_present]:
        raise ValueError(
            f"The model {path} is not supported. It has: {'; '.join(found)}."
        )
    return PieceModel(
        pieces,
        bool(normalizer.get(ADD_DUMMY_PREFIX, 1)),
        trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(fields[PIECE_TEXT].decode(), score, fields.get(PIECE_KIND, NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, position = _read_varint(message, position)
            yield field_number, value
            continue
        if wire_type == LENGTH_PREFIXED:
            width, position = _read_varint(message, position)
        elif (width := FIXED_WIDTHS.get(wire_type)) is None:
            raise ValueError("This is not a SentencePiece model file.")
        yield field_number, message[position : position + width]
        position += width


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, start + index + 1
    raise ValueError("The model file ends in the middle of a number.")
