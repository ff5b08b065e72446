"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

# Field numbers and enum values from the SentencePiece protobuf schema.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_TYPE = 3
TRAINER_SPACE_AS_SUFFIX = 24
TRAINER_UNKNOWN_SURFACE = 44
TRAINER_END_PIECE = 47
NORMALIZER_RULES = 2
NORMALIZER_DUMMY_PREFIX = 3
NORMALIZER_SQUEEZES = 4
NORMALIZER_ESCAPES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Merges with a higher score take priority."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE model. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    end_id: int
    adds_leading_space: bool
    unknown_surface: str

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse a serialized model. Raise ``ValueError`` if it cannot be applied exactly."""
        fields = list(_iter_protobuf_fields(data))
        trainer = dict(_iter_protobuf_fields(dict(fields).get(MODEL_TRAINER, b"")))
        normalizer = dict(
            _iter_protobuf_fields(dict(fields).get(MODEL_NORMALIZER, b""))
        )
        pieces = [
            _parse_piece(value)
            for field_number, value in fields
            if field_number == MODEL_PIECE
        ]
        kinds = {piece.kind for piece in pieces}
        requirements = {
            "be of the merge type": trainer.get(TRAINER_TYPE) == BPE_MODEL_TYPE,
            "fall back on bytes": BYTE in kinds,
            "have no user-defined or unused pieces": kinds
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "leave characters unnormalized": not normalizer.get(NORMALIZER_RULES),
            "keep repeated spaces": not normalizer.get(NORMALIZER_SQUEEZES, True),
            "mark spaces": normalizer.get(NORMALIZER_ESCAPES, True),
            "put spaces before words": not trainer.get(TRAINER_SPACE_AS_SUFFIX),
        }
        if unmet := [name for name, is_met in requirements.items() if not is_met]:
            raise ValueError(f"The model must {' and '.join(unmet)}.")
        eos_piece = trainer.get(TRAINER_END_PIECE, b"</s>").decode()
        return cls(
            pieces,
            [piece.text for piece in pieces].index(eos_piece),
            bool(normalizer.get(NORMALIZER_DUMMY_PREFIX, True)),
            trainer.get(TRAINER_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(fields[PIECE_TEXT].decode(), score, fields.get(PIECE_KIND, NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            fixed_size = 4 if wire_type == 5 else 8
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else (fixed_size, position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("The model file is damaged.")
