"""Parse the vocabulary and normalisation settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and
# NormalizerSpec.
PIECE, TRAINER, NORMALISER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
ALGORITHM = 3
SPACE_AS_SUFFIX = 24
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
# Enum values of the ALGORITHM field.
UNIGRAM, BPE = 1, 2

SPACE_MARK = "▁"


class PieceKind(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry, with each `SPACE_MARK` in its `text` replaced by a space."""

    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's id is its index in `pieces`."""

    pieces: list[Piece]
    is_bpe: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: bytes

    @classmethod
    def read(cls, model_file: str) -> "PieceModel":
        """Load a model file, raising `ValueError` for settings the transducer does not support."""
        fields = list(_iter_protobuf_fields(Path(model_file).read_bytes()))
        pieces = [
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for field_number, value in fields
            if field_number == PIECE
        ]
        trainer = dict(_iter_protobuf_fields(dict(fields).get(TRAINER, b"")))
        normaliser = dict(_iter_protobuf_fields(dict(fields).get(NORMALISER, b"")))
        algorithm = trainer.get(ALGORITHM, UNIGRAM)
        if algorithm not in (UNIGRAM, BPE):
            raise ValueError(f"{model_file} is neither a unigram nor a BPE model")
        if trainer.get(SPACE_AS_SUFFIX) or not normaliser.get(ESCAPE_SPACES, True):
            raise ValueError(
                f"{model_file} does not mark spaces at the start of pieces"
            )
        if any(
            piece.kind in (PieceKind.USER_DEFINED, PieceKind.UNUSED) for piece in pieces
        ):
            raise ValueError(f"{model_file} has user-defined or unused pieces")
        return cls(
            pieces,
            is_bpe=algorithm == BPE,
            character_map=normaliser.get(CHARACTER_MAP, b""),
            adds_prefix=bool(normaliser.get(DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normaliser.get(SQUEEZE_SPACES, True)),
            unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()),
        )

    def ids_of(self, kind: PieceKind) -> dict[str, int]:
        """Return a text-to-id mapping for the pieces of the given kind."""
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == kind
        }


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(SCORE, bytes(4)))
    text = fields[TEXT].decode().replace(SPACE_MARK, " ")
    return Piece(text, score, PieceKind(fields.get(KIND, PieceKind.NORMAL)))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs, with varints as integers and other values as raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _decode_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _decode_varint(message, offset)
        else:
            size, offset = (
                _decode_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _decode_varint(message: bytes, start: int) -> tuple[int, int]:
    end = start + 1
    while message[end - 1] & 0x80:
        end += 1
    return (
        sum(
            (byte & 0x7F) << 7 * index for index, byte in enumerate(message[start:end])
        ),
        end,
    )
