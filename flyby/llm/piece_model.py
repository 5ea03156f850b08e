"""Parse a SentencePiece model from its protobuf file."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

# Protobuf enum values for piece types and model types.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2

SPACE_SYMBOL = "▁"

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages, in that order.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_KIND = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary and its normaliser settings. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    kind: int
    adds_prefix: bool
    squeezes_spaces: bool
    space: str
    unknown_surface: str
    maps_characters: bool
    serialized: bytes

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a local model file. Raise ``ValueError`` for unsupported features that would encode incorrectly."""
        serialized = Path(path).read_bytes()
        fields = list(_fields(serialized))
        trainer, normaliser = (
            dict(_fields(dict(fields).get(field, b"")))
            for field in (_TRAINER, _NORMALISER)
        )
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        kind = trainer.get(_MODEL_KIND, UNIGRAM)
        if kind not in (UNIGRAM, BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                f"{path} is not a unigram or BPE model that marks the beginnings of words"
            )
        if any(piece.kind == UNUSED for piece in pieces):
            raise ValueError(f"{path} has unused pieces, which are not supported")
        return cls(
            pieces=pieces,
            kind=kind,
            adds_prefix=bool(normaliser.get(_ADD_PREFIX, True)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
            space=SPACE_SYMBOL if normaliser.get(_ESCAPE_SPACES, True) else " ",
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            maps_characters=bool(normaliser.get(_CHARACTER_MAP)),
            serialized=serialized,
        )

    def ids_of(self, *kinds: int) -> dict[str, int]:
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind in kinds
        }

    def user_defined_pattern(self) -> str | None:
        """Return a regex group matching the longest user-defined piece at a position, or None if there are none."""
        longest_first = sorted(self.ids_of(USER_DEFINED), key=len, reverse=True)
        return f"({'|'.join(map(re.escape, longest_first))})" if longest_first else None


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = start
    while message[end] >= 128:
        end += 1
    return (
        sum(
            (byte & 127) << 7 * index
            for index, byte in enumerate(message[start : end + 1])
        ),
        end + 1,
    )
