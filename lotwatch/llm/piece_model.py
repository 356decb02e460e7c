"""Parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from lotwatch.errors import Refused

# SentencePiece's whitespace marker. Within this package, pieces contain a literal space instead.
SPACE_MARK = "▁"


class PieceType(IntEnum):
    """Piece types, numbered as in the model file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary, ordered by piece id, and the settings needed for encoding and decoding."""

    pieces: list[Piece]
    is_bpe: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialised unigram or BPE model. The integer keys below are protobuf field numbers."""
        try:
            fields = list(_iter_protobuf_fields(content))
            entries = [
                dict(_iter_protobuf_fields(value))
                for field_number, value in fields
                if field_number == 1
            ]
            trainer, normaliser = (
                dict(
                    _iter_protobuf_fields(
                        b"".join(v for n, v in fields if n == spec_field)
                    )
                )
                for spec_field in (2, 3)
            )
            pieces = [
                Piece(
                    text=entry[1].decode().replace(SPACE_MARK, " "),
                    score=struct.unpack("<f", entry.get(2, bytes(4)))[0],
                    kind=PieceType(entry.get(3, PieceType.NORMAL)),
                )
                for entry in entries
            ]
        except (
            LookupError,
            TypeError,
            ValueError,
            AttributeError,
            struct.error,
        ) as error:
            raise Refused("This is not a SentencePiece model") from error
        piece_types = {piece.kind for piece in pieces}
        model_type = trainer.get(3, 1)
        if PieceType.UNKNOWN not in piece_types or model_type not in (1, 2):
            raise Refused("This is not a unigram or BPE model of SentencePiece")
        if (
            piece_types & {PieceType.USER_DEFINED, PieceType.UNUSED}
            or trainer.get(24)
            or not normaliser.get(5, True)
        ):
            raise Refused(
                "User-defined and unused pieces, and spaces that are suffixes or unmarked, are not supported"
            )
        return cls(
            pieces,
            is_bpe=model_type == 2,
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()),
            character_map=normaliser.get(2, b""),
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_spaces=bool(normaliser.get(4, True)),
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == piece_type
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
