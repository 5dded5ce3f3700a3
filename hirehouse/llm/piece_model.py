"""Parse the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker.
SPACE_MARK = "\u2581"

# Field numbers and model types from the upstream sentencepiece_model.proto.
PIECES, TRAINER, NORMALISER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
ADDS_SPACE = 3
TRIMS_SPACES = 4
MARKS_SPACES = 5
UNIGRAM, BPE = 1, 2


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each piece, indexed by token id, and the model's whitespace settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[PieceType]
    is_bpe: bool
    adds_space: bool = True
    trims_spaces: bool = False


def load_model(path: str | None = None) -> PieceModel:
    """Load a model from the driver's local filesystem. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return parse_model(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def parse_model(content: bytes) -> PieceModel:
    """Parse a serialised unigram or BPE model. Raise ``ValueError`` if its token ids cannot be reproduced exactly."""
    model = _parse_fields(content)
    trainer, normaliser = (
        _parse_singular_fields(b"".join(model[field_number]))
        for field_number in (TRAINER, NORMALISER)
    )
    entries = [_parse_singular_fields(entry) for entry in model[PIECES]]
    piece_types = [
        PieceType(entry.get(PIECE_KIND, PieceType.NORMAL)) for entry in entries
    ]
    unsupported = {
        "are neither unigram nor BPE": trainer.get(MODEL_TYPE, UNIGRAM)
        not in (UNIGRAM, BPE),
        "rewrite characters": normaliser.get(CHARACTER_MAP),
        "do not mark the space before a word": trainer.get(SPACE_AS_SUFFIX)
        or not normaliser.get(MARKS_SPACES, 1),
        "have user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
        & set(piece_types),
    }
    for reason, is_unsupported in unsupported.items():
        if is_unsupported:
            raise ValueError(f"Models that {reason} are not supported")
    return PieceModel(
        pieces=[entry[PIECE_TEXT].decode() for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ],
        kinds=piece_types,
        is_bpe=trainer.get(MODEL_TYPE) == BPE,
        adds_space=bool(normaliser.get(ADDS_SPACE, 1)),
        trims_spaces=bool(normaliser.get(TRIMS_SPACES, 1)),
    )


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _parse_fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into values by field number: integers for varints, bytes for other wire types."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        fields[field_number].append(
            stream.read(fixed_size or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )
    return fields


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte - 0x80 + 0x80 * _read_varint(stream)
