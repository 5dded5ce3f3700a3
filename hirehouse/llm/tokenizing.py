"""SentencePiece encoding and decoding of full texts, implemented as shuffle-free projections.

Each task pre-tokenizes texts into *words* by splitting between characters that are never adjacent in any piece,
so no segmentation is ruled out. Each distinct word is segmented once, in batches of equal-length words.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8, size

from hirehouse.functions.columns import named
from hirehouse.llm.batches import (
    as_lists,
    as_struct,
    map_chunks,
    map_texts,
    lengths_to_offsets,
    reduce_lists,
    utf8_bytes,
)
from hirehouse.llm.columns import unused_column_name
from hirehouse.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from hirehouse.llm.viterbi import Lattice, code_points

# Larger chunks contain more duplicate words, so fewer words are segmented overall.
CHUNK_BYTES = 2**22
CHUNK_TOKENS = 2**20

# Character pairs are hashed into 2**PAIR_BITS buckets using two odd multipliers. A collision only skips a split.
PAIR_BITS = 20
PAIR_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)

UNKNOWN_TEXT = " \u2047 "


def encode(docs: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    Out-of-vocabulary characters use byte fallback, or the unknown piece if the model has no byte pieces.
    As in SentencePiece, U+2581 is treated as a space and does not round-trip. Null or empty texts have no
    tokens, and texts are never truncated. Rows are encoded independently, so duplicate rows get identical
    results and empty input gives empty output. Existing columns with these three names are overwritten.
    """
    return_type = "struct<token_ids: array<int>, round_trip: boolean>"
    encoded_column = unused_column_name(docs, "_encoded")
    ids = col(encoded_column)["token_ids"]
    return (
        docs.withColumn(
            encoded_column,
            map_texts(
                text_column, Codec(model).encode_checked, return_type, CHUNK_BYTES
            ),
        )
        .withColumns({"token_ids": ids, "n_tokens": size(ids).cast("long")})
        .withColumn("round_trip", col(encoded_column)["round_trip"])
        .drop(encoded_column)
    )


def decode(
    df: DataFrame,
    model: PieceModel,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's token ids into ``text_column``, overwriting it if it exists.

    Null or empty lists and control pieces decode to the empty string. Null and out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = coalesce(named(ids_column).cast("array<long>"), array())
    decoded_bytes = map_chunks(
        ids, Codec(model).decode, "binary", pc.list_value_length, CHUNK_TOKENS
    )
    return df.withColumn(text_column, make_valid_utf8(decoded_bytes.cast("string")))


class Codec:
    """Encoder and decoder for Arrow arrays. The size of its lookup tables depends only on the vocabulary."""

    def __init__(self, model: PieceModel):
        self._lattice = Lattice(model)
        self._adds_space = model.adds_space
        self._trims_spaces = model.trims_spaces
        vocab = list(zip(model.pieces, model.kinds, strict=True))
        surfaces = [_piece_to_bytes(piece, piece_type) for piece, piece_type in vocab]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_silent = np.array(
            [piece_type == PieceType.CONTROL for _, piece_type in vocab]
        )
        self._opens_word = np.array(
            [piece.startswith(SPACE_MARK) for piece, _ in vocab]
        )
        self._byte_ids = {
            surfaces[id_][0]: id_
            for id_, piece_type in enumerate(model.kinds)
            if piece_type == PieceType.BYTE
        }
        normal_pieces = [
            piece for piece, piece_type in vocab if piece_type == PieceType.NORMAL
        ]
        left_chars = "".join(piece[:-1] for piece in normal_pieces)
        right_chars = "".join(piece[1:] for piece in normal_pieces)
        self._is_cut = np.ones(2**PAIR_BITS, bool)
        self._is_cut[_hash_pairs(code_points(left_chars), code_points(right_chars))] = (
            False
        )

    def encode_checked(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids and whether they round-trip to the original text."""
        ids = self.encode(texts)
        return as_struct(
            token_ids=ids,
            round_trip=pc.equal(self.decode(ids), texts.cast(pa.binary())),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, word_offsets = self._split(texts)
        ids = _concat_lists(
            self._segment(words.dictionary).take(words.indices), word_offsets
        )
        return ids if self._byte_ids else self._without_repeated_unknowns(ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, stripping the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._lattice.unknown
        )
        is_non_control = ~self._is_silent[ids]
        ids = ids[is_non_control]
        offsets = lengths_to_offsets(reduce_lists(is_non_control, offsets))
        decoded_bytes = pc.binary_join(as_lists(self._surfaces.take(ids), offsets), b"")
        has_leading_space = (np.diff(offsets) > 0) & (
            self._adds_space or self._trims_spaces
        )
        has_leading_space[has_leading_space] = self._opens_word[
            ids[offsets[:-1][has_leading_space]]
        ]
        return pc.if_else(
            has_leading_space,
            pc.binary_replace_slice(decoded_bytes, 0, 1, b""),
            decoded_bytes,
        )

    def _normalise(self, text: str) -> str:
        if self._trims_spaces:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(" " + SPACE_MARK)
        return (" " + text if text and self._adds_space else text).replace(
            " ", SPACE_MARK
        )

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts, returning dictionary-encoded words (as UTF-32 bytes) and their per-text offsets."""
        normalised = [self._normalise(text) for text in texts.to_pylist()]
        chars = code_points("".join(normalised))
        offsets = lengths_to_offsets(np.fromiter(map(len, normalised), int))
        is_boundary = np.ones(len(chars) + 1, bool)
        is_boundary[1:-1] = self._is_cut[_hash_pairs(chars[:-1], chars[1:])]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries * chars.itemsize), pa.py_buffer(chars)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return words.dictionary_encode(), boundaries.searchsorted(offsets)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        word_bytes, byte_offsets = utf8_bytes(words)
        chars = word_bytes.view(np.uint32)
        offsets = byte_offsets // chars.itemsize
        lengths = np.diff(offsets)
        piece_ids_by_end = np.empty(len(chars), np.int32)
        for length in np.unique(lengths):
            positions = offsets[:-1][lengths == length, None] + np.arange(length)
            piece_ids_by_end[positions] = self._lattice.best_paths(chars[positions])

        is_piece_end = piece_ids_by_end != self._lattice.nothing
        ids_per_char = as_lists(
            piece_ids_by_end[is_piece_end], lengths_to_offsets(is_piece_end)
        )
        unknown_positions = np.flatnonzero(piece_ids_by_end == self._lattice.unknown)
        if self._byte_ids and len(unknown_positions):
            unknown_chars, inverse_indices = np.unique(
                chars[unknown_positions], return_inverse=True
            )
            fallback_ids = [
                [self._byte_ids[byte] for byte in chr(code_point).encode()]
                for code_point in unknown_chars.tolist()
            ]
            take_indices = np.arange(len(chars))
            take_indices[unknown_positions] = len(chars) + inverse_indices
            ids_per_char = pa.concat_arrays(
                [ids_per_char, pa.array(fallback_ids, ids_per_char.type)]
            ).take(take_indices)
        return _concat_lists(ids_per_char, offsets)

    def _without_repeated_unknowns(self, id_lists: pa.ListArray) -> pa.ListArray:
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        is_known = ids != self._lattice.unknown
        can_start_unknown_run = np.append(True, is_known)
        can_start_unknown_run[offsets] = True
        keep_mask = is_known | can_start_unknown_run[:-1]
        return as_lists(
            ids[keep_mask], lengths_to_offsets(reduce_lists(keep_mask, offsets))
        )


def _piece_to_bytes(piece: str, piece_type: PieceType) -> bytes:
    if piece_type == PieceType.BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: UNKNOWN_TEXT}
        .get(piece_type, piece.replace(SPACE_MARK, " "))
        .encode()
    )


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * PAIR_MULTIPLIERS[0] + second) * PAIR_MULTIPLIERS[
        1
    ] >> 32 - PAIR_BITS


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return as_lists(lists.values, lists.offsets.to_numpy()[offsets])
