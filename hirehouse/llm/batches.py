"""Run NumPy kernels over Arrow batches of text on executors, with array utilities shared by those kernels.

Variable-length lists are stored as a flat array plus ``offsets``: list ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from hirehouse.llm.columns import text_or_empty

# Pickle kernels by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Kernel = Callable[[pa.Array], pa.Array]

# Target input size per kernel call, since intermediate arrays are many times larger than the input.
CHUNK_BYTES = 2**19

# Default Arrow batch limit if the session sets none. A batch and its result are held in both the JVM and Python.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def map_texts(
    column: str, kernel: Kernel, return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``kernel`` to a text column, producing one ``return_type`` value per full text.

    Nulls are replaced with empty strings and invalid UTF-8 with U+FFFD before the kernel runs.
    """
    return map_chunks(
        make_valid_utf8(text_or_empty(column)),
        kernel,
        return_type,
        pc.binary_length,
        chunk_bytes,
    )


def map_chunks(
    values: Column, kernel: Kernel, return_type: str, size_fn: Kernel, chunk_size: int
) -> Column:
    """Apply ``kernel`` to chunks of about ``chunk_size``, as measured by ``size_fn``. Rows are never split."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(chunk)
                for chunk in _split_batch(batch, size_fn(batch).to_numpy(), chunk_size)
            ]
        )

    conf = SparkSession.active().conf
    if not conf.get(BATCH_BYTES_SETTING, None):
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    # Mark the UDF nondeterministic so that Catalyst does not duplicate it in every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def _split_batch(
    batch: pa.Array, sizes: np.ndarray, chunk_size: int
) -> Iterator[pa.Array]:
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // chunk_size)) + 1
    )
    return (batch[start:end] for start, end in pairwise([0, *split_points, len(batch)]))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_in_lists(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def reduce_lists(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list with ``ufunc`` (sum by default). Empty lists give 0, and hash sums wrap on overflow."""
    result = np.zeros(
        len(offsets) - 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def sort_unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in ascending order and deduplicate it, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(
        reduce_lists(is_first[:-1], offsets)
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    block_counts = (ends - starts + 7) // 8
    offsets = lengths_to_offsets(block_counts)
    block_starts = np.repeat(starts, block_counts) + 8 * positions_in_lists(offsets)
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return mix_hash64(
        reduce_lists(mix_hash64(blocks + remaining_bytes * GOLDEN_RATIO_64), offsets)
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words on ASCII whitespace.

    ``data`` holds the newline-terminated texts at ``text_offsets``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and ``offsets`` gives each text's range of words.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise the texts and hash their words."""
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        data, text_offsets = utf8_bytes(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            text_offsets,
            starts,
            ends,
            starts.searchsorted(text_offsets),
            hash_spans(data, starts, ends),
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-word window starting at each word, and a mask of complete windows."""
        num_words = len(self.hashes)
        remaining = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            num_words
        )
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        window_hashes = self.hashes
        for step in range(1, width):
            window_hashes = window_hashes * GOLDEN_RATIO_64 + padded[
                step : step + num_words
            ] * (remaining > step)
        return mix_hash64(window_hashes), remaining >= width
