"""Document fingerprints based on locally consistent parsing.

A text's bytes are recursively grouped into longer phrases until a single root remains. Phrase boundaries
are chosen by deterministic coin tossing (Cole and Vishkin, 1986) using only a few neighbouring symbols,
and each phrase is identified by a hash of its children. Identical substrings therefore produce the same
phrases and hashes regardless of position, except for a few per level at either end.

A fingerprint consists of the root hash, which identical texts share, and a bottom-k sketch of all phrase
hashes, which is used to estimate similarity. It is computed row by row, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    col,
    concat,
    inline,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
)

from hirehouse.functions.columns import named
from hirehouse.llm.batches import (
    GOLDEN_RATIO_64,
    as_lists,
    as_struct,
    map_texts,
    mix_hash64,
    lengths_to_offsets,
    positions_in_lists,
    utf8_bytes,
)

SKETCH_SIZE = 128

# Shorter phrases are too common to distinguish texts in the same language.
MIN_PHRASE_BYTES = 12

# Successive rounds reduce the alphabet from 64-bit hashes to 128, 14, 8 and then 6 labels.
COIN_TOSS_ROUNDS = 4

# Parsing stores several 64-bit values per input byte, which should fit in the CPU cache.
CHUNK_BYTES = 2**17


def fingerprint(
    column: str, sketch_size: int = SKETCH_SIZE, min_bytes: int = MIN_PHRASE_BYTES
) -> Column:
    """Return a struct with the ``root`` hash and ``sketch`` of each full text.

    The sketch holds the ``sketch_size`` smallest 32-bit hashes among the root and the phrases of at least
    ``min_bytes``. Null is treated as empty text, whose root is 0. A fingerprint depends only on the text,
    so duplicate rows get the same value and other columns are ignored.
    """
    kernel = partial(_fingerprint_batch, sketch_size=sketch_size, min_bytes=min_bytes)
    return map_texts(
        column, kernel, "struct<root: long, sketch: array<long>>", CHUNK_BYTES
    )


def fingerprint_to_hex(fingerprint_col: Column) -> Column:
    """Format a fingerprint as hex: 16 digits for the root, a colon, and 8 digits per sketch hash."""
    sketch = transform(
        fingerprint_col["sketch"], lambda hash_value: lpad(F.hex(hash_value), 8, "0")
    )
    return lower(
        concat(
            lpad(F.hex(fingerprint_col["root"]), 16, "0"),
            lit(":"),
            array_join(sketch, ""),
        )
    )


def fingerprint_similarity(
    left: Column, right: Column, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    The result is exact if the union has at most ``sketch_size`` phrases, and an unbiased estimate otherwise.
    Identical texts, including two empty ones, score 1.
    """
    union_sketch = F.slice(
        sort_array(array_union(left["sketch"], right["sketch"])), 1, sketch_size
    )
    return size(
        array_intersect(union_sketch, array_intersect(left["sketch"], right["sketch"]))
    ) / size(union_sketch)


def extract_phrases(
    docs: DataFrame,
    min_bytes: int = MIN_PHRASE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each phrase of at least ``min_bytes``: row id, ``level``, hash (``name``) and ``start``/``end`` byte offsets.

    Group by ``name`` to find passages shared between documents. Null, empty and one-byte texts have no
    phrases, duplicate rows each emit their own, and other columns are ignored.
    """
    return_type = "array<struct<level: long, name: long, start: long, end: long>>"
    phrases = map_texts(
        text_column,
        partial(_extract_phrases_batch, min_bytes=min_bytes),
        return_type,
        CHUNK_BYTES,
    )
    doc_phrases = docs.select(named(id_column).alias("id"), phrases.alias("phrases"))
    return doc_phrases.select(col("id").alias(id_column), inline("phrases"))


@dataclass(frozen=True)
class _Level:
    """A parse level: symbol ``i`` has hash ``names[i]`` and spans ``bounds[i]:bounds[i + 1]``; ``offsets`` delimits texts."""

    names: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def grouped(self, boundaries: np.ndarray, hashes: np.ndarray) -> "_Level":
        """Merge the symbols between consecutive boundaries into a new level. Singletons keep their hash."""
        hashes = np.where(np.diff(boundaries) == 1, self.names[boundaries[:-1]], hashes)
        return _Level(
            hashes, self.bounds[boundaries], boundaries.searchsorted(self.offsets)
        )


def _collapse_runs(level: _Level) -> _Level:
    """Collapse each run of equal symbols into one, since coin tossing requires adjacent symbols to differ."""
    is_boundary = np.ones(len(level.names) + 1, bool)
    is_boundary[1:-1] = level.names[1:] != level.names[:-1]
    is_boundary[level.offsets] = True
    if is_boundary.all():
        return level
    boundaries = np.flatnonzero(is_boundary)
    return level.grouped(
        boundaries,
        mix_hash64(
            level.names[boundaries[:-1]]
            + np.diff(boundaries).view(np.uint64) * GOLDEN_RATIO_64
        ),
    )


def _reduce_alphabet(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol with the position and value of the lowest bit that differs from its predecessor.

    Adjacent labels remain distinct. The first symbol of each text uses bit 0.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _form_phrases(level: _Level) -> _Level:
    """Start a phrase at every local maximum of the labels. With six labels, phrases have 2 to 11 symbols."""
    labels, offsets = level.names, level.offsets
    non_empty = offsets[:-1] < offsets[1:]
    text_starts = offsets[:-1][non_empty]
    text_ends = offsets[1:][non_empty]
    for _ in range(COIN_TOSS_ROUNDS):
        labels = _reduce_alphabet(labels, text_starts)
    is_boundary = np.zeros(len(labels) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[text_starts + 1] = is_boundary[text_ends - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    prefix_sums = np.cumsum(
        mix_hash64(
            level.names
            + positions_in_lists(boundaries).view(np.uint64) * GOLDEN_RATIO_64
        )
    )[boundaries[1:] - 1]
    return level.grouped(boundaries, np.diff(prefix_sums, prepend=np.uint64(0)))


def _iter_levels(data: np.ndarray, offsets: np.ndarray) -> Iterator[_Level]:
    """Yield successively coarser levels until each non-empty text is a single symbol."""
    level = _collapse_runs(
        _Level(data + np.uint64(1), np.arange(len(data) + 1), offsets)
    )
    yield level
    while len(level.names) > np.count_nonzero(np.diff(offsets)):
        level = _form_phrases(level)
        yield level
        level = _collapse_runs(level)
        yield level


def _parse(
    texts: pa.Array, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return each text's root hash, plus the text index and fields of every phrase of at least ``min_bytes``."""
    data, offsets = utf8_bytes(texts)
    phrases = []
    max_length_by_start = np.full(len(data), max(min_bytes - 1, 1))
    for depth, level in enumerate(_iter_levels(data, offsets)):
        lengths = np.diff(level.bounds)
        eligible_idx = np.flatnonzero(lengths >= min_bytes)
        new_idx = eligible_idx[
            lengths[eligible_idx] > max_length_by_start[level.bounds[eligible_idx]]
        ]
        max_length_by_start[level.bounds[new_idx]] = lengths[new_idx]
        phrases.append(
            (
                np.full(len(new_idx), depth),
                level.names[new_idx],
                level.bounds[new_idx],
                level.bounds[new_idx + 1],
            )
        )
    roots = np.zeros(len(texts), np.uint64)
    roots[np.diff(offsets) > 0] = level.names
    depths, hashes, starts, ends = map(np.concatenate, zip(*phrases, strict=True))
    text_indices = offsets.searchsorted(starts, "right") - 1
    starts = starts - offsets[text_indices]
    ends = ends - offsets[text_indices]
    return (
        roots,
        text_indices,
        {"level": depths, "name": hashes.view(np.int64), "start": starts, "end": ends},
    )


def _extract_phrases_batch(texts: pa.Array, min_bytes: int) -> pa.Array:
    _, text_indices, fields = _parse(texts, min_bytes)
    sorted_phrases = as_struct(**fields).take(np.argsort(text_indices, kind="stable"))
    return as_lists(
        sorted_phrases,
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
    )


def _fingerprint_batch(texts: pa.Array, sketch_size: int, min_bytes: int) -> pa.Array:
    roots, text_indices, fields = _parse(texts, min_bytes)
    hashes32 = (
        mix_hash64(np.concatenate([roots, fields["name"].view(np.uint64)])) >> 32
    ).view(np.int64)
    keys = np.sort(
        np.concatenate([np.arange(len(texts)), text_indices]) << 32 | hashes32
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    counts = np.bincount(keys >> 32, minlength=len(texts))
    bottom_k = (
        keys[positions_in_lists(lengths_to_offsets(counts)) < sketch_size] & 0xFFFFFFFF
    )
    return as_struct(
        root=roots.view(np.int64),
        sketch=as_lists(bottom_k, lengths_to_offsets(np.minimum(counts, sketch_size))),
    )
