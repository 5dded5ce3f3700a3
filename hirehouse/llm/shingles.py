"""Word shingling and minimum overlap bounds for a Jaccard similarity threshold."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

from hirehouse.llm.batches import (
    Words,
    as_lists,
    as_struct,
    map_texts,
    mix_hash64,
    lengths_to_offsets,
    reduce_lists,
    positions_in_lists,
    sort_unique_per_list,
)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent`` %."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold must be from 1 to 100 percent"
            )

    def links(self, overlap, left_size, right_size):
        """Return whether sets with these sizes and this overlap meet the threshold. Accepts columns or arrays."""
        return self.margin(overlap, left_size, right_size) >= 0

    def margin(self, overlap, left_size, right_size):
        """Return how far the overlap exceeds the required fraction of the union, in hundredths of a shingle."""
        return 100 * overlap - self.percent * (left_size + right_size - overlap)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs to match any other set."""
        return _ceil_div(self.percent * size, 100)

    def least_overlap_upwards(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs to match a set at least as large."""
        return _ceil_div(2 * self.percent * size, 100 + self.percent)


def shingle_set(column: str, width: int) -> Column:
    """Return a text's distinct shingles as sorted 64-bit hashes, with their count and two checksums of the set.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle of all its
    words, and a null or blank text yields none.
    """
    return_type = "struct<size: long, digest: long, check: long, shingles: array<long>>"
    return map_texts(column, partial(_shingle_batch, width=width), return_type)


def _shingle_batch(texts: pa.Array, width: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    window_hashes, is_full_window = words.windows(width)
    is_shingle = is_full_window | (positions_in_lists(words.offsets) == 0)
    shingles, offsets = sort_unique_per_list(
        window_hashes[is_shingle].view(np.int64),
        lengths_to_offsets(reduce_lists(is_shingle, words.offsets)),
    )
    unsigned_hashes = shingles.view(np.uint64)
    return as_struct(
        size=np.diff(offsets),
        digest=reduce_lists(unsigned_hashes, offsets).view(np.int64),
        check=reduce_lists(mix_hash64(unsigned_hashes), offsets).view(np.int64),
        shingles=as_lists(shingles, offsets),
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + divisor - 1, lit(divisor))
