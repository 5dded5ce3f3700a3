"""Text statistics used by the quality rules, computed in a single pass over each text's bytes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hirehouse.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    as_struct,
    hash_spans,
    map_texts,
    lengths_to_offsets,
    reduce_lists,
)

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?"
REPEAT_WINDOW = 3

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of three that the text has more than once",
    "n_lines": "lines with a word",
    "n_top_word": "occurrences of the most frequent word",
    "n_capitals": "characters from A to Z",
    "n_digits": "characters from 0 to 9",
    "n_lettered_words": "words with a letter, as which all characters beyond ASCII count",
    "n_plain_words": "words of letters alone",
    "n_sentence_ends": "words whose last character is among SENTENCE_ENDS",
}


def text_signals(column: str) -> Column:
    """Return a struct of :data:`SIGNALS` computed over each full text. All are 0 for null, empty or blank text."""
    return map_texts(
        column,
        _compute_signals,
        "struct<" + ", ".join(f"{name}: long" for name in SIGNALS) + ">",
    )


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    data = words.data
    word_lengths = words.ends - words.starts

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(words.text_offsets))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_lists(values, words.offsets)

    is_letter = _in_byte_range(data | 0x20, b"az") | (data >= 0x80)
    letter_counts = reduce_lists(is_letter, np.append(words.starts, len(data)))
    line_hashes, line_offsets = _hash_nonblank_lines(words)
    line_codes = _factorize_per_text(line_hashes, line_offsets)
    is_first_occurrence = np.diff(np.maximum.accumulate(line_codes), prepend=-1) > 0
    return as_struct(
        n_words=np.diff(words.offsets),
        word_chars=sum_per_text(word_lengths)
        - count_bytes_per_text(_in_byte_range(data, b"\x80\xbf")),
        n_symbols=count_bytes_per_text(_in_byte_set(data, SYMBOLS)),
        n_dup_lines=reduce_lists(~is_first_occurrence, line_offsets),
        n_repeat_words=sum_per_text(_in_repeated_window(words)),
        n_lines=np.diff(line_offsets),
        n_top_word=reduce_lists(
            _count_occurrences(words.hashes, words.offsets), words.offsets, np.maximum
        ),
        n_capitals=count_bytes_per_text(_in_byte_range(data, b"AZ")),
        n_digits=count_bytes_per_text(_in_byte_range(data, b"09")),
        n_lettered_words=sum_per_text(letter_counts > 0),
        n_plain_words=sum_per_text(letter_counts == word_lengths),
        n_sentence_ends=sum_per_text(_in_byte_set(data[words.ends - 1], SENTENCE_ENDS)),
    )


def _in_byte_range(data: np.ndarray, bounds: bytes) -> np.ndarray:
    return (data >= bounds[0]) & (data <= bounds[1])


def _in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == value for value in byte_set])


def _hash_nonblank_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all non-blank lines and their per-text offsets."""
    line_ends = np.flatnonzero(words.data == ord("\n"))
    line_bounds = np.append(0, line_ends + 1)
    has_word = np.diff(words.starts.searchsorted(line_bounds)) > 0
    offsets = lengths_to_offsets(
        reduce_lists(has_word, line_bounds.searchsorted(words.text_offsets))
    )
    return (
        hash_spans(words.data, line_bounds[:-1][has_word], line_ends[has_word]),
        offsets,
    )


def _factorize_per_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Dictionary-encode hashes in order of first appearance. Equal hashes share a code only within the same text."""
    salts = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64) * GOLDEN_RATIO_64, np.diff(offsets)
    )
    return pa.array(hashes + salts).dictionary_encode().indices.to_numpy()


def _count_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    codes = _factorize_per_text(hashes, offsets)
    return np.bincount(codes)[codes]


def _in_repeated_window(words: Words) -> np.ndarray:
    window_hashes, is_full_window = words.windows(REPEAT_WINDOW)
    is_repeat_start = is_full_window & (
        _count_occurrences(window_hashes, words.offsets) > 1
    )
    in_repeat = is_repeat_start.copy()
    for shift in range(1, REPEAT_WINDOW):
        in_repeat[shift:] |= is_repeat_start[:-shift]
    return in_repeat
