"""Batched Viterbi segmentation of equal-length words.

At each position, the hashes of all substrings ending there are looked up in the sorted piece hashes, and
a vectorised argmax selects each word's best last piece as its backpointer.

For a unigram model, the best path maximises the sum of scores. BPE scores only rank merges, so summing
them would give different ids from those the model was trained with. However, a sequence is the BPE encoding
if and only if every adjacent pair is the BPE encoding of its own text. For BPE models, a transition that
violates this scores negative infinity, leaving only the correct path.
"""

from itertools import pairwise

import numpy as np

from hirehouse.llm.batches import GOLDEN_RATIO_64, mix_hash64
from hirehouse.llm.piece_model import PieceType, PieceModel

# Penalty for an unknown character, relative to the lowest-scoring piece of a unigram model.
UNKNOWN_PENALTY = 10.0

# Each task caches the validity of adjacent piece pairs in 2**MEMO_BITS slots.
MEMO_BITS = 20

# The sorted keys are indexed by this many leading bits, so most lookups need no binary search.
DIRECTORY_BITS = 18


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Lattice:
    """A model's pieces as arrays indexed by id. The sentinel id :attr:`nothing` marks out-of-vocabulary strings."""

    def __init__(self, model: PieceModel):
        piece_to_id = {
            piece: id_
            for id_, piece in enumerate(model.pieces)
            if model.kinds[id_] == PieceType.NORMAL
        }
        normal_ids = np.fromiter(piece_to_id.values(), np.int32)
        self.unknown = model.kinds.index(PieceType.UNKNOWN)
        self.nothing = len(model.pieces)
        self.lengths = np.ones(self.nothing + 1, np.int32)
        self.lengths[normal_ids] = [len(piece) for piece in piece_to_id]
        self.longest = int(self.lengths.max())

        self.scores = np.full(self.nothing + 1, -np.inf)
        self.scores[normal_ids] = np.array(model.scores)[normal_ids]
        self.scores[self.unknown] = self.scores[normal_ids].min() - UNKNOWN_PENALTY

        self.powers = GOLDEN_RATIO_64 ** np.arange(self.longest + 1, dtype=np.uint64)
        padded = code_points(
            "".join(piece.ljust(self.longest) for piece in piece_to_id)
        ).reshape(-1, self.longest)
        self.hashes = np.zeros(self.nothing + 1, np.uint64)
        self.hashes[normal_ids] = _prefix_hashes(padded)[
            self.lengths[normal_ids], np.arange(len(normal_ids))
        ]
        sorted_ids = normal_ids[np.argsort(self.hashes[normal_ids])]
        self._sorted_keys = np.append(self.hashes[sorted_ids], ~np.uint64(0))
        self._sorted_ids = np.append(sorted_ids, self.nothing)
        lower_bounds = (
            np.arange(2**DIRECTORY_BITS, dtype=np.uint64) << 64 - DIRECTORY_BITS
        )
        self._directory = self._sorted_keys.searchsorted(lower_bounds).astype(
            np.min_scalar_type(len(sorted_ids))
        )
        self._merges = _MergeOrder(self, piece_to_id) if model.is_bpe else None

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or :attr:`nothing` if there is no match."""
        indices = self._directory[
            (hashes >> 64 - DIRECTORY_BITS).view(np.int64)
        ].astype(np.intp)
        needs_search = self._sorted_keys[indices] < hashes
        indices[needs_search] = self._sorted_keys.searchsorted(hashes[needs_search])
        return np.where(
            self._sorted_keys[indices] == hashes,
            self._sorted_ids[indices],
            self.nothing,
        )

    def best_paths(self, words: np.ndarray) -> np.ndarray:
        """Segment each row of code points, returning the piece id that ends at each position, or :attr:`nothing`."""
        num_words, length = words.shape
        prefixes = _prefix_hashes(words)
        rows = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        last_piece = np.full((length + 1, num_words), self.unknown)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self.longest), end)
            pieces = self.find(
                prefixes[end]
                - prefixes[starts] * self.powers[end - starts.start : 0 : -1, None]
            )
            pieces[-1, pieces[-1] == self.nothing] = self.unknown
            path_scores = best_scores[starts] + self.scores[pieces]
            if self._merges:
                is_valid = pieces != self.nothing
                is_valid[is_valid] = self._merges.stay_apart(
                    last_piece[starts][is_valid], pieces[is_valid]
                )
                path_scores[~is_valid] = -np.inf
            best_index = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_index, rows],
                pieces[best_index, rows],
            )

        path = np.full(words.shape, self.nothing, np.int32)
        active_rows = rows
        end = np.full(num_words, length)
        while len(active_rows):
            path[active_rows, end - 1] = piece = last_piece[end, active_rows]
            end = end - self.lengths[piece]
            active_rows = active_rows[end > 0]
            end = end[end > 0]
        return path


def _prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Return a matrix whose row ``n`` holds the polynomial hash of the first ``n`` characters of every word."""
    prefixes = np.zeros((words.shape[1] + 1, len(words)), np.uint64)
    prefixes[1:] = mix_hash64(words.T + GOLDEN_RATIO_64)
    for end in range(2, len(prefixes)):
        prefixes[end] += prefixes[end - 1] * GOLDEN_RATIO_64
    return prefixes


class _MergeOrder:
    """The BPE merge history of each piece: its first and last symbol at every step, and the next merge's score."""

    def __init__(self, lattice: Lattice, piece_to_id: dict[str, int]):
        shape = lattice.nothing + 1, lattice.longest
        self._lattice = lattice
        self._first, self._last = np.full((2, *shape), lattice.unknown, np.int32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._is_built = np.zeros(shape[0], bool)
        self._is_built[lattice.unknown] = True
        self._memo = None
        scores = dict(
            zip(
                piece_to_id,
                lattice.scores[list(piece_to_id.values())].tolist(),
                strict=True,
            )
        )
        for piece, id_ in piece_to_id.items():
            symbols = list(piece)
            for step in range(len(piece) if piece_to_id.keys() >= set(piece) else 0):
                self._first[id_, step], self._last[id_, step] = (
                    piece_to_id[symbols[0]],
                    piece_to_id[symbols[-1]],
                )
                merge_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                i = merge_scores.index(best_score)
                self._next_score[id_, step], symbols[i : i + 2] = best_score, [
                    symbols[i] + symbols[i + 1]
                ]
            self._is_built[id_] = len(symbols) == 1

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces."""
        if self._memo is None:
            self._memo = np.full(2**MEMO_BITS, -1)
        pair_keys = left * len(self._is_built) + right
        slots = (pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - MEMO_BITS).view(
            np.int64
        )
        entries = self._memo[slots]
        if (is_miss := entries >> 1 != pair_keys).any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            entries[is_miss] = (
                new_keys << 1 | self._replay(*np.divmod(new_keys, len(self._is_built)))
            )[inverse]
            self._memo[slots[is_miss]] = entries[is_miss]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by descending score (leftmost on ties) and check none crosses their boundary."""
        lattice = self._lattice
        is_valid = self._is_built[right]
        active = np.flatnonzero(
            is_valid & (left != lattice.unknown) & (right != lattice.unknown)
        )
        left_step = right_step = np.zeros(len(active), int)
        while len(active):
            left_index = (left[active], left_step)
            right_index = (right[active], right_step)
            left_id = self._last[left_index]
            right_id = self._first[right_index]
            merged_hash = (
                lattice.hashes[left_id] * lattice.powers[lattice.lengths[right_id]]
                + lattice.hashes[right_id]
            )
            boundary_score = lattice.scores[lattice.find(merged_hash)]
            left_score = self._next_score[left_index]
            right_score = self._next_score[right_index]
            crosses = (boundary_score > left_score) & (boundary_score >= right_score)
            is_valid[active[crosses]] = False
            pending = ~crosses & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            active = active[pending]
            left_step = (left_step + left_first)[pending]
            right_step = (right_step + ~left_first)[pending]
        return is_valid
