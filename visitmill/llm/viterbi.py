"""SentencePiece tokenization using a Viterbi search vectorized over a batch of words.

Words of equal length form a matrix of code points. Their substring hashes are looked up in the sorted vocabulary
hashes. The forward pass then advances all words one position at a time, storing the best last piece as a backpointer.

For a unigram model, the best path is the most likely one. BPE scores are merge ranks, so their sum is meaningless.
However, the BPE encoding is the unique path on which no merge would cross the boundary between adjacent pieces.
Transitions that violate this are masked out, so the same search reproduces the BPE output exactly.
"""

from collections.abc import Mapping

import numpy as np

NO_PIECE = -1

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_UNKNOWN_PENALTY = 10.0


def _search_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index in ``sorted_keys`` and a mask of the keys that were found."""
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys


class MergeOrder:
    """The merge sequence of each BPE piece: the next merge score and the first and last symbols at every step."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        shape = len(scores), max(map(len, ids))
        self._next = np.full(shape, -np.inf)
        self._first = np.zeros(shape, int)
        self._last = np.zeros(shape, int)
        self.is_reachable = np.ones(len(scores), bool)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        pair_scores = {-1: -np.inf}
        for piece, piece_id in ids.items():
            for split_pos in range(1, len(piece)):
                if piece[:split_pos] in ids and piece[split_pos:] in ids:
                    pair_scores[
                        ids[piece[:split_pos]] * len(scores) + ids[piece[split_pos:]]
                    ] = piece_scores[piece]
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step], self._last[piece_id, step] = ids.get(
                    symbols[0], 0
                ), ids.get(symbols[-1], 0)
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                self._next[piece_id, step] = best_score = max(
                    merge_scores, default=-np.inf
                )
                if best_score == -np.inf:
                    break
                merge_pos = merge_scores.index(best_score)
                symbols[merge_pos : merge_pos + 2] = [
                    symbols[merge_pos] + symbols[merge_pos + 1]
                ]
            self.is_reachable[piece_id] = len(symbols) == 1
        self._join_keys, self._join_scores = map(
            np.array, zip(*sorted(pair_scores.items()))
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each concatenated pair as the same two pieces. Ties go to the leftmost merge."""
        vocab_size = len(self._next)
        pairs, inverse = np.unique(
            left.astype(np.int64) * vocab_size + right, return_inverse=True
        )
        left, right = np.divmod(pairs, vocab_size)
        is_valid_pair = np.ones(len(pairs), bool)
        active_pairs = np.arange(len(pairs))
        left_step, right_step = np.zeros((2, len(pairs)), int)
        while len(active_pairs):
            indices, crosses_boundary = _search_sorted_keys(
                self._join_keys,
                self._last[left, left_step] * vocab_size
                + self._first[right, right_step],
            )
            boundary_score = self._join_scores[indices]
            left_score = self._next[left, left_step]
            right_score = self._next[right, right_step]
            crosses_boundary &= (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid_pair[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            state = (
                active_pairs,
                left,
                right,
                left_step + (left_score >= right_score),
                right_step + (left_score < right_score),
            )
            active_pairs, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return is_valid_pair[inverse]


class Segmenter:
    """Viterbi segmenter for vocabulary ``ids``. ``scores`` are merge ranks if ``merges``, else log probabilities."""

    def __init__(
        self, ids: Mapping[str, int], scores: np.ndarray, unknown_id: int, merges: bool
    ) -> None:
        self._unknown_id = unknown_id
        self._longest = max(map(len, ids))
        self._merge_order = MergeOrder(ids, scores) if merges else None
        # Append a sentinel score for NO_PIECE (index -1).
        self._scores = np.append(scores, -np.inf)
        self._scores[unknown_id] = scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        if merges:
            self._scores[:-1][~self._merge_order.is_reachable] = -np.inf

        self._tables = {}
        for length in set(map(len, ids)):
            pieces = [piece for piece in ids if len(piece) == length]
            code_points = np.frombuffer(
                "".join(pieces).encode("utf-32-le"), "<u4"
            ).reshape(-1, length)
            keys = np.zeros(len(pieces), np.uint64)
            for characters in code_points.T:
                keys = keys * _HASH_FACTOR + characters
            order = np.argsort(keys)
            self._tables[length] = (
                keys[order],
                code_points[order],
                np.array([ids[piece] for piece in pieces])[order],
            )

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the piece lattice, indexed by [end position, word, length - 1]. OOV characters get the unknown id."""
        n_words, width = words.shape
        lattice = np.full(
            (width, n_words, min(width, self._longest)), NO_PIECE, np.int32
        )
        lattice[:, :, 0] = self._unknown_id
        hashes = np.zeros((n_words, width + 1), np.uint64)
        for length in range(1, lattice.shape[2] + 1):
            hashes = hashes[:, :-1] * _HASH_FACTOR + words[:, length - 1 :]
            if length in self._tables:
                keys, code_points, ids = self._tables[length]
                indices, found = _search_sorted_keys(keys, hashes)
                (rows, starts), indices = np.nonzero(found), indices[found]
                is_match = (
                    words[rows[:, None], starts[:, None] + np.arange(length)]
                    == code_points[indices]
                ).all(axis=1)
                lattice[starts[is_match] + length - 1, rows[is_match], length - 1] = (
                    ids[indices[is_match]]
                )
        return lattice

    def segment(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the id of the best-path piece ending at each position of a code point matrix, or ``NO_PIECE``.

        Padding beyond ``lengths[i]`` in row i is ignored.
        """
        lattice = self._lattice(words)
        rows = np.arange(len(words))
        shape = len(words), words.shape[1] + 1
        best_scores = np.zeros(shape)
        last_piece = np.full(shape, self._unknown_id, np.int32)
        backpointers = np.zeros(shape, np.int32)
        for end in range(1, shape[1]):
            start = max(0, end - self._longest)
            pieces = lattice[end - 1, :, end - start - 1 :: -1]
            path_scores = best_scores[:, start:end] + self._scores[pieces]
            if self._merge_order:
                prev_pieces = last_piece[:, start:end]
                to_check = (
                    (path_scores > -np.inf)
                    & (prev_pieces != self._unknown_id)
                    & (pieces != self._unknown_id)
                )
                path_scores[to_check] += np.where(
                    self._merge_order.stay_apart(
                        prev_pieces[to_check], pieces[to_check]
                    ),
                    0,
                    -np.inf,
                )
            best_idx = path_scores.argmax(axis=1)
            best_scores[:, end], last_piece[:, end], backpointers[:, end] = (
                path_scores[rows, best_idx],
                pieces[rows, best_idx],
                start + best_idx,
            )

        best_path = np.full(shape, NO_PIECE, np.int32)
        ends = lengths
        while ends.any():
            best_path[rows, ends] = last_piece[rows, ends]
            ends = backpointers[rows, ends]
        return best_path[:, 1:]
