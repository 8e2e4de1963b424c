"""Viterbi encoding for words too long for the Spark fold, which copies its state at every step."""

from __future__ import annotations

from array import array
from collections import deque
from functools import lru_cache

from gustline.llm.piece_model import MAX_RANK, PieceModel

_PAIR_CACHE_SIZE = 1 << 16


class LongWordEncoder:
    """Encodes a word in one pass, keeping recent states and a two-byte backpointer per character."""

    def __init__(self, model: PieceModel):
        self._model, self._ranks = model, model.ranks()
        self._longest = max(map(len, model.pieces), default=1)
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merges_leave)

    def encode(self, word: str) -> list[int]:
        lengths = (
            self._allowed_sizes(word)
            if self._model.merges
            else self._likeliest_sizes(word)
        )
        reversed_ids, end = [], len(word)
        while end:
            piece, end = word[end - lengths[end] : end], end - lengths[end]
            if piece in self._model.pieces:
                reversed_ids.append(self._model.pieces[piece][0])
            else:
                reversed_ids += [
                    self._model.byte_ids[byte] for byte in reversed(piece.encode())
                ]
        return reversed_ids[::-1]

    def _allowed_sizes(self, word: str) -> array:
        """Return the length of the last piece in each prefix's unique BPE segmentation."""
        lengths = array("H", [0])

        def is_valid_piece(start: int, end: int) -> bool:
            if (piece := word[start:end]) not in self._ranks:
                return False
            return self._stay_apart(word[start - lengths[start] : start], piece)

        for end in range(1, len(word) + 1):
            starts = range(max(end - self._longest, 0), end - 1)
            lengths.append(
                next((end - start for start in starts if is_valid_piece(start, end)), 1)
            )
        return lengths

    def _merges_leave(self, previous: str, piece: str) -> bool:
        """Return whether applying BPE to two concatenated pieces yields the same two pieces."""
        symbols = list(previous + piece)
        while len(symbols) > 1:
            pairs = enumerate(zip(symbols, symbols[1:]))
            rank, pos = min(
                (self._ranks.get(a + b, MAX_RANK), pos) for pos, (a, b) in pairs
            )
            if rank == MAX_RANK:
                break
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([previous, piece] if previous else [piece])

    def _likeliest_sizes(self, word: str) -> array:
        """Return the length of the last piece on each prefix's best path, the longest on a tie."""
        pieces = self._model.pieces
        unknown = (None, self._model.unknown_score())
        lengths = array("H", [0])
        best_scores = deque([0.0], self._longest)
        for end in range(1, len(word) + 1):
            score, length = max(
                (
                    best_scores[-length]
                    + pieces.get(word[end - length : end], unknown)[1],
                    length,
                )
                for length in range(1, len(best_scores) + 1)
                if length == 1 or word[end - length : end] in pieces
            )
            lengths.append(length)
            best_scores.append(score)
        return lengths
