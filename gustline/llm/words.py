"""Vectorized word tokenization and hashing for batches of texts.

A word is a run of letters, marks and digits, compared in lower case. In scripts that are written
without spaces, each character is a word.
"""

from __future__ import annotations

import codecs
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from gustline.llm.arrays import (
    CHUNK_BYTES,
    RollingHash,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Code point ranges (end exclusive): Thai and Lao, Myanmar, Khmer, kana, and ideographs.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)


@dataclass(frozen=True)
class TokenizedWords:
    """The words of a batch of texts, in order. Positions index code points in the joined texts."""

    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    # The words of text `i` span indices `offsets[i]` to `offsets[i + 1]` (exclusive).
    offsets: np.ndarray

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every `width`-word shingle within a single text."""
        count = max(len(self.hashes) - width + 1, 0)
        hashes = self.hashes[:count]
        for shift in range(1, width):
            hashes = hashes * 0x100000001B3 + self.hashes[shift : shift + count]
        start_indices = concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )
        return start_indices, mix64(hashes[start_indices])

    def phrase(self, start_index: int, width: int) -> str:
        """Return `width` words starting at `start_index`, joined by single spaces."""
        code_points = self.folded[
            self.starts[start_index] : self.ends[start_index + width - 1]
        ]
        return " ".join(
            code_points.tobytes().decode("utf-32-le").replace("\0", " ").split()
        )


class WordTokenizer:
    """Splits texts into `TokenizedWords`. Reuse one instance per task; it caches lookup tables."""

    def __init__(self) -> None:
        self._hash = RollingHash()
        self._folding = np.zeros(0, np.uint32)

    def read(self, texts: pa.Array) -> TokenizedWords:
        return self._split(texts.to_pylist())

    def read_in_parts(
        self, texts: pa.Array, overlap: int = 0
    ) -> Iterator[TokenizedWords]:
        """Like `read`, but yield a single long text in chunks of about `CHUNK_BYTES` or one word.

        Each chunk begins with the last `overlap` words of the previous one. Its `text_starts` are
        shifted so that subtracting the start from a position gives an offset into the full text.
        """
        data, _ = flatten_bytes(texts)
        if len(texts) != 1 or len(data) <= CHUNK_BYTES:
            yield self.read(texts)
            return
        decoder = codecs.getincrementaldecoder("utf-8")()
        text = ""
        char_offset = 0
        byte_offset = 0
        while byte_offset < len(data):
            size = max(CHUNK_BYTES, len(text))
            text = text + decoder.decode(
                data[byte_offset : byte_offset + size].tobytes()
            )
            byte_offset = byte_offset + size
            words = self._split([text], goes_on=byte_offset < len(data))
            yield replace(words, text_starts=words.text_starts - char_offset)
            num_consumed = len(words.starts) - overlap
            resume_at = (
                int(words.ends[num_consumed - 1] - words.text_starts[0])
                if num_consumed > 0
                else 0
            )
            text = text[resume_at:]
            char_offset = char_offset + resume_at

    def _split(self, strings: list[str], goes_on: bool = False) -> TokenizedWords:
        """Tokenize `strings`. If `goes_on` is set, drop the last word, as it may be truncated."""
        text_starts = lengths_to_offsets([len(text) + 1 for text in strings]) + 1
        joined = " ".join(["", *strings, ""]).encode("utf-32-le")
        folded = self._fold(np.frombuffer(joined, np.uint32))
        is_word_char = folded != 0
        is_boundary = is_word_char[1:] != is_word_char[:-1]
        if folded.max() >= UNSPACED_SCRIPT_RANGES[0][0]:
            is_unspaced = (
                np.searchsorted(np.ravel(UNSPACED_SCRIPT_RANGES), folded, "right") % 2
                == 1
            )
            is_boundary |= is_unspaced[1:] | is_unspaced[:-1]
        boundaries = np.flatnonzero(is_boundary) + 1
        complete = slice(-1 if goes_on else None)
        starts = boundaries[is_word_char[boundaries]][complete]
        ends = boundaries[is_word_char[boundaries - 1]][complete]
        self._hash.load(folded)
        hashes = self._hash.between(starts, ends)
        offsets = np.searchsorted(starts, text_starts)
        return TokenizedWords(folded, text_starts, starts, ends, hashes, offsets)

    def prefix_hashes(self, words: TokenizedWords, length: int) -> np.ndarray:
        """Hash the first `length` characters of each word. `words` must be the latest result."""
        return mix64(
            self._hash.between(
                words.starts, np.minimum(words.ends, words.starts + length)
            )
        )

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        """Lowercase word characters and map all other characters to zero."""
        new_chars = map(
            chr, range(len(self._folding), int(code_points.max(initial=0)) + 1)
        )
        new_entries = [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in new_chars
        ]
        if new_entries:
            self._folding = np.concatenate(
                [self._folding, np.array(new_entries, np.uint32)]
            )
        return self._folding.take(code_points)
