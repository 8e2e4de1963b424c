"""SentencePiece model loading, and utilities that depend only on the model's vocabulary."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.arrays import flatten_bytes, lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
# Sentinel rank for a pair that is never merged.
MAX_RANK = (1 << 24) - 1
# In a unigram model, an out-of-vocabulary character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0

# (symbol length, highest rank merged before this stage, rank of the merge that ends the stage)
MergeStage = tuple[int, int, int]

# Field numbers and enum values of the model file, from sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_SPACES = 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary.

    `pieces` maps each normal piece, with space markers replaced by spaces, to its id and score.
    `byte_ids` are the byte-fallback ids for out-of-vocabulary characters. If `merges` is true (BPE),
    scores are merge priorities; otherwise (unigram) they are log-probabilities.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    size: int
    merges: bool
    dummy_prefix: bool = True

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a lossless BPE or unigram model, i.e. one with byte fallback and no normalization.

        If `path` is omitted, the default model is loaded from the TOKENIZER_DIR directory.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a model's path, or set TOKENIZER_DIR to find {DEFAULT_MODEL}"
            )
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            fields = list(_fields(file.read()))
        trainer, normalizer = (
            dict(_fields(dict(fields)[key])) for key in (_TRAINER, _NORMALIZER)
        )
        raw_pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        piece_types = [piece.get(_TYPE, _NORMAL) for piece in raw_pieces]
        byte_ids = tuple(
            token_id
            for token_id, piece_type in enumerate(piece_types)
            if piece_type == _BYTE
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        normalizes_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _REMOVE_SPACES, True
        )
        has_unsupported_options = _USER_DEFINED in piece_types or trainer.get(
            _SPACE_AS_SUFFIX
        )
        if (
            normalizes_text
            or has_unsupported_options
            or len(byte_ids) != 256
            or model_type not in (_UNIGRAM, _BPE)
        ):
            raise ValueError(
                "only lossless BPE and unigram models without own symbols are read"
            )
        pieces = {
            piece[_TEXT]
            .decode()
            .replace(SPACE_MARKER, " "): (
                token_id,
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
            )
            for token_id, (piece, piece_type) in enumerate(zip(raw_pieces, piece_types))
            if piece_type == _NORMAL
        }
        dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, True))
        return cls(pieces, byte_ids, len(raw_pieces), model_type == _BPE, dummy_prefix)

    def unknown_score(self) -> float:
        return (
            min((score for _, score in self.pieces.values()), default=0.0)
            - _UNKNOWN_PENALTY
        )

    def ranks(self) -> dict[str, int]:
        """Return each piece's merge rank, starting at 1. Equal scores share a rank."""
        scores = sorted({score for _, score in self.pieces.values()}, reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores, 1)}
        return {
            piece: rank_by_score[score] for piece, (_, score) in self.pieces.items()
        }


def compute_merge_history(
    piece: str, ranks: dict[str, int]
) -> tuple[list[MergeStage], list[MergeStage]] | None:
    """Return the merge stages of the first and last symbols of `piece`, or None if BPE cannot build it."""
    symbols = list(piece)
    highest_rank = 0
    heads = []
    tails = []
    while True:
        pairs = (left + right for left, right in zip(symbols, symbols[1:]))
        candidates = (
            (ranks.get(pair, MAX_RANK), pos) for pos, pair in enumerate(pairs)
        )
        rank, pos = min(candidates, default=(MAX_RANK, 0))
        for stages, length in ((heads, len(symbols[0])), (tails, len(symbols[-1]))):
            # As long as ranks do not decrease, merges elsewhere in the piece only extend the stage.
            extends_stage = stages and stages[-1][0] == length and rank >= highest_rank
            stages.append(
                (length, stages.pop()[1] if extends_stage else highest_rank, rank)
            )
        if rank == MAX_RANK:
            return (heads, tails) if len(symbols) == 1 else None
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        highest_rank = max(highest_rank, rank)


class PreTokenizer:
    """Splits texts into words between bytes that are never adjacent in a piece, so no piece is split."""

    def __init__(self, model: PieceModel):
        self._dummy_prefix = model.dummy_prefix
        data, offsets = flatten_bytes(pa.array(list(model.pieces), pa.string()))
        is_unsplittable = np.zeros(1 << 16, bool)
        is_unsplittable[np.delete(_encode_byte_pairs(data), offsets[1:-1] - 1)] = True
        is_unsplittable.reshape(256, 256)[:, 0x80:0xC0] = True
        self._parts = ~is_unsplittable

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as a flat array, and each text's offset into that array."""
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        if self._dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        data, text_offsets = flatten_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1 : len(data)] = self._parts[_encode_byte_pairs(data)]
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return words, np.searchsorted(starts, text_offsets)


class Detokenizer:
    """Decodes token ids to text. Control, null and out-of-range ids are skipped."""

    def __init__(self, model: PieceModel):
        token_bytes = [b""] * (model.size + 1)
        for piece, (token_id, _) in model.pieces.items():
            token_bytes[token_id] = piece.encode()
        for byte_value, token_id in enumerate(model.byte_ids):
            token_bytes[token_id] = bytes([byte_value])
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._prefix = b" " if model.dummy_prefix else b""

    def spell(self, sequences: pa.ListArray) -> list[str]:
        ids = sequences.flatten().fill_null(-1).to_numpy().astype(np.int64)
        empty_id = len(self._spellings) - 1
        ids = np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
        flat_bytes, token_offsets = flatten_bytes(self._spellings.take(ids))
        token_counts = sequences.value_lengths().fill_null(0).to_numpy()
        data = flat_bytes.tobytes()
        text_offsets = token_offsets[lengths_to_offsets(token_counts)].tolist()
        raw_texts = (
            data[start:end] for start, end in zip(text_offsets, text_offsets[1:])
        )
        return [
            text.removeprefix(self._prefix).decode(errors="replace")
            for text in raw_texts
        ]


def _encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (4 if wire_type == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
        if message[pos - 1] < 0x80:
            return value, pos
