"""Exact counts of the frequent phrases in a corpus, without materializing the text of rare ones.

Texts are stored as segments of bounded size. Prefix hashes over a segment's words give a Rabin-Karp
fingerprint for each of its n-grams. Each distinct n-gram is shuffled as a fingerprint, a count and
a pointer to one occurrence, so even a very common phrase sends only one entry per segment. Pointers
whose fingerprints reach the threshold are sent back to their segments and resolved to text. Those
phrases are shuffled to their shards and recounted by text, which resolves fingerprint collisions.
All three shuffles move compressed runs of entries, so rare phrases never become Spark rows.

The number of shards grows with the corpus, so a segment's run per shard would shrink to one entry.
Above `DIRECT_SHARDS`, shards are therefore split into subshards and aggregated in two levels. An
intermediate aggregator (a relay) sums the counts of one group of segments for one shard, forwards
them to the subshards, and routes the results back to the segments.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    Batches,
    Columns,
    RollingHash,
    arrow_schema,
    to_byte_strings,
    flatten_bytes,
    map_batches,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    record_batch,
)
from gustline.llm.tables import MAX_TASKS, deal, sanitize_text
from gustline.sources.folders import materialize

SEGMENT_BYTES = 6 << 20
# Number of fingerprint bits that are shuffled. The shard id implies the leading bits, so the
# effective fingerprint size grows with the corpus. Fewer bits would mean more phrases to resolve,
# but the same counts.
FINGERPRINT_BITS = 24
# Relays use some bits to select a subshard, so they receive as many as a run can hold.
_RELAY_FINGERPRINT_BITS = 32
DIRECT_SHARDS = 8192
_SEGMENTS_PER_SHARD = 2
_PASSAGE_BYTES = 64

# Normalization lowercases A-Z and separates words with spaces and clauses with newlines.
_CLAUSE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_CLAUSE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(_CLAUSE_DELIMITERS),
)

# A passage is a whole text or a slice of a long one. Phrases start in its first `own` bytes; the
# rest is a few words of overlap with the next passage, needed to complete those phrases.
_PASSAGES_SCHEMA = pa.schema(
    {"lang": pa.string(), "text": pa.large_binary(), "own": pa.int64()}
)
_RUNS_SCHEMA = "shard int, width int, segment bigint, entries binary"
_POINTERS_SCHEMA = "asked bigint, shard int, width int, entries binary"
_RESOLVED_PHRASES_SCHEMA = "shard int, phrases binary"
_PHRASES_SCHEMA = "lang string, phrase string, width int, count bigint"


def find_frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return `lang`, `phrase`, `width` (in words) and `count` where `count` >= `min_count`.

    Each `text` is split into clauses on punctuation and line breaks, then into words on spaces and
    tabs. A phrase is up to `max_words` consecutive words of one clause, with A-Z lowercased; its
    occurrences may overlap. The empty phrase is counted once per word. A null `lang` becomes `und`.
    """
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    ).alias("lang")
    segments = materialize(
        map_batches(
            docs.select(lang, sanitize_text()),
            lambda batches: _build_segments(batches, segment_bytes, max_words),
            "bytes bigint, passages binary",
        ).withColumn("segment", F.monotonically_increasing_id())
    )
    num_segments, total_bytes = segments.agg(F.count("*"), F.sum("bytes")).first()
    min_tasks = min(num_segments, docs.sparkSession.sparkContext.defaultParallelism)
    target_tasks = max(
        math.ceil((total_bytes or 0) / (_SEGMENTS_PER_SHARD * segment_bytes)),
        min_tasks,
        1,
    )
    num_shards, num_subshards = _plan_shard_layout(target_tasks)
    num_bits = FINGERPRINT_BITS if num_subshards == 1 else _RELAY_FINGERPRINT_BITS
    runs = map_batches(
        segments,
        lambda batches: _runs(batches, max_words, num_shards, num_bits),
        _RUNS_SCHEMA,
    )
    if num_subshards == 1:
        pointers = _find_frequent_pointers(runs, num_shards, min_count)
    else:
        pointers = _find_frequent_pointers_via_relays(
            runs, num_shards, num_subshards, max_words, min_count
        )

    resolved_schema, phrases_schema = map(
        arrow_schema, (_RESOLVED_PHRASES_SCHEMA, _PHRASES_SCHEMA)
    )

    def resolve_segment(segment_table: pa.Table, requests: pa.Table) -> pa.Table:
        return _table(
            _resolve_phrases(
                segment_table, requests, num_shards, num_subshards, phrases_schema
            ),
            resolved_schema,
        )

    def verify_counts(resolved_phrases: pa.Table) -> pa.Table:
        # A segment group has only partial counts, so it cannot apply the threshold.
        return _count_by_text(
            resolved_phrases, min_count if num_subshards == 1 else 1, phrases_schema
        )

    num_partitions = min(max(num_segments, 1), MAX_TASKS)
    resolved = (
        segments.repartition(num_partitions, "segment")
        .groupBy("segment")
        .cogroup(pointers.repartition(num_partitions, "asked").groupBy("asked"))
        .applyInArrow(resolve_segment, _RESOLVED_PHRASES_SCHEMA)
    )
    by_shard = deal(resolved, "shard", num_shards * num_subshards).groupBy("shard")
    verified = by_shard.applyInArrow(verify_counts, _PHRASES_SCHEMA)
    phrase_counts = verified.groupBy("lang", "phrase", "width").agg(
        F.sum("count").alias("count")
    )
    return phrase_counts.filter(F.col("count") >= min_count)


def _plan_shard_layout(wanted: int) -> tuple[int, int]:
    """Return the number of shards and of subshards per shard for a target of `wanted` tasks."""
    num_subshards = 1 if wanted <= DIRECT_SHARDS else math.ceil(math.sqrt(wanted))
    return math.ceil(wanted / num_subshards), num_subshards


def _find_frequent_pointers(
    runs: DataFrame, num_shards: int, min_count: int
) -> DataFrame:
    """Return each run's pointers and counts for fingerprints that are frequent across all runs."""
    schema = arrow_schema(_POINTERS_SCHEMA)

    def select_frequent(shard_runs: pa.Table) -> pa.Table:
        merged = _MergedCounts(shard_runs)
        return _table(merged.pointers_to(merged.totals >= min_count), schema)

    return (
        deal(runs, "shard", num_shards)
        .groupBy("shard", "width")
        .applyInArrow(select_frequent, _POINTERS_SCHEMA)
    )


def _find_frequent_pointers_via_relays(
    runs: DataFrame, num_shards: int, num_subshards: int, max_words: int, min_count: int
) -> DataFrame:
    """Find frequent pointers with two-level aggregation, using `num_subshards` segment groups.

    Subshards treat each relay as if it were a segment.
    """
    runs_schema = arrow_schema(_RUNS_SCHEMA)
    pointers_schema = arrow_schema(_POINTERS_SCHEMA)
    num_bits = FINGERPRINT_BITS

    def merge_runs(relay_runs: pa.Table) -> pa.Table:
        return _table(
            _build_relay_runs(relay_runs, num_subshards, num_bits, min_count),
            runs_schema,
        )

    def lookup_pointers(relay_runs: pa.Table, requests: pa.Table) -> pa.Table:
        indices = [_unpack(run.as_py(), 2)[0] for run in requests["entries"]]
        return _table(
            (
                _MergedCounts(relay_runs).pointers_to(np.concatenate(indices))
                if indices
                else []
            ),
            pointers_schema,
        )

    segment_group = F.pmod(F.hash("segment"), F.lit(num_subshards))
    num_relays = num_shards * num_subshards * max_words
    relay_id = (
        (F.col("width") - 1) * num_subshards + segment_group
    ) * num_shards + F.col("shard")
    by_relay = deal(runs.withColumn("relay", relay_id), "relay", num_relays).groupBy(
        "relay"
    )
    frequent = _find_frequent_pointers(
        by_relay.applyInArrow(merge_runs, _RUNS_SCHEMA),
        num_shards * num_subshards,
        min_count,
    )
    relay_requests = deal(
        frequent.select(F.col("asked").cast("int"), "entries"), "asked", num_relays
    )
    return by_relay.cogroup(relay_requests.groupBy("asked")).applyInArrow(
        lookup_pointers, _POINTERS_SCHEMA
    )


class _MergedCounts:
    """Merged runs of one shard and width: sorted distinct fingerprints (`prints`) and `totals`."""

    def __init__(self, runs: pa.Table):
        self._runs = runs
        self._entries = [_unpack(run.as_py(), 3) for run in runs["entries"]]
        self._prints = np.concatenate(
            [np.cumsum(run[0], dtype=np.uint32) for run in self._entries]
        )
        counts = np.concatenate([counts for _, _, counts in self._entries])
        merged = np.sort(self._prints.astype(np.uint64) << 32 | counts)
        group_starts = np.flatnonzero(
            np.diff((merged >> 32).astype(np.int64), prepend=-1)
        )
        self.prints = merged[group_starts] >> 32
        self.totals = np.add.reduceat(merged & 0xFFFFFFFF, group_starts)

    def pointers_to(self, selection: np.ndarray) -> Iterator[Columns]:
        """Yield each run's pointers and counts for the fingerprints in `prints[selection]`."""
        entries = self._entries
        offsets = lengths_to_offsets([run.shape[1] for run in self._entries])
        is_selected = np.array(
            pc.is_in(self._prints, pa.array(self.prints[selection], pa.uint32()))
        )
        matched_runs = np.flatnonzero(np.logical_or.reduceat(is_selected, offsets[:-1]))
        key_columns = (
            self._runs[name].to_numpy()[matched_runs]
            for name in ("segment", "shard", "width")
        )
        yield *key_columns, [
            _pack(*entries[i][1:, is_selected[offsets[i] : offsets[i + 1]]])
            for i in matched_runs
        ]


class _Segment:
    """A deserialized segment, split into words. A pointer is an index into `words`."""

    def __init__(self, serialized: bytes):
        passages = _deserialize_batch(serialized, _PASSAGES_SCHEMA)
        text, offsets = flatten_bytes(passages["text"])
        is_clause_end = text == ord("\n")
        in_word = (text != ord(" ")) & ~is_clause_end
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = word_bounds[0::2]
        lengths = word_bounds[1::2] - word_bounds[0::2]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(text[in_word]),
        ]
        self.words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

        words_per_passage = np.diff(np.searchsorted(starts, offsets))
        langs = passages["lang"].dictionary_encode()
        self.lang_names = langs.dictionary
        self.langs = np.repeat(langs.indices.to_numpy(), words_per_passage)
        clause_ends = np.searchsorted(starts, np.flatnonzero(is_clause_end))
        remaining_words = np.repeat(
            clause_ends, np.diff(clause_ends, prepend=0)
        ) - np.arange(len(starts))
        can_start_phrase = starts < np.repeat(
            offsets[:-1] + passages["own"].to_numpy(), words_per_passage
        )
        # Maximum width of a phrase starting at each word.
        self.room = (remaining_words * can_start_phrase).astype(np.int32)

    def symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a collision-free, segment-local id and a hash for each (word, language) pair."""
        encoded = self.words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        hashes = (
            _hashes(encoded.dictionary)[word_ids]
            ^ mix64(_hashes(self.lang_names))[self.langs]
        )
        return word_ids.astype(np.int64) * len(self.lang_names) + self.langs, hashes

    def phrases(self, pointers: np.ndarray, widths: np.ndarray) -> pa.Array:
        words = self.words.take(concat_ranges(pointers, widths))
        word_lists = pa.LargeListArray.from_arrays(lengths_to_offsets(widths), words)
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def _build_segments(
    batches: Batches, segment_bytes: int, max_words: int
) -> Iterator[Columns]:
    def serialize(passages: list[tuple]) -> bytes:
        return _serialize_batch(list(zip(*passages)), _PASSAGES_SCHEMA)

    buffer, size = [], 0
    for passage in _split_passages(batches, max(segment_bytes // 8, 1), max_words):
        buffer.append(passage)
        size += len(passage[1]) + _PASSAGE_BYTES
        if size >= segment_bytes:
            yield [size], [serialize(buffer)]
            buffer, size = [], 0
    if buffer:
        yield [size], [serialize(buffer)]


def _split_passages(
    batches: Batches, size: int, max_words: int
) -> Iterator[tuple[str, bytes, int]]:
    """Normalize texts and split them at word boundaries into passages of about `size` bytes."""
    overlap_pattern = re.compile(rb"([^ \n]*+)(?: ++[^ \n]++){0,%d}" % (max_words - 1))
    for batch in batches:
        for lang, text in zip(
            batch["lang"].to_pylist(), to_byte_strings(batch["text"])
        ):
            text = text.translate(_NORMALIZATION_TABLE)
            start = 0
            while start < len(text):
                match = overlap_pattern.match(text, start + size)
                yield lang, text[start : match.end()] + b"\n", match.end(1) - start
                start = match.end(1)


def _runs(
    batches: Batches, max_words: int, num_shards: int, num_bits: int
) -> Iterator[Columns]:
    """Yield one sorted run of distinct phrase entries per segment, width and shard."""
    for batch in batches:
        for segment_id, serialized in zip(
            batch["segment"].to_pylist(), batch["passages"]
        ):
            for width, *entries in _count_segment_phrases(
                serialized.as_py(), max_words
            ):
                shard_ids, runs = _partition_by_shard(*entries, num_shards, num_bits)
                yield shard_ids, [width] * len(runs), [segment_id] * len(runs), runs


def _build_relay_runs(
    runs: pa.Table, num_subshards: int, num_bits: int, min_count: int
) -> Iterator[Columns]:
    """Merge a relay's runs into one run per subshard, whose pointers index the merged counts."""
    shard, width, relay = (
        runs[name][0].as_py() for name in ("shard", "width", "relay")
    )
    merged = _MergedCounts(runs)
    # Cap counts at the threshold: higher values do not affect the result and could overflow an entry.
    indices = np.arange(len(merged.prints))
    counts = np.minimum(merged.totals, max(min_count, 1))
    subshard_ids, subshard_runs = _partition_by_shard(
        merged.prints << (64 - _RELAY_FINGERPRINT_BITS),
        indices,
        counts,
        num_subshards,
        num_bits,
    )
    yield shard * num_subshards + subshard_ids, [width] * len(subshard_runs), [
        relay
    ] * len(subshard_runs), subshard_runs


def _partition_by_shard(
    fingerprints: np.ndarray,
    pointers: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
    num_bits: int,
) -> tuple[np.ndarray, list[bytes]]:
    """Range-partition sorted `fingerprints`, returning the non-empty shards and a run for each."""
    shard_ids = ((fingerprints >> 32) * num_shards) >> 32
    # Keep the bits that follow those used to select the shard.
    suffixes = (fingerprints * num_shards) >> (64 - num_bits)
    offsets = np.flatnonzero(np.diff(shard_ids.astype(np.int64), prepend=-1, append=-1))
    return shard_ids[offsets[:-1]], [
        _pack(
            np.diff(suffixes[start:end], prepend=np.uint64(0)),
            pointers[start:end],
            counts[start:end],
        )
        for start, end in pairwise(offsets)
    ]


def _count_segment_phrases(serialized: bytes, max_words: int) -> Iterator[tuple]:
    """Yield each width with the segment's sorted fingerprints and a pointer and count for each."""
    segment = _Segment(serialized)
    rolling_hash = RollingHash()
    (symbols, hashes), max_widths = segment.symbols(), segment.room
    rolling_hash.load(hashes)
    del segment, hashes
    for width in range(1, min(max_words, max_widths.max(initial=0)) + 1):
        pointers = np.flatnonzero(max_widths >= width)
        fingerprints = rolling_hash.between(pointers, pointers + width)
        order = np.argsort(fingerprints)
        fingerprints = fingerprints[order]
        pointers = pointers[order]
        # Guard against hash collisions: merge adjacent occurrences only if their words also match.
        duplicates = np.flatnonzero(fingerprints[1:] == fingerprints[:-1])
        for offset in range(width):
            duplicates = duplicates[
                symbols[pointers[duplicates] + offset]
                == symbols[pointers[duplicates + 1] + offset]
            ]
        group_starts = np.delete(np.arange(len(fingerprints)), duplicates + 1)
        yield width, fingerprints[group_starts], pointers[group_starts], np.diff(
            group_starts, append=len(fingerprints)
        )


def _resolve_phrases(
    segment_table: pa.Table,
    requests: pa.Table,
    num_shards: int,
    num_groups: int,
    schema: pa.Schema,
) -> Iterator[Columns]:
    """Yield the phrases that each shard requested from a segment, with their counts in it.

    The segment's word count per language is sent to one arbitrary shard as the empty phrase.
    Each segment group has its own set of shards, which keeps the load balanced across tasks.
    """
    serialized = segment_table["passages"][0].as_py()
    segment = _Segment(serialized)
    lang_names = segment.lang_names
    word_counts = np.bincount(
        segment.langs[segment.room > 0], minlength=len(lang_names)
    )
    totals = _serialize_batch(
        [lang_names, [""] * len(lang_names), [0] * len(lang_names), word_counts], schema
    )
    bucket = xxhash.xxh3_64_intdigest(
        segment_table["segment"][0].as_py().to_bytes(8)
    ) % (num_groups * num_shards)
    yield [bucket], [totals]
    for shard, runs in groupby(
        requests.sort_by("shard").to_pylist(), itemgetter("shard")
    ):
        entries_by_width = {run["width"]: _unpack(run["entries"], 2) for run in runs}
        pointers, counts = np.hstack(list(entries_by_width.values()))
        widths = np.repeat(
            list(entries_by_width),
            [entries.shape[1] for entries in entries_by_width.values()],
        )
        langs = lang_names.take(segment.langs[pointers])
        phrases = segment.phrases(pointers, widths)
        resolved = _serialize_batch([langs, phrases, widths, counts], schema)
        yield [bucket // num_shards * num_shards + shard], [resolved]


def _count_by_text(
    resolved_phrases: pa.Table, min_count: int, schema: pa.Schema
) -> pa.Table:
    """Return a shard's frequent phrases and its partial count of the empty phrase."""
    batches = [
        _deserialize_batch(run.as_py(), schema) for run in resolved_phrases["phrases"]
    ]
    grouped = pa.Table.from_batches(batches).group_by(
        schema.names[:-1], use_threads=False
    )
    totals = grouped.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "count"}
    )
    return totals.filter((pc.field("count") >= min_count) | (pc.field("width") == 0))


def _serialize_batch(columns: Columns, schema: pa.Schema) -> bytes:
    return zstandard.compress(record_batch(columns, schema).serialize())


def _deserialize_batch(serialized: bytes, schema: pa.Schema) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(
        pa.py_buffer(zstandard.decompress(serialized)), schema
    )


def _table(chunks: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    table = pa.Table.from_batches(
        [record_batch(chunk, schema) for chunk in chunks], schema
    )
    pa.default_memory_pool().release_unused()
    return table


def _hashes(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_byte_strings(strings)), np.uint64
    )


def _pack(*columns: np.ndarray) -> bytes:
    """Compress columns of 32-bit integers, split into byte planes so small values compress well."""
    values = np.stack(columns, dtype="<u4", casting="unsafe")
    planes = values.view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        columns, 4, -1
    )
    return planes.transpose(0, 2, 1).copy().view("<u4")[:, :, 0]
