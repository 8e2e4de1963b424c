"""Exact substring deduplication using a distributed suffix sort.

A window is a substring of the minimum length that counts as a duplicate. Sorting one suffix per
window would shuffle the corpus hundreds of times, so suffixes start only at anchors (minimizers):
the substring of each window with the smallest hash. Equal windows have equal anchors, and adjacent
windows usually share one. Each suffix extends to the end of its last window and carries its left
context back to the start of its first window, so the result is exact.

Tasks sort their suffixes and send front-coded runs to each anchor's shard. Shards merge the runs
and detect duplicates from the longest common prefix (LCP) of adjacent suffixes. When there are so
many shards that a local sort would yield only a few suffixes for each, the runs are shuffled in
two stages, through intermediate relay partitions.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    Batches,
    Columns,
    RollingHash,
    to_byte_strings,
    iter_chunks,
    flatten_bytes,
    map_batches,
    concat_ranges,
)
from gustline.llm.bloom import BloomFilter
from gustline.llm.suffix_runs import (
    RunEntry,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
    pack_run,
    split_run,
)
from gustline.llm.tables import deal, select_texts_with_id, count_text_bytes
from gustline.sources.folders import materialize

# Target bytes of text per shard. The suffixes take about 3.5 times as much space.
SHARD_BYTES = 8 << 20
# Maximum shard count for a single-stage shuffle. Relays shuffle every suffix a second time.
MAX_DIRECT_SHARDS = 8192
# An anchor is hot if it has at least HOT_SURROUNDINGS distinct contexts in a document sample.
SAMPLE_FRACTION = 0.01
HOT_SURROUNDINGS = 12
MAX_HOT_ANCHORS = 1 << 17
# Shuffle schema: each row holds either a run of suffixes or spans already known to be duplicates.
RUNS_SCHEMA = "shard int, run binary, spans binary"

_SUFFIXES_PER_SORT = 100_000
_SPANS_PER_BATCH = 50_000
_SPANS_SCHEMA = "doc_id long, text_hash int, start long, end long"
_SPAN_ARRAY_SCHEMA = "array<struct<start long, end long>>"
_SLICE_WINDOWS = 1 << 18
# Bloom filter bits per text with duplicates, for a false positive rate under 1%.
_BLOOM_FILTER_BITS = 10

# (doc_id, text_hash, start byte, exclusive end byte)
Span = tuple[int, int, int, int]


@dataclass(frozen=True)
class ShardRouter:
    """Routes runs to `groups` groups of `width` consecutive shards, one run per group per sort.

    With a width of 1, each run goes directly to its shard. Otherwise it goes to one of the group's
    `width` relays, which merges its input and repartitions it across the group's shards. The
    fan-out of each sort or relay is then about sqrt(shards), which keeps runs long.
    """

    groups: int
    width: int = 1

    @classmethod
    def over(cls, num_shards: int) -> ShardRouter:
        width = 1 if num_shards <= MAX_DIRECT_SHARDS else math.isqrt(num_shards)
        return cls(math.ceil(num_shards / width), width)

    @property
    def shards(self) -> int:
        return self.groups * self.width

    def receivers(self, payloads: dict[int, bytes]) -> list[int]:
        """Return the target partition of each group's payload. Deterministic across task retries."""
        width = self.width
        return [
            group * width + zlib.crc32(payload) % width
            for group, payload in payloads.items()
        ]

    def exchange(self, runs: DataFrame) -> DataFrame:
        return deal(runs, "shard", self.shards).sortWithinPartitions("shard")


@dataclass
class AnchorSelector:
    """Selects the anchors where suffixes start, extending `hot` anchors to mitigate skew.

    A hot anchor, such as a line shared by many texts, is extended to the left for windows that have
    room there and to the right for the rest, so its windows are distributed across shards by
    context. The choice of hot anchors does not affect the result.
    """

    window: int
    hot: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    _hash: RollingHash = field(default_factory=RollingHash)

    @property
    def shortest(self) -> int:
        return max(self.window // 5, 1)

    def longer(self, size: int) -> int:
        return size + (self.window - size + 1) // 2

    def stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ranges of windows that share an anchor, as (first, last, anchor start, size, hash).

        `offsets` are the text boundaries in `data`. Windows never cross a boundary.
        """
        for start in range(0, len(data) - self.window + 1, _SLICE_WINDOWS):
            data_slice = data[start : start + _SLICE_WINDOWS + self.window - 1]
            self._hash.load(data_slice)
            boundaries = (
                offsets[(offsets > start) & (offsets < start + len(data_slice))] - start
            )
            first, last, anchor = self._smallest(boundaries)
            size = self.shortest
            while len(first):
                keys = self._hash.between(anchor, anchor + size)
                is_hot = np.isin(keys, self.hot) & (size < self.window)
                positions = (
                    values[~is_hot] + start for values in (first, last, anchor)
                )
                yield *positions, size, keys[~is_hot]
                step = self.longer(size) - size
                size = self.longer(size)
                first, last, anchor = _extend_anchor(
                    first[is_hot], last[is_hot], anchor[is_hot], step
                )

    def _smallest(
        self, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Pack the position into the low bits so that hash ties resolve to the leftmost position.
        minima = self._hash.sliding(self.shortest) & 0xFFFFFFFF00000000
        minima |= np.arange(len(minima), dtype=np.uint64)
        covered = 1
        needed = self.window - self.shortest + 1
        while covered < needed:
            step = min(covered, needed - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors = minima.astype(np.int32)
        mask_starts = np.maximum(boundaries - self.window + 1, 0)
        anchors[
            concat_ranges(
                mask_starts,
                np.maximum(np.minimum(boundaries, len(anchors)) - mask_starts, 0),
            )
        ] = -1
        first = np.flatnonzero(np.diff(anchors, prepend=-2))
        last = np.append(first[1:], len(anchors)) - 1
        is_valid = anchors[first] >= 0
        return (
            first[is_valid],
            last[is_valid],
            anchors[first[is_valid]].astype(np.int64),
        )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that occurs more than once.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` and the remaining bytes in `kept`,
    which is binary because a span can split a multi-byte character. All occurrences are removed,
    including the first and those within a single text. Null texts are treated as empty, duplicate
    rows match each other, and rows with a null id are dropped. Very long texts are processed in
    slices, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = select_texts_with_id(docs).withColumn("text_hash", F.hash("text"))
    spans = find_duplicate_spans(
        rows, AnchorSelector(window, hot_anchors(rows, window)), shard_bytes
    )
    spans_by_doc = spans.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return remove_spans(rows, materialize(spans_by_doc))


def remove_spans(rows: DataFrame, spans_by_doc: DataFrame) -> DataFrame:
    """Remove the `spans` from each text, shuffling only the texts that may have any.

    A Bloom filter prefilters the join input. Its size is capped, so the false positive rate rises
    beyond about 25 million texts with spans, and more unaffected texts reach the join.
    """
    join_keys = ["doc_id", "text_hash"]
    bloom_filter = BloomFilter.of(
        spans_by_doc.select(F.xxhash64(*join_keys).alias("hash")), _BLOOM_FILTER_BITS
    )
    may_have_spans = bloom_filter.may_hold(F.xxhash64(*join_keys))
    schema = f"doc_id long, n_bytes long, spans {_SPAN_ARRAY_SCHEMA}, kept binary"
    cleaned = map_batches(
        rows.filter(may_have_spans).join(spans_by_doc, join_keys, "left"),
        _remove_spans_from_batches,
        schema,
    )
    unchanged = rows.filter(~may_have_spans).select(
        "doc_id",
        F.octet_length("text"),
        F.array().cast(_SPAN_ARRAY_SCHEMA),
        F.col("text").cast("binary"),
    )
    return cleaned.union(unchanged)


def find_duplicate_spans(
    rows: DataFrame, selector: AnchorSelector, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans whose union is exactly the duplicated bytes."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_bytes = count_text_bytes(rows)
    router = ShardRouter.over(
        max(
            math.ceil(total_bytes / shard_bytes),
            min(num_partitions, total_bytes >> 16),
            1,
        )
    )
    window = selector.window
    min_anchor_size = selector.shortest
    runs = map_batches(
        rows, lambda batches: _sort_locally(batches, selector, router), RUNS_SCHEMA
    )
    if router.width > 1:
        runs = map_batches(
            router.exchange(runs),
            lambda batches: _merge_relay_runs(batches, router),
            RUNS_SCHEMA,
        )
    shuffled = router.exchange(runs)
    return map_batches(
        shuffled,
        lambda batches: _merge(batches, window, min_anchor_size),
        _SPANS_SCHEMA,
    )


def hot_anchors(
    rows: DataFrame, window: int, share: float = SAMPLE_FRACTION
) -> np.ndarray:
    """Find the hot anchors to extend from a sample, up to `MAX_HOT_ANCHORS` per anchor size."""
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    sample = materialize(rows.filter(is_sampled).select("text"))
    hot_hashes = np.zeros(0, np.uint64)
    size = AnchorSelector(window).shortest
    while size < window:
        selector = AnchorSelector(window, hot_hashes)
        top_anchors = (
            _hash_anchor_contexts(sample, selector, size)
            .groupBy("anchor")
            .agg(F.count_distinct("surrounding").alias("n"))
            .filter(F.col("n") >= HOT_SURROUNDINGS)
            .orderBy(F.desc("n"), "anchor")
            .limit(MAX_HOT_ANCHORS)
            .toArrow()
        )
        if not top_anchors.num_rows:
            break
        hot_hashes = np.concatenate(
            [hot_hashes, top_anchors["anchor"].to_numpy().view(np.uint64)]
        )
        size = selector.longer(size)
    return hot_hashes


def _hash_anchor_contexts(
    sample: DataFrame, selector: AnchorSelector, size: int
) -> DataFrame:
    def hash_contexts(batches: Batches) -> Iterator[Columns]:
        hasher = RollingHash()
        for chunk in iter_chunks(batches):
            data, offsets = flatten_bytes(chunk["text"])
            hasher.load(data)
            for first, last, _, anchor_size, keys in selector.stretches(data, offsets):
                if anchor_size == size:
                    context_hashes = hasher.between(first, last + selector.window)
                    yield keys.view(np.int64), context_hashes.view(np.int64)

    return map_batches(sample, hash_contexts, "anchor long, surrounding long")


def _extend_anchor(
    first: np.ndarray, last: np.ndarray, anchor: np.ndarray, step: int
) -> tuple[np.ndarray, ...]:
    """Split window ranges, extending the anchor `step` bytes left if it fits and right otherwise."""
    first = np.concatenate([first, np.maximum(first, anchor - step + 1)])
    last = np.concatenate([np.minimum(last, anchor - step), last])
    anchor = np.concatenate([anchor - step, anchor])
    return tuple(values[first <= last] for values in (first, last, anchor))


class _SuffixSorter:
    """Buffers and sorts a task's suffixes. Exact copies are known duplicates, so only one is sent."""

    def __init__(self, router: ShardRouter):
        self._routing = router
        self._compressor = zstandard.ZstdCompressor()
        self._origins: dict[tuple[int, bytes, bytes], tuple[int, int, int]] = {}
        self._spans: list[Span] = []

    def add(
        self, shard: int, suffix: bytes, before: bytes, origin: tuple[int, int, int]
    ) -> None:
        first_origin = self._origins.setdefault((shard, suffix, before), origin)
        if first_origin is not origin:
            for doc_id, text_hash, offset in (first_origin, origin):
                self._spans.append(
                    (doc_id, text_hash, offset - len(before), offset + len(suffix))
                )

    def is_full(self) -> bool:
        return len(self._origins) + len(self._spans) >= _SUFFIXES_PER_SORT

    def flush(self) -> Iterator[Columns]:
        router = self._routing
        suffixes_by_group = defaultdict(list)
        while self._origins:
            (shard, suffix, before), origin = self._origins.popitem()
            group, shard_offset = divmod(shard, router.width)
            suffixes_by_group[group].append((suffix, before, (*origin, shard_offset)))
        runs = {
            group: encode_run(suffixes, self._compressor)
            for group, suffixes in suffixes_by_group.items()
        }
        yield router.receivers(runs), list(runs.values()), [None] * len(runs)

        spans_by_group = defaultdict(list)
        for span in _merge_spans(self._spans):
            spans_by_group[span[0] % router.groups].append(span)
        self._spans = []
        packed_spans = {
            group: np.array(spans, np.int64).tobytes()
            for group, spans in spans_by_group.items()
        }
        yield router.receivers(packed_spans), [None] * len(packed_spans), list(
            packed_spans.values()
        )


def _sort_locally(
    batches: Batches, selector: AnchorSelector, router: ShardRouter
) -> Iterator[Columns]:
    sorter = _SuffixSorter(router)
    num_shards = router.shards
    for chunk in iter_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        text_hashes = chunk["text_hash"].to_numpy()
        text = data.tobytes()
        for first, last, anchor, _, keys in selector.stretches(data, offsets):
            doc_indices = np.searchsorted(offsets, anchor, "right") - 1
            doc_starts = offsets[doc_indices]
            origins = zip(
                doc_ids[doc_indices].tolist(),
                text_hashes[doc_indices].tolist(),
                (anchor - doc_starts).tolist(),
            )
            columns = (
                v.tolist()
                for v in (keys % num_shards, first, anchor, last + selector.window)
            )
            for shard, start, anchor_start, end, origin in zip(*columns, origins):
                sorter.add(
                    shard, text[anchor_start:end], text[start:anchor_start], origin
                )
            if sorter.is_full():
                yield from sorter.flush()
    yield from sorter.flush()


def _group_by_shard(batches: Batches) -> Iterator[tuple[int, Iterator[tuple]]]:
    rows = (
        row
        for batch in batches
        for row in zip(*([v.as_py() for v in c] for c in batch.columns))
    )
    return groupby(rows, itemgetter(0))


def _merge_relay_runs(batches: Batches, router: ShardRouter) -> Iterator[Columns]:
    """Merge each relay's runs and split them by shard. Known duplicate spans pass through."""
    compressor = zstandard.ZstdCompressor()
    decompressor = zstandard.ZstdDecompressor()
    for relay, rows in _group_by_shard(batches):
        runs, first_shard = [], relay - relay % router.width
        for _, run, packed_spans in rows:
            if run is None:
                yield [relay], [None], [packed_spans]
            else:
                runs.append(decode_run(run, decompressor))
        merged = merge_runs(runs)
        while shard_runs := split_run(
            islice(merged, _SUFFIXES_PER_SORT), itemgetter(-1)
        ):
            packed_runs = [
                pack_run(entries, compressor) for entries in shard_runs.values()
            ]
            yield [
                first_shard + shard_offset for shard_offset in shard_runs
            ], packed_runs, [None] * len(shard_runs)


def _merge(batches: Batches, window: int, min_anchor_size: int) -> Iterator[Columns]:
    decompressor = zstandard.ZstdDecompressor()
    for _, rows in _group_by_shard(batches):
        runs, spans = [], []
        for _, run, packed_spans in rows:
            if run is None:
                yield list(np.frombuffer(packed_spans, np.int64).reshape(-1, 4).T)
            else:
                runs.append(decode_run(run, decompressor))
        for group in _group_by_anchor(merge_runs(runs), min_anchor_size):
            spans += _find_group_duplicates(group, window)
            if len(spans) >= _SPANS_PER_BATCH:
                yield list(zip(*spans))
                spans = []
        if spans:
            yield list(zip(*spans))


def _group_by_anchor(
    entries: Iterable[RunEntry], min_anchor_size: int
) -> Iterator[list[RunEntry]]:
    """Yield groups of two or more consecutive suffixes with an LCP of at least `min_anchor_size`."""
    group: list[RunEntry] = []
    for entry in entries:
        if entry[0] >= min_anchor_size:
            group.append(entry)
        else:
            if len(group) > 1:
                yield group
            group = [entry]
    if len(group) > 1:
        yield group


def _find_group_duplicates(group: list[RunEntry], window: int) -> Iterator[Span]:
    """For each suffix in the group, yield the span of the windows it shares with another suffix."""
    counts = Counter((suffix, before) for _, suffix, before, _ in group)
    # A window starting `lead` bytes before the anchor needs an LCP of at least `window - lead`.
    lead_ranges = {}
    for i, (lcp, suffix, before, _) in enumerate(group if len(counts) > 1 else ()):
        next_lcp = group[i + 1][0] if i + 1 < len(group) else 0
        min_lead = max(window - max(lcp, next_lcp), 0)
        if min_lead <= len(before):
            lead_ranges[suffix, before] = min_lead, len(before)
    matching_leads = (
        _find_matching_leads(lead_ranges, window) if len(lead_ranges) > 1 else {}
    )
    for _, suffix, before, (doc_id, text_hash, offset, _) in group:
        if counts[suffix, before] > 1:
            yield doc_id, text_hash, offset - len(before), offset + len(suffix)
        elif leads := matching_leads.get((suffix, before)):
            yield doc_id, text_hash, offset - leads[-1], offset - leads[0] + window


def _find_matching_leads(
    lead_ranges: dict[tuple[bytes, bytes], tuple[int, int]], window: int
) -> dict[tuple[bytes, bytes], list[int]]:
    """Return each suffix's leads (bytes before the anchor) at which another has the same window."""
    reversed_contexts = sorted(
        (before[::-1], suffix, before) for suffix, before in lead_ranges
    )
    lcps = [
        0,
        *(
            common_prefix(a[0], b[0])
            for a, b in zip(reversed_contexts, reversed_contexts[1:])
        ),
        0,
    ]
    candidates_by_lead = defaultdict(list)
    for i, (_, suffix, before) in enumerate(reversed_contexts):
        min_lead, max_lead = lead_ranges[suffix, before]
        for lead in range(min_lead, min(max_lead, max(lcps[i : i + 2])) + 1):
            candidates_by_lead[lead].append((suffix, before))
    matching_leads = defaultdict(list)
    for lead in sorted(candidates_by_lead):
        windows = [
            before[len(before) - lead :] + s[: window - lead]
            for s, before in candidates_by_lead[lead]
        ]
        counts = Counter(windows)
        for key, window_bytes in zip(candidates_by_lead[lead], windows):
            if counts[window_bytes] > 1:
                matching_leads[key].append(lead)
    return matching_leads


def _merge_spans(spans: Iterable[tuple]) -> Iterator[tuple]:
    """Merge overlapping or adjacent `(*key, start, end)` spans that have the same key."""
    key, start, end = None, 0, 0
    for *span_key, span_start, span_end in sorted(spans):
        if span_key == key and span_start <= end:
            end = max(end, span_end)
            continue
        if key is not None:
            yield *key, start, end
        key, start, end = span_key, span_start, span_end
    if key is not None:
        yield *key, start, end


def _remove_spans_from_batches(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, size=4 << 20):
        texts, all_spans, cleaned_texts = to_byte_strings(chunk["text"]), [], []
        for text, raw_spans in zip(texts, chunk["spans"].to_pylist()):
            spans = list(
                _merge_spans((span["start"], span["end"]) for span in raw_spans or ())
            )
            boundaries = [0, *(offset for span in spans for offset in span), len(text)]
            cleaned_texts.append(
                b"".join(text[a:b] for a, b in zip(boundaries[0::2], boundaries[1::2]))
            )
            all_spans.append(spans)
        yield chunk["doc_id"], [len(text) for text in texts], all_spans, cleaned_texts
