"""Detect documents that contain benchmark items, regardless of document length.

Containment is the fraction of an item's word shingles that appear in a document. Items are
partitioned by size, and each partition has its own bottom-k MinHash sketch length: one more than
the number of shingles its largest item is allowed to miss. A document that contains an item
therefore shares at least one hash with its sketch, so there are no false negatives.

Documents are prefiltered with a Bloom filter of the sketches, and the few matching hashes are
joined to the index. Only the resulting candidates are rescanned and verified on the shingle text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.arrays import Batches, Columns, iter_chunks, map_batches
from gustline.llm.bloom import BloomFilter
from gustline.llm.tables import filter_by_ids, select_texts_with_id, sanitize_text
from gustline.llm.words import WordTokenizer, TokenizedWords
from gustline.operators.joins import skew_safe_join
from gustline.sources.folders import materialize

PARTITIONS_PER_DOUBLING = 2
# Bloom filter bits per hash. Every corpus shingle probes the first filter; few probe the second.
SKETCH_BITS, SHINGLE_BITS = 32, 10
_EPSILON = 1e-9
# Rows with the same id may have different texts, which are searched separately.
_TEXT_KEY = ["doc_id", "text_hash"]


def find_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for every item contained in a document.

    Matching ignores case and punctuation. An item with fewer than `shingle_words` words must appear
    in the document as a complete phrase. Null texts, texts without words and documents with a null
    id never match. Duplicate rows produce a single pair, and empty input produces no pairs. Very
    long documents are processed in overlapping chunks, which does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    shingled_items = _shingle_items(items, shingle_words)
    distinct_items = shingled_items.dropDuplicates(["wording"])
    index = materialize(_build_sketches(distinct_items, threshold))
    sketches = index.filter("in_sketch")
    widths = index.agg(F.collect_set("width")).first()[0]

    texts = select_texts_with_id(docs).withColumn("text_hash", F.xxhash64("text"))
    hits = find_sketch_hits(texts, BloomFilter.of(sketches, SKETCH_BITS), widths)
    candidates = materialize(
        skew_safe_join(hits, sketches.select("hash", "wording", "size"), ["hash"])
        .filter(F.col("words") >= _min_required_matches(F.col("size"), threshold))
        .select(*_TEXT_KEY, "wording")
        .distinct()
    )
    doc_shingles = _find_candidate_shingles(
        filter_by_ids(texts, candidates), BloomFilter.of(index, SHINGLE_BITS), widths
    )
    candidate_shingles = candidates.join(doc_shingles, _TEXT_KEY)
    pairs = skew_safe_join(
        candidate_shingles, distinct_items.select("wording", "shingles"), ["wording"]
    )
    overlap = F.size(F.array_intersect("shingles", "found"))
    item_size = F.size("shingles")
    matches = pairs.filter(
        overlap >= _min_required_matches(item_size, threshold)
    ).select("doc_id", "wording", (overlap / item_size).alias("containment"))
    return (
        skew_safe_join(
            matches, shingled_items.select("wording", "item_id").distinct(), ["wording"]
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def _min_required_matches(size: Column, threshold: float) -> Column:
    return F.greatest(F.ceil(size * threshold - _EPSILON), F.lit(1))


def _shingle_items(items: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's distinct `shingles`, their `hashes`, and a content hash (`wording`)."""

    def shingle_batches(batches: Batches) -> Iterator[Columns]:
        tokenizer = WordTokenizer()
        for chunk in iter_chunks(batches):
            words = tokenizer.read(chunk["text"])
            widths = np.minimum(np.diff(words.offsets), shingle_words)
            for width in np.unique(widths[widths > 0]).tolist():
                starts, hashes = words.shingles(width)
                row_indices = np.flatnonzero(widths == width)
                shingle_maps = [
                    _extract_shingles(words, row_idx, width, starts, hashes)
                    for row_idx in row_indices
                ]
                item_ids = chunk["item_id"].take(row_indices)
                item_widths = [width] * len(row_indices)
                yield item_ids, item_widths, [list(m) for m in shingle_maps], [
                    list(m.values()) for m in shingle_maps
                ]

    ddl = "item_id long, width int, shingles array<string>, hashes array<long>"
    shingled_items = map_batches(
        items.select(F.col("item_id").cast("long"), sanitize_text()),
        shingle_batches,
        ddl,
    )
    content_hash = F.unhex(F.sha2(F.array_join("shingles", "\n"), 256))
    return materialize(shingled_items.withColumn("wording", content_hash))


def _extract_shingles(
    words: TokenizedWords,
    row_idx: int,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> dict[str, int]:
    """Map shingle text to hash for the given shingles that belong to the text at `row_idx`."""
    lo, hi = np.searchsorted(starts, words.offsets[row_idx : row_idx + 2])
    signed_hashes = hashes[lo:hi].view(np.int64).tolist()
    return {
        words.phrase(start, width): value
        for start, value in zip(starts[lo:hi], signed_hashes)
    }


def _build_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per item and hash, with its size `partition` and an `in_sketch` flag.

    Hashes are ranked by ascending item frequency, then by value. Otherwise, boilerplate shared by
    many items would make every document containing it a candidate for all of them.
    """
    size = F.size("hashes")
    item_hashes = items.select(
        "wording",
        "width",
        size.alias("size"),
        F.floor(F.log2(size) * PARTITIONS_PER_DOUBLING).alias("partition"),
        F.explode("hashes").alias("hash"),
    )
    hash_counts = item_hashes.groupBy("hash").agg(F.count("*").alias("sharing"))
    max_size = F.floor(
        F.pow(F.lit(2), (F.col("partition") + 1) / PARTITIONS_PER_DOUBLING)
    )
    sketch_length = max_size - _min_required_matches(max_size, threshold) + 1
    rank = F.row_number().over(Window.partitionBy("wording").orderBy("sharing", "hash"))
    return (
        skew_safe_join(item_hashes, hash_counts, ["hash"])
        .withColumn("in_sketch", rank <= sketch_length)
        .drop("sharing")
    )


def find_sketch_hits(
    texts: DataFrame, sketch_filter: BloomFilter, widths: Sequence[int]
) -> DataFrame:
    """Return each `hash` that passes the filter, with an upper bound on its text's `words` count."""

    def probe_batches(batches: Batches) -> Iterator[Columns]:
        tokenizer = WordTokenizer()
        for chunk in iter_chunks(batches):
            word_counts = np.zeros(chunk.num_rows, np.int64)
            hits = set()
            for words in tokenizer.read_in_parts(
                chunk["text"], max(widths, default=1) - 1
            ):
                word_counts += np.diff(words.offsets)
                for _, starts, hashes in _probe_bloom_filter(
                    words, sketch_filter, widths
                ):
                    hits.update(
                        zip(
                            words.owners(starts).tolist(),
                            hashes.view(np.int64).tolist(),
                        )
                    )
            if hits:
                row_indices, hashes = map(list, zip(*hits))
                yield *chunk.select(_TEXT_KEY).take(row_indices).columns, word_counts[
                    row_indices
                ], hashes

    return map_batches(
        texts, probe_batches, "doc_id long, text_hash long, words long, hash long"
    )


def _find_candidate_shingles(
    texts: DataFrame, shingle_filter: BloomFilter, widths: Sequence[int]
) -> DataFrame:
    """Collect each text's shingles that may match a benchmark item into the `found` column."""

    def collect_shingles(batches: Batches) -> Iterator[Columns]:
        tokenizer = WordTokenizer()
        for chunk in iter_chunks(batches):
            shingles_by_row = defaultdict(set)
            for words in tokenizer.read_in_parts(
                chunk["text"], max(widths, default=1) - 1
            ):
                for width, starts, _ in _probe_bloom_filter(
                    words, shingle_filter, widths
                ):
                    for row_idx, start in zip(
                        words.owners(starts).tolist(), starts.tolist()
                    ):
                        shingles_by_row[row_idx].add(words.phrase(start, width))
            yield *chunk.select(_TEXT_KEY).columns, [
                list(shingles_by_row[i]) for i in range(len(chunk))
            ]

    return map_batches(
        texts, collect_shingles, "doc_id long, text_hash long, found array<string>"
    )


def _probe_bloom_filter(
    words: TokenizedWords, bloom_filter: BloomFilter, widths: Sequence[int]
) -> Iterator[tuple]:
    """Yield each width with the start positions and hashes of the shingles that pass the filter."""
    for width in widths:
        starts, hashes = words.shingles(width)
        hits = bloom_filter.passing(hashes)
        yield width, starts[hits], hashes[hits]
