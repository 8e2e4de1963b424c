"""Near-duplicate detection by the Hamming distance between SimHash fingerprints.

Two fingerprints are within a given distance if and only if their Hamming balls of half that radius
intersect. Each distinct fingerprint is therefore exploded into the variants in its ball, and a
shuffle on the variant finds every match. A variant's group is never larger than a ball, no matter
how many duplicates a text has.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    Batches,
    Columns,
    to_byte_strings,
    iter_chunks,
    map_batches,
)
from gustline.llm.components import connected_components
from gustline.llm.tables import select_texts_with_id
from gustline.operators.joins import skew_safe_join
from gustline.sources.folders import materialize

BITS = 64
SEED = 42
# Above this distance, a Hamming ball has tens of thousands of variants.
MAX_DISTANCE = 4

# Small enough that a slice's word count fits in 16 bits.
_SLICE_BYTES = 1 << 16
_REST_OF_WORD = re.compile(rb"\S*")
_VARIANTS_PER_TASK = 2_000_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and A-Z are lowercased. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles of `text`, one slice of the text at a time."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        end = _REST_OF_WORD.match(text, start + _SLICE_BYTES).end()
        words, start = words + text[start:end].lower().split(), end
        if len(words) >= width:
            yield map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(width))),
            )
            words, has_shingles = words[len(words) - width + 1 :], True
    if words and not has_shingles:
        yield [b" ".join(words)]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row with a non-null id."""

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, size=4 << 20):
            texts = to_byte_strings(chunk["text"])
            yield chunk["doc_id"], [fingerprint(text, shingle_words) for text in texts]

    return map_batches(
        select_texts_with_id(docs), fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return verified edges `a`, `b` that connect all fingerprints within `max_distance` of each other.

    Among the fingerprints that share a variant, one within `max_distance // 2` of the variant is
    within `max_distance` of all the others. Linking each to that hub gives the same connected
    components as emitting all pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    masks = _hamming_ball_masks(math.ceil(max_distance / 2))
    fingerprint_col = F.col("fingerprint")
    variants = distinct_fingerprints.select(
        fingerprint_col, F.explode(F.lit(masks)).alias("mask")
    ).select(
        fingerprint_col, fingerprint_col.bitwiseXOR(F.col("mask")).alias("variant")
    )
    # The explode multiplies the row count, so base the partition count on the number of variants.
    parallelism = distinct_fingerprints.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        distinct_fingerprints.count() * len(masks) // _VARIANTS_PER_TASK, parallelism
    )
    is_hub_candidate = (
        F.bit_count(fingerprint_col.bitwiseXOR(F.col("variant"))) <= max_distance // 2
    )
    hub = F.min(F.when(is_hub_candidate, fingerprint_col)).over(
        Window.partitionBy("variant")
    )
    return (
        variants.repartition(num_partitions, "variant")
        .select(fingerprint_col.alias("a"), hub.alias("b"))
        .filter("a != b")
        .distinct()
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the connected component.

    Texts with no words share fingerprint zero and are matched like any others. Duplicate rows each
    produce an output row, rows with a null id are dropped, and empty input gives empty output. Very
    long texts are processed in slices, which does not affect the result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = skew_safe_join(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return skew_safe_join(fingerprints, components, ["fingerprint"])


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all bitmasks with at most `radius` bits set."""
    bit_combinations = (
        bits
        for num_bits in range(radius + 1)
        for bits in combinations(range(BITS), num_bits)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)
