"""A Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cap the filter at 32 MB. Overfilling it adds false positives but never false negatives.
MAX_BITS = 1 << 28
_MAX_PROBES = 8
_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter using double hashing on a hash's two halves (Kirsch and Mitzenmacher, 2006)."""

    words: Broadcast[np.ndarray]
    probes: int

    @classmethod
    def of(cls, rows: DataFrame, bits_per_hash: int) -> BloomFilter:
        """Build a filter from the `hash` column of `rows`."""
        count, hash_col = rows.count() + 1, F.col("hash")
        num_bits = min(
            max(1 << math.ceil(math.log2(count * bits_per_hash)), 1 << 16), MAX_BITS
        )
        num_probes = min(max(round(num_bits / count * math.log(2)), 1), _MAX_PROBES)
        step = F.shiftrightunsigned(hash_col, 32).bitwiseOR(1)
        bit_indices = [
            (hash_col.bitwiseAND(_LOW_32_BITS_MASK) + step * i) % num_bits
            for i in range(num_probes)
        ]
        nonzero_words = (
            rows.select(F.explode(F.array(*bit_indices)).alias("place"))
            .groupBy(F.expr("CAST(place div 64 AS INT)").alias("word"))
            .agg(
                F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS INT))")).alias("bits")
            )
            .toArrow()
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(rows.sparkSession.sparkContext.broadcast(words), num_probes)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `hashes` that may be in the filter."""
        bitmap = self.words.value.view(np.uint8)
        candidates = np.arange(len(hashes))
        for i in range(self.probes):
            bit_indices = (
                (hashes + (hashes >> 32 | 1) * i) & 8 * len(bitmap) - 1
            ).view(np.int64)
            is_set = (bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1).astype(bool)
            hashes = hashes[is_set]
            candidates = candidates[is_set]
        return candidates

    def may_hold(self, value: Column) -> Column:
        """Test a non-null hash column for possible membership. Only hashes are sent to Python."""

        @F.arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            mask = np.zeros(len(hashes), bool)
            mask[self.passing(hashes.to_numpy().view(np.uint64))] = True
            return pa.array(mask)

        return probe(value)
