"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. Three million keys give a 9% false positive rate.
_SIEVE_WORDS = 1 << 19


def union(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup_df` on `keys`, tolerating heavy key skew in `rows`.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise, adaptive query execution splits
    a hot key across tasks, but only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join against an aggregate, or before
    one, silently loses this optimization. A null-safe comparison is planned on derived keys that no
    adjacent operator shares, so the split stays possible. As a side effect, null keys match.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def sift(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the `rows` whose `keys` are in `wanted`, plus some false positives, without a shuffle.

    Use this to prefilter the large side of a join whose other side is too large to broadcast. Each
    key is hashed to one bit of a bounded Bloom filter, so key types must match on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
