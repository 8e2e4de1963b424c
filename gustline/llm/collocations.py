"""Mine collocations: phrases that occur far more often than their parts' frequencies predict."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.phrase_counts import SEGMENT_BYTES, find_frequent_phrases
from gustline.operators.joins import skew_safe_join
from gustline.sources.folders import materialize

# Maximum phrases per language to rank in one task. Larger inputs are pre-ranked in hash buckets.
PHRASES_PER_HEAT = 1_000_000


def mine_collocations(
    docs_df: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
    absorbed_percent: int = 100,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return the `top` phrases of two or more words per language, with a 1-based `rank`.

    Phrases and counts come from `find_frequent_phrases`, run over the `text` and `lang` of all
    rows. A phrase that occurs `a` times in `n` words can be split into a left and a right part that
    occur `l` and `r` times. Its `score` is floor(1000 * a * n / (l * r)), computed exactly at the
    lowest-scoring split (the leftmost on ties). A phrase is dropped if a longer frequent phrase
    containing it has at least `absorbed_percent` percent of its count. Score ties are broken by
    count, then by the phrase's byte order.

    Null text is treated as empty, a null language becomes `und`, and duplicate rows all count.
    Very long texts are read in overlapping segments, which does not affect the counts. Empty input
    produces empty output.
    """
    counts_df = materialize(
        find_frequent_phrases(docs_df, min_count, max_words, segment_bytes)
    )
    candidates_df = counts_df.filter("width > 1").withColumnRenamed("count", "a")
    scored_df = _score_candidates(
        _drop_subsumed_phrases(candidates_df, max_words, absorbed_percent), counts_df
    )
    ranked_df = _top_per_language(scored_df, top, candidates_df.count())
    return ranked_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _subphrase(start: Column | int, length: Column | int) -> Column:
    """Return `length` words of the phrase, beginning at the 1-based word index `start`."""
    return F.concat_ws(" ", F.slice(F.split("phrase", " "), start, length))


def _drop_subsumed_phrases(
    candidates_df: DataFrame, max_words: int, absorbed_percent: int
) -> DataFrame:
    width = F.col("width")
    subphrases = [
        F.when(
            (width > length) & (width >= start + length - 1), _subphrase(start, length)
        )
        for length in range(2, max_words)
        for start in range(1, max_words - length + 2)
    ]
    subphrase = F.explode(F.array_compact(F.array(*subphrases).cast("array<string>")))
    superphrase_counts_df = (
        candidates_df.select("lang", subphrase.alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    not_subsumed = F.col("longer").isNull() | (
        F.col("longer") * 100 < F.col("a") * absorbed_percent
    )
    return (
        candidates_df.join(superphrase_counts_df, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _score_candidates(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Score each candidate at its lowest-scoring split.

    Every subphrase of a frequent phrase is also frequent, so `counts_df` contains both parts.
    """
    split_index, width = F.col("cut"), F.col("width")
    splits_df = candidates_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), width - 1))
    )
    for name, part in {
        "l": _subphrase(1, split_index),
        "r": _subphrase(split_index + 1, width - split_index),
    }.items():
        part_counts_df = counts_df.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(name)
        )
        splits_df = skew_safe_join(
            splits_df.withColumn("part", part), part_counts_df, ["lang", "part"]
        )
    totals_df = counts_df.filter("width = 0").select("lang", F.col("count").alias("n"))
    score = F.expr(
        "(CAST(a AS DECIMAL(38)) * n * 1000) div (CAST(l AS DECIMAL(38)) * r)"
    )
    min_score_split = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    return (
        skew_safe_join(splits_df, totals_df, ["lang"])
        .groupBy("lang", "phrase", "a", "n")
        .agg(min_score_split)
        .select("lang", "phrase", "a", "n", "weakest.*")
    )


def _top_per_language(scored_df: DataFrame, top: int, max_phrases: int) -> DataFrame:
    """Return the `top` phrases per language. `max_phrases` is an upper bound on the input size."""

    def take_top(df: DataFrame, *bucket_cols: Column) -> DataFrame:
        window = Window.partitionBy("lang", *bucket_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        ranked_df = df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )
        return ranked_df.withColumn("rank", F.col("rank").cast("long"))

    while (num_buckets := math.ceil(max_phrases / max(PHRASES_PER_HEAT, 2 * top))) > 1:
        scored_df = take_top(
            scored_df, F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        )
        max_phrases = num_buckets * top
    return take_top(scored_df)
