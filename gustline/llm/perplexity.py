"""Quality filtering by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model follows Chen and Goodman (1998). It operates on UTF-8 bytes, so it needs no tokenization
and has no out-of-vocabulary words in any language. Each n-gram is packed losslessly into one
integer: a sentinel 1 bit followed by its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    Batches,
    Columns,
    to_byte_strings,
    iter_chunks,
    find_sorted,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from gustline.llm.blocks import CompressedBlocks
from gustline.llm.tables import sanitize_text, select_texts
from gustline.operators.joins import skew_safe_join, union
from gustline.sources.folders import materialize

MAX_ORDER = 7
# Start-of-text and end-of-text markers. These bytes never occur in UTF-8.
BEGIN, END = b"\xfe", b"\xff"
SYMBOLS = 256
# Discounts for counts of 1, 2 and 3 or more, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_CHUNK_BYTES = 1 << 20
_MAX_BUFFERED_NGRAMS = 1 << 20
_BINS_PER_LOG_UNIT = 4096


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model whose `table` has one row per observed `gram` of each length up to `order`.

    `share` is the discounted probability of the n-gram's last byte given the preceding bytes.
    `backoff` is the weight given to the next lower order when the n-gram is the context.
    """

    order: int
    table: DataFrame


def train(trusted_df: DataFrame, order: int = 5) -> LanguageModel:
    """Count and smooth the n-grams in `text`. With no texts, the model is uniform over bytes."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    partial_counts_df = map_batches(
        trusted_df.select(sanitize_text()),
        lambda batches: _count_ngrams(batches, order),
        "gram long, count long",
    )
    counts_by_length = {
        order: materialize(
            partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count"))
        )
    }
    for length in range(order - 1, 0, -1):
        # Lower orders use continuation counts (distinct preceding bytes) instead of raw counts.
        sentinel = 1 << 8 * length
        suffix = F.col("gram").bitwiseAND(sentinel - 1).bitwiseOR(sentinel)
        counts_by_length[length] = (
            counts_by_length[length + 1].groupBy(suffix.alias("gram")).count()
        )
    counts_df = materialize(
        union(df.withColumn("length", F.lit(n)) for n, df in counts_by_length.items())
    )

    # A context has at most 256 continuations, so the window partitions are small.
    context = F.shiftright("gram", 8)
    context_window = Window.partitionBy(context)
    discount = _discount_column(counts_df, order)
    total = F.sum("count").over(context_window)
    smoothed_df = counts_df.select(
        "gram",
        ((F.col("count") - discount) / total).alias("share"),
        (F.sum(discount).over(context_window) / total).alias("backoff"),
    )
    entries = F.array(
        F.struct("gram", "share", F.lit(1.0).alias("backoff")),
        F.struct(context.alias("gram"), F.lit(0.0).alias("share"), "backoff"),
    )
    model_df = (
        smoothed_df.select(F.inline(entries))
        .groupBy("gram")
        .agg(
            F.max("share").cast("float").alias("share"),
            F.min("backoff").cast("float").alias("backoff"),
        )
    )
    return LanguageModel(order, materialize(model_df))


def estimate_discounts(frequencies: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(frequencies):
        return FALLBACK_DISCOUNTS
    ratio = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    discounts = tuple(
        k - (k + 1) * ratio * frequencies[k] / frequencies[k - 1] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def compute_perplexities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang`, `n_bytes` and per-byte `perplexity` for every row of `docs`.

    The end-of-text marker is also scored, so an empty text has a perplexity, usually a high one.
    The model stays partitioned by n-gram, and each block of documents joins its distinct n-grams
    to it. Very long texts are scored in slices with the same result. Empty input gives empty output.
    """
    order = model.order
    blocks = CompressedBlocks(select_texts(docs, F.col("lang").cast("string")))
    lookup_keys_df = blocks.ask(
        lambda batches: _collect_required_ngrams(batches, order), "gram long"
    )
    return blocks.answer(
        lookup_keys_df.join(model.table, "gram"),
        lambda batches, ngram_table: _score(batches, ngram_table, order),
        "doc_id long, lang string, n_bytes long, perplexity double",
    )


def classify_quality(
    docs: DataFrame, model: LanguageModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Return the `compute_perplexities` output with a per-language `threshold` and a `kept` flag.

    The threshold is the `keep_quantile` of the language's perplexities, rounded up by at most
    0.025%. Ties are kept, a null `lang` forms its own group, and duplicate rows each count toward
    the quantile.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    scored_df = materialize(compute_perplexities(docs, model))
    histogram_df = scored_df.groupBy(
        "lang", F.ceil(F.log("perplexity") * _BINS_PER_LOG_UNIT).alias("bin")
    ).agg(F.count("*").alias("size"), F.max("perplexity").alias("highest"))
    lang_window = Window.partitionBy("lang")
    cumulative_fraction = F.sum("size").over(lang_window.orderBy("bin")) / F.sum(
        "size"
    ).over(lang_window)
    thresholds_df = (
        histogram_df.withColumn("reached", cumulative_fraction)
        .where(F.col("reached") >= keep_quantile)
        .groupBy("lang")
        .agg(F.min("highest").alias("threshold"))
    )
    joined_df = skew_safe_join(scored_df, materialize(thresholds_df), ["lang"])
    return joined_df.withColumn("kept", F.col("perplexity") <= F.col("threshold"))


def _discount_column(counts_df: DataFrame, order: int) -> Column:
    frequencies_df = (
        counts_df.where("count <= 4")
        .groupBy("length", F.col("count").alias("seen"))
        .count()
    )
    frequencies = {
        (length, count): num_ngrams
        for length, count, num_ngrams in frequencies_df.collect()
    }
    discounts_by_length = [
        F.lit(
            list(
                estimate_discounts(
                    [frequencies.get((length, k), 0) for k in (1, 2, 3, 4)]
                )
            )
        )
        for length in range(1, order + 1)
    ]
    return F.array(*discounts_by_length)[F.col("length") - 1][
        F.least("count", F.lit(3)).cast("int") - 1
    ]


def _extract_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams ending at each byte and end-of-text marker, with their count per text.

    If there is only one text, its n-grams are yielded in slices.
    """
    byte_strings = to_byte_strings(texts)
    counts = np.array([len(text) + 1 for text in byte_strings], np.int64)
    parts = (part for text in byte_strings for part in (BEGIN * (order - 1), text, END))
    padded = b"".join([*parts, bytes(8)])
    byte_windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
    for offset in range(0, counts[0], _CHUNK_BYTES) if len(counts) == 1 else [0]:
        sizes = (
            np.minimum(counts - offset, _CHUNK_BYTES) if len(counts) == 1 else counts
        )
        starts = concat_ranges(
            lengths_to_offsets(counts + order - 1)[:-1] + offset, sizes
        )
        ngrams = byte_windows[starts].astype(np.uint64) >> 8 * (8 - order)
        yield ngrams.view(np.int64) | 1 << 8 * order, sizes


def _iter_batch_ngrams(batches: Batches, order: int) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
        yield from (ngrams for ngrams, _ in _extract_ngrams(chunk["text"], order))


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    sentinel = 1 << 8 * length
    return ngrams & sentinel - 1 | sentinel


def _count_ngrams(batches: Batches, order: int) -> Iterator[Columns]:
    seen = counts = np.zeros(0, np.int64)
    for codes, ngrams in map(pd.factorize, _iter_batch_ngrams(batches, order)):
        indices, seen = pd.factorize(np.concatenate([seen, ngrams]))
        counts = np.bincount(
            indices, np.concatenate([counts, np.bincount(codes)])
        ).astype(np.int64)
        if len(seen) > _MAX_BUFFERED_NGRAMS:
            yield seen, counts
            seen = counts = np.zeros(0, np.int64)
    yield seen, counts


def _collect_required_ngrams(batches: Batches, order: int) -> pa.Array:
    unique_ngrams = np.zeros(0, np.int64)
    for ngrams in _iter_batch_ngrams(batches, order):
        unique_ngrams = pd.unique(np.concatenate([unique_ngrams, ngrams]))
    suffixes = [
        pd.unique(_ngram_suffixes(unique_ngrams, length))
        for length in range(1, order + 1)
    ]
    contexts = [ngrams >> 8 for ngrams in suffixes]
    return pa.array(np.sort(pd.unique(np.concatenate(suffixes + contexts))))


def _score(batches: Batches, ngram_table: pa.Table, order: int) -> Iterator[Columns]:
    ngram_table = ngram_table.sort_by("gram")
    keys = ngram_table["gram"].to_numpy()
    discounted_probs = np.append(ngram_table["share"].to_numpy(), 0.0)
    backoffs = np.append(ngram_table["backoff"].to_numpy(), 1.0)
    for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
        log_likelihoods = counts = 0
        for ngrams, sizes in _extract_ngrams(chunk["text"], order):
            codes, unique_ngrams = pd.factorize(ngrams)
            probability = np.full(len(unique_ngrams), 1 / SYMBOLS)
            for length in range(1, order + 1):
                indices, suffixes = pd.factorize(
                    _ngram_suffixes(unique_ngrams, length), sort=True
                )
                discounted = discounted_probs[find_sorted(keys, suffixes)]
                backoff = backoffs[find_sorted(keys, suffixes >> 8)]
                probability = discounted[indices] + backoff[indices] * probability
            log_likelihoods += np.add.reduceat(
                np.log(probability)[codes], lengths_to_offsets(sizes)[:-1]
            )
            counts += sizes
        yield chunk["doc_id"], chunk["lang"], counts - 1, np.exp(
            -log_likelihoods / counts
        )
