"""Detect toxic passages as the maximal scoring segments of a text.

Each word is scored by its log-odds of occurring in toxic text, estimated with a Dirichlet prior,
minus a small per-word penalty. The Ruzzo-Tompa algorithm (1999) finds all maximal segments in
linear time. In clean text, segment scores follow the extreme value distribution of Karlin and
Altschul (1990), which gives each passage a surprisal adjusted for text length. The document score
is derived from the sum of these surprisals.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    mix64,
    lengths_to_offsets,
)
from gustline.llm.tables import filter_by_ids, select_texts
from gustline.llm.words import WordTokenizer, TokenizedWords
from gustline.operators.joins import skew_safe_join
from gustline.sources.folders import materialize

# Each word's prefix is also used as a term, so that unseen inflections get a score.
STEM_LENGTH = 4
# Pseudo-counts per term, split between the two classes in proportion to their size.
PRIOR_STRENGTH = 2.0
# A term's weight is its log-odds, minus this many standard errors, minus MIN_LOG_ODDS.
STANDARD_ERRORS = 1.5
MIN_LOG_ODDS = 1.0
WORD_PENALTY = 0.01
# Maximum E-value of a reported passage: the expected number scoring at least as high in a clean
# text of the same length.
SIGNIFICANCE_LEVEL = 0.05

# Minimum Jaccard similarity of five-word shingles for two examples to be near-duplicates.
NEAR_DUPLICATE_SIMILARITY = 0.8
_SHINGLE_WORDS = 5
# MinHash values per LSH band. Wide bands pair near-duplicates even among texts sharing a passage.
_LSH_BANDS = (1, 1, 2, 4, 8)
_MAX_BUFFERED_TERMS = 1 << 20
_PASSAGES_SCHEMA = "array<struct<start long, end long, score double, e_value double>>"

# (start, end of the last word, score), with offsets in code points.
Segment = tuple[int, int, float]


@dataclass(frozen=True)
class Lexicon:
    """Per-term document frequencies in toxic and clean examples; `totals` sums over all terms."""

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    totals: tuple[int, int]

    def weights(self, own_label: int | None = None) -> pd.Series:
        """Return the positive term weights, leaving out one example with `own_label` if given."""
        toxic = np.maximum(self.toxic - (own_label == 1), 0)
        clean = np.maximum(self.clean - (own_label == 0), 0)
        weights = _compute_term_weight(toxic, clean, self.totals, np)
        return pd.Series(weights[weights > 0], self.terms[weights > 0])


@dataclass(frozen=True)
class Calibration:
    """Null model: clean text has `rate * exp(-decay * s)` segments per word scoring at least `s`."""

    rate: float
    decay: float

    def log_e_values(
        self, scores: np.ndarray, num_words: int | np.ndarray
    ) -> np.ndarray:
        return np.log(self.rate * num_words) - self.decay * scores

    def surprises(self, scores: np.ndarray, num_words: int | np.ndarray) -> np.ndarray:
        """Return surprisals: near zero for segments expected by chance, else about -log(E-value)."""
        return np.logaddexp(0, -self.log_e_values(scores, num_words))


@dataclass(frozen=True)
class ToxicityModel:
    weights: pd.Series
    calibration: Calibration
    intercept: float
    slope: float

    def probability(self, surprisal: float) -> float:
        return 0.5 + 0.5 * math.tanh(
            (self.intercept + self.slope * math.log1p(surprisal)) / 2
        )


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Train on documents with a `toxic` label of 0 or 1, using the maximum if there are several.

    Samples at most `max_examples` labels by a hash of the id, and keeps every term with a positive
    weight. Exact duplicates and verified near-duplicates count as one example; otherwise their rare
    words would be mistaken for slurs. Without toxic examples, nothing is classified as toxic.
    """
    examples = _select_training_examples(docs, labels, max_examples)
    term_counts = materialize(
        map_batches(
            examples, _count_terms_in_batches, "term long, toxic long, clean long"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    totals = tuple(
        total or 0 for total in term_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    # A term's weight is highest when one clean example containing it is left out.
    max_weight = _compute_term_weight(
        F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0)), totals, F
    )
    candidate_terms = term_counts.where(max_weight > -1e-9).toArrow()
    lexicon = Lexicon(
        *(column.to_numpy() for column in candidate_terms.columns), totals
    )

    # Score each example with leave-one-out weights to avoid leaking its label into calibration.
    weights_by_label = [lexicon.weights(own_label=label) for label in (0, 1)]
    schema = "label int, words long, scores array<double>"
    scored_examples = materialize(
        map_batches(
            examples, lambda batches: _score_examples(batches, weights_by_label), schema
        )
    )
    calibration = _calibrate(scored_examples.where("label = 0"))

    def sum_surprisals(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows = zip(batch["scores"].to_pylist(), batch["words"].to_pylist())
            surprisals = [
                calibration.surprises(np.array(s), max(n, 1)).sum() for s, n in rows
            ]
            yield batch["label"], surprisals

    training_data = map_batches(
        scored_examples, sum_surprisals, "label int, surprise double"
    ).toArrow()
    coefficients = _fit_logistic(
        np.log1p(training_data["surprise"].to_numpy()),
        training_data["label"].to_numpy(),
    )
    return ToxicityModel(lexicon.weights(), calibration, *coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, `predicted` and the significant `passages` per row.

    The score depends only on the text. Each passage has code point offsets, a segment score and an
    E-value. Null or empty texts get the minimum score and no passages, and empty input returns no
    rows. No shuffle is required. Very long texts are tokenized in slices with identical results,
    and only words with a positive weight are retained across slices.
    """

    def score_batches(batches: Batches) -> Iterator[Columns]:
        tokenizer = WordTokenizer()
        for chunk in iter_chunks(batches):
            doc_segments = zip(*_find_segments(tokenizer, chunk["text"], model.weights))
            results = [
                _score_document(num_words, segments, model)
                for num_words, segments in doc_segments
            ]
            yield chunk["doc_id"], *zip(*results)

    scored = map_batches(
        select_texts(docs),
        score_batches,
        f"doc_id long, score double, passages {_PASSAGES_SCHEMA}",
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "passages")


def find_maximal_segments(
    lows: Sequence[float], highs: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Return the first index, last index and score of every maximal scoring segment.

    `lows` and `highs` are the cumulative scores before and after each positive item. Each candidate
    links to the nearest previous one with a lower starting total, so the search takes linear time.
    """
    candidates: list[tuple[int, int, float, float, int]] = []
    for last, (low, high) in enumerate(zip(lows, highs)):
        first, prev_index = last, len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index][2] >= low:
                prev_index = candidates[prev_index][4]
            if prev_index < 0 or candidates[prev_index][3] >= high:
                break
            first, _, low, _, lower_index = candidates[prev_index]
            del candidates[prev_index:]
            prev_index = lower_index
        candidates.append((first, last, low, high, prev_index))
    return [(first, last, high - low) for first, last, low, high, _ in candidates]


def _compute_term_weight(toxic, clean, totals: tuple[int, int], functions: ModuleType):
    """Compute term weights from counts, given as NumPy arrays or Spark columns per `functions`."""
    toxic_total, clean_total = (total + 1 for total in totals)
    toxic = toxic + PRIOR_STRENGTH * toxic_total / (toxic_total + clean_total)
    clean = clean + PRIOR_STRENGTH * clean_total / (toxic_total + clean_total)
    log_odds = functions.log(toxic / toxic_total) - functions.log(clean / clean_total)
    return (
        log_odds
        - STANDARD_ERRORS * functions.sqrt(1 / toxic + 1 / clean)
        - MIN_LOG_ODDS
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample `doc_id`, `text` and `label`, without near-duplicates. Broadcasts up to `limit` ids."""
    sample = materialize(
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    duplicate_ids = _find_near_duplicates(
        select_texts(docs).join(F.broadcast(sample), "doc_id")
    )
    deduplicated_sample = materialize(sample.join(duplicate_ids, "doc_id", "anti"))
    return select_texts(docs).join(F.broadcast(deduplicated_sample), "doc_id")


def _find_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return the ids of near-duplicates of the lowest-id example in each (label, sketch) bucket."""
    bucket_keys = ["label", "sketch"]
    sketches = materialize(
        map_batches(
            examples, _compute_minhash_sketches, "doc_id long, label int, sketch long"
        )
    )
    representatives = sketches.groupBy(*bucket_keys).agg(F.min("doc_id").alias("first"))
    bucket_matches = skew_safe_join(sketches, representatives, bucket_keys).where(
        "doc_id != first"
    )
    candidate_pairs = materialize(bucket_matches.select("doc_id", "first").distinct())
    candidate_ids = candidate_pairs.select(
        F.explode(F.array("doc_id", "first")).alias("doc_id")
    )
    schema = "doc_id long, own array<long>"
    shingles = materialize(
        map_batches(filter_by_ids(examples, candidate_ids), _shingle_batches, schema)
    )
    shingle_pairs = skew_safe_join(
        candidate_pairs.join(shingles, "doc_id"),
        shingles.toDF("first", "other"),
        ["first"],
    )
    intersection_size, union_size = (
        F.size(set_op("own", "other")) for set_op in (F.array_intersect, F.array_union)
    )
    return shingle_pairs.where(
        intersection_size >= NEAR_DUPLICATE_SIMILARITY * union_size
    ).select("doc_id")


def _compute_shingle_sets(
    tokenizer: WordTokenizer, texts: pa.Array
) -> list[np.ndarray]:
    """Return each text's shingle hashes, or the sum of its word hashes if too short to shingle."""
    parts_by_doc = [[] for _ in texts]
    hash_sums = np.zeros(len(texts), np.uint64)
    for words in tokenizer.read_in_parts(texts, _SHINGLE_WORDS - 1):
        np.add.at(hash_sums, words.owners(np.arange(len(words.hashes))), words.hashes)
        starts, hashes = words.shingles(_SHINGLE_WORDS)
        for doc_parts, part in zip(
            parts_by_doc, np.split(hashes, np.searchsorted(starts, words.offsets[1:-1]))
        ):
            doc_parts.append(part)
    shingle_sets = map(np.concatenate, parts_by_doc)
    return [
        shingles if len(shingles) else hash_sums[i : i + 1]
        for i, shingles in enumerate(shingle_sets)
    ]


def _compute_minhash_sketches(batches: Batches) -> Iterator[Columns]:
    """For each text, yield a digest of all its shingles and one digest per MinHash band."""
    tokenizer = WordTokenizer()
    multipliers = mix64(np.arange(1, sum(_LSH_BANDS) + 1, dtype=np.uint64)) | 1
    for chunk in iter_chunks(batches):
        shingle_sets = _compute_shingle_sets(tokenizer, chunk["text"])
        hashes, starts = (
            np.concatenate(shingle_sets),
            lengths_to_offsets([len(shingles) for shingles in shingle_sets])[:-1],
        )
        minhashes = [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ]
        bands = np.add.reduceat(minhashes, lengths_to_offsets(_LSH_BANDS)[:-1])
        for sketches in (np.add.reduceat(hashes, starts), *bands):
            yield chunk["doc_id"], chunk["label"], sketches.view(np.int64)


def _shingle_batches(batches: Batches) -> Iterator[Columns]:
    tokenizer = WordTokenizer()
    for chunk in iter_chunks(batches):
        yield chunk["doc_id"], [
            shingles.view(np.int64)
            for shingles in _compute_shingle_sets(tokenizer, chunk["text"])
        ]


def _hash_terms(tokenizer: WordTokenizer, words: TokenizedWords) -> np.ndarray:
    """Return a two-row array of word hashes and stem hashes."""
    return np.stack([words.hashes, tokenizer.prefix_hashes(words, STEM_LENGTH)]).view(
        np.int64
    )


def _count_terms_in_batches(batches: Batches) -> Iterator[Columns]:
    tokenizer, buffer = WordTokenizer(), []
    for chunk in iter_chunks(batches):
        terms = doc_indices = np.zeros(0, np.int64)
        for words in tokenizer.read_in_parts(chunk["text"]):
            terms = np.append(terms, _hash_terms(tokenizer, words))
            doc_indices = np.append(
                doc_indices, np.tile(words.owners(np.arange(len(words.hashes))), 2)
            )
            is_first = ~pd.Index(
                terms.view(np.uint64) ^ mix64(doc_indices.astype(np.uint64))
            ).duplicated()
            terms, doc_indices = terms[is_first], doc_indices[is_first]
        buffer.append((terms, chunk["label"].to_numpy()[doc_indices]))
        if sum(len(terms) for terms, _ in buffer) > _MAX_BUFFERED_TERMS:
            yield _count_terms(buffer)
            buffer = []
    if buffer:
        yield _count_terms(buffer)


def _count_terms(parts: list[tuple[np.ndarray, np.ndarray]]) -> Columns:
    terms, labels = map(np.concatenate, zip(*parts))
    codes, unique_terms = pd.factorize(terms)
    return unique_terms, *(
        np.bincount(codes[labels == label], minlength=len(unique_terms))
        for label in (1, 0)
    )


def _score_words(
    tokenizer: WordTokenizer, words: TokenizedWords, weights: pd.Series
) -> np.ndarray:
    indices = weights.index.get_indexer(_hash_terms(tokenizer, words).ravel())
    return np.append(weights.to_numpy(), 0.0)[indices].reshape(2, -1).max(axis=0)


def _find_segments(
    tokenizer: WordTokenizer, texts: pa.Array, weights: pd.Series
) -> tuple[np.ndarray, list[list[Segment]]]:
    """Return the word count and maximal segments of each text."""
    word_counts, scored_words = np.zeros(len(texts), np.int64), defaultdict(list)
    for words in tokenizer.read_in_parts(texts):
        scores = _score_words(tokenizer, words, weights)
        scored_indices = np.flatnonzero(scores)
        for word_index, doc_index in zip(
            scored_indices.tolist(), words.owners(scored_indices).tolist()
        ):
            position = word_counts[doc_index] + word_index - words.offsets[doc_index]
            text_start = words.text_starts[doc_index]
            span = (
                words.starts[word_index] - text_start,
                words.ends[word_index] - text_start,
            )
            scored_words[doc_index].append((position, scores[word_index], *span))
        word_counts += np.diff(words.offsets)
    return word_counts, [
        _scan(scored_words[i]) if i in scored_words else []
        for i in range(len(word_counts))
    ]


def _scan(scored_words: list[tuple]) -> list[Segment]:
    """Find a text's maximal segments from the (position, score, start, end) of its scored words."""
    positions, scores, starts, ends = map(np.array, zip(*scored_words))
    highs, gains = (
        np.cumsum(scores) - (positions + 1) * WORD_PENALTY,
        scores - WORD_PENALTY,
    )
    highs, gains, starts, ends = (
        values[gains > 0] for values in (highs, gains, starts, ends)
    )
    segments = find_maximal_segments((highs - gains).tolist(), highs.tolist())
    return [(starts[first], ends[last], score) for first, last, score in segments]


def _score_examples(
    batches: Batches, weights_by_label: list[pd.Series]
) -> Iterator[Columns]:
    tokenizer = WordTokenizer()
    for chunk in iter_chunks(batches):
        for label, weights in enumerate(weights_by_label):
            examples = chunk.filter(pa.array(chunk["label"].to_numpy() == label))
            word_counts, segments_by_doc = _find_segments(
                tokenizer, examples["text"], weights
            )
            scores = [
                [score for _, _, score in segments] for segments in segments_by_doc
            ]
            yield examples["label"], word_counts, scores


def _calibrate(clean_examples: DataFrame) -> Calibration:
    """Fit the exponential tail, smoothed with one pseudo-segment of score 1 in 100 extra words."""
    num_words, num_segments, total_score = clean_examples.agg(
        F.sum("words"),
        F.sum(F.size("scores")),
        F.sum(F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score)),
    ).first()
    num_segments = (num_segments or 0) + 1
    return Calibration(
        num_segments / ((num_words or 0) + 100),
        num_segments / (round(total_score or 0, 6) + 1),
    )


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method. A weak prior keeps both finite on separable data."""
    x, y = x[order := np.lexsort((y, x))], y[order]
    design = np.column_stack([np.ones(len(x)), x])
    prior_mean = np.array([-2.0, 1.0])
    prior_precision = 0.1
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        gradient = design.T @ (y - probs) + prior_precision * (
            prior_mean - coefficients
        )
        hessian = (
            design.T * (probs * (1 - probs))
        ) @ design + prior_precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _score_document(
    num_words: int, segments: list[Segment], model: ToxicityModel
) -> tuple[float, list[tuple]]:
    if not segments:
        return model.probability(0), []
    scores = np.array([score for _, _, score in segments])
    e_values = np.exp(model.calibration.log_e_values(scores, num_words))
    passages = [
        (*segment, e_value)
        for segment, e_value in zip(segments, e_values)
        if e_value <= SIGNIFICANCE_LEVEL
    ]
    return (
        model.probability(model.calibration.surprises(scores, num_words).sum()),
        passages,
    )
