"""Language identification with a string kernel.

A text's spectrum is the set of its character n-grams of all lengths up to `max_n`. The kernel of
two texts counts their shared n-grams, normalized so that a text's kernel with itself is 1.
One-vs-rest ridge regression is fitted in the span of a sample of landmark texts (the Nystrom
method). Tasks compute partial sums of the normal equations, whose size is independent of the
number of examples.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    Batches,
    Columns,
    iter_chunks,
    find_sorted,
    map_batches,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from gustline.llm.tables import deal, sanitize_text, select_texts
from gustline.sources.folders import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_SLICE_CHARS = 1 << 17
_TEXTS_PER_BATCH = 128
_GRAMS_PER_PRODUCT = 8192
_EXAMPLES_PER_SHARD = 1000
_MAX_SHARDS = 256
_MOST_FOLDED_WEIGHTS = 1 << 23
_NGRAM_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE = ord(" ")


class SpectrumExtractor:
    """Extracts n-gram spectra. Reuse one instance per task, as it caches a case-folding table.

    Letters and combining marks are lowercased, and each run of other characters becomes one space.
    """

    def __init__(self, max_n: int):
        self._longest = max_n
        self._folding = np.zeros(0, np.uint64)

    def read(self, text: str) -> np.ndarray:
        """Return the sorted hashes of the distinct n-grams. Long texts are processed in slices."""
        hashes = np.zeros(0, np.uint64)
        overlap = np.full(1, _SPACE, np.uint64)
        for start in range(0, len(text), _SLICE_CHARS):
            stop = start + _SLICE_CHARS
            codes = np.append(
                overlap, self._fold(text[start:stop] + " " * (stop >= len(text)))
            )
            non_space = codes != _SPACE
            codes = codes[np.append(True, non_space[1:] | non_space[:-1])]
            ngrams = [codes]
            for offset in range(1, self._longest):
                ngrams.append(ngrams[-1][:-1] * _NGRAM_HASH_BASE + codes[offset:])
            hashes = _dedupe_sorted(np.append(hashes, mix64(np.concatenate(ngrams))))
            overlap = codes[-self._longest :]
        return hashes

    def _fold(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        new_chars = map(chr, range(len(self._folding), int(codes.max()) + 1))
        new_codes = [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
            for c in new_chars
        ]
        if new_codes:
            self._folding = np.append(self._folding, np.array(new_codes, np.uint64))
        return self._folding.take(codes)


@dataclass(frozen=True)
class LandmarkIndex:
    """An inverted index from n-grams to landmarks.

    The landmarks that contain `grams[i]` are `holders[offsets[i] : offsets[i + 1]]`.
    """

    grams: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, spectra: Sequence[np.ndarray]) -> LandmarkIndex:
        sizes = np.array([len(spectrum) for spectrum in spectra])
        all_ngrams = np.concatenate(spectra)
        ngrams, counts = np.unique(all_ngrams, return_counts=True)
        landmark_ids = np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )
        return cls(
            ngrams,
            lengths_to_offsets(counts),
            landmark_ids[np.argsort(all_ngrams, kind="stable")],
            sizes,
        )

    def presence(self, indices: np.ndarray) -> np.ndarray:
        """Return a binary n-gram by landmark matrix for the given indices into `grams`."""
        starts = self.offsets[indices]
        counts = self.offsets[indices + 1] - starts
        matrix = np.zeros((len(indices), len(self.sizes)), np.float32)
        matrix[
            np.repeat(np.arange(len(indices)), counts),
            self.holders[concat_ranges(starts, counts)],
        ] = 1
        return matrix

    def kernel(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Return the kernel matrix between the texts and the landmarks."""
        return self.product(spectra, self.presence) / np.sqrt(self.sizes)

    def product(
        self,
        spectra: Sequence[np.ndarray],
        get_rows: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by a matrix with one row per n-gram.

        `get_rows` returns the matrix rows for indices into `grams`. Only the rows for n-grams that
        occur in these texts are fetched, one block at a time.
        """
        sizes = [len(spectrum) for spectrum in spectra]
        indices = find_sorted(self.grams, np.concatenate(spectra))
        is_used = np.zeros(len(self.grams) + 1, bool)
        is_used[indices] = True
        used_indices = np.flatnonzero(is_used[:-1])
        columns = (np.cumsum(is_used) - 1)[indices]
        text_ids = np.repeat(np.arange(len(spectra)), sizes)
        total = np.zeros((len(spectra), get_rows(used_indices[:0]).shape[1]))
        for start in range(0, len(used_indices), _GRAMS_PER_PRODUCT):
            rows = get_rows(used_indices[start : start + _GRAMS_PER_PRODUCT])
            in_block = np.flatnonzero(
                (columns >= start) & (columns < start + len(rows))
            )
            indicators = np.zeros((len(spectra), len(rows)), rows.dtype)
            indicators[text_ids[in_block], columns[in_block] - start] = 1
            total += indicators @ rows
        return total / np.sqrt(np.maximum(sizes, 1))[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` has one row per landmark and one column per language, most frequent language first.
    """

    languages: tuple[str, ...]
    longest: int
    landmarks: LandmarkIndex | None = None
    weights: np.ndarray | None = None

    def decision_function(self) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
        """Return a function that multiplies the texts' landmark kernel matrix by `weights`.

        The per-n-gram weights are precomputed if that matrix is small enough.
        """
        index = self.landmarks
        if len(index.grams) * len(self.languages) > _MOST_FOLDED_WEIGHTS:
            return lambda spectra: index.kernel(spectra) @ self.weights
        scaled_weights = self.weights.T / np.sqrt(index.sizes)
        sums = [
            np.add.reduceat(weights[index.holders], index.offsets[:-1])
            for weights in scaled_weights
        ]
        ngram_weights = np.column_stack(sums)
        return lambda spectra: index.product(spectra, ngram_weights.__getitem__)


def train(
    docs: DataFrame,
    max_n: int = 4,
    landmarks: int = 512,
    landmark_grams: int = 4096,
    examples_per_language: int = 5000,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on the documents with a non-null `lang` and at least one letter in `text`.

    About `examples_per_language` full texts per language are sampled by hash and deduplicated.
    The `landmarks` are sampled from these, stratified evenly by language. To bound the model size,
    each landmark keeps a uniform sample of at most `landmark_grams` n-grams. With no examples, the
    model has no languages. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), sanitize_text())
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    language_counts = _estimate_language_counts(labelled_df)
    if not language_counts:
        return LanguageModel((), max_n)
    examples_df = materialize(
        _sample_examples(labelled_df, language_counts, examples_per_language)
    )
    spectra = _collect_landmark_spectra(examples_df, landmarks, max_n, landmark_grams)
    index = LandmarkIndex.of(spectra)
    gram_matrix, moments = _normal_equations(
        examples_df, index, max_n, len(language_counts)
    )

    # Solve in an orthonormal basis of the landmarks' span, which drops duplicate landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh(index.kernel(spectra))
    is_significant = eigenvalues > eigenvalues[-1] * 1e-10
    basis = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    system = basis.T @ gram_matrix @ basis + ridge * np.eye(is_significant.sum())
    weights = basis @ np.linalg.solve(system, basis.T @ moments)
    return LanguageModel(tuple(language_counts), max_n, index, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full `text`.

    Regression on 0/1 targets estimates probabilities, so the score is the top estimate divided by
    the sum of the positive estimates. Ties go to the more frequent language. Null texts and texts
    without letters get `und` and 0, as do all texts if the model has no languages. Duplicate rows
    and rows with a null id are scored normally, and empty input gives empty output. Very long
    texts are processed in slices and need eight bytes per distinct n-gram.
    """
    texts_df = select_texts(docs)
    if not model.languages:
        undetermined = F.lit(UNDETERMINED).alias("lang_pred")
        return texts_df.select("doc_id", undetermined, F.lit(0.0).alias("score"))
    broadcast_index = docs.sparkSession.sparkContext.broadcast(vars(model.landmarks))
    languages = model.languages
    max_n = model.longest
    weights = model.weights

    def predict(batches: Batches) -> Iterator[Columns]:
        local_model = LanguageModel(
            languages, max_n, LandmarkIndex(**broadcast_index.value), weights
        )
        decision_fn = local_model.decision_function()
        labels = pa.array([*languages, UNDETERMINED])
        for batch, spectra in _iter_spectra(batches, max_n):
            estimates = decision_fn(spectra)
            has_letters = np.array(batch["lettered"])
            clipped = np.maximum(estimates, np.finfo(float).eps)
            label_ids = np.where(has_letters, estimates.argmax(axis=1), len(languages))
            confidence = clipped.max(axis=1) / clipped.sum(axis=1)
            yield batch["doc_id"], labels.take(label_ids), confidence * has_letters

    flagged_df = texts_df.withColumn("lettered", F.col("text").rlike(r"\p{L}"))
    return map_batches(
        flagged_df, predict, "doc_id bigint, lang_pred string, score double"
    )


def _estimate_language_counts(labelled_df: DataFrame) -> dict[str, int]:
    """Return the approximate number of distinct texts per language, in descending order."""
    distinct_count = F.approx_count_distinct("text").alias("size")
    rows = (
        labelled_df.groupBy("lang")
        .agg(distinct_count)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, which cannot all be languages"
        )
    return dict(sorted(rows, key=lambda row: (-row.size, row.lang)))


def _sample_examples(
    labelled_df: DataFrame, language_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample distinct texts with their `label` and approximate random rank per language (`place`)."""
    label_map = F.map_from_arrays(
        F.lit(list(language_counts)), F.lit(list(range(len(language_counts))))
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text", "lang"), 11) / (1 << 53)
    label = label_map[F.col("lang")]
    rank = (
        uniform_hash
        * F.lit([float(count) for count in language_counts.values()])[label]
    )
    ranked_df = labelled_df.select("text", label.alias("label"), rank.alias("place"))
    return ranked_df.filter(F.col("place") < per_language).distinct()


def _collect_landmark_spectra(
    examples_df: DataFrame, count: int, max_n: int, max_ngrams: int
) -> list[np.ndarray]:
    def sketch(batches: Batches) -> Iterator[Columns]:
        for _, spectra in _iter_spectra(batches, max_n):
            yield [[spectrum[:max_ngrams].tobytes() for spectrum in spectra]]

    max_rank = (
        examples_df.select("place")
        .orderBy("place")
        .limit(count)
        .agg(F.max("place"))
        .first()[0]
    )
    landmarks_df = examples_df.filter(F.col("place") <= max_rank).select("text")
    sketches = sorted(
        row.grams for row in map_batches(landmarks_df, sketch, "grams binary").collect()
    )
    return [np.frombuffer(buffer, np.uint64) for buffer in sketches]


def _normal_equations(
    examples_df: DataFrame, marks: LandmarkIndex, max_n: int, num_languages: int
) -> list[np.ndarray]:
    """Return K'K and K'Y, where K is the example-landmark kernel matrix and Y the one-hot labels."""
    broadcast_index = examples_df.sparkSession.sparkContext.broadcast(vars(marks))
    num_landmarks = len(marks.sizes)

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        index = LandmarkIndex(**broadcast_index.value)
        sums = np.zeros((num_landmarks, num_landmarks + num_languages))
        for batch, spectra in _iter_spectra(batches, max_n):
            kernel = index.kernel(spectra)
            targets = batch["label"].to_numpy()[:, None] == np.arange(num_languages)
            sums += kernel.T @ np.hstack([kernel, targets])
        if sums.any():
            yield np.arange(num_landmarks), list(sums)

    # A shard's partial sums can be larger than its input, so scale the shard count with the number
    # of examples rather than the cluster size.
    num_shards = min(math.ceil(examples_df.count() / _EXAMPLES_PER_SHARD), _MAX_SHARDS)
    shard_id = F.pmod(F.hash("place"), F.lit(num_shards))
    sharded_df = deal(examples_df.withColumn("share", shard_id), "share", num_shards)
    elementwise_sum = F.aggregate(
        F.collect_list("sums"),
        F.array_repeat(F.lit(0.0), num_landmarks + num_languages),
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    partial_sums_df = map_batches(
        sharded_df, compute_partial_sums, "landmark int, sums array<double>"
    )
    rows = sorted(partial_sums_df.groupBy("landmark").agg(elementwise_sum).collect())
    return np.hsplit(np.array([sums for _, sums in rows]), [num_landmarks])


def _iter_spectra(
    batches: Batches, max_n: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield batches sized for one matrix multiplication, along with the spectra of their texts."""
    extractor = SpectrumExtractor(max_n)
    for chunk in iter_chunks(batches):
        for start in range(0, chunk.num_rows, _TEXTS_PER_BATCH):
            batch = chunk.slice(start, _TEXTS_PER_BATCH)
            yield batch, [extractor.read(text) for text in batch["text"].to_pylist()]


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])]
