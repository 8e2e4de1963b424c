"""Test that processing very long texts in chunks preserves results and bounds memory usage."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gustline.llm import perplexity, simhash, toxicity, words
from gustline.llm.decontamination import find_contamination
from gustline.llm.language_id import SpectrumExtractor
from gustline.llm.words import WordTokenizer
from tests.llm.corpus import make_documents_df, generate_text, table

TEXT = f"{generate_text(1, 300)} 😀 日本語です{' ' * 90}{'x' * 200}, {generate_text(2, 300)}"
EMPTY_NGRAMS = pa.table({"gram": [1], "share": [0.0], "backoff": [1.0]})


def make_word_weights(text: str) -> pd.Series:
    return pd.Series(0.2, WordTokenizer().read(pa.array([text])).hashes.view(np.int64))


@pytest.mark.parametrize("size", [1, 17, 500])
def test_results_are_independent_of_chunk_size(monkeypatch, size):
    def compute_results() -> list:
        texts = pa.array([TEXT])
        chunks = WordTokenizer().read_in_parts(texts, overlap=4)
        lengths, segments = toxicity._find_segments(
            WordTokenizer(), texts, make_word_weights("ba 本 kilo")
        )
        return [
            [value for chunk in chunks for value in chunk.shingles(5)[1]],
            (list(lengths), segments),
            [
                ngram
                for ngrams, _ in perplexity._extract_ngrams(texts, 5)
                for ngram in ngrams
            ],
            [simhash.fingerprint(text.encode()) for text in (TEXT, "  two  words ")],
        ]

    expected = compute_results()
    monkeypatch.setattr(words, "CHUNK_BYTES", size)
    monkeypatch.setattr(perplexity, "_CHUNK_BYTES", size)
    monkeypatch.setattr(simhash, "_SLICE_BYTES", size)
    assert compute_results() == expected


@pytest.mark.parametrize(
    "work",
    [
        lambda batch: toxicity._find_segments(
            WordTokenizer(), batch["text"], make_word_weights("kilomu")
        ),
        lambda batch: list(perplexity._score([batch], EMPTY_NGRAMS, 5)),
        lambda batch: simhash.fingerprint(batch["text"][0].as_buffer().to_pybytes()),
        lambda batch: SpectrumExtractor(4).read(batch["text"][0].as_py()),
    ],
    ids=["words", "grams", "fingerprint", "spectrum"],
)
def test_peak_memory_stays_under_four_times_input_size(work):
    passage = generate_text(3, 20_000).replace(" ", "", 15_000) + " "
    text = passage * (50_000_000 // len(passage.encode()))
    batch = pa.record_batch({"doc_id": [1], "lang": ["aa"], "text": [text]})
    tracemalloc.start()
    try:
        work(batch)
        assert tracemalloc.get_traced_memory()[1] < 200_000_000
    finally:
        tracemalloc.stop()


def test_detects_contamination_across_chunk_boundary(spark):
    item = generate_text(4, 30)
    text = "x " * (words.CHUNK_BYTES // 2 - 40) + item + " y" * 1000
    matches_df = find_contamination(
        make_documents_df(spark, [(1, text)]), table(spark, "benchmark", [(7, item)])
    )
    assert matches_df.collect() == [(1, 7, 1)]
