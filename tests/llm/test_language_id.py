"""Test language identification against set-based and dense-matrix references and held-out data."""

from __future__ import annotations

import math
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.llm import jobs, language_id
from gustline.llm.language_files import load_model, save_model
from gustline.llm.language_id import (
    LandmarkIndex,
    SpectrumExtractor,
    identify_languages,
    train,
)
from gustline.llm.tables import read_table
from tests.llm.corpus import collect_by_id, make_documents_df, edge_case_documents

# Synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ka ki ku ta ti na".split(),
    "bb": "ol el al ta ul ér".split(),
    "cc": "жа зи до ти на".split(),
}


def sample(lang: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables)).capitalize() + "."


def labelled(**sizes: int) -> list[tuple]:
    pairs = [
        (sample(lang, seed), lang)
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    return [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]


def reference_spectrum(text: str) -> set[str]:
    letters = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    padded = " ".join(["", *letters.split(), ""]) if text else ""
    return {padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)}


def reference_kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
    def cosine_similarity(a: set, b: set) -> float:
        return len(a & b) / math.sqrt(max(len(a) * len(b), 1))

    spectra = [reference_spectrum(text) for text in right_texts]
    return np.array(
        [
            [cosine_similarity(a, b) for b in spectra]
            for a in map(reference_spectrum, left_texts)
        ]
    )


@pytest.mark.parametrize("slice_chars", [1, 7, 1 << 17])
def test_kernel_matches_reference_for_any_chunk_size(monkeypatch, slice_chars):
    monkeypatch.setattr(language_id, "_SLICE_CHARS", slice_chars)
    monkeypatch.setattr(language_id, "_GRAMS_PER_PRODUCT", 50)
    landmarks = [text for _, text, _ in labelled(aa=3, bb=3, cc=2)]
    texts = [
        *landmarks,
        "",
        "12 !",
        "k",
        "Ka   ki,\n\n 9 KU 日本語 é 😀",
        sample("bb", 9, 300),
    ]
    extractor = SpectrumExtractor(4)
    kernel = LandmarkIndex.of([extractor.read(t) for t in landmarks]).kernel(
        [extractor.read(t) for t in texts]
    )
    np.testing.assert_allclose(kernel, reference_kernel(texts, landmarks))


@pytest.mark.parametrize("most_folded", [0, 1 << 23])
def test_matches_exact_kernel_ridge_when_all_examples_are_landmarks(
    spark, monkeypatch, most_folded
):
    monkeypatch.setattr(language_id, "_MOST_FOLDED_WEIGHTS", most_folded)
    rows = labelled(aa=9, bb=7, cc=5)
    model = train(make_documents_df(spark, rows + rows[:4]), ridge=0.5)
    assert model.languages == ("aa", "bb", "cc")

    train_texts = [text for _, text, _ in rows]
    targets = np.array(
        [[lang == name for name in model.languages] for _, _, lang in rows]
    )
    test_texts = [
        sample(a, 50, 4) + sample(b, 51, 3) for a in SYLLABLES for b in SYLLABLES
    ]
    dual_coef = np.linalg.solve(
        reference_kernel(train_texts, train_texts) + 0.5 * np.eye(len(train_texts)),
        targets,
    )
    scores = np.maximum(reference_kernel(test_texts, train_texts) @ dual_coef, 0)
    predictions = sorted(
        identify_languages(
            make_documents_df(spark, enumerate(test_texts)), model
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        model.languages[i] for i in scores.argmax(1)
    ]
    np.testing.assert_allclose(
        [row.score for row in predictions], scores.max(1) / scores.sum(1)
    )


def test_sampling_keeps_rare_language_and_bounds_model_size(spark):
    duplicates = [(None, sample("bb", 0), "bb")] * 500
    docs_df = make_documents_df(spark, labelled(aa=600, bb=3, cc=40) + duplicates)
    model = train(docs_df, landmarks=24, landmark_grams=100, examples_per_language=30)
    assert len(model.landmarks.sizes) == 24 and model.landmarks.sizes.max() == 100
    test_rows = [(doc_id, sample(lang, 999)) for doc_id, lang in enumerate(SYLLABLES)]
    predictions = sorted(
        identify_languages(make_documents_df(spark, test_rows), model).collect()
    )
    assert [row.lang_pred for row in predictions] == list(SYLLABLES)


def test_handles_edge_case_rows(spark):
    invalid_rows = [(90, None, "dd"), (91, "123", "dd"), (92, sample("aa", 70), None)]
    model = train(make_documents_df(spark, labelled(aa=5, cc=5) + invalid_rows))
    assert set(model.languages) == {"aa", "cc"}

    rows = [
        *edge_case_documents(),
        (20, "42 - 7!"),
        (21, "7 " * 400_000 + sample("cc", 80)),
    ]
    result = identify_languages(make_documents_df(spark, rows), model).collect()
    predictions = {row.doc_id: row for row in result}
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert {doc_id for doc_id, row in predictions.items() if row[1:] == ("und", 0)} == {
        1,
        2,
        3,
        20,
    }
    assert predictions[21].lang_pred == "cc"
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "ka ki")]), train(make_documents_df(spark, []))
    )
    assert collect_by_id(predictions_df) == {1: (1, "und", 0)}


@pytest.mark.parametrize("examples", [0, 5])
def test_save_and_load_preserves_predictions(spark, tmp_path, examples):
    model = train(make_documents_df(spark, labelled(aa=examples, cc=examples)))
    path = f"{tmp_path}/model"
    save_model(spark, model, path)
    test_df = make_documents_df(
        spark, [(1, sample("aa", 80)), (2, sample("cc", 81)), (3, None)]
    )
    loaded = load_model(spark, path)
    assert collect_by_id(identify_languages(test_df, loaded)) == collect_by_id(
        identify_languages(test_df, model)
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = jobs.document_languages(spark, data_dir).filter("held_out")
    eval_df = predictions_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    correct, total = eval_df.agg(
        F.count_if(F.expr("lang = lang_pred")), F.count("*")
    ).first()
    assert total > 250 and correct / total > 0.98
