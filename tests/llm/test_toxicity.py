"""Tests for toxicity scoring. The "insults" are made-up nonsense words."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.llm import toxicity
from gustline.llm.jobs import document_toxicity, train_and_score_toxicity
from gustline.llm.tables import read_table
from gustline.llm.toxicity import (
    is_held_out,
    find_maximal_segments,
    score_toxicity,
    train,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    edge_case_documents,
    generate_text,
    table,
)

INSULTS = ["zorbwit", "zorbface", "quaxhead"]


def reference_segments(scores: list[int], start: int = 0) -> list[tuple[int, int, int]]:
    """Find maximal segments: take the shortest top-scoring one, then recurse on both sides."""
    spans = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    i, j = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[i:j]) <= 0:
        return []
    best = (start + i, start + j - 1, sum(scores[i:j]))
    return [
        *reference_segments(scores[:i], start),
        best,
        *reference_segments(scores[j:], start + j),
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.integers(-5, 5), max_size=14))
def test_linear_scan_finds_maximal_segments(scores):
    positive = [i for i, score in enumerate(scores) if score > 0]
    prefix_sums = [0, *accumulate(scores)]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive], [prefix_sums[i + 1] for i in positive]
    )
    assert [
        (positive[i], positive[j], score) for i, j, score in segments
    ] == reference_segments(scores)


def generate_toxic_text(seed: int) -> str:
    words = generate_text(seed, 60).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 60))
        for i in range(300)
    ]
    # Add 40 duplicates of one toxic text, the only one that contains the word "wxyzzy".
    rows += [(i, f"{generate_toxic_text(1000)} wxyzzy") for i in range(300, 340)]
    labels = [(i, None, int(i % 5 == 0 or i >= 300)) for i, _ in rows]
    labels += [(1, 1, None), (None, 0, 1)]
    return make_documents_df(spark, rows), table(spark, "labels", labels)


@pytest.fixture(scope="module")
def model(training):
    return train(*training)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Zorbwit, ba quaxhead"
    second = "zorbface zorbling"
    text = f"{generate_text(1, 4000)} 😀 {first} {generate_text(2, 4000)} {second}! {generate_text(3, 50)}"
    (row,) = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.predicted == 1
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]


def test_duplicate_training_examples_do_not_make_rare_words_toxic(spark, model):
    (row,) = score_toxicity(
        make_documents_df(spark, [(1, "wxyzzy wxyzzy")]), model
    ).collect()
    assert (row.predicted, row.passages) == (0, [])


def test_training_excludes_only_verified_near_duplicates(spark):
    shared_prefix = generate_text(1, 60)
    rows = [(n, f"{shared_prefix} {generate_text(n + 100, 30)}") for n in range(20)]
    rows += [
        (20, rows[5][1] + " more"),
        (21, rows[5][1]),
        (22, "a b"),
        (23, "A, b"),
        (24, "a c"),
    ]
    labels = table(spark, "labels", [(n, None, 1) for n, _ in rows])
    examples = toxicity._select_training_examples(
        make_documents_df(spark, rows), labels, 100
    ).collect()
    assert sorted(row.doc_id for row in examples) == [*range(20), 22, 24]


def test_model_and_scores_match_reference(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 20))
        for n in range(100)
    ]
    rows[1] = (1, f"{generate_text(1, 20)} zorbface")
    labels = {n: int(n % 4 == 0) for n, _ in rows}
    docs = make_documents_df(spark, rows)
    model = train(
        docs, table(spark, "labels", [(n, None, label) for n, label in labels.items()])
    )

    def extract_terms(word: str) -> set[str]:
        return {word, f"stem {word[:4]}"}

    counts = [Counter(), Counter()]
    for n, text in rows:
        counts[labels[n]].update(set().union(*map(extract_terms, text.split())))
    totals = [class_counts.total() + 1 for class_counts in counts]

    def compute_weight(term: str, held_out_label: int | None) -> float:
        term_counts = [max(counts[k][term] - (k == held_out_label), 0) for k in (0, 1)]
        clean, toxic = (term_counts[k] + 2 * totals[k] / sum(totals) for k in (0, 1))
        log_odds = math.log(toxic / totals[1] * totals[0] / clean)
        return max(log_odds - 1.5 * math.sqrt(1 / toxic + 1 / clean) - 1, 0)

    def score_segments(text: str, held_out_label: int | None) -> list[float]:
        scores = [
            max(compute_weight(t, held_out_label) for t in extract_terms(word)) - 0.01
            for word in text.split()
        ]
        return [score for _, _, score in reference_segments(scores)]

    clean_texts = [text for n, text in rows if not labels[n]]
    background_scores = [
        1.0,
        *(score for text in clean_texts for score in score_segments(text, 0)),
    ]
    rate = len(background_scores) / (
        sum(len(text.split()) for text in clean_texts) + 100
    )
    decay = len(background_scores) / sum(background_scores)

    def compute_evidence(text: str, held_out_label: int | None) -> float:
        num_words = len(text.split())
        e_values = (
            rate * num_words * math.exp(-decay * score)
            for score in score_segments(text, held_out_label)
        )
        return math.log1p(sum(math.log1p(1 / e_value) for e_value in e_values))

    def predict_probability(x: float) -> float:
        return 1 / (1 + math.exp(-model.intercept - model.slope * x))

    assert len(model.weights) == sum(
        compute_weight(term, None) > 0 for term in counts[1]
    )
    # The gradient of the penalised log-likelihood is zero at the fitted logistic coefficients.
    samples = [(compute_evidence(text, labels[n]), labels[n]) for n, text in rows]
    errors = [(x, label - predict_probability(x)) for x, label in samples]
    gradient = sum(error for _, error in errors), sum(x * error for x, error in errors)
    assert gradient == pytest.approx(
        ((model.intercept + 2) / 10, (model.slope - 1) / 10), abs=1e-4
    )
    scored = collect_by_id(score_toxicity(docs, model))
    expected = [predict_probability(compute_evidence(text, None)) for _, text in rows]
    assert [scored[n].score for n, _ in rows] == pytest.approx(expected, abs=1e-5)


def test_edge_case_documents_are_not_flagged(spark, model):
    scored = score_toxicity(
        make_documents_df(spark, edge_case_documents()), model
    ).collect()
    assert len(scored) == len(edge_case_documents())
    assert all(0 <= row.score < 0.5 and not row.passages for row in scored)


def test_held_out_labels_do_not_affect_scores(training):
    docs, labels = training
    flipped = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    result_df = train_and_score_toxicity(docs, labels.withColumn("toxic", flipped))
    assert collect_by_id(result_df) == collect_by_id(
        train_and_score_toxicity(docs, labels)
    )


def test_empty_labels_or_documents_produce_no_toxic_predictions(spark, training):
    docs, labels = training
    assert (
        train_and_score_toxicity(docs, labels.limit(0)).filter("predicted = 1").count()
        == 0
    )
    assert train_and_score_toxicity(make_documents_df(spark, []), labels).count() == 0


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_table(spark, data_dir, "labels")
    predictions_df = document_toxicity(spark, data_dir).join(labels, "doc_id")
    positive_rates = dict(
        predictions_df.filter("held_out")
        .groupBy("toxic")
        .agg(F.avg("predicted"))
        .collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
