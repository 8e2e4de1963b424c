from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gustline.llm.blocks import CompressedBlocks
from gustline.llm.jobs import document_quality
from gustline.llm.perplexity import (
    BEGIN,
    END,
    FALLBACK_DISCOUNTS,
    classify_quality,
    estimate_discounts,
    compute_perplexities,
    train,
)
from gustline.llm.tables import filter_by_ids, read_table, select_texts
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    edge_case_documents,
    generate_text,
)


class ReferenceKneserNey:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, training_texts: list[str], order: int):
        self.order = order
        counts = Counter(ngram for text in training_texts for ngram in self.grams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = estimate_discounts(
                [counts_of_counts[k] for k in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str) -> list[bytes]:
        padded = BEGIN * (self.order - 1) + text.encode() + END
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        counts = self.following.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram)][min(n, 3) - 1]
            for byte, n in counts.items()
        }
        discounted = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def perplexity(self, text: str) -> float:
        ngram_counts = Counter(self.grams(text))
        log_prob = sum(
            n * math.log(self.probability(ngram)) for ngram, n in ngram_counts.items()
        )
        return math.exp(-log_prob / ngram_counts.total())


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert estimate_discounts([100, 0, 20, 10]) == FALLBACK_DISCOUNTS


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey([generate_text(1, 300)], 3)
    for context in (b"ba", b"zz", BEGIN * 2):
        assert sum(
            model.probability(context + bytes([b])) for b in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 5])
def test_perplexities_match_reference(spark, order):
    training_texts = [generate_text(seed, 150) for seed in range(20)] + ["", "Ünï ©ode"]
    model = train(make_documents_df(spark, [*enumerate(training_texts)]), order)
    reference = ReferenceKneserNey(training_texts, order)
    rows = edge_case_documents()
    result_df = compute_perplexities(make_documents_df(spark, rows), model)
    assert result_df.count() == len(rows)
    scored = collect_by_id(result_df)
    for doc_id, text in rows:
        assert scored[doc_id].perplexity == pytest.approx(
            reference.perplexity(text or ""), rel=1e-5
        )


def test_thresholds_are_per_language_and_inclusive(spark):
    model = train(
        make_documents_df(
            spark, [(seed, generate_text(seed, 200)) for seed in range(10)]
        ),
        3,
    )
    rows = [(i, generate_text(100 + i, 50), "aa") for i in range(9)] + [
        (9, "$$$ ### " * 9, "aa")
    ]
    rows += [(i, "xqz wvy", None) for i in range(10, 20)]
    classified = collect_by_id(
        classify_quality(make_documents_df(spark, rows), model, keep_quantile=0.9)
    )
    assert [doc_id for doc_id, row in classified.items() if not row.kept] == [9]
    assert classified[10].threshold > classified[0].threshold


@pytest.mark.parametrize("quantile", [0.5, 0.9])
def test_thresholds_approximate_exact_quantiles(spark, quantile):
    model = train(
        make_documents_df(
            spark, [(seed, generate_text(seed, 200)) for seed in range(5)]
        ),
        2,
    )
    rows = [
        (n, generate_text(n % 170, 1 + n % 17), ["aa", "bb", None][n % 3])
        for n in range(400)
    ]
    classified = classify_quality(
        make_documents_df(spark, rows), model, quantile
    ).collect()
    for row in classified:
        perplexities = sorted(
            other.perplexity for other in classified if other.lang == row.lang
        )
        exact = perplexities[math.ceil(quantile * len(perplexities)) - 1]
        assert exact <= row.threshold <= exact * 1.00025
        assert row.kept == (row.perplexity <= row.threshold)


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    model = train(empty_df, 2)
    assert classify_quality(empty_df, model).count() == 0
    (row,) = classify_quality(make_documents_df(spark, [(1, "any")]), model).collect()
    assert row.kept and row.perplexity == pytest.approx(256)


def test_each_row_is_assigned_to_exactly_one_block(spark):
    blocks = CompressedBlocks(
        select_texts(
            make_documents_df(spark, [(i, generate_text(i, 20)) for i in range(200)])
        ),
        500,
    )

    def extract_doc_ids(batches):
        return [doc_id for batch in batches for doc_id in batch["doc_id"].to_pylist()]

    result = blocks.ask(extract_doc_ids, "doc_id long").collect()
    assert sorted(row.doc_id for row in result) == list(range(200))
    assert len({row.block for row in result}) > 20


def test_rejects_documents_labelled_low_quality(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    classified_df = document_quality(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        classified_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.45


def test_classification_generalises_to_held_out_documents(spark, data_root):
    docs, labels = (
        read_table(spark, f"{data_root}/sf0.01", n) for n in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 3 == 0
    model = train(filter_by_ids(docs, labels.filter("quality = 1").filter(~held_out)))
    classified_df = classify_quality(docs, model).join(
        labels.filter(held_out), "doc_id"
    )
    keep_rates = dict(
        classified_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.5
