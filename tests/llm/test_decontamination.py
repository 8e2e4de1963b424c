from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from gustline.llm import bloom
from gustline.llm.decontamination import (
    SKETCH_BITS,
    find_contamination,
    find_sketch_hits,
)
from gustline.llm.jobs import benchmark_leaks
from gustline.llm.tables import read_table
from tests.llm.corpus import (
    make_documents_df,
    filter_rows_with_id,
    edge_case_documents,
    generate_text,
    table,
)


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force_matches(docs, items, threshold=0.8) -> list[tuple[int, int, float]]:
    widths = {
        item: min(len(re.findall(r"[^\W_]+", item[1] or "")), 5) for item in items
    }
    item_shingles = {
        item: shingles(item[1], width) for item, width in widths.items() if width
    }
    matches = set()
    for doc_id, text in filter_rows_with_id(docs):
        doc_shingles = set().union(
            *(shingles(text, width) for width in set(widths.values()) if width)
        )
        scores = (
            (item_id, len(s & doc_shingles) / len(s))
            for (item_id, _), s in item_shingles.items()
        )
        matches |= {
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= threshold
        }
    return sorted(matches)


@pytest.mark.parametrize(("threshold", "filter_bits"), [(0.8, 1 << 28), (0.5, 64)])
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, threshold, filter_bits
):
    monkeypatch.setattr(bloom, "MAX_BITS", filter_bits)
    rng = random.Random(7)
    preamble = generate_text(999, 8)
    sizes = [rng.randint(5, 70) for _ in range(40)]
    items = [
        (i, f"{preamble * (i % 2)} {generate_text(500 + i, size)}")
        for i, size in enumerate(sizes)
    ]
    items += [
        (40, None),
        (41, "?!"),
        (42, "two words"),
        (43, items[0][1].upper()),
        items[1],
    ]
    docs = edge_case_documents() + [(20, preamble)]
    for doc_id in range(100, 300):
        words = rng.choice(items[:40])[1].title().split()
        split_index = rng.randrange(len(words))
        filler = generate_text(doc_id, rng.choice([0, 0, 1, 300]))
        parts = [*words[rng.randrange(4) : split_index], filler, *words[split_index:]]
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 50]))} “{', '.join(parts)}”",
            )
        )
    matches_df = find_contamination(
        make_documents_df(spark, docs), table(spark, "benchmark", items), 5, threshold
    )
    expected = brute_force_matches(docs, items, threshold)
    assert 100 < len(expected) and any(
        containment < 1 for _, _, containment in expected
    )
    assert sorted(map(tuple, matches_df.collect())) == expected


def test_threshold_is_inclusive(spark):
    words = generate_text(1, 14).split()
    docs_df = make_documents_df(
        spark, [(1, " ".join(words[:12])), (2, " ".join(words[:11]))]
    )
    matches_df = find_contamination(
        docs_df, table(spark, "benchmark", [(7, " ".join(words))])
    )
    assert matches_df.collect() == [(1, 7, 0.8)]


def test_detects_contamination_in_cjk_text_without_spaces(spark):
    item = "下列哪一种动物在冬天会换毛"
    docs_df = make_documents_df(
        spark,
        [(1, f"今天的题目是{item}请大家回答abc"), (2, "下列哪一种植物在春天会开花")],
    )
    assert find_contamination(
        docs_df, table(spark, "benchmark", [(7, f"{item}？")])
    ).collect() == [(1, 7, 1)]


def test_ten_million_unrelated_shingles_yield_few_false_positives(spark):
    # A sketch holds up to 30% of an item's shingles.
    sketches_df = spark.range(3_000_000).select(F.xxhash64("id").alias("hash"))
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 500)) for n in range(1000)]
    )
    hashed_df = docs_df.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    assert (
        find_sketch_hits(
            hashed_df, bloom.BloomFilter.of(sketches_df, SKETCH_BITS), [5]
        ).count()
        < 10
    )


def test_empty_input_returns_no_rows(spark):
    benchmark_df = table(spark, "benchmark", [(1, generate_text(1, 9))])
    assert find_contamination(make_documents_df(spark, []), benchmark_df).count() == 0
    assert (
        find_contamination(
            make_documents_df(spark, edge_case_documents()), benchmark_df.limit(0)
        ).count()
        == 0
    )


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    expected = brute_force_matches(
        docs_df.select("doc_id", "text").collect(), benchmark_df.collect()
    )
    assert (
        expected
        and sorted(map(tuple, benchmark_leaks(spark, data_dir).collect())) == expected
    )
