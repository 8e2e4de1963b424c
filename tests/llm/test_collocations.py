"""Test phrase counts and collocations against an in-memory reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm import collocations, jobs, phrase_counts
from gustline.llm.collocations import mine_collocations
from gustline.llm.phrase_counts import find_frequent_phrases
from gustline.llm.tables import read_table
from tests.llm.corpus import (
    make_documents_df,
    inject_task_failure,
    edge_case_documents,
    generate_text,
)


def reference_counts(rows: list[tuple], min_count: int, max_words: int = 5) -> dict:
    counts = Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for clause in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", clause)
            counts.update(
                ("und" if lang is None else lang, tuple(words[start : start + width]))
                for start in range(len(words))
                for width in range(min(max_words, len(words) - start) + 1)
            )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(
    rows: list[tuple], min_count: int, top: int, percent: int = 100
) -> list:
    counts = reference_counts(rows, min_count)
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in counts.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= percent * counts[lang, words[start:end]]
    }
    scored = []
    for (lang, words), count in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            total, split_points = counts[lang, ()], range(1, len(words))
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * total // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    left,
                    right,
                    total,
                    1000 * count * total // (left * right),
                )
            )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *rest))
    return [row for row in ranked if row[1] <= top]


def generate_corpus() -> list[tuple]:
    """Generate documents from a small vocabulary so that many phrases repeat and scores tie."""
    rng = random.Random(5)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "x y",
        "\x00",
        "😀",
        "￿",
        "New York City",
        "hong kong",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]

    def random_text(size: int) -> str:
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(size))

    langs = ["en", "de", None, "und", ""]
    rows = [
        (doc_id, random_text(doc_id % 70), rng.choice(langs)) for doc_id in range(300)
    ]
    repetitive_rows = [
        (300, "ha " * 3000, "en"),
        (301, "w" * 9000 + " " * 5000 + "ha ha", "en"),
    ]
    edge_cases = [
        (doc_id, text and text[:20_000], "odd")
        for doc_id, text in edge_case_documents()
    ]
    return rows + rows[:30] + repetitive_rows + edge_cases


def collect_phrase_counts(spark, rows: list[tuple], min_count: int, **options) -> dict:
    result = find_frequent_phrases(
        make_documents_df(spark, rows), min_count, 5, **options
    ).collect()
    return {
        (lang, tuple(phrase.split(" ")[:width])): count
        for lang, phrase, width, count in result
    }


@pytest.mark.parametrize("segment_bytes", [8_000, 6 << 20])
def test_counts_are_exact_for_any_segment_size(spark, segment_bytes):
    assert collect_phrase_counts(
        spark, generate_corpus(), 4, segment_bytes=segment_bytes
    ) == reference_counts(generate_corpus(), 4)


def test_counts_are_exact_after_task_retries(spark, monkeypatch):
    original = phrase_counts.map_batches
    monkeypatch.setattr(
        phrase_counts, "map_batches", lambda *args: inject_task_failure(original(*args))
    )
    assert collect_phrase_counts(
        spark, generate_corpus(), 20, segment_bytes=30_000
    ) == reference_counts(generate_corpus(), 20)


def test_counts_are_exact_when_shuffled_fingerprints_collide(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "FINGERPRINT_BITS", 5)
    assert collect_phrase_counts(spark, generate_corpus(), 20) == reference_counts(
        generate_corpus(), 20
    )


def test_counts_are_exact_when_all_word_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(
        phrase_counts, "_hashes", lambda words: np.ones(len(words), np.uint64)
    )
    assert collect_phrase_counts(spark, generate_corpus(), 20) == reference_counts(
        generate_corpus(), 20
    )


@pytest.mark.parametrize(("bits", "failing"), [(24, False), (5, True)])
def test_counts_are_exact_with_relay_stage(spark, monkeypatch, bits, failing):
    monkeypatch.setattr(phrase_counts, "DIRECT_SHARDS", 1)
    monkeypatch.setattr(phrase_counts, "FINGERPRINT_BITS", bits)
    if failing:
        original = phrase_counts.map_batches
        monkeypatch.setattr(
            phrase_counts,
            "map_batches",
            lambda *args: inject_task_failure(original(*args)),
        )
    assert collect_phrase_counts(
        spark, generate_corpus(), 6, segment_bytes=12_000
    ) == reference_counts(generate_corpus(), 6)


def test_handles_relays_without_frequent_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "DIRECT_SHARDS", 1)
    assert collect_phrase_counts(
        spark, generate_corpus(), 2999, segment_bytes=30_000
    ) == reference_counts(generate_corpus(), 2999)


def test_runs_stay_long_and_compact_as_shard_count_grows():
    batch = pa.record_batch({"lang": ["en"], "text": [generate_text(1, 1_000_000)]})
    ((_, (segment,)),) = phrase_counts._build_segments(
        [batch], phrase_counts.SEGMENT_BYTES, 5
    )
    *_, (width, *entries) = phrase_counts._count_segment_phrases(segment, 5)

    def bytes_per_entry(runs: list[bytes]) -> float:
        assert len(entries[0]) / len(runs) > 100
        return sum(map(len, runs)) / len(entries[0])

    # A relay's counts are distributed within its shard like a segment's entries across all shards.
    relay_columns = [
        [0],
        [width],
        [0],
        phrase_counts._partition_by_shard(*entries, 1, 32)[1],
    ]
    relay_table = pa.table(relay_columns, ["shard", "width", "relay", "entries"])
    for text_bytes in (1 << 40, 100 << 40):
        num_shards, num_parts = phrase_counts._plan_shard_layout(
            text_bytes // (2 * phrase_counts.SEGMENT_BYTES)
        )
        ((*_, relay_runs),) = phrase_counts._build_relay_runs(
            relay_table, num_parts, 24, 100
        )
        assert (
            bytes_per_entry(
                phrase_counts._partition_by_shard(*entries, num_shards, 32)[1]
            )
            < 7
        )
        assert bytes_per_entry(relay_runs) < 4


@pytest.mark.parametrize(("top", "percent", "heat"), [(2000, 100, 10**6), (7, 60, 100)])
def test_collocations_match_reference(spark, monkeypatch, top, percent, heat):
    monkeypatch.setattr(collocations, "PHRASES_PER_HEAT", heat)
    result_df = mine_collocations(
        make_documents_df(spark, generate_corpus()),
        3,
        top=top,
        absorbed_percent=percent,
    )
    assert sorted(result_df.collect()) == reference_collocations(
        generate_corpus(), 3, top, percent
    )


def test_scores_are_exact_beyond_64_bits(spark):
    total = 10**14 + 7
    left = 10**12 + 39
    right = 3 * 10**12 + 1
    count = 10**12 - 11
    rows = [
        ("x", "", 0, total),
        ("x", "p", 1, left),
        ("x", "q", 1, right),
        ("x", "p q", 2, count),
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, width int, count bigint"
    )
    scored_df = collocations._score_candidates(
        counts_df.filter("width = 2").withColumnRenamed("count", "a"), counts_df
    )
    assert scored_df.first().score == 1000 * count * total // (left * right)


def test_input_without_words_returns_no_phrases(spark):
    for rows in ([], [(1, None), (2, ""), (3, " .\n")]):
        assert (
            mine_collocations(make_documents_df(spark, rows), 1, max_words=2).collect()
            == []
        )


def test_job_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text", "lang")
        .collect()
    )
    expected = reference_collocations(rows, 100, 2000)
    assert (
        expected
        and sorted(jobs.phrase_collocations(spark, data_dir).collect()) == expected
    )
