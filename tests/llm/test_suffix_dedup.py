from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.llm import suffix_dedup, suffix_runs
from gustline.llm.arrays import arrow_schema, record_batch
from gustline.llm.jobs import repeated_passages
from gustline.llm.suffix_dedup import (
    RUNS_SCHEMA,
    AnchorSelector,
    ShardRouter,
    hot_anchors,
    remove_duplicate_substrings,
)
from gustline.llm.suffix_runs import decode_run, encode_run, merge_runs, split_run
from gustline.llm.tables import read_table
from tests.llm.corpus import (
    make_documents_df,
    filter_rows_with_id,
    edge_case_documents,
    generate_text,
)


def reference_dedup(rows, window: int) -> list[tuple[int, int, int, bytes]]:
    """Deduplicate by counting all windows; return (id, size, removed span count, kept bytes)."""
    texts = [(doc_id, text.encode()) for doc_id, text in filter_rows_with_id(rows)]
    counts = Counter(
        hash(t[i : i + window]) for _, t in texts for i in range(len(t) - window + 1)
    )
    result = []
    for doc_id, text in texts:
        is_duplicate = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if counts[hash(text[i : i + window])] > 1:
                is_duplicate[i : i + window] = True
        num_spans = int((np.diff(is_duplicate.astype(int), prepend=0) == 1).sum())
        result.append(
            (
                doc_id,
                len(text),
                num_spans,
                np.frombuffer(text, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return sorted(result)


def run_suffix_dedup(
    spark, rows, window: int, **options
) -> list[tuple[int, int, int, bytes]]:
    result = remove_duplicate_substrings(
        make_documents_df(spark, rows), window, **options
    ).collect()
    return sorted(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in result
    )


def decode_runs(groups: list[list[bytes]]) -> list:
    encoded_runs = (
        encode_run(
            [(s, b"<", (n, -1, i)) for i, s in enumerate(group)],
            zstandard.ZstdCompressor(),
        )
        for n, group in enumerate(groups)
    )
    return [decode_run(run, zstandard.ZstdDecompressor()) for run in encoded_runs]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), min_size=1), max_size=7
    )
)
def test_merged_runs_are_sorted_with_correct_lcp_lengths(groups):
    merged = list(merge_runs(decode_runs(groups)))
    ordered = sorted(suffix for group in groups for suffix in group)
    assert [suffix for _, suffix, _, _ in merged] == ordered
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *ordered], ordered)
    ]
    assert [entry[0] for entry in merged] == lcp_lengths
    assert all(groups[n][i] == suffix for _, suffix, _, (n, _, i) in merged)


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), min_size=1), max_size=7
    )
)
def test_split_run_restores_original_runs_and_lcp_lengths(groups):
    parts = split_run(merge_runs(decode_runs(groups)), lambda origin: origin[0])
    assert parts == {n: list(run) for n, run in enumerate(decode_runs(groups))}


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    runs = decode_runs(
        [[b"x" * 500 + b"%03d" % n for n in range(k, 800, 8)] for k in range(8)]
    )
    bytes_compared = []
    original_common_prefix = suffix_runs.common_prefix

    def spy_common_prefix(a: bytes, b: bytes, known_length: int) -> int:
        bytes_compared.append(original_common_prefix(a, b, known_length) - known_length)
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    assert len(list(merge_runs(runs))) == 800
    assert sum(bytes_compared) < 7 * 500 + 3 * 800


def test_edge_case_documents_and_window_boundaries(spark):
    passage = generate_text(50, 100).replace("é", "e").replace("ü", "u")
    rows = edge_case_documents() + [
        (20, f"A{passage[:200]}B"),
        (21, f"C{passage[:200]}D"),
        (22, f"E{passage[201:400]}F"),
        (23, f"G{passage[201:400]}H"),
        (24, passage[:100]),
        (25, passage[100:200]),
        (26, "z" * 200),
        (27, "y" * 201),
        (28, "é" * 150_000),
        (
            29,
            f"{generate_text(51, 90)}|{generate_text(52, 30)}|{generate_text(51, 90)}",
        ),
        (29, "another text under the same id"),
    ]
    result = run_suffix_dedup(spark, rows, 200)
    assert result == reference_dedup(rows, 200)
    assert [
        kept_bytes for doc_id, _, _, kept_bytes in result if doc_id in (20, 27)
    ] == [b"AB", b""]
    assert run_suffix_dedup(spark, [], 200) == []


@pytest.mark.parametrize("window", [1, 11, 24])
@pytest.mark.parametrize(
    "hot", [False, True], ids=["plain anchors", "lengthened anchors"]
)
def test_dedup_matches_reference_on_random_texts(spark, monkeypatch, window, hot):
    if hot:
        monkeypatch.setattr(suffix_dedup, "HOT_SURROUNDINGS", 2)
        monkeypatch.setattr(
            suffix_dedup, "hot_anchors", lambda df, w: hot_anchors(df, w, 0.5)
        )
    rng = random.Random(window)
    parts = ["".join(rng.choices("abcé", k=rng.randint(1, window))) for _ in range(40)]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(12)))) for i in range(200)]
    assert run_suffix_dedup(spark, rows, window, shard_bytes=500) == reference_dedup(
        rows, window
    )


def test_dedup_with_relay_routing_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_DIRECT_SHARDS", 3)
    rng = random.Random(7)
    parts = ["".join(rng.choices("abcé", k=rng.randint(1, 24))) for _ in range(40)]
    rows = [
        (i - 9, "".join(rng.choices(parts, k=rng.randrange(12)))) for i in range(200)
    ]
    size = sum(len(text.encode()) for _, text in rows)
    assert ShardRouter.over(11) == ShardRouter(groups=4, width=3)
    assert run_suffix_dedup(
        spark, rows, 24, shard_bytes=size // 11 + 1
    ) == reference_dedup(rows, 24)


def test_shuffle_size_is_stable_with_1000x_more_shards():
    texts = [generate_text(seed, 1300) for seed in range(1000)]
    batch = pa.record_batch(
        {"doc_id": range(1000), "text": texts, "text_hash": range(1000)}
    )

    def collect_runs(outputs) -> list[bytes]:
        return [run for _, runs, _ in outputs for run in runs if run]

    def build_sorted_runs(router: ShardRouter) -> list[bytes]:
        return collect_runs(
            suffix_dedup._sort_locally([batch], AnchorSelector(200), router)
        )

    # A relay receives as much data as one local sort emits, all of it for its own shard group.
    large_router = ShardRouter.over(100_000)
    relay_input = build_sorted_runs(ShardRouter(1, large_router.width))
    columns = [0] * len(relay_input), relay_input, [None] * len(relay_input)
    relay_output = collect_runs(
        suffix_dedup._merge_relay_runs(
            [record_batch(columns, arrow_schema(RUNS_SCHEMA))], large_router
        )
    )
    baseline_bytes = sum(map(len, build_sorted_runs(ShardRouter.over(100))))
    assert sum(map(len, build_sorted_runs(large_router))) < 1.1 * baseline_bytes
    assert sum(map(len, relay_output)) < 1.1 * baseline_bytes


def test_texts_without_duplicates_bypass_the_join(spark, monkeypatch):
    rows = [(i, generate_text(i, 60)) for i in range(300)] + [
        (300, generate_text(0, 60))
    ]
    joined_dfs = []
    original_map_batches = suffix_dedup.map_batches

    def spy_map_batches(df, func, ddl):
        if "kept" in ddl:
            joined_dfs.append(df)
        return original_map_batches(df, func, ddl)

    monkeypatch.setattr(suffix_dedup, "map_batches", spy_map_batches)
    assert run_suffix_dedup(spark, rows, 200) == reference_dedup(rows, 200)
    assert joined_dfs[0].agg(F.sort_array(F.collect_list("doc_id"))).first()[0] == [
        0,
        300,
    ]


def test_shared_boilerplate_does_not_cause_shard_skew(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 40)} {generate_text(-1, 26)} {generate_text(1000 + i, 40)}",
        )
        for i in range(400)
    ]
    data = np.frombuffer("".join(text for _, text in rows).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(text.encode()) for _, text in rows)])

    def max_group_size(selector: AnchorSelector) -> int:
        keys = np.concatenate(
            [chunk[-1] for chunk in selector.stretches(data, offsets)]
        )
        return np.unique(keys, return_counts=True)[1].max()

    assert max_group_size(AnchorSelector(200)) > 200
    assert (
        max_group_size(
            AnchorSelector(200, hot_anchors(make_documents_df(spark, rows), 200, 1.0))
        )
        < 30
    )


def test_repeated_passages_job_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert sorted(map(tuple, repeated_passages(spark, data_dir).collect())) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            num_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, num_spans, kept_bytes in reference_dedup(rows, 200)
    ]
