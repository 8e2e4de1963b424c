"""Tests for the corpus pipeline. Nonsense words stand in for toxic terms."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from gustline.llm import tables
from gustline.llm.tables import filter_by_ids, deduplicate_by_id
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    table,
)

needs_model = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

CLEAN = [(i, generate_text(i, 60)) for i in range(100, 200)]
TOXIC = [
    (i, f"zorbwit {generate_text(i, 30)} quaxhead {generate_text(-i, 30)} zorbwit")
    for i in range(200, 230)
]
COPY = (300, generate_text(100, 60).replace(" ", " \n"))
NEAR_COPY = (301, generate_text(101, 60).replace("b", "B"))
CONTAMINATED_DOC = (
    302,
    f"{generate_text(302, 200)} {generate_text(1, 20)} {generate_text(303, 200)}",
)
ROWS = [*CLEAN, *TOXIC, COPY, NEAR_COPY, CONTAMINATED_DOC, *edge_case_documents()]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(i, 1, 0) for i, _ in CLEAN] + [(i, 1, 1) for i, _ in TOXIC[:25]]
    for name, rows in (
        ("documents", ROWS),
        ("labels", labels),
        ("benchmark", [(1, generate_text(1, 20))]),
    ):
        table(spark, name, rows).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def ids(rows) -> list[int]:
    return sorted(-1 if row[0] is None else row[0] for row in rows)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", ids(TOXIC)),
        ("exact_dedup", [-1, 2, 7, 9, 300]),
        ("simhash_dedup", [-1, 2, 3, 7, 9, 300, 301]),
        ("decontamination", [302]),
        pytest.param("sentencepiece", [], marks=needs_model),
    ],
)
def test_each_stage_drops_only_expected_documents(spark, data_dir, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_documents_df(spark, ROWS)
    result_df = stage(spark, docs_df, data_dir)
    assert sorted(ids(result_df.collect()) + dropped) == ids(ROWS)
    assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, make_documents_df(spark, []), data_dir).count() == 0


@needs_model
def test_pipeline_end_to_end(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir).collect()
    assert ids(result) == [-10, 1, 4, 5, 6, 7, 8, *ids(CLEAN)]
    assert all(row.round_trip for row in result)


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_filters_and_deduplicates_by_id_with_and_without_broadcast(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", broadcast_ids)
    docs_df = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (None, "e")]
    )
    ids_df = spark.range(1, 3).toDF("doc_id")
    assert sorted(
        row.text for row in filter_by_ids(docs_df, ids_df, "anti").collect()
    ) == ["d", "e"]
    assert sorted(row.text for row in deduplicate_by_id(docs_df, ids_df).collect()) == [
        "a",
        "c",
    ]
