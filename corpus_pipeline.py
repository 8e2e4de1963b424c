"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, then tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema. Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.llm.arrays import limit_arrow_batch_size
from gustline.llm.decontamination import find_contamination
from gustline.llm.exact_dedup import find_exact_duplicates
from gustline.llm.jobs import train_and_score_toxicity, open_table, tokenize
from gustline.llm.simhash import find_near_duplicates
from gustline.llm.tables import filter_by_ids, deduplicate_by_id
from gustline.sources.folders import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop ids classified as toxic by a model trained on `labels`. Rows with a null id are kept."""
    scored = train_and_score_toxicity(docs, open_table(spark, sf_dir, "labels"))
    return filter_by_ids(
        docs, materialize(scored.filter("predicted = 1").select("doc_id")), "anti"
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row for the smallest id. Rows with a null id are dropped."""
    limit_arrow_batch_size(spark)
    return deduplicate_by_id(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the smallest id in each SimHash cluster. Rows with a null id are dropped."""
    limit_arrow_batch_size(spark)
    return deduplicate_by_id(
        docs, find_near_duplicates(docs).filter("doc_id = component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop ids whose text contains a `benchmark` item. Rows with a null id are kept."""
    contaminated = find_contamination(docs, open_table(spark, sf_dir, "benchmark"))
    return filter_by_ids(docs, materialize(contaminated.select("doc_id")), "anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids`, `n_tokens` and whether the text round-trips."""
    limit_arrow_batch_size(spark)
    return tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = open_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
