"""Text table schemas and DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.sources.folders import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

MAX_BROADCAST_IDS = 1_000_000
MAX_TASKS = 1 << 17


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `doc_id`, a sanitized non-null `text`, and any `extra_cols`."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text(), *extra_cols)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop null ids, for operators that key documents by `doc_id`."""
    return select_texts(docs).filter(F.col("doc_id").isNotNull())


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose a shard count."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def deal(rows: DataFrame, partition_col: str, num_partitions: int) -> DataFrame:
    """Repartition by the zero-based id in `partition_col`, wrapping around beyond `MAX_TASKS`.

    Hash partitioning would leave some partitions empty and assign several ids to others.
    """
    return rows.repartitionById(min(num_partitions, MAX_TASKS), F.col(partition_col))


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, or those not in it with `how="anti"`.

    Broadcasts up to `MAX_BROADCAST_IDS` ids to avoid shuffling text. Larger sets use a shuffle join.
    """
    ids = ids.select("doc_id")
    should_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return docs.join(
        F.broadcast(ids) if should_broadcast else ids, "doc_id", how
    ).select(docs["*"])


def deduplicate_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row of `docs` per `doc_id` in `ids`, keeping the row whose text sorts first.

    Only rows with a duplicate id are shuffled to select that row.
    """
    row_counts = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    matched_counts = materialize(
        row_counts.join(ids.select("doc_id"), "doc_id", "semi")
    )
    unique_ids = matched_counts.filter("rows = 1")
    duplicate_ids = matched_counts.filter("rows > 1")
    if duplicate_ids.isEmpty():
        return filter_by_ids(docs, unique_ids)
    row = F.struct(*(docs[f"`{name}`"] for name in docs.columns))
    min_row = F.min_by(row, F.struct(sanitize_text(), F.to_json(row))).alias("row")
    deduplicated = (
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(min_row)
        .select("row.*")
    )
    return filter_by_ids(docs, unique_ids).union(deduplicated)
