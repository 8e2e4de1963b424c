"""Jobs that run each operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import language_id, perplexity, toxicity
from gustline.llm.arrays import limit_arrow_batch_size
from gustline.llm.chat import format_chats
from gustline.llm.collocations import mine_collocations
from gustline.llm.decontamination import find_contamination
from gustline.llm.exact_dedup import find_exact_duplicates
from gustline.llm.main_text import extract_main_text
from gustline.llm.piece_model import PieceModel
from gustline.llm.secret_scan import PLAIN_KINDS, describe_spans, scan_secrets
from gustline.llm.sentence_pieces import encode
from gustline.llm.simhash import find_near_duplicates
from gustline.llm.suffix_dedup import remove_duplicate_substrings
from gustline.llm.tables import filter_by_ids, read_table


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and configure the session to use small Arrow batches."""
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on documents labelled high quality; return each document's perplexity and keep flag."""
    docs = open_table(spark, data_dir, "documents")
    train_docs = filter_by_ids(
        docs, open_table(spark, data_dir, "labels").filter("quality = 1")
    )
    return perplexity.classify_quality(docs, perplexity.train(train_docs))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets; return counts and a digest for `PLAIN_KINDS`, and all spans as text."""
    plain_spans = F.filter("spans", lambda span: span.kind.isin(*PLAIN_KINDS))
    span_count = F.size("spans").cast("long")
    count_cols = [
        (span_count - F.size(F.array_remove("spans.kind", kind))).alias(f"n_{kind}")
        for kind in PLAIN_KINDS
    ]
    return scan_secrets(open_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_cols,
        F.sha2(describe_spans(plain_spans), 256).alias("base_sha256"),
        describe_spans(F.col("spans")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(open_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = open_table(spark, data_dir, "documents")
    return train_and_score_toxicity(docs, open_table(spark, data_dir, "labels"))


def train_and_score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels that are not held out, and score all of `docs`."""
    held_out = toxicity.is_held_out()
    scored = toxicity.score_toxicity(
        docs, toxicity.train(docs, labels.filter(~held_out))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding those that are a prefix of another."""
    return format_chats(open_table(spark, data_dir, "conversations"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is kept after deduplication."""
    return find_exact_duplicates(open_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs, items = (
        open_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    return tokenize(open_table(spark, data_dir, "documents"))


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `ids`, `n_tokens` and `round_trip` (whether decoding restores the text)."""
    return encode(docs, PieceModel.load(model_path)).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes; return removal counts and a digest of the rest."""
    return remove_duplicate_substrings(open_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group (Hamming distance <= 2)."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(open_table(spark, data_dir, "documents")).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = open_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases with at least 100 occurrences."""
    return mine_collocations(open_table(spark, data_dir, "documents"))
