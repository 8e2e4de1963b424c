from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
    iter_chunks,
    map_batches,
)


def test_iter_chunks_merges_small_batches_and_splits_large_ones():
    texts = ["a" * 100] * 40 + [None, "", "b" * 5000] + ["c" * 100] * 40
    table = pa.table({"text": texts})
    for rows_per_batch in (1, 7, len(texts)):
        chunks = iter_chunks(table.to_batches(rows_per_batch), size=2000)
        text_chunks = [chunk["text"].to_pylist() for chunk in chunks]
        assert [text for chunk in text_chunks for text in chunk] == texts
        assert all(
            len(chunk) == 1 or sum(len(t or "") for t in chunk) <= 2000
            for chunk in text_chunks
        )
        assert len(text_chunks) < 15


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    limit_arrow_batch_size(spark)
    texts = spark.range(0, 400, numPartitions=1).select(
        F.repeat(F.lit("x"), 20_000).alias("text")
    )
    sizes = map_batches(
        texts, lambda batches: ([[b.nbytes]] for b in batches), "size long"
    )
    assert sizes.agg(F.max("size")).first()[0] < 2 * BATCH_BYTES


def test_configured_arrow_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "8m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "8m"
