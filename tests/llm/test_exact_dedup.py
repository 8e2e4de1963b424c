from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.definitions import get_sql_definition
from gustline.llm.exact_dedup import (
    KEY_BITS,
    HashDirectory,
    TextIndex,
    find_exact_duplicates,
)
from gustline.llm.jobs import exact_copies
from gustline.llm.tables import read_table
from tests.llm.corpus import (
    make_documents_df,
    filter_rows_with_id,
    edge_case_documents,
    generate_text,
)

WHITESPACE_VARIANTS = [
    "a b",
    "a \t\r\n\x0b\x0cb",
    " a b",
    "\n\na b",
    "a b ",
    "A b",
    "a b",
    "a\x1cb",
]
ROWS = [
    *edge_case_documents(),
    *enumerate(WHITESPACE_VARIANTS, 20),
    *(
        (100 + i, generate_text(i % 90, 12) if i % 3 else "the most common text")
        for i in range(400)
    ),
]


def assert_matches_reference(result_df, docs_df):
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        expected = connection.sql(get_sql_definition("exact_copies")).fetchall()
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_duplicate_groups_match_sql_reference(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert_matches_reference(find_exact_duplicates(docs_df), docs_df)


def test_duplicate_groups_match_python_reference(spark):
    groups = defaultdict(list)
    for doc_id, text in filter_rows_with_id(ROWS):
        groups[re.sub("[ \t-\r]+", " ", text).encode()].append(doc_id)
    expected = [
        (doc_id, min(ids), len(ids), rank == 0, hashlib.sha256(text).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids))
    ]
    assert sorted(
        find_exact_duplicates(make_documents_df(spark, ROWS)).collect()
    ) == sorted(expected)


def test_job_matches_sql_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_reference(
        exact_copies(spark, data_dir), read_table(spark, data_dir, "documents")
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark):
    docs_df = make_documents_df(spark, ROWS)
    assert_matches_reference(
        TextIndex(spark, bucket_bytes=500, key_bits=2).add(docs_df).groups(), docs_df
    )


def test_persisted_index_grows_incrementally(spark, tmp_path):
    def open_index():
        return TextIndex(spark, str(tmp_path), bucket_bytes=2000)

    initial_depth = (
        open_index().add(make_documents_df(spark, ROWS[-20:])).directory().depth
    )
    # Pages left by an add() that failed before committing its hash directory must be ignored.
    spark.read.parquet(str(tmp_path / "pages=0")).write.parquet(
        str(tmp_path / "pages=1")
    )
    assert (
        open_index().add(make_documents_df(spark, ROWS[:-20])).directory().depth
        > initial_depth
    )
    assert_matches_reference(open_index().groups(), make_documents_df(spark, ROWS))


def test_only_overfull_buckets_split(spark):
    directory = HashDirectory()
    directory.split_overfull(np.array([6, 6, 1, 1, 0, 0, 99, 0]), capacity=10)
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    keys_df = spark.range(8).select(F.shiftleft("id", KEY_BITS - 3).alias("key"))
    buckets = keys_df.select(directory.bucket(F.col("key"))).collect()
    assert [row[0] for row in buckets] == [0, 1, 2, 2, 3, 3, 3, 3]
