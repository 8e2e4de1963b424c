"""Test that whole-file reads of small landing files return the same lines as the text reader."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from gustline import jobs
from gustline.sources import landing as csv
from gustline.sources.folders import SharedPath
from tests.comparing import assert_same_rows, run_reference_sql

# Synthetic file contents, including deliberately corrupted bytes.
CONTENTS = [
    b"",
    b"\xef\xbb\xbf",
    b"\n",
    b"\r",
    b" \t\n\r\n ",
    b"a,b",
    b"a,b\r",
    b"\xef\xbb\xbfa,b\r\n1,2\r\n",
    b"\xef\xbb\xbf\n \r\n a,b\n\n1,2\r\r\n3\r4\n\n",
    b"a,b\n1,2\r",
    b"a,\xff\n1,\xc3\n\xe2\x82\xac,\x80\n",
    "a,b\n﻿1,2° \x85\x00\n ".encode(),
]


def read(landing: SharedPath) -> tuple[int, list, list]:
    """Return the number of files read whole, each file's header and record count, and all lines."""
    files = csv.read_files(landing, [""])
    file_stats_df = csv.collect_file_stats(files, landing)
    summary_df = file_stats_df.select("_source_file", F.hex("_header_line"), "records")
    lines_df = csv.join_file_stats(
        files, file_stats_df, "_source_file", "_offsets"
    ).select(
        "_source_file",
        csv.compute_line_number(),
        F.hex("line"),
        F.col("_position") == F.col("_header_position"),
    )
    return files.small.count(), *(
        sorted(map(tuple, df.collect())) for df in (summary_df, lines_df)
    )


def test_small_file_reader_matches_text_reader(spark, landing, monkeypatch):
    landing.mkdir()
    for index, content in enumerate(CONTENTS):
        (landing / f"{index}.csv").write_bytes(content)
    (landing / "packed.csv.gz").write_bytes(gzip.compress(b"a,b\n1,2\n"))
    small_file_count, *results = read(SharedPath(spark, landing))
    monkeypatch.setattr(csv, "_SMALL_BYTES", 0)
    assert read(SharedPath(spark, landing)) == (0, *results)
    assert small_file_count == len(CONTENTS) - 2
    assert ("packed.csv.gz", b"a,b".hex().upper(), 1) in results[0]


def test_audit_trail_includes_all_lines_from_small_and_large_files(
    spark, odd_dir, monkeypatch
):
    sizes_df = spark.read.parquet(f"{odd_dir}/csv_files.parquet").select(
        F.octet_length("content")
    )
    sorted_sizes = sorted(size for size, in sizes_df.collect())
    monkeypatch.setattr(csv, "_SMALL_BYTES", sorted_sizes[len(sorted_sizes) // 2])
    expected = run_reference_sql(odd_dir, "arrival_audit_trail")
    assert_same_rows(jobs.arrival_audit_trail(spark, odd_dir), expected)
