"""Test operators that split large groups against brute-force Python implementations."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from gustline.operators.intervals import with_covering_intervals
from gustline.operators.joins import union
from gustline.operators.medians import compute_medians
from gustline.operators.running import with_running_totals
from gustline.operators.runs import find_runs
from gustline.operators.timeline import build_timelines
from tests.tables import make_timestamp, make_df, make_reading, collect_rows


def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "lone": [5.0],
        "far apart": [-1e300, 1e-300],
        "around zero": [-2.0, -0.0, 0.0, 3.0],
        "one bin": [1 + n * 1e-9 for n in range(1000)],
        "ties": [1.0] * 500 + [2.0] * 500,
        None: [rng.gauss(0, 1) for _ in range(2001)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-200, 200) for _ in range(2000)
        ],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians_df = compute_medians(
        spark.createDataFrame(rows, "key string, x double"), ["key"], F.col("x"), "m"
    )
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert dict(medians_df.collect()) == pytest.approx(expected, rel=1e-15, abs=0)


def test_running_totals_span_hours_and_include_ties(spark):
    rng = random.Random(4)
    times = range(-24_000_000_000, 24_000_000_000, 600_000_000)
    rows = [
        (
            n,
            rng.choice("ab"),
            rng.choice(times),
            rng.randrange(-5, 6),
            rng.choice([None, n]),
        )
        for n in range(300)
    ]
    source_df = spark.createDataFrame(
        rows, "id int, key string, t long, total int, top int"
    )
    actual = collect_rows(
        with_running_totals(source_df, ["key"], F.col("t"), ["total"], ["top"]), "id"
    )
    for (_, key, time, *_), row in zip(rows, actual, strict=True):
        window_rows = [r for r in rows if r[1] == key and r[2] <= time]
        assert row["total"] == sum(r[3] for r in window_rows)
        assert row["top"] == max(
            (r[4] for r in window_rows if r[4] is not None), default=None
        )


def test_covering_intervals_have_microsecond_precision(spark):
    rng = random.Random(5)

    def sample_micros() -> int:
        return rng.randrange(-20, 20) * rng.choice([1, 1, 1 << 20, 3_600_000_000])

    intervals = [
        (
            rng.choice([1, 2, None]),
            sample_micros(),
            rng.choice([sample_micros(), sample_micros(), None]),
            interval_id,
        )
        for interval_id in range(200)
    ]
    points = sorted({(rng.choice([1, 2, 3]), sample_micros()) for _ in range(300)})
    result_df = with_covering_intervals(
        spark.createDataFrame(points, "key int, n long").withColumn(
            "t", F.timestamp_micros("n")
        ),
        spark.createDataFrame(intervals, "key int, a long, b long, id int"),
        "key",
        "t",
        F.timestamp_micros("a"),
        F.timestamp_micros("b"),
        F.col("id"),
    )
    for (key, time), row in zip(
        points, collect_rows(result_df, "key", "n"), strict=True
    ):
        covering_ids = [
            interval_id
            for interval_key, start, end, interval_id in intervals
            if interval_key == key and start <= time and (end is None or time < end)
        ]
        assert (row["cover_count"], row["top_cover"]) == (
            len(covering_ids),
            max(covering_ids, default=None),
        )


def test_runs_continue_across_slices_and_days(spark, either_layout):
    rng = random.Random(6)
    seconds = sorted(rng.sample(range(84_000, 90_000), 400) + [200_000, 400_000])
    labels = [rng.choice([1, 1, 1, 1, 1, 2]) for _ in seconds[:200]] + [3] * 202
    rows = [
        make_reading(make_timestamp(seconds=s), direction=label)
        for s, label in zip(seconds, labels)
    ]

    expected = []
    for second, label in zip(seconds, labels):
        if (
            expected
            and expected[-1][0] == label
            and second - expected[-1][2] <= 150_000
        ):
            expected[-1][2:] = second, expected[-1][3] + 1
        else:
            expected.append([label, second, second, 1])

    runs_df = union(
        find_runs(
            timeline,
            F.col("wind_direction"),
            F.col("reading_count") >= 3,
            max_step_seconds=150_000,
        )
        for timeline in build_timelines(make_df(spark, "typed_readings", rows))
    ).select("label", "started_at", "ended_at", "reading_count")
    assert [tuple(row.values()) for row in collect_rows(runs_df, "started_at")] == [
        (label, make_timestamp(seconds=start), make_timestamp(seconds=end), run_length)
        for label, start, end, run_length in expected
        if run_length >= 3
    ]
