"""Test comparing deliveries with the same file name and superseding originals with corrections."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise
from gustline.feed import Feed
from gustline.quality.overwrites import (
    accept_corrections,
    compare_deliveries,
    find_superseded_deliveries,
)
from tests.tables import collect_column

FIELDS = {"meter": "int", "at": "timestamp", "kwh": "double"}
METER_FEED = Feed(fields=FIELDS, entity="meter", time="at", measure="kwh")
READINGS_SCHEMA = "_source_file string, _delivery bigint, meter int, at int, kwh double"


def run_comparison(spark, rows: list[tuple]):
    return compare_deliveries(spark.createDataFrame(rows, READINGS_SCHEMA), METER_FEED)


def make_single_path_rows(*deliveries: dict[int, float]) -> list[tuple]:
    numbered_deliveries = enumerate(deliveries, 1)
    return [
        ("a", n, 1, time, float(kwh))
        for n, readings in numbered_deliveries
        for time, kwh in readings.items()
    ]


def test_delivery_diff_counts_match_set_comparison(spark):
    rng = random.Random(3)
    values_by_delivery = defaultdict(lambda: defaultdict(set))
    choices = ["abcdefgh", range(1, 9), (1, 2), (0, 1), (1.0, 1.0, 1.0, 2.0)]
    rows = [tuple(map(rng.choice, choices)) for _ in range(200)]
    for path, delivery_number, *key, kwh in rows:
        values_by_delivery[path, delivery_number][tuple(key)].add(kwh)
    expected = []
    for (prev_id, prev_values), (curr_id, curr_values) in pairwise(
        sorted(values_by_delivery.items())
    ):
        matches = [
            prev_values[key] == curr_values[key]
            for key in prev_values.keys() & curr_values.keys()
        ]
        counts = (
            matches.count(True),
            matches.count(False),
            len(curr_values) - len(matches),
            len(prev_values) - len(matches),
        )
        expected += [(*curr_id, prev_id[1], *counts)] * (prev_id[0] == curr_id[0])
    assert sorted(run_comparison(spark, rows).drop("kind").collect()) == expected


def test_classifies_redeliveries_and_finds_superseded_deliveries(spark):
    deliveries = (
        {0: 1},
        {1: 1, 2: 1},
        {2: 1, 3: 1},
        {2: 1},
        {2: 1},
        {2: 1, 4: 1},
        {2: 9, 4: 1},
        {4: 5},
    )
    comparison_df = run_comparison(spark, make_single_path_rows(*deliveries))
    expected_kinds = (
        "new_data overlap truncation repeat extension correction correction".split()
    )
    assert collect_column(comparison_df, "kind", "_delivery") == expected_kinds
    # Delivery 7 is not superseded because the last correction is missing one of its keys.
    assert collect_column(
        find_superseded_deliveries(comparison_df), "_delivery", "_delivery"
    ) == [4, 5, 6]
