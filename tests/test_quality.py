"""Test the persisted outputs and internal checks of the data quality jobs."""

from __future__ import annotations

import pytest

from gustline import TURBINES, jobs, malformed_records
from gustline.quality import accounting, rule_sets
from gustline.sources.store import RefreshedTable
from tests.comparing import assert_same_rows, run_reference_sql
from tests.odd_tables import RULES
from tests.tables import collect_column, make_df, record, write_tables


def test_quarantine_replay_releases_repaired_rows_and_leaves_others_unchanged(
    spark, tmp_path, folder
):
    # Synthetic formatting errors; the last two records cannot be fully repaired.
    unrepairable_rows = [
        record(speed="7,5", power="ERR"),
        record(speed="7,5", power=None),
    ]
    raw_rows = [
        record(),
        record(turbine="2.0", speed=" 7,5 m/s ", direction="120.0°"),
        *unrepairable_rows,
    ]
    data_dir = write_tables(tmp_path / "data", raw_readings=raw_rows)

    for _ in range(2):
        released_df = jobs.quarantine_replay(spark, data_dir, str(folder))
    assert released_df.select(*TURBINES.names[1:], "repaired_fields").collect() == [
        (2, 7.5, 120, 2.4, "turbine_id,wind_speed,wind_direction")
    ]
    assert_same_rows(
        RefreshedTable(folder / "still_quarantined").read(),
        malformed_records(make_df(spark, "raw_readings", unrepairable_rows)),
    )


def test_stored_rows_match_report_for_each_rule_set(spark, odd_dir, folder):
    report_df = jobs.rule_set_filter(spark, odd_dir, str(folder))
    stored_df = RefreshedTable(folder / "kept_by_rule_set").read()
    counts_df = stored_df.groupBy("rule_set", "_source_file").count()
    counts_df = counts_df.withColumnRenamed("count", "rows_kept")
    assert_same_rows(
        counts_df, report_df.filter("rows_kept > 0").select(*counts_df.columns)
    )
    narrow_speeds = collect_column(
        stored_df.filter("rule_set = 'narrow'"), "wind_speed"
    )
    assert narrow_speeds and all(3 <= speed <= 9.5 for speed in narrow_speeds)


def test_thousands_of_rules_are_all_applied(spark, tmp_path):
    # One set of 1,001 rules and ten sets of 100. Each rule has a higher minimum power than the last.
    set_names = ["large"] * 1001 + [f"small {n // 100}" for n in range(1000)]
    rules = [
        (n, name, f"r{n}", "power_output", float(n), None)
        for n, name in enumerate(set_names)
    ]
    raw_rows = [record(power="999"), record(power="1999.5")]
    data_dir = write_tables(tmp_path, quality_rules=rules, raw_readings=raw_rows)
    report_by_set = {
        row.rule_set: row for row in jobs.rule_set_filter(spark, data_dir).collect()
    }
    assert [report_by_set[name].rows_kept for name in sorted(report_by_set)] == [
        1
    ] * 10 + [0]
    assert report_by_set["large"].broken_rules == "r1000"


def test_batched_rule_sets_match_reference_results(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(rule_sets, "RULES_PER_PORTION", 1)
    loaded_sets = rule_sets.load_rule_sets(make_df(spark, "quality_rules", RULES))
    assert len(list(rule_sets.portions(loaded_sets))) == len(loaded_sets) > 1
    expected = run_reference_sql(odd_dir, "rule_set_filter")
    assert_same_rows(jobs.rule_set_filter(spark, odd_dir), expected)


def test_stage_counts_raise_on_reconciliation_mismatch(spark, monkeypatch):
    monkeypatch.setitem(
        accounting.RECONCILIATION_RULES, "raw", ("cleansed", "cast_quarantine")
    )
    raw_df = make_df(spark, "raw_readings", [record(), record(power=None)])
    with pytest.raises(Exception, match="raw is not cleansed"):
        accounting.count_stages(raw_df).collect()
