"""Ingest, validate, score and summarise wind-turbine telemetry on Spark."""

from gustline.feed import TURBINES, Feed, Rule
from gustline.operators.casting import cleanse, malformed_records, with_typed_columns
from gustline.operators.dedupe import dedupe
from gustline.operators.repeats import suspect_readings
from gustline.operators.rules import keep, rule_metrics
from gustline.operators.scoring import flag_anomalies, list_anomalies, validate
from gustline.operators.summary import daily_summary, summarise
from gustline.plans.daily_run import run_daily

__all__ = [
    "TURBINES",
    "Feed",
    "Rule",
    "cleanse",
    "daily_summary",
    "dedupe",
    "flag_anomalies",
    "keep",
    "list_anomalies",
    "malformed_records",
    "rule_metrics",
    "run_daily",
    "summarise",
    "suspect_readings",
    "validate",
    "with_typed_columns",
]
