"""Reports on a run event log, read from an export or from a target's `log.read()`.

Exports can overlap and truncate long details, so events are deduplicated and malformed JSON is
ignored. Totals that overflow 64 bits are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import seconds_between, utc_date
from gustline.operators.dedupe import first_per_key
from gustline.sources.tables import read_table

# Tables that serve as streaming sources for downstream tables.
STREAM_ORIGINS = ("arrivals", "raw")


def compute_flow_counts(events: DataFrame) -> DataFrame:
    """Compute rows in and out, failed batches, last status and duration per run and table."""
    details = F.col("details")
    status = F.col("status")
    parsed = _parse_flow_events(events).withColumns(
        {
            "status": _get_json_field(details, "status", "STRING"),
            "input_rows": _get_json_field(details, "input_rows", "BIGINT"),
            "output_rows": _get_json_field(details, "output_rows", "BIGINT"),
        }
    )
    latest = F.max(
        F.when(status.isNotNull(), F.struct("event_time", "event_id", "status"))
    )
    return parsed.groupBy("target", "run_id", "flow_name").agg(
        F.count("*").alias("event_count"),
        *(_sum_counts(name) for name in ("input_rows", "output_rows")),
        F.count_if(status == "FAILED").alias("failed_batches"),
        latest["status"].alias("last_status"),
        seconds_between(F.min("event_time"), F.max("event_time")).alias(
            "duration_seconds"
        ),
    )


def compute_rule_failure_rates(events: DataFrame) -> DataFrame:
    """Compute each rule's daily failure rate, along with its rate on the previous date it ran."""
    entry = F.col("entry")
    rule_key = ["target", "flow_name", "rule_name"]
    expectations = F.try_variant_get("details", "$.expectations", "array<variant>")
    entries = (
        _parse_flow_events(events)
        .withColumn("entry", F.explode(expectations))
        .select(
            "target",
            "flow_name",
            _get_json_field(entry, "name", "STRING").alias("rule_name"),
            utc_date("event_time").alias("date"),
            _get_json_field(entry, "passed", "BIGINT").alias("passed"),
            _get_json_field(entry, "failed", "BIGINT").alias("failed"),
        )
        .dropna()
    )
    checked_count = F.col("passed").cast("double") + F.col("failed")
    rule_window = Window.partitionBy(*rule_key).orderBy("date")
    return (
        entries.groupBy(*rule_key, "date")
        .agg(_sum_counts("passed"), _sum_counts("failed"))
        .withColumn("failure_rate", F.try_divide("failed", checked_count))
        .withColumn("previous_rate", F.lag("failure_rate").over(rule_window))
    )


def summarize_stream_batches(events: DataFrame) -> DataFrame:
    """Summarize row counts and timings per run, table and micro-batch.

    The input and output counts and `write_seconds` are committed with the batch. The other metrics
    come from Spark's streaming progress report. For a stream over landed files, that report counts
    deliveries as rows, and the one for `raw` also covers `deliveries`. If a batch is replayed after
    a crash, its commit metrics appear in the run that wrote it and its progress metrics in the next.
    """
    commit_metrics = {
        "input_rows": "bigint",
        "output_rows": "bigint",
        "write_seconds": "double",
    }
    timed_steps = {
        "listing": "latestOffset",
        "planning": "queryPlanning",
        "trigger": "triggerExecution",
    }

    def get_detail(path: str, sql_type: str) -> Column:
        return F.try_variant_get(F.try_parse_json("details"), f"$.{path}", sql_type)

    is_streamed = get_detail("origin", "string").isin(*STREAM_ORIGINS)
    return (
        events.filter((F.col("event_type") == "stream_progress") | is_streamed)
        .groupBy(
            "target",
            "run_id",
            "flow_name",
            get_detail("position", "bigint").alias("position"),
        )
        .agg(
            *(
                F.max(get_detail(name, dtype)).alias(name)
                for name, dtype in commit_metrics.items()
            ),
            F.max(get_detail("streamed_rows", "bigint")).alias("streamed_rows"),
            *(
                F.max(get_detail(f"milliseconds.{step}", "double") / 1000).alias(
                    f"{name}_seconds"
                )
                for name, step in timed_steps.items()
            ),
        )
    )


def _sum_counts(name: str) -> Column:
    return F.try_sum(F.coalesce(name, F.lit(0))).alias(name)


def _parse_flow_events(events: DataFrame) -> DataFrame:
    flow_events = events.filter(
        "event_type = 'flow_progress' AND flow_name IS NOT NULL"
    )
    deduplicated = first_per_key(
        flow_events.drop("message"), ["event_id"], ["event_time"]
    )
    return deduplicated.withColumn("details", F.try_parse_json("details"))


def _get_json_field(json: Column, name: str, sql_type: str) -> Column:
    """Extract a JSON field only if it has `sql_type`. A plain cast would also accept "7" or 7.5."""
    field = F.try_variant_get(json, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == sql_type, field.try_cast(sql_type))


def run_log_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's row counts, failed batches and last status per table."""
    return compute_flow_counts(read_table(spark, data_dir, "run_events"))


def run_log_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily failure rate of each data-quality rule."""
    return compute_rule_failure_rates(read_table(spark, data_dir, "run_events"))
