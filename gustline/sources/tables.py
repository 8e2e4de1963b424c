"""Input tables, each a Parquet file or directory named `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gustline.sources.folders import SharedPath

# Session config for the maximum bytes that one micro-batch reads from a stored table.
BATCH_BYTES_SETTING = "spark.gustline.maxBytesPerBatch"
BATCH_BYTES = 256 << 30

_LINEAGE_SCHEMA = "_ingested_at timestamp, _source_file string"

# Explicit schemas avoid an inference job per read, and make timezone-naive timestamps read as UTC.
SCHEMAS = {
    "typed_readings": (
        "timestamp timestamp, turbine_id bigint, wind_speed double, wind_direction int, "
        f"power_output double, {_LINEAGE_SCHEMA}"
    ),
    "raw_readings": (
        "timestamp string, turbine_id string, wind_speed string, wind_direction string, "
        f"power_output string, {_LINEAGE_SCHEMA}"
    ),
    "csv_files": "file_path string, landed_at timestamp, content string",
    "turbines": (
        "turbine_id bigint, group_id bigint, model string, rated_power double, "
        "interval_seconds int, commissioned_on date"
    ),
    "turbine_groups": "group_id bigint, group_name string, region_name string, time_zone string",
    "service_visits": (
        "visit_id bigint, turbine_id bigint, opened_at timestamp, closed_at timestamp, "
        "visit_kind string, note string"
    ),
    "inspections": (
        "inspection_id bigint, turbine_id bigint, inspected_on date, fault_found boolean"
    ),
    "reading_checks": (
        "check_id bigint, turbine_id bigint, timestamp timestamp, fault_found boolean, "
        "fault_kind string"
    ),
    "quality_rules": (
        "rule_id bigint, rule_set string, rule_name string, field_name string, "
        "min_value double, max_value double"
    ),
    "run_events": (
        "event_id bigint, run_id bigint, target string, event_time timestamp, event_type string, "
        "flow_name string, message string, details string"
    ),
    "events": "event_id bigint, ts timestamp, event_type string, value double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream. A query processes each file once, including files added later."""
    if not (SharedPath(spark, data_dir) / f"{name}.parquet").exists():
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    # File streams require a directory or a glob; the braces make a glob that also matches a file.
    return (
        build_file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def get_max_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))


def build_file_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Build a stream reader that caps micro-batches at `max_bytes` or the configured limit.

    A single file may exceed the cap. Late files are read too; by default Spark skips files more
    than a week old.
    """
    byte_limit = max_bytes or get_max_batch_bytes(spark)
    return spark.readStream.option("maxFileAge", "36500d").option(
        "maxBytesPerTrigger", byte_limit
    )
