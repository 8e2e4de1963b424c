"""Route raw records to the cleansed table or the cast quarantine.

A record whose only defect is a blank field is written to neither. It stays in the raw table and
is counted as a not-null rule failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gustline.operators.casting import cast_fields, malformed_records
from gustline.operators.packing import configure_packed_partition_size
from gustline.plans.run_log import observe_row_count
from gustline.plans.target import Target
from gustline.sources.folders import resolve_work_folder
from gustline.sources.tables import stream_table
from gustline.streaming.flows import start_flow

# Tables loaded from an input table use their own target, separate from the daily run's.
_TARGET_NAME = "from_raw_readings"
# Both tables also receive recovered records, so each batch is tagged with its origin.
_ORIGIN = "raw"


def append_cleansed(
    raw: DataFrame, target: Target, every: str | None = None, span: int = 0
) -> StreamingQuery:
    """Cast new records and append those with a valid value in every field."""
    typed_df = cast_fields(raw, target.feed)
    target.cleansed.create(typed_df.schema)

    def process_batch(batch_df: DataFrame, position: int) -> None:
        configure_packed_partition_size(batch_df.sparkSession)
        target.log.append(
            target.cleansed, _ORIGIN, position, batch_df, rules=target.feed.required
        )

    return start_flow(typed_df, target.cleansed, target.log, process_batch, every, span)


def append_cast_quarantine(
    raw: DataFrame, target: Target, every: str | None = None, span: int = 0
) -> StreamingQuery:
    """Quarantine new records that fail to cast, with their raw values and the failure reasons."""
    table = target.cast_quarantine
    table.create(malformed_records(raw, target.feed).schema)

    def process_batch(batch_df: DataFrame, position: int) -> None:
        batch_df, get_row_count = observe_row_count(batch_df)
        malformed_df = malformed_records(batch_df, target.feed)
        target.log.append(
            table, _ORIGIN, position, malformed_df, count_input=get_row_count
        )

    return start_flow(raw, table, target.log, process_batch, every, span)


def cleansed_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast the new rows of `raw_readings` and return the cleansed table."""
    target = Target(resolve_work_folder(spark, output), _TARGET_NAME)
    append_cleansed(
        stream_table(spark, data_dir, "raw_readings"), target
    ).awaitTermination()
    return target.cleansed.read()


def cast_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine new `raw_readings` rows that fail to cast and return the quarantine table."""
    target = Target(resolve_work_folder(spark, output), _TARGET_NAME)
    append_cast_quarantine(
        stream_table(spark, data_dir, "raw_readings"), target
    ).awaitTermination()
    return target.cast_quarantine.read()
