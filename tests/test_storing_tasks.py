"""Tests that large day partitions are written by multiple tasks and small ones by a single task."""

from __future__ import annotations

from pyspark.sql import functions as F

from gustline.operators.sizing import TASK_ROWS_SETTING
from gustline.plans.daily_run import split
from gustline.plans.target import Target
from tests.tables import make_df, record

PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_large_day_partition_is_written_by_multiple_tasks(spark, folder, configure):
    configure(TASK_ROWS_SETTING, 100)
    original_partition_size = spark.conf.get(PARTITION_SIZE_SETTING)
    target = Target(folder)
    records = [record(turbine=str(i), speed=str(i)) for i in range(2000)]
    old_record = record(time="2000-01-01 00:00:00")
    target.raw.write(
        make_df(spark, "raw_readings", [*records, old_record]).repartition(4), 0
    )
    split(target.raw, target, outputs=())
    stored_df = target.cleansed.read().withColumn("file", F.input_file_name())
    daily_counts_df = stored_df.groupBy(target.cleansed.day).agg(
        F.count("*"), F.count_distinct("file")
    )
    files_by_row_count = {
        row_count: file_count for _, row_count, file_count in daily_counts_df.collect()
    }
    assert files_by_row_count[2000] > 1 and files_by_row_count[1] == 1
    assert spark.conf.get(PARTITION_SIZE_SETTING) == original_partition_size
