"""Size shuffles so each task gets a bounded number of rows, regardless of input size.

Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count.
Readings compress about 20x, so such a task would sort or hash many millions of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting: target number of rows for one task to sort or hash.
TASK_ROWS_SETTING = "spark.gustline.taskRows"
DEFAULT_TASK_ROWS = 500_000
MAX_TASKS = 1 << 17
# Rows are counted per hash slot rather than per key, which bounds what the driver collects.
_HASH_SLOTS = 4096


def task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_bytes_setting(spark: SparkSession, config_key: str) -> int:
    """Parse a Spark size setting with a unit suffix, such as "64m", into bytes."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(config_key))


def task_count(spark: SparkSession, num_rows: float) -> int:
    """Return the number of tasks needed for `num_rows` rows."""
    return min(math.ceil(num_rows / task_rows(spark)), MAX_TASKS)


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], num_rows: float
) -> DataFrame:
    """Repartition about `num_rows` rows by `keys`.

    If only a few tasks are needed, Spark chooses the partition count.
    """
    spark = df.sparkSession
    required_tasks = task_count(spark, num_rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return df.repartition(*keys)
    return df.repartition(max(required_tasks, shuffle_partitions), *keys)


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame of `size` rows, split into two parts with disjoint keys.

    The `light` rows are repartitioned by key. The `heavy` rows, if any, are not shuffled and
    include every skewed key that would overload a task.
    """

    size: int
    light: DataFrame
    heavy: DataFrame | None


def split_skewed_keys(df: DataFrame, keys: Sequence[str]) -> SkewSplit:
    """Separate skewed keys from the rest. Triggers a Spark job that reads only the `keys`."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(_HASH_SLOTS))
    slot_counts = dict(df.groupBy(slot).count().collect())
    num_rows = sum(slot_counts.values())
    skew_threshold = num_rows / _HASH_SLOTS + task_rows(df.sparkSession)
    skewed_slots = sorted(
        slot_id for slot_id, count in slot_counts.items() if count > skew_threshold
    )
    if not skewed_slots:
        return SkewSplit(num_rows, repartition_by_size(df, keys, num_rows), None)
    is_skewed = slot.isin(skewed_slots)
    return SkewSplit(
        num_rows,
        repartition_by_size(df.filter(~is_skewed), keys, num_rows),
        df.filter(is_skewed),
    )
