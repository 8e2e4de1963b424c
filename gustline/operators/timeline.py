"""Partition readings by entity and day, with skew handling to keep groups small enough for a task.

Nearly every job deduplicates readings and then processes them per entity and day. For most
entities, one shuffle by entity and day covers both steps. However, a test machine or a logger stuck
in a resend loop can put a third of all rows into a few days. A cheap count over two columns
therefore identifies the skewed (`crowded`) entities first, and they take a separate path:
duplicates are collapsed before the shuffle, the remaining rows are materialized once, daily
aggregates use a broadcast or salted join, and windows are limited to five-minute slices.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import DAY, period_index, utc_date
from gustline.operators.dedupe import first_per_key, dedupe_order
from gustline.operators.joins import union
from gustline.operators.packing import repartition_dictionary_encoded, is_large
from gustline.operators.rules import all_rules_pass, all_of, is_usable
from gustline.operators.sizing import repartition_by_size, task_count
from gustline.sources.buckets import compute_bucket_id
from gustline.sources.folders import materialize

# Session setting: an entity with more rows than this on any one day is treated as skewed.
SKEWED_DAY_SETTING = "spark.gustline.crowdedDayRows"
DEFAULT_SKEWED_DAY_ROWS = 100_000
# Skewed entities become an IN list in the plan. Above this limit, every entity counts as skewed.
MAX_CROWDED_ENTITIES = 10_000
# Maximum number of skewed entity-days whose aggregates are broadcast. More use a salted join.
MAX_BROADCAST_DAYS = 10_000
# Dictionary encoding cuts shuffle size to a third but costs CPU, so it is reserved for shuffles of
# roughly 1 GB or more.
DICTIONARY_ENCODING_MIN_TASKS = 64

SLICE_SECONDS = 300
SLICES_PER_DAY = DAY // SLICE_SECONDS

# The skewed entities if the caller knows them, or None to detect them. An incorrect list affects
# performance only, never results.
SkewedDays = list | None


@dataclass(frozen=True)
class ShardLayout:
    """A partitioning of readings by day across `tasks` partitions, with `per_day` shards per day.

    Each shard falls within one bucket of a stored table, so a task's output can be written to a
    small number of files without another shuffle.
    """

    per_day: int
    tasks: int

    @classmethod
    def of(
        cls, spark: SparkSession, day_rows: Collection[float], buckets: int = 1
    ) -> ShardLayout:
        """Create a layout sized for the estimated daily row counts in `day_rows`."""
        per_day = math.ceil(task_count(spark, max([1, *day_rows])) / buckets) * buckets
        parallelism = min(
            per_day * len(day_rows), spark.sparkContext.defaultParallelism
        )
        return cls(per_day, max(1, parallelism, task_count(spark, sum(day_rows))))

    def deal(self, dated_df: DataFrame, entity: str) -> DataFrame:
        """Add a `_shard` column and repartition by it. The input must have a `date` column."""
        bucket_id = compute_bucket_id(entity, F.col("date"), self.per_day)
        shard = F.pmod(
            F.unix_date("date").cast("long") * self.per_day + bucket_id,
            F.lit(self.tasks),
        )
        sharded_df = dated_df.withColumn("_shard", shard.cast("int"))
        if self.tasks >= DICTIONARY_ENCODING_MIN_TASKS and is_large(sharded_df):
            return repartition_dictionary_encoded(sharded_df, "_shard", self.tasks)
        return sharded_df.repartitionById(self.tasks, "_shard")


@dataclass(frozen=True)
class DayPartitions:
    """Readings with a `date` column, from entities that are either all skewed or all non-skewed.

    Non-skewed rows are partitioned by entity and date, so operations whose keys include both need
    no further shuffle. Skewed rows are not shuffled, and have a `_slice` that subdivides their day.
    """

    rows: DataFrame
    feed: Feed
    crowded: bool

    @property
    def day(self) -> list[str]:
        """Key columns for one entity-day, with any `_shard` so Spark can reuse the partitioning."""
        return [self.feed.entity, "date", *{"_shard"}.intersection(self.rows.columns)]

    @property
    def slice(self) -> list[str]:
        """Key columns for a subset of one entity-day that is small enough for one task."""
        return [*self.day, "_slice"] if self.crowded else self.day

    def with_rows(self, rows: DataFrame) -> Self:
        return replace(self, rows=rows)

    def with_day_totals(self, **aggregates: Column) -> Self:
        """Add aggregates over the whole entity-day to each of its readings."""
        if self.crowded:
            agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
            return self.with_day_facts(self.rows.groupBy(*self.day).agg(*agg_exprs))
        day_window = Window.partitionBy(*self.day)
        agg_exprs = [
            agg.over(day_window).alias(name) for name, agg in aggregates.items()
        ]
        return self.with_rows(self.rows.select("*", *agg_exprs))

    def with_day_facts(self, daily_df: DataFrame) -> Self:
        """Join a DataFrame with one row per entity and date, salting skewed keys by slice."""
        salted_df = replicate_across_slices(daily_df) if self.crowded else daily_df
        return self.with_rows(self.rows.join(salted_df, self.slice))


class Timeline(DayPartitions):
    """Deduplicated day partitions whose slices are contiguous time ranges."""

    @property
    def in_order(self) -> WindowSpec:
        """Window partitioned by slice and ordered by time."""
        return Window.partitionBy(*self.slice).orderBy(self.feed.time)

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the previous reading's non-null `value` within the same day, across slices."""
        previous = F.lag(value).over(self.in_order)
        if not self.crowded:
            return self.with_rows(self.rows.withColumn(name, previous))
        day_window = Window.partitionBy(*self.day).orderBy("_slice")
        previous_slice_value = F.lag(F.max_by(value, self.feed.time)).over(day_window)
        return self._stitched(name, previous, previous_slice_value)

    def with_next_time(self, name: str) -> Self:
        """Add the time of the entity's next reading, across slices and days."""
        slice_start = F.min(self.feed.time)
        next_slice_start = F.lead(slice_start).over(
            Window.partitionBy(self.feed.entity).orderBy(slice_start)
        )
        return self._stitched(
            name, F.lead(self.feed.time).over(self.in_order), next_slice_start
        )

    def _stitched(
        self, name: str, in_slice_value: Column, boundary_value: Column
    ) -> Self:
        boundaries_df = self.rows.groupBy(*self.slice).agg(
            boundary_value.alias("_border")
        )
        joined_df = self.rows.join(boundaries_df, self.slice)
        value = F.coalesce(in_slice_value, "_border").alias(name)
        return self.with_rows(joined_df.select(*self.rows.columns, value))


class StoredTimeline(Timeline):
    """A large, materialized timeline of skewed rows.

    Daily aggregates are collected in a separate job and broadcast to avoid shuffling the rows.
    """

    def with_day_totals(self, **aggregates: Column) -> Self:
        agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
        daily_df = self.rows.groupBy(*self.day).agg(*agg_exprs)
        arrow_table = daily_df.limit(MAX_BROADCAST_DAYS + 1).toArrow()
        if arrow_table.num_rows > MAX_BROADCAST_DAYS:
            return self.with_day_facts(daily_df)
        lookup_df = self.rows.sparkSession.createDataFrame(arrow_table, daily_df.schema)
        return self.with_rows(self.rows.join(F.broadcast(lookup_df), self.day))


def slice_of_day(feed: Feed = TURBINES) -> Column:
    return F.pmod(period_index(feed.time, SLICE_SECONDS), F.lit(SLICES_PER_DAY)).cast(
        "int"
    )


def replicate_across_slices(df: DataFrame) -> DataFrame:
    """Replicate each row for every `_slice`, for a salted join against skewed rows."""
    return df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES_PER_DAY - 1)))
    )


def get_skewed_day_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SKEWED_DAY_SETTING, str(DEFAULT_SKEWED_DAY_ROWS)))


def crowded_entities(readings: DataFrame, feed: Feed = TURBINES) -> list:
    """Return up to `MAX_CROWDED_ENTITIES + 1` entities that have a day too large for one task.

    Triggers a Spark job.
    """
    skew_threshold = get_skewed_day_rows(readings.sparkSession)
    skewed_entities_df = (
        readings.groupBy(feed.entity, period_index(feed.time, DAY))
        .count()
        .filter(F.col("count") > skew_threshold)
        .groupBy(feed.entity)
        .agg(F.max("count").alias("count"))
        .orderBy(F.desc("count"), feed.entity)
        .limit(MAX_CROWDED_ENTITIES + 1)
    )
    return [row[feed.entity] for row in skewed_entities_df.collect()]


def split_by_skew(
    readings: DataFrame,
    feed: Feed = TURBINES,
    where: Column | None = None,
    crowded: SkewedDays = None,
    shards: ShardLayout | None = None,
) -> list[DayPartitions]:
    """Split typed readings matching `where` into a non-skewed part and, if needed, a skewed part.

    No entity appears in both parts, so a job can process each separately and union the results.
    Non-skewed rows are partitioned by `shards`, if given. Otherwise, when skew detection already
    requires a scan, the partition count is derived from the row count.
    """
    num_rows = 0
    if crowded is None:
        crowded = crowded_entities(readings, feed)
        num_rows = 0 if shards else readings.count()

    def partition_by_day(rows: DataFrame) -> DayPartitions:
        if shards:
            return DayPartitions(shards.deal(rows, feed.entity), feed, crowded=False)
        return DayPartitions(
            repartition_by_size(rows, [feed.entity, "date"], num_rows),
            feed,
            crowded=False,
        )

    filtered_df = readings if where is None else readings.filter(where)
    dated_df = filtered_df.withColumn("date", utc_date(feed.time))
    if not crowded:
        return [partition_by_day(dated_df)]

    entity = F.col(feed.entity)
    is_skewed_entity = (
        entity.isin(crowded)
        if len(crowded) <= MAX_CROWDED_ENTITIES
        else entity.isNotNull()
    )
    is_skewed = is_skewed_entity & F.col(feed.time).isNotNull()
    non_skewed_df = dated_df.filter(~is_skewed.eqNullSafe(True))
    # Salt by input partition ID, since no column distinguishes exact duplicates.
    skewed_df = dated_df.filter(is_skewed).withColumn(
        "_slice", F.spark_partition_id() % SLICES_PER_DAY
    )
    return [
        partition_by_day(non_skewed_df),
        DayPartitions(skewed_df, feed, crowded=True),
    ]


def build_timelines(
    readings: DataFrame,
    feed: Feed = TURBINES,
    where: Column | None = None,
    crowded: SkewedDays = None,
    shards: ShardLayout | None = None,
) -> list[Timeline]:
    """Deduplicate each part from `split_by_skew`, dropping rows with a null entity or time."""

    def deduplicate(part: DayPartitions) -> Timeline:
        key_cols = [*part.day, feed.time]
        # Filtering null keys here also stops a later join from pushing the same filter into only
        # one of two consumers of these rows, which would prevent shuffle reuse.
        non_null_df = part.rows.drop("_slice").filter(
            all_of(F.col(name).isNotNull() for name in key_cols)
        )
        rows = first_per_key(non_null_df, key_cols, dedupe_order(readings, feed))
        if part.crowded:
            # Jobs read these rows several times. Materialize them to avoid rescanning all input.
            rows = materialize(rows.withColumn("_slice", slice_of_day(feed)))
            # Sharded rows are only scored and written, so no later step needs slice partitioning.
            if shards and is_large(rows):
                return StoredTimeline(rows, feed, crowded=True)
        return Timeline(rows, feed, part.crowded)

    return [
        deduplicate(part)
        for part in split_by_skew(readings, feed, where, crowded, shards)
    ]


def build_valid_timelines(
    readings: DataFrame, feed: Feed = TURBINES, crowded: SkewedDays = None
) -> list[Timeline]:
    """Build timelines of the feed columns that validation would keep, without the scoring cost."""
    return build_timelines(
        readings.select(*feed.names), feed, all_rules_pass(feed.bounds), crowded
    )


def build_usable_timelines(
    readings: DataFrame, feed: Feed = TURBINES
) -> list[Timeline]:
    """Build timelines of the feed columns for readings that are in bounds and finite."""
    return build_timelines(readings.select(*feed.names), feed, is_usable(feed))


def usable_readings_by_day(readings: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Union `build_usable_timelines` into one DataFrame.

    Each day's rows are co-located, so they can be aggregated map-side.
    """
    timelines = build_usable_timelines(readings, feed)
    return union(timeline.rows.select(*feed.names, "date") for timeline in timelines)
