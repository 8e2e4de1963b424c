"""Refreshed tables with bucketed day partitions, so a late row rewrites only part of a day."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.sources.folders import SharedPath
from gustline.sources.store import RefreshedTable, Table, get_partition_day

# Session setting for the target size in bytes of one bucket of a day's readings.
BUCKET_BYTES_SETTING = "spark.gustline.bucketBytes"
BUCKET_BYTES = 128 << 20
MAX_BUCKETS = 4096


class SupportsDaySizes(Protocol):
    def day_sizes(self) -> Mapping[str, float]:
        """Return the size in bytes of each day's data."""


class BucketSpec:
    """The bucket count shared by a group of tables. It is set once, and defaults to 1 until then."""

    def __init__(self, path: SharedPath):
        self._pin, self._count = path, None

    @property
    def count(self) -> int:
        if self._count is None and self.is_chosen():
            self._count = int(self._pin.read_text())
        return self._count or 1

    def is_chosen(self) -> bool:
        return self._pin.exists()

    def choose(
        self, readings: SupportsDaySizes, num_buckets: int | None = None
    ) -> None:
        """Persist `num_buckets` if given, or else a count sized for the largest day of `readings`."""
        if num_buckets is not None:
            if not 1 <= num_buckets <= MAX_BUCKETS:
                raise ValueError(f"there can be 1 to {MAX_BUCKETS} buckets")
            if int(self._pin.pin(str(num_buckets))) != num_buckets:
                raise ValueError(
                    f"the tables have {self.count} buckets; run a full refresh"
                )
        elif not self.is_chosen() and (sizes := readings.day_sizes()):
            bucket_bytes = int(
                self._pin.spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES))
            )
            self._pin.pin(
                str(min(math.ceil(max(1, *sizes.values()) / bucket_bytes), MAX_BUCKETS))
            )


def compute_bucket_id(key: str, day: Column, num_buckets: int) -> Column:
    """Return the bucket ID that Spark's `bucketBy` would assign to the key and date."""
    return F.pmod(F.hash(key, day), F.lit(num_buckets))


def compute_partition_name(key: str, day: Column, num_buckets: int) -> Column:
    """Return the partition name for a key and day in a table with `num_buckets` buckets."""
    return F.concat_ws(
        "/bucket=",
        day,
        *([compute_bucket_id(key, day, num_buckets)] if num_buckets > 1 else []),
    )


class BucketedTable(RefreshedTable):
    """A table partitioned by day, then into `buckets` by a hash of `key` and the day."""

    def __init__(self, folder: SharedPath, day: Column, key: str, buckets: BucketSpec):
        super().__init__(folder, day)
        self.key, self.buckets = key, buckets

    @property
    def levels(self) -> dict[str, Column]:
        num_buckets = self.buckets.count
        bucket = compute_bucket_id(self.key, self.day, num_buckets)
        return {"day": self.day} | ({"bucket": bucket} if num_buckets > 1 else {})

    def _cells_of(self, days: Collection[str]) -> Collection[str]:
        num_buckets = self.buckets.count
        full_days = {
            day for day in days if day == get_partition_day(day) and num_buckets > 1
        }
        return set(days) - full_days | {
            f"{day}/bucket={n}" for day in full_days for n in range(num_buckets)
        }


def get_bucket_count(table: Table) -> int:
    return table.buckets.count if isinstance(table, BucketedTable) else 1
