"""An append-only readings table that tracks hot keys, so skew can be detected without a scan.

A frequent-items sketch observes each batch as it is written, and the most frequent (day, entity)
keys are committed with the batch. The sketch finds every key with at least 0.4% of its rows.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed
from gustline.functions.clock import utc_date
from gustline.operators.packing import ROW_BYTES, repartition_packed, is_large
from gustline.operators.timeline import SkewedDays, get_skewed_day_rows
from gustline.sources.folders import SharedPath
from gustline.sources.store import Table

HEAVIEST = 500
# Every write task sends its sketch to the driver, at about 40 bytes per tracked key.
_MAX_TRACKED_KEYS = 1000
_HOT_KEYS_FILE = "heaviest.json"

# Maps (day, entity), both as strings, to an estimated row count that is never an underestimate.
EntityDayCounts = dict[tuple[str, str], int]


class ReadingsTable(Table):
    """Readings partitioned by day and stored in runs sorted by entity to enable data skipping."""

    def __init__(self, folder: SharedPath, feed: Feed = TURBINES):
        super().__init__(folder, utc_date(feed.time))
        self.entity = feed.entity

    def write(
        self,
        rows: DataFrame,
        batch: int,
        days: Collection[str] = (),
        pre_write: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        notes: Callable[[], Mapping[str, str]] = dict,
        carried: DataFrame | None = None,
        by_day: bool = False,
    ) -> None:
        observation = Observation()
        entity_day = F.concat_ws("", "day", F.lit("/"), self.entity)
        key_col = F.col("_entity_day")
        sketch = F.call_function(
            "approx_top_k", key_col, F.lit(HEAVIEST), F.lit(_MAX_TRACKED_KEYS)
        )

        def observe_hot_keys(partitioned_df: DataFrame) -> DataFrame:
            # Project the key first: Spark interprets a sketch's input but uses codegen for columns.
            keyed_df = pre_write(partitioned_df).withColumn("_entity_day", entity_day)
            return keyed_df.observe(observation, sketch.alias("heaviest")).drop(
                "_entity_day"
            )

        def build_metadata_files() -> dict[str, str]:
            return {**notes(), _HOT_KEYS_FILE: json.dumps(observation.get["heaviest"])}

        super().write(
            rows, batch, days, observe_hot_keys, build_metadata_files, carried, by_day
        )

    def day_rows(self, days: Collection[str]) -> list[float]:
        """Estimate the row count of each of `days` from its file sizes."""
        return [size / ROW_BYTES for size in self.day_sizes(days=days).values()]

    def crowded_entities(self, days: Collection[str]) -> SkewedDays:
        """Return the entities (as strings) that are skewed on any of `days`, or None if unknown."""
        skew_threshold = get_skewed_day_rows(self.spark)
        row_counts = Counter()
        max_untracked_rows = 0
        for hot_keys in self.heaviest(days):
            if hot_keys is None:
                return None
            row_counts.update(hot_keys)
            # If the top-k list is full, an omitted key can have as many rows as its smallest entry.
            max_untracked_rows += (
                min(hot_keys.values()) if len(hot_keys) == HEAVIEST else 0
            )
        if max_untracked_rows > skew_threshold:
            return None
        return sorted(
            {
                entity
                for (day, entity), count in row_counts.items()
                if count > skew_threshold and day in days
            }
        )

    def heaviest(
        self, days: Collection[str] | None = None
    ) -> Iterator[EntityDayCounts | None]:
        """Yield the hot key counts of each batch with rows on `days`, or None if not recorded."""
        for batch in {batch for _, batch in self._parts(days)}:
            hot_keys_json = self.note(batch, _HOT_KEYS_FILE)
            yield hot_keys_json and {
                tuple(key.split("/", 1)): count
                for key, count in json.loads(hot_keys_json)
            }

    def _placed(self, rows: DataFrame, by_day: bool) -> DataFrame:
        if not by_day and is_large(rows):
            return repartition_packed(rows, "day", self.entity)
        return super()._placed(rows, by_day).sortWithinPartitions("day", self.entity)
