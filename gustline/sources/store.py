"""Plain Parquet tables under `<table>/batch=<n>/`, optionally partitioned by `day=<date>/`.

Each batch is staged and then renamed into place, so commits are atomic, and writing the same batch
again is a no-op. This makes restarts safe. Files are never modified or deleted; a refresh writes
the new version of a day to a later batch. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline.sources.folders import SharedPath
from gustline.sources.tables import build_file_stream_reader

# A data directory as (partition, batch), with None for unpartitioned tables. A partition ("cell")
# is a day or one of its buckets, e.g. "2024-03-01/bucket=3". Any `days` argument accepts either.
_Part = tuple[str | None, int]

WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_WRITERS = 16


class Table:
    """An append-only table, optionally partitioned by the date expression `day`."""

    def __init__(self, folder: SharedPath, day: Column | None = None):
        self.folder = folder
        self.spark = folder.spark
        self.day = day

    @property
    def name(self) -> str:
        return str(self.folder).rpartition("/")[2]

    @property
    def progress(self) -> SharedPath:
        """Checkpoint location of the table's input stream. Batch IDs are only valid with it."""
        return self.folder / "_progress"

    @property
    def levels(self) -> dict[str, Column]:
        """The partition columns within a batch, mapped to the expressions that compute them."""
        return {} if self.day is None else {"day": self.day}

    def create(self, schema: StructType) -> None:
        """Persist the schema so an empty table is readable. Raise if the stored schema differs."""
        stored_schema = StructType.fromJson(
            json.loads(self._schema_file.pin(schema.json()))
        )
        expected = stored_schema.simpleString()
        actual = schema.simpleString()
        if expected != actual:
            raise ValueError(f"{self.folder} holds {expected}, not {actual}")

    def batches(self) -> list[int]:
        return self.folder.numbered("batch")

    def last_batch(self) -> int:
        """Return the highest batch ID, or -1 for a new table."""
        return max(self.batches(), default=-1)

    def has_batch(self, batch: int) -> bool:
        return self._batch(batch).exists()

    def cells_since(self, batch: int, among: Collection[str] | None = None) -> set[str]:
        """Return the partitions changed after `batch`, optionally limited to days in `among`."""
        return {
            partition
            for partition, _ in self._parts(among, batch)
            if partition is not None
        }

    def days_since(self, batch: int, among: Collection[str] | None = None) -> set[str]:
        return set(map(get_partition_day, self.cells_since(batch, among)))

    def day_sizes(
        self,
        after: int | None = None,
        until: int | None = None,
        days: Collection[str] | None = None,
    ) -> Counter[str]:
        """Return the bytes written per day by a range of batches, optionally limited to `days`."""
        sizes = Counter()
        for part in self._parts(days, after, until):
            sizes[get_partition_day(part[0])] += SharedPath(
                self.spark, self._path(part)
            ).size()
        return sizes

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
        """Commit `rows` under ID `batch`, marking `days` as changed even if they get no rows.

        `pre_write` may filter or observe the rows. It runs in the write tasks, where Spark counts
        each row once regardless of task retries. `notes` is called after the rows are written and
        returns the names and contents of small metadata files to commit with them. `carried` rows
        come from this table and are already partitioned by day, so they are not shuffled. Set
        `by_day` to skip the shuffle for `rows` too, if they are already partitioned by day.
        """
        if self.has_batch(batch):
            return
        staging_dir = self.folder / "_drafts" / f"{batch}-{uuid.uuid4().hex}"
        partition_cols = self.levels
        if partition_cols:
            enable_concurrent_writers(rows.sparkSession)
            rows = self._placed(rows.withColumns(partition_cols), by_day)
        output_df = pre_write(
            rows
            if carried is None
            else rows.unionByName(carried.withColumns(partition_cols))
        )
        self.create(output_df.drop(*partition_cols).schema)
        output_df.write.partitionBy(*partition_cols).parquet(
            str(staging_dir), compression="zstd"
        )
        for name, text in notes().items():
            (staging_dir / f"_{name}").pin(text)
        for partition in self._cells_of(days):
            (staging_dir / f"day={partition}").make_folder()
        staging_dir.move_to(self._batch(batch))

    def note(self, batch: int, name: str) -> str | None:
        """Return the contents of a batch's metadata file, or None if it does not exist."""
        file = self._batch(batch) / f"_{name}"
        return file.read_text() if file.exists() else None

    def noted(self, pattern: str, batches: Collection[int]) -> list[str]:
        """Return the names of the metadata files in `batches` that match a glob."""
        paths = self.folder.matching(f"batch={_build_glob(batches)}/_{pattern}")
        return [path.partition("/_")[2] for path in paths]

    def read(
        self, days: Collection[str] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to `days` and to the snapshot at batch `as_of`."""
        return self._scan(self._visible(self._parts(days, until=as_of)))

    def read_since(
        self, batch: int, days: Collection[str] | None = None, until: int | None = None
    ) -> DataFrame:
        """Read the rows written by batches after `batch`, optionally limited to `days`."""
        return self._scan(self._parts(days, batch, until))

    def current_folders(self) -> list[str]:
        return [self._path(part) for part in self._visible(self._parts())]

    def stream(
        self, batches: range | None = None, max_bytes: int | None = None
    ) -> DataFrame:
        """Read the appended rows as a stream, optionally limited to `batches`."""
        reader = build_file_stream_reader(self.spark, max_bytes).option(
            "recursiveFileLookup", True
        )
        return reader.schema(self._schema()).parquet(
            f"{self.folder}/batch={_build_glob(batches)}"
        )

    def _placed(self, rows: DataFrame, by_day: bool) -> DataFrame:
        # Rebalancing minimizes the files per partition while still splitting large partitions.
        return rows if by_day else rows.hint("rebalance", *self.levels)

    def _cells_of(self, days: Collection[str]) -> Collection[str]:
        return days

    def _visible(self, parts: list[_Part]) -> list[_Part]:
        return parts

    def _parts(
        self,
        days: Collection[str] | None = None,
        after: int | None = None,
        until: int | None = None,
    ) -> list[_Part]:
        """List the data directories as (partition, batch) pairs, oldest batch first."""
        if self.day is None:
            parts = [(None, batch_id) for batch_id in self.batches()]
        else:
            # Prune the listing to skip other days and earlier batches.
            filters = {"day": days and set(map(get_partition_day, days))}
            if after is not None and after >= 0:
                filters["batch"] = [
                    batch_id for batch_id in self.batches() if batch_id > after
                ]
            pattern = "/".join(
                f"{name}={_build_glob(filters.get(name))}"
                for name in ["batch", *self.levels]
            )
            split_paths = (
                path.split("/day=") for path in self.folder.matching(pattern)
            )
            parts = sorted(
                (
                    (partition, _parse_batch_id(batch))
                    for batch, partition in split_paths
                ),
                key=itemgetter(1),
            )
        return [
            (partition, batch)
            for partition, batch in parts
            if (
                days is None
                or partition in days
                or (partition is not None and get_partition_day(partition) in days)
            )
            and (after is None or batch > after)
            and (until is None or batch <= until)
        ]

    def _path(self, part: _Part) -> str:
        day, batch = part
        return (
            str(self._batch(batch))
            if day is None
            else f"{self._batch(batch)}/day={day}"
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(*map(self._path, parts))

    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._schema_file.read_text()))

    def _batch(self, batch_id: int) -> SharedPath:
        return self.folder / f"batch={batch_id}"

    @property
    def _schema_file(self) -> SharedPath:
        return self.folder / "_schema.json"


@dataclass(frozen=True)
class RefreshBatch:
    """Input for one batch of a `RefreshedTable`, which overwrites the partitions for `days`.

    Their new content is the data derived from the source `rows`, plus any `carried` rows.
    """

    batch: int
    days: set[str]
    rows: DataFrame
    carried: DataFrame | None = None


class RefreshedTable(Table):
    """A table where each batch overwrites its day partitions, or all rows if unpartitioned."""

    def pending(self, source: Table) -> RefreshBatch | None:
        """Return a refresh for the days changed in `source` since the last one, or None.

        A derived batch reuses the ID of the last source batch it covers, so the table tracks its
        own progress and an interrupted refresh can simply be rerun.
        """
        batch = source.last_batch()
        if self.has_batch(batch):
            return None
        days = source.days_since(self.last_batch())
        return RefreshBatch(batch, days, source.read(days, as_of=batch))

    def rebuild(self, rows: DataFrame) -> RefreshBatch:
        """Return a full refresh that overwrites the table with data derived from `rows`."""
        return RefreshBatch(self.last_batch() + 1, self.days_since(-1), rows)

    def apply(self, refresh: RefreshBatch, derived_df: DataFrame) -> None:
        self.write(derived_df, refresh.batch, refresh.days, carried=refresh.carried)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with `rows` and read it back."""
        self.apply(self.rebuild(rows), rows)
        return self.read()

    def superseded(self) -> list[str]:
        """Return the directories that only older snapshots use, for a retention policy to clear."""
        return sorted(set(map(self._path, self._parts())) - set(self.current_folders()))

    def _visible(self, parts: list[_Part]) -> list[_Part]:
        return list(dict(parts).items())


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task write to several partitions at once, unless the session already sets a limit.

    Otherwise each task sorts its rows by partition and spills, even if they are grouped by day.
    """
    if spark.conf.get(WRITERS_SETTING, None) is None:
        spark.conf.set(WRITERS_SETTING, str(MAX_OPEN_WRITERS))


def get_partition_day(cell: str) -> str:
    return cell.partition("/")[0]


def _build_glob(values: Collection | None) -> str:
    """Build a glob that matches any of `values`, or everything if `values` is None."""
    alternatives = "*" if values is None else ",".join(map(str, values))
    return f"{{{alternatives}}}" if "," in alternatives else alternatives


def _parse_batch_id(batch_folder: str) -> int:
    return int(batch_folder.removeprefix("batch="))
