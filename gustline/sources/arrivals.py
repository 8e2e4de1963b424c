"""Discover newly landed files and read each file version exactly once.

A delivery is identified by a file's path, size and modification time, so an overwritten file is a
new delivery. Spark's file stream source would skip it, and would track every path indefinitely.
Instead, deliveries are recorded in a ledger table that streaming queries read from.

Progress is tracked as one listing digest per landing folder. Only files in folders whose digest
has changed are joined to the ledger, and only to the batches since those folders first appeared.
"""

from __future__ import annotations

import json
from collections.abc import Container, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.feed import DELIVERY_COLUMNS
from gustline.functions.csv_text import parse_header
from gustline.sources import landing as csv
from gustline.sources import listing
from gustline.sources.folders import FileEntry, SharedPath
from gustline.sources.store import Table
from gustline.sources.sweep import SweepSchedule
from gustline.sources.tables import get_max_batch_bytes

# Maximum files per batch. This also caps the broadcast of per-file validation results at ~20 MB.
MAX_FILES_PER_BATCH = 100_000
LEDGER_SCHEMA = "_source_file string, _delivery bigint, size bigint, modified bigint"
# Read a whole folder if doing so adds at most this fraction to the requested files and bytes.
_MAX_EXTRA_SHARE = 0.1
_PROGRESS_FILE = "folders.json"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"


def record_arrivals(
    landing: SharedPath,
    ledger: Table,
    max_files: int = MAX_FILES_PER_BATCH,
    sweep: int = 1,
) -> None:
    """Append new deliveries in `landing` to `ledger`, numbered from 1 for each path.

    Each ledger batch is a single file listing at most `max_files` deliveries of bounded total size.
    A folder that has not changed for `sweep` calls is listed only once every `sweep` calls.
    """
    ledger.create(StructType.fromDDL(LEDGER_SCHEMA))
    progress = read_folder_progress(ledger)
    schedule = SweepSchedule(ledger.folder / "_sweeps", sweep)
    for files, digests in _iter_file_batches(
        landing, progress, schedule.resting(progress), max_files
    ):
        batch_id = ledger.last_batch() + 1
        folders = {file.name.rpartition("/")[0] for file in files}
        since = min(
            progress.setdefault(folder, {"since": batch_id})["since"]
            for folder in folders
        )
        for folder in folders:
            progress[folder] |= {"digest": digests.get(folder), "run": schedule.run}
        known_df = ledger.read_since(since - 1)
        # limit(0) lets Spark optimize away the joins when all folders are new.
        known_df = known_df.limit(0) if since == batch_id else known_df
        new_df = _unseen(listing.files_to_df(landing.spark, files), known_df)
        ledger.write(
            new_df.coalesce(1),
            batch_id,
            notes=lambda: {_PROGRESS_FILE: json.dumps(progress)},
        )
    schedule.finish()


def read_folder_progress(ledger: Table) -> dict[str, dict]:
    """Return each folder's latest `digest`, the `run` that saved it and its first batch (`since`)."""
    return json.loads(ledger.note(ledger.last_batch(), _PROGRESS_FILE) or "{}")


def read_first_header(landing: SharedPath, ledger: Table) -> list[str] | None:
    """Return the column names of the earliest delivery that has a header and is still unchanged."""
    sorted_deliveries = (
        ledger.read().filter("size > 0").orderBy("modified", *DELIVERY_COLUMNS)
    )
    for row in sorted_deliveries.toLocalIterator():
        for file in _filter_unchanged(
            landing, [FileEntry(row["_source_file"], row.size, row.modified)]
        ):
            lines = csv.drop_blank_lines(csv.read_file_lines(landing, file.name))
            if header_row := lines.select(parse_header(F.col("line"))).first():
                return header_row[0]
    return None


class Deliveries:
    """The files listed in one ledger batch, read in the session of the consuming stream.

    A file that was overwritten or deleted before it was read is reported as lost. Any newer file at
    the same path is a separate delivery and is never read in its place.
    """

    def __init__(self, batch_df: DataFrame, landing: SharedPath):
        spark = batch_df.sparkSession
        cores = spark.sparkContext.defaultParallelism
        # File splits depend on the available cores. Pin the number so every scan has the same splits.
        spark.conf.set("spark.sql.files.minPartitionNum", cores)
        # By default Spark would list each path in its own task, and read only a few files per task.
        spark.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
        )
        spark.conf.set(_OPEN_COST_SETTING, spark.conf.get(_OPEN_COST_SETTING, "256k"))
        arrow_table = batch_df.toArrow()
        self.landing = SharedPath(spark, landing)
        self._noted = spark.createDataFrame(arrow_table)
        files = map(
            FileEntry, *arrow_table.drop_columns("_delivery").to_pydict().values()
        )
        self._present, paths = _resolve_read_paths(self.landing, list(files))
        self.count = arrow_table.num_rows
        self.content = csv.read_files(self.landing, paths)

    def judge(self, pinned_columns: Sequence[str]) -> DataFrame:
        """Return one row per delivery with its `status` and the `csv.collect_file_stats` results."""
        present_df = listing.files_to_df(self.landing.spark, self._present).select(
            "_source_file", "size"
        )
        file_stats = present_df.join(
            csv.collect_file_stats(self.content, self.landing), "_source_file", "left"
        )
        delivery_stats = self._noted.select(*DELIVERY_COLUMNS).join(
            file_stats, "_source_file", "left"
        )
        status = F.when(F.col("size").isNull(), "lost").otherwise(F.col("status"))
        validated_df = csv.with_header_check(delivery_stats, pinned_columns).withColumn(
            "status", status
        )
        return validated_df.fillna({"records": 0}).drop("size")

    def confirm_unchanged(self) -> None:
        """Raise if a file changed while it was being read. Call this before committing rows."""
        if changed := set(self._present) - set(
            _filter_unchanged(self.landing, self._present)
        ):
            raise OSError(
                f"{min(changed).name} changed while it was read; the next run takes it"
            )


def _iter_file_batches(
    landing: SharedPath,
    progress: dict[str, dict],
    skipped_folders: Container[str],
    max_files: int,
) -> Iterator[tuple[list[FileEntry], dict[str, str]]]:
    """Yield batches of files from changed folders, with the digests of the folders each completes."""
    max_bytes = get_max_batch_bytes(landing.spark)
    pending_files = []
    pending_bytes = 0
    digests = {}
    for folder, files in listing.walk(landing, skipped_folders):
        digest = listing.compute_listing_digest(files)
        if progress.get(folder, {}).get("digest") == digest:
            continue
        for file in files:
            if pending_files and (
                len(pending_files) == max_files or pending_bytes + file.size > max_bytes
            ):
                yield pending_files, digests
                pending_files, pending_bytes, digests = [], 0, {}
            pending_files.append(file)
            pending_bytes += file.size
        digests[folder] = digest
    if pending_files:
        yield pending_files, digests


def _unseen(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the new or changed `files`, each with the next delivery number for its path."""
    version = F.struct("size", "modified")
    latest = (
        ledger.join(F.broadcast(files), "_source_file", "semi")
        .groupBy("_source_file")
        .agg(
            F.max("_delivery").alias("last"),
            F.max_by(version, "_delivery").alias("known"),
        )
    )
    delivery_no = (F.coalesce("last", F.lit(0)) + 1).alias("_delivery")
    return (
        files.join(latest, "_source_file", "left")
        .filter(~version.eqNullSafe(F.col("known")))
        .select("_source_file", delivery_no, "size", "modified")
    )


def _filter_unchanged(
    landing: SharedPath, files: Sequence[FileEntry]
) -> list[FileEntry]:
    """Return the `files` that still exist in `landing` with the same size and modification time."""
    return _resolve_read_paths(landing, files)[0]


def _resolve_read_paths(
    landing: SharedPath, files: Sequence[FileEntry]
) -> tuple[list[FileEntry], list[str]]:
    """Return the unchanged files and the paths to read, using a folder if it has few other files.

    Spark looks up each file path separately, but needs only one listing for a folder. Other files
    in that folder, including any that land in the meantime, have no validation result, so none of
    their lines are stored.
    """
    requested = set(files)
    folders = sorted({file.name.rpartition("/")[0] for file in files})
    present, paths = [], []
    for folder, entries in zip(folders, listing.list_folders(landing, folders)):
        matched = [file for file in entries if file in requested]
        present += matched
        paths += (
            [folder]
            if _covers_most_of_folder(matched, entries)
            else [file.name for file in matched]
        )
    return present, paths


def _covers_most_of_folder(
    own: Sequence[FileEntry], entries: Sequence[FileEntry]
) -> bool:
    if len(own) < 2 or any(entry.size is None for entry in entries):
        return False
    requested_bytes, folder_bytes = (
        sum(file.size for file in files) for files in (own, entries)
    )
    return len(entries) <= len(own) * (
        1 + _MAX_EXTRA_SHARE
    ) and folder_bytes <= requested_bytes * (1 + _MAX_EXTRA_SHARE)
