"""Restore a landing folder from an archive table of `file_path`, `landed_at` and `content`."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.sources.folders import SharedPath, require_shared_path
from gustline.sources.tables import read_table

# Paths that are safe to use as is. Any other could point outside the folder, be hidden from Spark
# or be treated as a compressed file, so it is URL-encoded into a single name prefixed with "%".
_PLAIN_PATH = r"\A(?:[A-Za-z0-9][\w-]*/)*[A-Za-z0-9][\w-]*\.csv\z"
_ESCAPED_PATH = r"\A%(.*)\.csv\z"


def restore_files(
    archive: DataFrame, landing: SharedPath, folder: Column | None = None
) -> None:
    """Write each archived file to `landing`, optionally under `folder`, skipping existing files.

    Files are written on the executors under a temporary name and renamed when complete, so a
    retried task never exposes a partial file.
    """
    require_shared_path(landing)
    landing.make_folder()
    uri = landing.uri()
    is_local = uri.startswith("file:")
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    root = (
        unquote(uri.removeprefix("file:"))
        if is_local
        else uri.replace("s3a://", "s3://", 1)
    )

    def write_partition(batches: Iterator) -> Iterator:
        from uuid import uuid4

        from pyarrow import fs

        filesystem, base = (
            (fs.LocalFileSystem(), root) if is_local else fs.FileSystem.from_uri(root)
        )
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                path = f"{base}/{name.as_py()}"
                if filesystem.get_file_info(path).type == fs.FileType.NotFound:
                    parent = path.rpartition("/")[0]
                    temp_path = f"{parent}/.{uuid4().hex}"
                    filesystem.create_dir(parent)
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as out:
                        out.write(content.as_buffer())
                    filesystem.move(temp_path, path)
        return iter(())

    relative_path = F.concat_ws(
        "/", F.lit(folder).cast("string"), to_restored_path(F.col("file_path"))
    )
    files_df = archive.select(relative_path.alias("name"), "content")
    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def restore_landing(root: SharedPath, data_dir: str) -> SharedPath:
    """Restore the whole `csv_files` table into `<root>/landing`."""
    landing = root / "landing"
    restore_files(read_table(root.spark, data_dir, "csv_files"), landing)
    return landing


def to_archive_path(column: str) -> Column:
    """Convert a path written by `restore_files` back to the archive's `file_path`."""
    path = F.col(column)
    decoded = F.url_decode(F.regexp_extract(path, _ESCAPED_PATH, 1))
    return F.when(path.startswith("%"), decoded).otherwise(path)


def to_restored_path(path: Column) -> Column:
    """Convert an archive path to its restored path, relative to the landing folder."""
    encoded = F.replace(F.url_encode(path), F.lit("*"), F.lit("%2A"))
    return F.when(path.rlike(_PLAIN_PATH), path).otherwise(
        F.concat(F.lit("%"), encoded, F.lit(".csv"))
    )
