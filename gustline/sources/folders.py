"""Shared file system paths and scratch space for the cluster. This module never deletes files."""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Matches the string form of a Hadoop FileStatus. Directories have no length field.
_STATUS = re.compile(
    r"/([^/]*); isDirectory=\w+(?:; length=(\d+)[^/]*?)?; modification_time=(-?\d+);",
    re.ASCII,
)


class FileEntry(NamedTuple):
    """A listing entry with size in bytes (None for directories) and modification time in ms."""

    name: str
    size: int | None
    modified: int


class SharedPath:
    """A file or directory on any file system Spark supports: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def qualified(self) -> SharedPath:
        """Return the fully qualified path, so that a catalog resolves it to the same location."""
        return SharedPath(self.spark, self._fs.makeQualified(self._path).toString())

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, as Spark reports it in file metadata."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def numbered(self, prefix: str) -> list[int]:
        """Return the numbers of the children named `<prefix>=<number>`, in ascending order."""
        return sorted(int(value) for value in self.labelled(prefix))

    def labelled(self, prefix: str) -> list[str]:
        """Return the values of the children named `<prefix>=<value>`."""
        return [name.partition("=")[2] for name in self.matching(f"{prefix}=*")]

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths under this path that match a glob, using a single listing."""
        jvm = self.spark._jvm
        statuses = self._fs.globStatus((self / pattern)._path)
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        serialized = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        base = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return f",{serialized}".split(f",{base}/")[1:]

    def entries(self) -> list[FileEntry]:
        """List this directory in one call, sorted by name. For a file, return its own entry."""
        statuses = self._fs.listStatus(self._path)
        # Fetch all statuses from the JVM as one string to avoid several Py4J calls per status.
        serialized = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(statuses)
        parsed = _STATUS.findall(serialized)
        if len(parsed) != len(statuses):
            parsed = map(_unpack_file_status, statuses)
        return sorted(
            FileEntry(name, int(size) if size else None, int(mtime))
            for name, size, mtime in parsed
        )

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def move_to(self, destination: SharedPath) -> None:
        """Rename this path to `destination`, which must not already exist."""
        self._fs.mkdirs(destination._path.getParent())
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise OSError(f"could not move {self} to {destination}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def pin(self, text: str) -> str:
        """Write `text` if the file does not exist yet, and return the file's contents."""
        if self.exists():
            return self.read_text()
        temp_path = (
            SharedPath(self.spark, self._path.getParent().toString())
            / f"_{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)
        return text

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def resolve_work_folder(spark: SparkSession, output: str | None = None) -> SharedPath:
    """Return the directory for a job's tables: `output`, or a new path in shared scratch space."""
    if output is not None:
        return SharedPath(spark, output)
    return SharedPath(spark, _get_scratch_root(spark)) / f"gustline-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and lets Spark plan
    downstream joins using the DataFrame's actual size.
    """
    spark = rows.sparkSession
    scratch_dir = str(resolve_work_folder(spark))
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def require_shared_path(path: SharedPath) -> None:
    """Reject a `file:` path on a cluster unless it is under the shared scratch directory."""
    if path.uri().startswith("file:") and not _is_local(path.spark):
        scratch_uri = SharedPath(path.spark, _get_scratch_root(path.spark)).uri()
        if not path.uri().startswith(f"{scratch_uri}/"):
            raise ValueError(f"{path} would be on each executor's own disk")


def _unpack_file_status(status) -> tuple[str, str, int]:
    size = str(status.getLen()) if status.isFile() else ""
    return status.getPath().getName(), size, status.getModificationTime()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    root = tempfile.mkdtemp(prefix="gustline-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()
