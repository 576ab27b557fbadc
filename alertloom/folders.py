"""File system utilities and access to the shared working directory.

PySpark has no file system API, so this module calls Hadoop's FileSystem API through the JVM.
Paths therefore resolve exactly as they do for Spark's readers and writers.
"""

import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore or a dot.
_VISIBLE_FILES_GLOB = "[!_.]*"


class ContentSummary(NamedTuple):
    """Recursive file count and total size of a path."""

    files: int
    bytes: int


def join_path(directory: str, *segments: str) -> str:
    """Append path segments to ``directory``."""
    return "/".join([directory.rstrip("/"), *segments])


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def get_content_summary(spark: SparkSession, location: str) -> ContentSummary:
    """Return the recursive file count and total size of a path."""
    fs, path = _get_fs_and_path(spark, location)
    summary = fs.getContentSummary(path)
    return ContentSummary(summary.getFileCount(), summary.getLength())


def count_entries(spark: SparkSession, directory: str) -> int:
    """Count a directory's top-level files and subdirectories, excluding hidden ones."""
    return len(_entries(spark, directory, _VISIBLE_FILES_GLOB))


def has_min_files(spark: SparkSession, location: str, min_files: int) -> bool:
    """Check whether a path has at least ``min_files`` top-level entries or files in total.

    The top-level count is usually enough, which avoids a recursive listing.
    """
    return (
        count_entries(spark, location) >= min_files
        or get_content_summary(spark, location).files >= min_files
    )


def list_names(
    spark: SparkSession, directory: str, pattern: str = _VISIBLE_FILES_GLOB
) -> list[str]:
    """Return sorted entry names matching a glob, or an empty list if the directory is missing."""
    return sorted(
        entry.getPath().getName() for entry in _entries(spark, directory, pattern)
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


class OwnedFolder:
    """A uniquely named directory owned by this run. Only owned directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.location = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")

    def rename(self, target: str) -> None:
        """Move the directory to its final path, which must not exist."""
        rename(self._spark, self.location, target)
        self.location = target

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        fs, path = _get_fs_and_path(self._spark, self.location)
        fs.delete(path, True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as ``spark.checkpoint.dir`` names it.

    It is made the context's checkpoint folder if that has none. Only a session on a single
    machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="alertloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory for one run's intermediate tables."""
    return OwnedFolder(
        spark, get_checkpoint_dir(spark), f"alertloom-{purpose}"
    ).location


def _entries(spark: SparkSession, directory: str, pattern: str):
    """List matching entries, filtering in the JVM to avoid Python overhead on large directories."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.isDirectory(path):
        return ()
    return fs.listStatus(path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
