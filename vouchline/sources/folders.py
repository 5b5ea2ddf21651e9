"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible storage.

All deletes go through ``remove_own``, which only deletes paths created by the current process. An incorrect argument
or setting therefore cannot delete pre-existing data.
"""

from pyspark.sql import SparkSession

_reserved_paths: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in ``folder``, or an empty list if it does not exist."""
    return [entry.getPath().getName() for entry in _entries(spark, folder)]


def get_modification_times(spark: SparkSession, location: str) -> dict[str, float]:
    """Return the modification times of a folder's entries, or of one file, in epoch seconds by the storage clock."""
    return {
        entry.getPath().getName(): entry.getModificationTime() / 1000
        for entry in _entries(spark, location)
    }


def _entries(spark: SparkSession, location: str):
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.listStatus(path) if file_system.exists(path) else []


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def create(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def touch(spark: SparkSession, marker_path: str) -> None:
    """Write an empty marker file, overwriting it if it exists."""
    file_system, path = _resolve_hadoop_path(spark, marker_path)
    file_system.create(path).close()


def reserve_path(spark: SparkSession, location: str) -> str:
    """Register ``location`` as owned by this process and return it. The path must not exist yet."""
    if exists(spark, location):
        raise FileExistsError(location)
    _reserved_paths.add(location)
    return location


def remove_own(spark: SparkSession, location: str, at_exit: bool = False) -> None:
    """Delete ``location``, immediately or at application exit. Does nothing unless this process reserved it."""
    if location in _reserved_paths:
        file_system, path = _resolve_hadoop_path(spark, location)
        if at_exit:
            file_system.deleteOnExit(path)
        else:
            file_system.delete(path, True)
        _reserved_paths.discard(location)
