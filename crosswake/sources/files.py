"""File and folder operations on the Hadoop file system that Spark is configured to use."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import SparkSession

MOVES_AT_ONCE = 8


def _resolve_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and has no visible entries. Stops listing at the first one."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if entries.next().getPath().getName()[0] not in "._":
            return False
    return True


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the non-hidden paths matching a glob pattern, relative to `folder`."""
    file_system, hadoop_path = _resolve_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        str(status.getPath()) for status in file_system.globStatus(hadoop_path) or []
    ]
    matches = [path.split("/")[-depth:] for path in matches]
    return [
        "/".join(parts)
        for parts in matches
        if not any(part[0] in "._" for part in parts)
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move files to their targets concurrently, since a move on an object store is a slow copy."""
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(partial(move, spark), targets, targets.values()))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system. The target must not already exist."""
    file_system, target_path = _resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")
