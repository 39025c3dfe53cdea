"""Moving and listing files on the session's file system."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Moves under way at once: each mostly waits for the file system.
PARALLEL_MOVES = 16


def move_file(spark: SparkSession, source: str, target: str) -> bool:
    """Moves a file, making the folders it needs; False if it was moved before.

    Never replaces a file: if both are there, FileExistsError is raised.
    """
    sc = spark.sparkContext
    old, new = (sc._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    fs = old.getFileSystem(sc._jsc.hadoopConfiguration())
    there = fs.exists(new)
    if not fs.exists(old):
        if there:
            return False
        raise FileNotFoundError(source)
    if there:
        raise FileExistsError(target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")
    return True


def move_files(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Moves files, given as pairs of source and target, side by side (see :func:`move_file`).

    Files bound for the same target go one after the other, so that none replaces another.
    """
    by_target: dict[str, list[str]] = defaultdict(list)
    for source, target in moves:
        by_target[target].append(source)

    def move(target: str) -> None:
        for source in by_target[target]:
            move_file(spark, source, target)

    with ThreadPoolExecutor(max_workers=PARALLEL_MOVES) as pool:
        list(pool.map(move, by_target))


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files that a path with wildcards matches, listed without a Spark job."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path)
    return [entry.getPath().toString() for entry in found or []]


def finished_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders that a completed write left in ``folder``, in order."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(path)]
    done = [n for n in names if fs.exists(sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS"))]
    return sorted(done)
