"""Append to several Parquet tables so that a load arrives whole and once.

Plain Parquet folders have no transactions. A load is therefore written to hidden
folders of the tables first; one small file in a journal then marks it as complete,
and its files are moved into the tables. A load that fails before the mark leaves
hidden files only. One that fails later is completed by `finish`, which moves what
is left. Moving a file twice is impossible, so nothing is added twice.

One job at a time may write to a journal.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

#: Hidden folder of a table for loads that are not complete.
STAGED = ".loads"


def _path(spark: SparkSession, path: str):
    """A path of Spark's file systems, and its file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(found), system


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder unless it exists."""
    folder, system = _path(spark, path)
    system.mkdirs(folder)
    return path


def append(spark: SparkSession, journal: str, load: str, tables: list[str], write: Callable[[Callable[[str], str]], None]) -> None:
    """Append one load to the tables, in their order.

    `write` gets a function that gives each table's hidden folder, and writes there.
    """
    attempt = uuid.uuid4().hex
    write(lambda table: f"{table}/{STAGED}/{attempt}")
    mark, system = _path(spark, f"{journal}/{load}/{attempt}")
    system.create(mark, False).close()
    finish(spark, journal, load, tables)


def finish(spark: SparkSession, journal: str, load: str, tables: list[str]) -> str | None:
    """Move the files of a complete load into the tables; returns the name of its hidden folders, None if there is no such load."""
    marks, system = _path(spark, f"{journal}/{load}/*")
    found = sorted(mark.getPath().getName() for mark in system.globStatus(marks) or [])
    if not found:
        return None
    for table in tables:
        _move(spark, f"{table}/{STAGED}/{found[0]}", table)
    return found[0]


def _move(spark: SparkSession, staged: str, table: str) -> None:
    source, system = _path(spark, staged)
    if not system.exists(source):
        return
    files, left = [], system.listFiles(source, True)
    while left.hasNext():
        files.append(left.next().getPath())
    folders = set()
    for file in files:
        name = file.toString()[len(source.toString()) + 1 :]
        if name.startswith(("_", ".")):
            continue
        target, _ = _path(spark, f"{table}/{name}")
        if (folder := target.getParent()).toString() not in folders:
            system.mkdirs(folder)
            folders.add(folder.toString())
        if not system.rename(file, target):
            raise OSError(f"cannot move {file} to {target}")
