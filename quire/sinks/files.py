"""Names of written files, through the file system that Spark writes to.

Only metadata is touched here; the content is always written by Spark jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: Renames under way at once.
MOVES = 16


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder another name, making the folders above it.

    A file at ``target`` is replaced in one step, so that readers find either
    the old or the new one.
    """
    move_all(spark, [(source, target)])


def move_all(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """:func:`move` for many files or folders of one file system, each a pair of old and new name.

    They are taken in the given order, several at a time.
    """
    moves = list(moves)
    if not moves:
        return
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    as_path, fs = hadoop.Path, _file_system(spark, moves[0][1])
    for folder in dict.fromkeys(target.rpartition("/")[0] for _, target in moves):
        fs.mkdirs(as_path(folder))
    context = hadoop.FileContext.getFileContext(fs.makeQualified(as_path(moves[0][1])).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE

    def rename(names: tuple[str, str]) -> None:
        source, target = map(as_path, names)
        # the replacing rename starts a process for each name on a local disk, so it is left for names that are taken
        if fs.exists(target) or not fs.rename(source, target):
            context.rename(fs.makeQualified(source), fs.makeQualified(target), options)

    with ThreadPoolExecutor(MOVES) as several:
        list(several.map(rename, moves))


def mounted(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder that every machine has mounted; None in other file systems."""
    uri = _file_system(spark, path).makeQualified(_path(spark, path)).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def found(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that fit a glob pattern."""
    return [status.getPath().toString() for status in _file_system(spark, pattern).globStatus(_path(spark, pattern)) or []]


def partition_value(folder: str) -> str:
    """The value in a ``column=value`` folder name, with the characters that Spark escapes there."""
    return unquote(folder.rsplit("/", 1)[-1].partition("=")[2])


def drop_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a working folder, which the caller must have made itself in this run."""
    _file_system(spark, path).delete(_path(spark, path), True)


def write_one_file(df: DataFrame, path: str, **options: object) -> None:
    """Write a small table as one CSV file with a header, replacing the file at ``path``.

    ``df`` may read that file: the new one is complete before it takes the
    name. All rows go through one task.
    """
    spark, work = df.sparkSession, f"{path}.{uuid.uuid4().hex}"
    df.coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **options).csv(work)
    move(spark, found(spark, f"{work}/part-*")[0], path)
    drop_own_folder(spark, work)
