"""Sinks: report datasets, CSV exports, replaced tables and statement files.

Every sink overwrites its target, so a rerun replaces earlier output rather
than appending to it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sinks import files


def write_report(df: DataFrame, path: str) -> None:
    """Write a report as a Parquet dataset, replacing an earlier one."""
    df.write.mode("overwrite").parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV with a header row, replacing an earlier export.

    Array columns are written as JSON text, since CSV holds flat values only.
    Texts keep their spaces; quotes are doubled, so values with line breaks
    need a reader's ``multiLine`` option.
    """
    cols = [
        F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "struct", "map")
        else F.col(f.name)
        for f in df.schema
    ]
    writer = df.select(*cols).write.mode("overwrite").option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def replace_table(df: DataFrame, name: str, path: str) -> None:
    """Replace the catalog table ``name``, stored as Parquet at ``path``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


#: Partitions that a task writes side by side; only the rows of further ones are sorted.
OPEN_PARTITIONS = 32


def write_partitioned(df: DataFrame, path: str, by: str, **options: str) -> None:
    """Write a Parquet dataset partitioned by ``by``, a column of few values.

    A task keeps a file open for each value, so that its rows needn't be sorted.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_PARTITIONS)
    try:
        df.write.mode("overwrite").options(**options).partitionBy(by).parquet(path)
    finally:
        conf.set(name, before)


def replace_years(df: DataFrame, path: str) -> None:
    """Replace the years that ``df`` has rows of in the dataset at ``path``, kept by ``year``; ``df`` must not read it."""
    write_partitioned(df, path, "year", partitionOverwriteMode="dynamic")


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the catalog table ``name`` show the partitioned dataset at ``path``; no files are touched."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)


def _write_plain_files(rows: DataFrame, folder: str) -> None:
    """Write each key's lines below ``folder``, in a file per partition that has some; rows are sorted by key.

    A file gets its name when it is complete, and a repeated task writes the same names.
    """
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        name, work = f"part-{task.partitionId():05d}.txt", f".{task.taskAttemptId()}.tmp"
        lines = (line for frame in frames for line in zip(frame["statement_key"], frame["text"]))
        for key, group in groupby(lines, itemgetter(0)):
            target = os.path.join(os.fsencode(folder), b"statement_key=" + key)
            os.makedirs(target, exist_ok=True)
            with open(os.path.join(target, work.encode()), "wb") as file:
                file.writelines(text + b"\n" for _, text in group)
            os.replace(file.name, os.path.join(target, name.encode()))
        yield pd.DataFrame({"done": [True]})

    rows.select(F.col("statement_key").cast("binary"), F.col("text").cast("binary")).mapInPandas(write, "done boolean").count()


def write_statements(lines: DataFrame, path: str) -> None:
    """Write statement text, one folder of text files per ``statement_key``.

    ``lines`` has ``statement_key, section, k1, k2, text``. The rows are
    range-partitioned and sorted on the statement layout, so each task holds
    a contiguous slice of statements; reading a statement's part files in
    name order gives its lines in order. No statement is gathered into one
    task. Folders are named exactly ``statement_key=<key>``, without the
    escapes that Spark puts into names with a quote or a ``#``.

    In a mounted folder the tasks write plain files: Spark's writer starts
    several processes for each file there, which takes longer than all else
    when there are many authors.
    """
    order = ["statement_key", "section", "k1", "k2", "text"]
    rows = lines.repartitionByRange(*order).sortWithinPartitions(*order).select("statement_key", "text")
    spark = lines.sparkSession
    if folder := files.mounted(spark, path):
        none = spark.createDataFrame([], rows.schema).write.partitionBy("statement_key")
        none.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(path)
        _write_plain_files(rows, folder)
        none.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").text(path)
        return
    rows.write.mode("overwrite").partitionBy("statement_key").text(path)
    escaped = files.found(spark, f"{path}/statement_key=*%*")
    files.move_all(spark, [(folder, f"{path}/statement_key={files.partition_value(folder)}") for folder in escaped])
