"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.joins import BROADCAST_ROWS


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    Beyond that it comes back without the hint and Spark shuffles. The rows
    must be narrow and ``df`` cheap to read (materialized).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
