"""Lookups on keys that may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one key are dealt into.
PARTS = 16
#: Rows up to which a narrow lookup is shipped whole to every task.
BROADCAST_ROWS = 10_000


def spread_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread_by: Column, how: str = "inner",
                  method: str = "merge") -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per ``key``, without gathering a key's rows in one task.

    The rows of a key are dealt into ``PARTS`` parts by ``spread_by``, and the
    lookup is repeated once for each part. The join is merged, never broadcast:
    Spark's size estimate takes the repeated rows for one, and would ship a
    lookup of millions of rows through the driver. If the lookup is far smaller
    than ``rows``, the ``method`` ``shuffle_hash`` spares tasks from sorting:
    each holds its share of the lookup and reads its rows past it.
    """
    parts = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).hint(method)
    dealt = rows.withColumn("_part", F.coalesce(F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int"), F.lit(0)))
    return dealt.join(parts, [key, "_part"], how).drop("_part")
