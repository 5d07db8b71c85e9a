"""Distribution statistics: exact percentiles, describe, trimming.

A column is first reduced to its distinct values with their counts, so a
value that most rows share costs one row. These are range-partitioned,
sorted and checkpointed to the shared folder; every statistic is read from
there, and the input is computed once. The counts per partition give the
rank of each partition's first value, and only partitions that hold a
wanted rank are ranked value by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.session import shared_dir

DESCRIBE_PERCENTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
QUARTILES = (0.25, 0.5, 0.75)


def pct_name(p: float) -> str:
    """Column name of a percentile, e.g. ``p05`` for 0.05."""
    return f"p{int(round(p * 100)):02d}"


def long_values(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``(measure, value)`` rows of the non-null values of ``measures``, as doubles."""
    stacked = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                for m in measures
            ])
        ).alias("mv")
    ).select("mv.measure", "mv.value")
    return stacked.filter(F.col("value").isNotNull())


def counted_values(values: DataFrame, key: str = "measure", value: str = "value",
                   partitions: int | None = None) -> DataFrame:
    """(``key``, ``value``, ``_n``, ``_pid``): distinct values and their counts, checkpointed.

    Partition ``_pid`` holds a range of a key's values; ranges follow the
    order of ``_pid``.
    """
    spark = values.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(parts, key, value)
        .select(key, value, "_n", F.spark_partition_id().alias("_pid"))
        .checkpoint(eager=True)
    )


def quantiles_of(counted: DataFrame, probs: Sequence[float], key: str = "measure",
                 value: str = "value") -> DataFrame:
    """Percentiles as in :func:`exact_quantiles`, from :func:`counted_values`."""
    per_part = counted.groupBy("_pid", key).agg(F.sum("_n").alias("_size"))
    by_key = Window.partitionBy(key)
    before = by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", key, "_size", F.sum("_size").over(by_key).alias("n"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"),
    )
    h = {p: (F.col("n") - 1).cast("double") * F.lit(float(p)) for p in probs}
    ranks = {p: (F.floor(x), F.least(F.floor(x) + 1, F.col("n") - 1)) for p, x in h.items()}

    def holds(rank, start: str, size: str):
        return (rank >= F.col(start)) & (rank < F.col(start) + F.col(size))

    def any_wanted(start: str, size: str):
        return F.exists(F.array(*[r for pair in ranks.values() for r in pair]), lambda r: holds(r, start, size))

    # Bounded by construction: at most two rows per key and probability.
    wanted = F.broadcast(offsets.filter(any_wanted("_base", "_size")))
    so_far = Window.partitionBy("_pid", key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.join(wanted, ["_pid", key]).withColumn(
        "_start", F.col("_base") + F.sum("_n").over(so_far) - F.col("_n")
    )
    picked = ranked.filter(any_wanted("_start", "_n")).groupBy(key, "n").agg(*[
        F.max(F.when(holds(rank, "_start", "_n"), F.col(value))).alias(f"_{end}_{pct_name(p)}")
        for p, pair in ranks.items() for end, rank in zip(("lo", "hi"), pair)
    ])
    out = []
    for p, x in h.items():
        lo, hi = F.col(f"_lo_{pct_name(p)}"), F.col(f"_hi_{pct_name(p)}")
        out.append((lo + (x - F.floor(x)) * (hi - lo)).alias(pct_name(p)))
    return picked.select(key, F.col("n").cast("long").alias("n"), *out)


def exact_quantiles(values: DataFrame, probs: Sequence[float], key: str = "measure",
                    value: str = "value", partitions: int | None = None) -> DataFrame:
    """Exact linear-interpolation percentiles of ``value`` per ``key``.

    For sorted values ``v0..v(n-1)`` the ``p`` percentile is
    ``v[lo] + (h - lo) * (v[lo+1] - v[lo])`` with ``h = (n - 1) * p`` and
    ``lo = floor(h)``. Returns ``key``, ``n`` and one column per
    probability (named by :func:`pct_name`). Keys without values are absent.
    """
    return quantiles_of(counted_values(values, key, value, partitions), probs, key, value)


def describe(df: DataFrame, measures: Sequence[str],
             probs: Sequence[float] = DESCRIBE_PERCENTILES) -> DataFrame:
    """Summary statistics per measure over its non-null values, as doubles.

    Columns: ``measure, count, mean, std, min, <percentiles>, max``; ``std``
    is the sample deviation (null below two values); all but ``count`` are
    null for a measure without values. Rows follow the order of ``measures``.
    """
    counted = counted_values(long_values(df, measures))
    means = counted.groupBy("measure").agg(
        F.sum("_n").alias("count"),
        (F.sum(F.col("value") * F.col("_n")) / F.sum("_n")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    # One row per measure. Squares are summed around the mean, which keeps their digits.
    squares = counted.join(F.broadcast(means.select("measure", "mean")), "measure").groupBy("measure").agg(
        F.sum(F.col("_n") * F.pow(F.col("value") - F.col("mean"), F.lit(2.0))).alias("_squares")
    )
    names = [pct_name(p) for p in probs]
    asked = df.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, measures))).alias("pos", "measure"))
    joined = (
        asked.join(means, "measure", "left")
        .join(squares, "measure", "left")
        .join(quantiles_of(counted, probs).drop("n"), "measure", "left")
    )
    return joined.orderBy("pos").select(
        "measure",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("_squares") / (F.col("count") - 1))).alias("std"),
        "min",
        *names,
        "max",
    )


def quantile_bounds(df: DataFrame, column: str, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """One row: ``row_count`` of non-null values and their ``lo``/``hi`` percentiles.

    Both bounds are null when there are no values.
    """
    quant = exact_quantiles(long_values(df, [column]), (lo, hi))
    # ``quant`` has at most one row; the left join gives a row when it is empty.
    one = df.sparkSession.range(1).select(F.lit(column).alias("measure"))
    return one.join(F.broadcast(quant), "measure", "left").select(
        F.coalesce("n", F.lit(0)).cast("long").alias("row_count"),
        F.col(pct_name(lo)).alias("lower"), F.col(pct_name(hi)).alias("upper"),
    )


def trimmed(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` between the 5th and 95th percentile of ``column``; ``df`` is computed once."""
    shared_dir(df.sparkSession)
    kept = df.checkpoint(eager=True)
    return trim_between(kept, quantile_bounds(kept, column), column)


def trim_between(df: DataFrame, bounds: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` lies strictly between the one-row ``bounds``.

    Tails are removed, not clamped; nulls are dropped.
    """
    b = F.broadcast(bounds.select("lower", "upper"))
    v = F.col(column).cast("double")
    return df.join(b, how="inner").filter((v > F.col("lower")) & (v < F.col("upper"))) \
        .drop("lower", "upper")
