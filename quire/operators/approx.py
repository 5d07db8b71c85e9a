"""Approximate operators for very large inputs.

These trade exactness for bounded memory per group: percentiles from a
mergeable quantile sketch, distinct counts from HyperLogLog, and the
best-selling titles from a one-pass aggregation with a share threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.product_sketches import PRODUCTS, REGISTERS
from quire.operators.stats import DESCRIBE_PERCENTILES, long_values, pct_name
from quire.session import shared_dir

#: Sketch accuracy of ``percentile_approx``: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_quantiles(df: DataFrame, measures: Sequence[str],
                     probs: Sequence[float] = DESCRIBE_PERCENTILES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch percentiles per measure: ``measure, n, <percentiles>``.

    Each returned value is one of the measure's values, within rank error
    ``n / accuracy``. Measures without values give null percentiles.
    """
    vals = long_values(df, measures)
    agg = vals.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(probs), accuracy).alias("q"),
    )
    names = df.sparkSession.createDataFrame([(i, m) for i, m in enumerate(measures)],
                                            "pos int, measure string")
    out = names.join(agg, "measure", "left")
    return out.orderBy("pos").select(
        "measure",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        *[F.col("q").getItem(i).cast("double").alias(pct_name(p)) for i, p in enumerate(probs)],
    )


def approx_distinct_products(ebook_sales: DataFrame) -> DataFrame:
    """HyperLogLog estimates of distinct ASINs and ISBN texts, and their sum."""
    return ebook_sales.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(text, F.lit(REGISTERS))).alias(f"distinct_{name}") for name, text in PRODUCTS.items()
    ]).withColumn("reported_total", F.col("distinct_asins") + F.col("distinct_isbns"))


def approx_ebook_title_units(ebook_sales: DataFrame, share: float = 0.0075) -> DataFrame:
    """Titles whose net units reach ``share`` of all positive net units.

    One scan: units are summed per title with map-side combining and kept in
    the shared folder; the total of positive units comes from those sums, not
    from a second pass over the lines. Estimates are exact sums.
    """
    shared_dir(ebook_sales.sparkSession)
    per_title = ebook_sales.groupBy("title").agg(
        F.coalesce(F.sum("computed_net_units"), F.lit(0)).cast("long").alias("est_units"),
        F.coalesce(
            F.sum(F.when(F.col("computed_net_units") > 0, F.col("computed_net_units"))), F.lit(0)
        ).alias("_pos"),
    ).checkpoint(eager=True)
    total = per_title.agg(F.sum("_pos").alias("_u"))
    # ``total`` is a single-row global aggregate.
    return per_title.filter(F.col("title").isNotNull()).join(F.broadcast(total), how="inner") \
        .filter(F.col("est_units").cast("double") >= F.col("_u").cast("double") * F.lit(share)) \
        .select("title", "est_units").orderBy(F.desc("est_units"), "title")
