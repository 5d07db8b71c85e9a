"""Numbers of active products over any span of months, from one stored summary a month.

A summary holds a HyperLogLog sketch of the month's ASINs and one of its ISBN
texts. Sketches merge without loss, so spans are answered from the summaries
alone, and new workbooks only touch the summaries of their months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Logarithm of the number of registers; the estimates' standard error is 0.3%.
REGISTERS = 16
PRODUCTS = {"asins": "asin", "isbns": "isbn"}


def month_summaries(ebook_sales: DataFrame) -> DataFrame:
    """(``period``, ``asins``, ``isbns``): the sketches of each month with sales."""
    return ebook_sales.groupBy("period").agg(*[F.hll_sketch_agg(text, F.lit(REGISTERS)).alias(name) for name, text in PRODUCTS.items()])


def add_to_summaries(ebook_sales: DataFrame, path: str) -> None:
    """Merge new sales into the summaries stored at ``path``; other months stay as they are.

    Sales that are added again change nothing. ``spark.checkpoint.dir`` must be set.
    """
    spark = ebook_sales.sparkSession
    new = month_summaries(ebook_sales)
    new.limit(0).write.mode("append").partitionBy("period").parquet(path)
    stored = spark.read.schema(new.schema).parquet(path)
    merged = stored.join(new.select("period"), "period", "left_semi").unionByName(new).groupBy("period").agg(
        *[F.hll_union_agg(name).alias(name) for name in PRODUCTS]
    )
    # the old summaries must be read before they are replaced
    merged.checkpoint(eager=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path)


def active_products(spark: SparkSession, path: str) -> DataFrame:
    """Estimated ASINs and ISBN texts with sales per month, in the twelve months up to it, and to date.

    Every month from the first to the last with sales has a row. Only the
    stored summaries are read, one row a month.
    """
    stored = spark.read.schema("asins binary, isbns binary, period date").parquet(path)
    first_last = stored.agg(F.min("period").alias("first"), F.max("period").alias("last")).where("first is not null")
    months = first_last.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("period"))
    so_far = Window.orderBy("period")
    spans = {"month": so_far.rowsBetween(0, 0), "year": so_far.rowsBetween(-11, 0), "total": so_far.rowsBetween(Window.unboundedPreceding, 0)}

    def estimate(name: str, span: Window) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name).over(span)), F.lit(0)).cast("long")

    return months.join(stored, "period", "left").select(
        "period", *[estimate(name, span).alias(f"{label}_{name}") for label, span in spans.items() for name in PRODUCTS]
    )
