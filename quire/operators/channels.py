"""Revenue across channels: per calendar year, per month, per catalog ISBN."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.money import MONEY, money_sum


def _zero(c):
    return F.coalesce(c, F.lit(0).cast(MONEY))


def channel_year_revenue(print_market_year: DataFrame, ebook_sales: DataFrame,
                         direct_sales: DataFrame) -> DataFrame:
    """Lines and US dollar revenue per channel and calendar year."""
    p = print_market_year.groupBy("year").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("revenue_usd").cast(MONEY).alias("revenue_usd"),
    ).select(F.lit("print").alias("channel"), "year", "lines", "revenue_usd")
    e = ebook_sales.groupBy(F.year("period").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), money_sum("revenue_usd").alias("revenue_usd")
    ).select(F.lit("ebook").alias("channel"), "year", "lines", "revenue_usd")
    d = direct_sales.groupBy(F.year("sale_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), money_sum("revenue_usd").alias("revenue_usd")
    ).select(F.lit("direct").alias("channel"), "year", "lines", "revenue_usd")
    return p.unionByName(e).unionByName(d).select(
        "channel", F.col("year").cast("int").alias("year"), "lines", "revenue_usd"
    )


def direct_sales_monthly(direct_sales: DataFrame) -> DataFrame:
    """Sales count, quantity and revenue per month and sales channel."""
    return direct_sales.groupBy(F.trunc("sale_date", "month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").cast("long").alias("quantity"),
        money_sum("revenue_usd").alias("revenue_usd"),
    )


def title_lifetime_revenue(print_sales_usd: DataFrame, ebook_sales: DataFrame,
                           direct_sales: DataFrame, catalog: DataFrame,
                           asin_map: DataFrame) -> DataFrame:
    """Lifetime US dollar revenue per catalog ISBN, by channel and in total.

    Every channel is reduced to one row per key before the catalog join:
    print and direct by ISBN, e-books by ASIN (then mapped to the ISBN of
    its first catalog row) and paperbacks by ISBN text with hyphens removed.
    """
    isbns = catalog.filter(F.col("isbn_13").isNotNull()).select("isbn_13").distinct()
    printed = print_sales_usd.groupBy("isbn_13").agg(money_sum("revenue_usd").alias("print_revenue"))
    by_asin = (
        ebook_sales.filter(F.col("asin").isNotNull())
        .groupBy("asin").agg(money_sum("revenue_usd").alias("r"))
        .join(asin_map.select("asin", "isbn_13"), "asin", "inner")
        .groupBy("isbn_13").agg(F.sum("r").alias("r"))
    )
    by_isbn_text = (
        ebook_sales.filter((F.col("sheet") == F.lit("paperbacks")) & F.col("isbn").isNotNull())
        .groupBy(F.regexp_replace("isbn", "-", "").alias("isbn_text"))
        .agg(money_sum("revenue_usd").alias("r"))
    )
    isbn_keyed = isbns.select("isbn_13", F.col("isbn_13").cast("string").alias("isbn_text"))
    by_paperback = isbn_keyed.join(by_isbn_text, "isbn_text", "inner").select("isbn_13", "r")
    ebook = by_asin.unionByName(by_paperback).groupBy("isbn_13").agg(
        F.sum("r").cast(MONEY).alias("ebook_revenue")
    )
    direct = direct_sales.filter(F.col("isbn_13").isNotNull()).groupBy("isbn_13").agg(
        money_sum("revenue_usd").alias("direct_revenue")
    )
    out = isbns.join(printed, "isbn_13", "left").join(ebook, "isbn_13", "left") \
        .join(direct, "isbn_13", "left")
    pr, er, dr = _zero(F.col("print_revenue")), _zero(F.col("ebook_revenue")), _zero(F.col("direct_revenue"))
    return out.select(
        "isbn_13",
        pr.cast(MONEY).alias("print_revenue"),
        er.cast(MONEY).alias("ebook_revenue"),
        dr.cast(MONEY).alias("direct_revenue"),
        (pr + er + dr).cast(MONEY).alias("total_revenue"),
    )


def channel_mix(channel_years: DataFrame) -> DataFrame:
    """Each channel's share of the year's US dollar revenue and its change on the prior year.

    Input is the channel-year revenue table (a handful of rows per year), so
    the per-channel window over years is small.
    """
    from pyspark.sql.window import Window

    total = Window.partitionBy("year")
    prior = Window.partitionBy("channel").orderBy("year")
    rev = F.col("revenue_usd").cast("double")
    return channel_years.select(
        "channel", "year", "revenue_usd",
        F.try_divide(rev, F.sum(rev).over(total)).alias("share"),
        F.lag("revenue_usd").over(prior).alias("prior_revenue_usd"),
        F.try_divide(rev - F.lag(rev).over(prior), F.abs(F.lag(rev).over(prior))).alias("change"),
    )


def title_run_rate(print_sales_usd: DataFrame, ebook_sales: DataFrame, direct_sales: DataFrame,
                   catalog: DataFrame, asin_map: DataFrame, as_of: _dt.date) -> DataFrame:
    """Revenue per catalog ISBN in the twelve whole months before ``as_of``, and a twelfth of it.

    Print reports cover years, so the year before counts with the share of its
    months that lie in the window.
    """
    month = as_of.replace(day=1)
    first = month.replace(year=month.year - 1)
    # twelfths of a print year, so that sums stay exact until they are rounded
    twelfths = F.when(F.col("year") == month.year, 12 * int(month.month > 1)).when(F.col("year") == month.year - 1, 13 - month.month)
    revenue = title_lifetime_revenue(
        print_sales_usd.withColumn("revenue_usd", F.col("revenue_usd") * twelfths),
        ebook_sales.filter((F.col("period") >= F.lit(first)) & (F.col("period") < F.lit(month))),
        direct_sales.filter((F.col("sale_date") >= F.lit(first)) & (F.col("sale_date") < F.lit(month))),
        catalog, asin_map,
    ).withColumn("print_revenue", F.bround(F.col("print_revenue") / 12, 2).cast(MONEY))
    names = catalog.filter(F.col("isbn_13").isNotNull()).groupBy("isbn_13").agg(F.min_by("catalog_title", "row_no").alias("title"))
    trailing = (F.col("print_revenue") + F.col("ebook_revenue") + F.col("direct_revenue")).cast(MONEY)
    return revenue.join(names, "isbn_13").select(
        "isbn_13", "title", "print_revenue", "ebook_revenue", "direct_revenue",
        trailing.alias("trailing_revenue"), (trailing.cast("double") / 12).alias("run_rate"),
    )
