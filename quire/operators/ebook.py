"""E-book channel reports over the typed e-book sales.

All are grouped aggregates, combined map-side before the shuffle, so the
flagship ASIN that carries a large share of all lines does not overload one
task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.money import MONEY, money_sum


def _zero_money(c):
    return F.coalesce(c, F.lit(0).cast(MONEY))


def ebook_units_by_title(ebook_sales: DataFrame) -> DataFrame:
    """Computed net units per title (exact text), most units first."""
    return (
        ebook_sales.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.coalesce(F.sum("computed_net_units"), F.lit(0)).cast("long").alias("net_units"))
        .orderBy(F.desc("net_units"), "title")
    )


def ebook_title_totals(ebook_sales: DataFrame) -> DataFrame:
    """Lines, units and US dollar revenue per title."""
    return (
        ebook_sales.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("computed_net_units").cast("long").alias("computed_net_units"),
            F.sum("reported_net_units").cast("long").alias("reported_net_units"),
            _zero_money(money_sum("revenue_usd")).alias("revenue_usd"),
        )
    )


def top_ebook_titles(title_totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with the most revenue, ties by title, ranked from 1."""
    order = [F.desc_nulls_last("revenue_usd"), F.col("title").asc()]
    top = title_totals.orderBy(*order).limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "title", "lines", "computed_net_units", "reported_net_units", "revenue_usd",
    )


def ebook_lines_by_month(ebook_sales: DataFrame) -> DataFrame:
    """Lines per month name, pooled across years, most frequent first."""
    return ebook_sales.groupBy("month").agg(F.count(F.lit(1)).alias("lines")).orderBy(
        F.desc("lines"), "month"
    )


def distinct_products(ebook_sales: DataFrame) -> DataFrame:
    """Distinct ASINs plus distinct ISBN texts (a sum, not a union)."""
    return ebook_sales.agg(
        F.count_distinct("asin").alias("distinct_asins"),
        F.count_distinct("isbn").alias("distinct_isbns"),
    ).select(
        "distinct_asins", "distinct_isbns",
        (F.col("distinct_asins") + F.col("distinct_isbns")).alias("reported_total"),
    )


def ebook_channel_totals(ebook_sales: DataFrame) -> DataFrame:
    """Lifetime lines, revenue and units of the e-book channel."""
    return ebook_sales.agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("revenue_usd").alias("revenue_usd"),
        F.sum("reported_net_units").cast("long").alias("reported_net_units"),
        F.sum("computed_net_units").cast("long").alias("computed_net_units"),
    )


def ebook_refund_rates(ebook_sales: DataFrame) -> DataFrame:
    """Units sold, refunded and the refund rate per ASIN."""
    agg = (
        ebook_sales.filter(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.sum("units_sold").cast("long").alias("units_sold"),
            F.sum("units_refunded").cast("long").alias("units_refunded"),
        )
    )
    return agg.withColumn(
        "refund_rate",
        F.try_divide(F.col("units_refunded").cast("double"), F.col("units_sold").cast("double")),
    )


def net_units_mismatch(ebook_sales: DataFrame) -> DataFrame:
    """Lines whose reported net units differ from sold minus refunded."""
    return ebook_sales.filter(
        F.col("reported_net_units").isNotNull()
        & F.col("computed_net_units").isNotNull()
        & (F.col("reported_net_units") != F.col("computed_net_units"))
    ).select(
        "source_file", "sheet", "row_no", "asin", "units_sold", "units_refunded",
        "reported_net_units",
        (F.col("reported_net_units") - F.col("computed_net_units")).alias("difference"),
    )


def ebook_month_currency_revenue(ebook_sales: DataFrame) -> DataFrame:
    """Local and US dollar royalties per report month and reported currency."""
    return ebook_sales.groupBy("period", "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("royalty").alias("royalty"),
        money_sum("revenue_usd").alias("revenue_usd"),
        F.max("fx_status").alias("fx_status"),
    )


def unconverted_ebook_revenue(ebook_sales: DataFrame) -> DataFrame:
    """Royalties lost to conversion, per unsupported currency text."""
    return (
        ebook_sales.filter(F.col("fx_status") == F.lit("unsupported"))
        .groupBy("currency")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("royalty").alias("royalty"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )


def title_month_ebook_revenue(ebook_sales: DataFrame, asin_map: DataFrame) -> DataFrame:
    """Monthly lines, units and revenue per ASIN, with its royalty author.

    Aggregated per ASIN and month before the author lookup, so the join
    sees one row per ASIN-month instead of one per line.
    """
    monthly = (
        ebook_sales.filter(F.col("asin").isNotNull())
        .groupBy("asin", "period")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("reported_net_units").cast("long").alias("reported_net_units"),
            money_sum("revenue_usd").alias("revenue_usd"),
        )
    )
    return monthly.join(asin_map.select("asin", "author_id"), "asin", "left").select(
        "asin", "period", "lines", "reported_net_units", "revenue_usd", "author_id"
    )


@dataclass(frozen=True)
class EbookSummary:
    """Stand-alone e-book channel summary and its two supporting tables."""

    summary: DataFrame
    lines_by_month: DataFrame
    top_titles: DataFrame


def ebook_summary(ebook_sales: DataFrame, k: int = 10) -> EbookSummary:
    """Summary of the e-book sheet: revenue, distinct ASINs, reported units.

    Paperback lines are left out; re-downloaded workbooks count again.
    """
    ebooks = ebook_sales.filter(F.col("sheet") == F.lit("e-books"))
    summary = ebooks.agg(
        money_sum("revenue_usd").alias("lifetime_revenue_usd"),
        F.count_distinct("asin").alias("distinct_asins"),
        F.sum("reported_net_units").cast("long").alias("net_units"),
    )
    return EbookSummary(
        summary=summary,
        lines_by_month=ebook_lines_by_month(ebooks),
        top_titles=top_ebook_titles(ebook_title_totals(ebooks), k),
    )


def pages_read_revenue(page_lines: DataFrame, asin_map: DataFrame) -> DataFrame:
    """Pages read and their US dollar royalties per ASIN and month, with the royalty author.

    ``page_lines`` are the ingested lines of the pages-read sheets with their
    ``pages_read``. Lines are summed before the author is looked up.
    """
    sums = page_lines.groupBy("asin", "period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("pages_read"), F.lit(0)).cast("long").alias("pages_read"),
        F.coalesce(money_sum("revenue_usd"), F.lit(0).cast(MONEY)).alias("revenue_usd"),
    )
    rate = F.try_divide(F.col("revenue_usd").cast("double") * 1000, F.col("pages_read"))
    return sums.join(asin_map.select("asin", "author_id"), "asin", "left").select(
        "asin", "period", "lines", "pages_read", "revenue_usd", rate.alias("usd_per_1000_pages"), "author_id"
    )
