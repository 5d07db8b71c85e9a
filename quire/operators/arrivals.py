"""Figures by the time their sources arrived: restated revenue and royalties to settle.

A report file arrives with its latest line. Restated sales are summed per file
before they meet the file's arrival time. Royalties are summed per product and
year before they meet the catalog; a file has few lines of a product, so summing
those first would only fill memory.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.money import MONEY, money, money_sum, round2
from quire.operators.joins import spread_lookup
from quire.operators.royalties import DEFAULT_ROYALTY_RATE


def _or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0).cast(MONEY)).cast(MONEY)


def file_arrivals(lines: DataFrame) -> DataFrame:
    """(``source_file``, ``loaded_at``): when each report file was complete."""
    return lines.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))


def revenue_restatements(print_sales_usd: DataFrame, print_files: DataFrame, ebook_sales: DataFrame, ebook_files: DataFrame,
                         direct_sales: DataFrame) -> DataFrame:
    """Lines and revenue that each month's arrivals added to a channel's year, and the revenue known by then.

    ``print_files`` and ``ebook_files`` come from :func:`file_arrivals`; a
    direct sale arrives when it is entered. Months without arrivals have no row.
    """
    def arrived(channel: str, sales: DataFrame, year: Column, month: Column) -> DataFrame:
        return sales.groupBy(F.lit(channel).alias("channel"), year.cast("int").alias("year"), F.trunc(month, "month").alias("arrival_month")).agg(
            F.sum("lines").alias("lines_added"), _or_zero(F.sum("revenue_usd")).alias("revenue_added")
        )

    def per_file(sales: DataFrame, year: Column, files: DataFrame) -> DataFrame:
        sums = sales.groupBy("source_file", year.alias("year")).agg(F.count("*").alias("lines"), money_sum("revenue_usd").alias("revenue_usd"))
        return sums.join(files, "source_file")

    entered = direct_sales.select(F.year("sale_date").alias("year"), "entered_at", F.lit(1).alias("lines"), "revenue_usd")
    added = (
        arrived("print", per_file(print_sales_usd, F.col("year"), print_files), F.col("year"), F.col("loaded_at"))
        .unionByName(arrived("ebook", per_file(ebook_sales, F.year("period"), ebook_files), F.col("year"), F.col("loaded_at")))
        .unionByName(arrived("direct", entered, F.col("year"), F.col("entered_at")))
    )
    so_far = Window.partitionBy("channel", "year").orderBy("arrival_month")
    return added.withColumn("revenue_known", F.sum("revenue_added").over(so_far).cast(MONEY))


def royalty_true_up(authors: DataFrame, print_sales_usd: DataFrame, print_files: DataFrame, catalog: DataFrame, ebook_sales: DataFrame,
                    ebook_files: DataFrame, copies: DataFrame, asin_map: DataFrame, as_of: _dt.date, statement_day: tuple[int, int] = (3, 31),
                    rate: float = DEFAULT_ROYALTY_RATE) -> DataFrame:
    """Royalties per author and sale year as stated and as they stand now, for years whose statement day has come.

    Stated figures count the files that had arrived by the end of
    ``statement_day`` (month, day) of the next year. Restated ones count all
    files but ``copies``, workbooks that repeat an earlier one. Revenue is
    summed in whole cents, which take half the memory of decimal sums.
    """
    day = F.make_date(F.col("year") + 1, *map(F.lit, statement_day))
    on_time = F.col("loaded_at") < F.date_add(day, 1)

    def both_states(sales: DataFrame, product: str, files: DataFrame) -> DataFrame:
        lines = sales.where(F.col("year").isNotNull()).select("source_file", "row_no", product, "year", (money("revenue_usd") * 100).cast("long").alias("cents"))
        known = spread_lookup(lines, files, "source_file", F.col("row_no"), method="shuffle_hash").where(day <= F.lit(as_of))
        return known.groupBy(product, "year").agg(
            F.sum(F.when(on_time, F.col("cents"))).alias("stated"), F.sum(F.when(~F.col("is_copy"), F.col("cents"))).alias("restated")
        )

    listed = catalog.where("isbn_13 is not null and author_id is not null").select("isbn_13", "author_id")
    printed = both_states(print_sales_usd, "isbn_13", print_files.withColumn("is_copy", F.lit(False))).join(listed, "isbn_13")
    workbooks = ebook_files.join(copies.select("source_file", F.lit(True).alias("is_copy")), "source_file", "left").fillna(False, "is_copy")
    books = both_states(ebook_sales.where("asin is not null"), "asin", workbooks).join(asin_map.select("asin", "author_id"), "asin")
    columns = ["author_id", "year", "stated", "restated"]
    totals = printed.select(columns).unionByName(books.select(columns)).groupBy("author_id", "year").agg(
        *[_or_zero(F.sum(state).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).alias(f"{state}_revenue") for state in ("stated", "restated")]
    )
    due = {f"{state}_royalty": money(round2(F.col(f"{state}_revenue").cast("double") * rate)) for state in ("stated", "restated")}
    return totals.join(authors.select("author_id"), "author_id", "left_semi").withColumns(due).select(
        "author_id", F.col("year").cast("int").alias("year"), "stated_revenue", "restated_revenue", "stated_royalty", "restated_royalty",
        (F.col("restated_royalty") - F.col("stated_royalty")).cast(MONEY).alias("adjustment"),
    )
