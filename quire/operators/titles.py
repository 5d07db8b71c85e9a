"""Title performance reports over the enriched print sales.

The title-year table sums units and US dollar revenue per title and sale
year with catalog attributes; the other reports (frontlist, product lines,
large formats, top-k) are built on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.money import MONEY, money_sum, round2
from quire.functions.text import short_label
from quire.operators.enrich import line_count, sales_by_isbn, with_catalog

#: Grouping keys of the title-year table, in report order.
TITLE_YEAR_KEYS = (
    "title", "months_in_print", "author", "isbn_13", "product_line", "royaltied",
    "public_domain_work", "year", "author_id", "page_count", "list_price",
)
#: The shorter key list of the title performance exports.
TITLE_YEAR_EXPORT_KEYS = TITLE_YEAR_KEYS[:8]

DESCRIBE_MEASURES = ("months_in_print", "page_count", "list_price", "net_units",
                     "revenue_usd", "monthly_avg")


def monthly_average(revenue: str, months: str = "months_in_print"):
    """Revenue per month in print, rounded to cents; null for a zero age."""
    return round2(F.try_divide(F.col(revenue).cast("double"), F.col(months)))


def title_sales(print_sales_usd: DataFrame) -> DataFrame:
    """Print sales summed per ISBN, year and the sales-side keys of the title reports.

    Joined to the catalog instead of single lines, no ISBN's lines meet in one
    task. Columns that tell lines apart are null.
    """
    keys = ["isbn_13", "year", "title", "author", "page_count"]
    sums = print_sales_usd.groupBy(*keys).agg(
        F.sum("net_units").alias("net_units"), money_sum("revenue_usd").alias("revenue_usd")
    )
    return sums.select(*[
        F.col(f.name) if f.name in sums.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in print_sales_usd.schema
    ])


def title_year_report(enriched: DataFrame, keys: Sequence[str] = TITLE_YEAR_KEYS) -> DataFrame:
    """Units and revenue per title-year key; rows with a null key are left out.

    ``monthly_avg`` divides one year's revenue by the lifetime months in
    print, as the planning model does.
    """
    keys = list(keys)
    return (
        enriched.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.sum("net_units").cast("long").alias("net_units"),
            F.coalesce(money_sum("revenue_usd"), F.lit(0).cast(MONEY)).alias("revenue_usd"),
        )
        .withColumn("monthly_avg", monthly_average("revenue_usd"))
    )


def frontlist(title_years: DataFrame, months: float = 12) -> DataFrame:
    """Title-years of titles in print for under ``months``, in no order.

    Future titles (negative age) qualify.
    """
    return title_years.filter(F.col("months_in_print") < F.lit(float(months)))


def frontlist_report(title_years: DataFrame, months: float = 12) -> DataFrame:
    """The frontlist, best monthly average first."""
    return frontlist(title_years, months).orderBy(
        F.desc_nulls_last("monthly_avg"), "isbn_13", "year", "title"
    )


def product_line_report(title_years: DataFrame) -> DataFrame:
    """Units, revenue and summed monthly average per product line."""
    return (
        title_years.groupBy("product_line")
        .agg(
            F.sum("net_units").cast("long").alias("net_units"),
            F.sum("revenue_usd").cast(MONEY).alias("revenue_usd"),
            F.coalesce(F.sum("monthly_avg"), F.lit(0.0)).alias("monthly_avg"),
        )
        .orderBy(F.desc_nulls_last("monthly_avg"), "product_line")
    )


def large_format_report(title_years: DataFrame, min_pages: int = 800,
                        min_price: float = 99.0) -> DataFrame:
    """Totals per title of long (``min_pages``) or expensive (``min_price``) books.

    ``label`` is the title's last 25 characters, taken after grouping.
    """
    big = title_years.filter(
        (F.col("page_count") >= F.lit(int(min_pages)))
        | (F.col("list_price") >= F.lit(min_price).cast(MONEY))
    )
    return (
        big.groupBy("title")
        .agg(
            F.sum("net_units").cast("long").alias("net_units"),
            F.sum("revenue_usd").cast(MONEY).alias("revenue_usd"),
            F.coalesce(F.sum("monthly_avg"), F.lit(0.0)).alias("monthly_avg"),
        )
        .select("title", short_label("title").alias("label"), "net_units", "revenue_usd",
                "monthly_avg")
        .orderBy(F.desc_nulls_last("monthly_avg"), "title")
    )


def top_title_years(title_years: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` title-years with the best monthly average, ranked from 1.

    Ties are broken by ISBN, year, title, author and the remaining keys.
    """
    order = [F.desc_nulls_last("monthly_avg"), "isbn_13", "year", "title", "author",
             "months_in_print", "product_line", "royaltied", "public_domain_work",
             "author_id", "page_count", "list_price"]
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    top = title_years.orderBy(*order).limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "title", "isbn_13", "year", "months_in_print", "net_units", "revenue_usd", "monthly_avg",
    )


def year_columns(years: Sequence[int]) -> list[str]:
    return [f"y{int(y)}" for y in years]


def title_year_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue per title and year over rows with a title and a year.

    Null revenues are ignored; a title-year whose revenues are all null
    reads 0.
    """
    return (
        enriched.filter(F.col("title").isNotNull() & F.col("year").isNotNull())
        .groupBy("title", "year")
        .agg(F.coalesce(money_sum("revenue_usd"), F.lit(0).cast(MONEY)).alias("revenue_usd"))
    )


def title_year_pivot(enriched: DataFrame, years: Sequence[int] = tuple(range(2016, 2026))) -> DataFrame:
    """Revenue cross-tab: one row per title, one ``yNNNN`` column per year.

    A cell is null when the title sold nothing that year. A margin row with
    ``is_total`` true and a null title holds each year's total. Rows are
    ordered by their total over all years, largest first.
    """
    ty = title_year_revenue(enriched)
    cells = [
        F.sum(F.when(F.col("year") == F.lit(int(y)), F.col("revenue_usd"))).cast(MONEY).alias(name)
        for y, name in zip(years, year_columns(years))
    ]
    pivot = ty.rollup("title").agg(
        F.grouping("title").alias("_g"),
        F.sum("revenue_usd").alias("_total"),
        *cells,
    )
    return pivot.select(
        "title",
        (F.col("_g") == 1).alias("is_total"),
        *year_columns(years),
        "_total",
    ).orderBy(F.desc_nulls_last("_total"), "is_total", "title").drop("_total")


def sales_year_alignment(enriched: DataFrame, years: Sequence[int] = tuple(range(2016, 2026))) -> DataFrame:
    """Each title's yearly revenue shifted so position 0 is its first year with sales.

    Built from the title rows of the pivot (years without a cell are
    skipped, zero cells kept); a title has at most one row per year, so the
    window groups are small.
    """
    ty = title_year_revenue(enriched).filter(F.col("year").isin(*[int(y) for y in years]))
    w = Window.partitionBy("title").orderBy("year")
    return ty.select(
        "title",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        "year",
        "revenue_usd",
    )


def latest_year_print_revenue(enriched: DataFrame) -> DataFrame:
    """Print revenue of the latest sale year present, in whole dollars."""
    per_year = (
        enriched.filter(F.col("title").isNotNull() & F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.coalesce(money_sum("revenue_usd"), F.lit(0).cast(MONEY)).alias("revenue_usd"))
    )
    latest = per_year.agg(F.max_by(F.struct("year", "revenue_usd"), "year").alias("r"))
    return latest.select(
        F.col("r.year").alias("year"),
        F.rint(F.col("r.revenue_usd").cast("double")).cast(MONEY).alias("revenue_usd"),
    )


def print_market_year_revenue(print_sales_usd: DataFrame) -> DataFrame:
    """Lines, units and US dollar revenue per sale year and market."""
    return print_sales_usd.groupBy("year", "market").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_units").cast("long").alias("net_units"),
        money_sum("revenue_usd").alias("revenue_usd"),
    )


def product_line_year_revenue(enriched: DataFrame) -> DataFrame:
    """Print lines, units and revenue per product line and sale year."""
    return (
        enriched.filter(F.col("product_line").isNotNull() & F.col("year").isNotNull())
        .groupBy("product_line", "year")
        .agg(
            line_count(enriched).alias("lines"),
            F.sum("net_units").cast("long").alias("net_units"),
            money_sum("revenue_usd").alias("revenue_usd"),
        )
    )


def uncatalogued_print_sales(print_sales_usd: DataFrame, catalog: DataFrame) -> DataFrame:
    """Print sales whose ISBN has no catalog entry, per ISBN (0 for none)."""
    listed = catalog.filter(F.col("isbn_13").isNotNull()).select("isbn_13").distinct()
    totals = print_sales_usd.groupBy("isbn_13").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_units").cast("long").alias("net_units"),
        money_sum("revenue_usd").alias("revenue_usd"),
        F.array_sort(F.collect_set("year")).alias("years"),
    )
    return totals.join(listed, "isbn_13", "left_anti")


def unsold_catalog_titles(print_sales_usd: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows with no print sales line (null ISBNs never match)."""
    sold = print_sales_usd.select("isbn_13").distinct()
    return catalog.join(sold, "isbn_13", "left_anti").select(
        F.col("row_no").alias("catalog_row_no"),
        "isbn_13", "product_id", "catalog_title", "product_line", "months_in_print",
    )


def print_revenue_subtotals(sold: DataFrame) -> DataFrame:
    """Print sales by product line, market and year, with the subtotals of every choice of these.

    ``sold`` has sales per ISBN, year and market with their catalog rows. Where
    a column is totalled it is null and its mark is true; a null with a false
    mark stands for sales without a product line, market or year.
    """
    levels = {"product_line": "all_product_lines", "market": "all_markets", "year": "all_years"}
    return sold.cube(*levels).agg(
        *[(F.grouping(c) == 1).alias(mark) for c, mark in levels.items()],
        F.sum("lines").alias("lines"), F.sum("net_units").alias("net_units"),
        F.coalesce(money_sum("revenue_usd"), F.lit(0).cast(MONEY)).alias("revenue_usd"),
    )


#: What the title-year report needs to know of a sale, in the order in which gaps are named.
REPORTED_COLUMNS = ("title", "months_in_print", "author", "product_line", "royaltied", "public_domain_work", "author_id", "page_count", "list_price")


def print_revenue_reconciliation(print_sales_usd: DataFrame, catalog: DataFrame) -> DataFrame:
    """Print sales per year by what becomes of them in the title-year report.

    ``outcome`` is ``reported``, ``uncatalogued`` or the first missing
    attribute. ``repeated_lines`` and ``repeated_revenue`` are the part that
    counts again because the catalog lists an ISBN more than once. Sales are
    summed before they meet the catalog.
    """
    own = ("title", "author", "page_count")
    gaps = print_sales_usd.withColumns({c: F.when(F.col(c).isNotNull(), True) for c in own})
    listed = Window.partitionBy("isbn_13")
    again = catalog.where("isbn_13 is not null").select("row_no", (F.col("row_no") > F.min("row_no").over(listed)).alias("again"))
    sold = with_catalog(sales_by_isbn(gaps, *own), catalog).join(again.withColumnRenamed("row_no", "catalog_row_no"), "catalog_row_no", "left")
    outcome = F.when(F.col("catalog_row_no").isNull(), "uncatalogued")
    for c in REPORTED_COLUMNS:
        outcome = outcome.when(F.col(c).isNull(), c)
    zero = F.lit(0).cast(MONEY)
    return sold.groupBy("year", outcome.otherwise("reported").alias("outcome")).agg(
        F.sum("lines").alias("lines"), F.sum("net_units").alias("net_units"), F.coalesce(money_sum("revenue_usd"), zero).alias("revenue_usd"),
        F.coalesce(F.sum(F.when(F.col("again"), F.col("lines"))), F.lit(0)).alias("repeated_lines"),
        F.coalesce(money_sum(F.when(F.col("again"), F.col("revenue_usd"))), zero).alias("repeated_revenue"),
    )
