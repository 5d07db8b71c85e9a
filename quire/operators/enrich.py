"""Enrichment: US dollar conversion of print sales and catalog joins.

``enrich_print_sales`` is a full outer join of print sales and catalog on
ISBN. It is planned as a left join of sales to the catalog (adaptive
execution can split a hot ISBN on the sales side, which it cannot do for a
full outer join) plus the catalog rows whose ISBN no sale carries (an anti
join against the distinct sold ISBNs, a small pre-aggregated table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.money import money, money_sum, round2
from quire.operators.joins import spread_lookup

#: Default spot rate (US dollars per pound) for GBP print sales.
DEFAULT_GBP_SPOT = 1.3328

PRINT_SALES_COLUMNS = (
    "source_file", "row_no", "year", "market", "title", "author", "page_count",
    "currency", "net_units", "amount", "revenue_usd",
)
CATALOG_COLUMNS = (
    "catalog_title", "product_id", "asin", "product_line", "royaltied",
    "public_domain_work", "months_in_print", "author_id", "list_price",
)
ENRICHED_PRINT_COLUMNS = (
    "source_file", "row_no", "catalog_row_no", "isbn_13", "year", "market", "title", "author",
    "page_count", "currency", "net_units", "amount", "revenue_usd", *CATALOG_COLUMNS,
)


def convert_at_spot(amount: Column, currency: Column, gbp_spot: float) -> Column:
    """GBP amounts times the spot rate, rounded to cents; others count 1:1."""
    return F.when(currency == F.lit("GBP"), money(round2(amount.cast("double") * F.lit(float(gbp_spot))))) \
        .otherwise(amount)


def prepare_print_sales(print_sales: DataFrame, gbp_spot: float = DEFAULT_GBP_SPOT) -> DataFrame:
    """Null ISBN and units read as 0; revenue converted to US dollars."""
    return print_sales.select(
        "source_file", "row_no", "year", "market",
        F.coalesce(F.col("isbn_13"), F.lit(0)).cast("long").alias("isbn_13"),
        "title", "author", "page_count", "currency",
        F.coalesce(F.col("net_units"), F.lit(0)).cast("long").alias("net_units"),
        "amount",
        convert_at_spot(F.col("amount"), F.col("currency"), gbp_spot).alias("revenue_usd"),
    )


def catalog_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("row_no").alias("catalog_row_no"), "isbn_13", *CATALOG_COLUMNS
    )


def sales_by_isbn(print_sales_usd: DataFrame, *keys: str) -> DataFrame:
    """Lines, units and revenue per ISBN, year and further ``keys``.

    Joined to the catalog instead of single lines, by reports that sum them
    anyway.
    """
    return print_sales_usd.groupBy("isbn_13", "year", *keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_units").alias("net_units"), money_sum("revenue_usd").alias("revenue_usd")
    )


def with_catalog(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every row of ``sales`` with each catalog row of its ISBN, or with nulls."""
    return sales.join(catalog_side(catalog).filter(F.col("isbn_13").isNotNull()), "isbn_13", "left")


def line_count(sales: DataFrame) -> Column:
    """The number of sales lines in a group, of rows that are lines or have counted them in ``lines``."""
    return F.sum("lines") if "lines" in sales.columns else F.count(F.lit(1))


def enrich_sold(print_sales_usd: DataFrame, catalog: DataFrame) -> DataFrame:
    """The sales side of :func:`enrich_print_sales`: every sales row with its catalog rows.

    Reports that need a sale (a year, a sales title or a file) use this half
    alone; it is the full join minus the catalog rows nobody sold.
    """
    return with_catalog(print_sales_usd, catalog).select(*ENRICHED_PRINT_COLUMNS)


def enrich_print_sales(
    print_sales: DataFrame, catalog: DataFrame, gbp_spot: float = DEFAULT_GBP_SPOT
) -> DataFrame:
    """Print sales in US dollars, full-outer joined to the catalog on ISBN.

    One row per sales row and catalog row with equal ISBN (an ISBN listed
    twice multiplies its sales rows), plus unmatched sales rows with null
    catalog columns and unmatched catalog rows with null sales columns.
    Null catalog ISBNs match nothing. ``title`` is the sales-side title.
    """
    sales = prepare_print_sales(print_sales, gbp_spot)
    sold = enrich_sold(sales, catalog)
    sold_isbns = sales.select("isbn_13").distinct()
    unsold = catalog_side(catalog).join(sold_isbns, "isbn_13", "left_anti")
    for c in PRINT_SALES_COLUMNS:
        unsold = unsold.withColumn(c, F.lit(None).cast(sales.schema[c].dataType))
    return sold.unionByName(unsold.select(*ENRICHED_PRINT_COLUMNS))


def asin_author_map(catalog: DataFrame) -> DataFrame:
    """One entry per non-null ASIN: the catalog row with the lowest ``row_no``.

    Computed as a grouped minimum over ``(row_no, ...)`` structs, which is
    combined map-side, so a popular ASIN never concentrates in one task.
    """
    entry = F.struct(
        F.col("row_no").alias("catalog_row_no"),
        F.col("author_id"),
        F.col("isbn_13"),
        F.col("product_id"),
        F.col("catalog_title").alias("title"),
    )
    return (
        catalog.filter(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.min(entry).alias("e"))
        .select("asin", "e.catalog_row_no", "e.author_id", "e.isbn_13", "e.product_id", "e.title")
    )


def enrich_ebook_sales(ebook_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """E-book lines with the royalty author of their ASIN's first catalog row.

    A left join on ASIN: row count and columns of the e-book lines are kept;
    lines with a null or unlisted ASIN get a null author.
    """
    authors = asin_author_map(catalog).select("asin", "author_id")
    return spread_lookup(ebook_sales, authors, "asin", F.struct("source_file", "row_no"), "left").select(*ebook_sales.columns, "author_id")
