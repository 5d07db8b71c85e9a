"""Declared schemas of the raw sources.

Each source is read with its declared ``StructType`` rather than an inferred
one, so a renamed or dropped column fails early instead of flowing through
as nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CATALOG = _schema(
    ("row_no", LongType()),
    ("isbn_13", LongType()),
    ("asin", StringType()),
    ("product_id", StringType()),
    ("title", StringType()),
    ("author_name", StringType()),
    ("imprint", StringType()),
    ("product_line", StringType()),
    ("royaltied", StringType()),
    ("public_domain_work", StringType()),
    ("royaltied_author_id", LongType()),
    ("pub_date", DateType()),
    ("us_list_price", DoubleType()),
)

AUTHORS = _schema(
    ("author_id", LongType()),
    ("last_name", StringType()),
    ("full_name", StringType()),
)

PRINT_REPORT_LINES = _schema(
    ("source_file", StringType()),
    ("row_no", LongType()),
    ("isbn_13", LongType()),
    ("title", StringType()),
    ("author", StringType()),
    ("page_count", IntegerType()),
    ("reporting_currency_code", StringType()),
    ("ytd_net_quantity", LongType()),
    ("ytd_pub_comp", DoubleType()),
    ("loaded_at", TimestampNTZType()),
)

EBOOK_REPORT_LINES = _schema(
    ("source_file", StringType()),
    ("sheet", IntegerType()),
    ("row_no", LongType()),
    ("banner", StringType()),
    ("title", StringType()),
    ("author_name", StringType()),
    ("asin", StringType()),
    ("isbn", StringType()),
    ("marketplace", StringType()),
    ("royalty_type", StringType()),
    ("transaction_type", StringType()),
    ("units_sold", LongType()),
    ("units_refunded", LongType()),
    ("net_units_sold", LongType()),
    ("avg_list_price", DoubleType()),
    ("pages_read", LongType()),
    ("currency", StringType()),
    ("royalty", DoubleType()),
    ("loaded_at", TimestampNTZType()),
)

DIRECT_SALES = _schema(
    ("sale_id", LongType()),
    ("order_ref", StringType()),
    ("sale_date", DateType()),
    ("isbn_13", LongType()),
    ("title", StringType()),
    ("channel", StringType()),
    ("quantity", LongType()),
    ("usdeq_pub_comp", DoubleType()),
    ("note", StringType()),
    ("entered_at", TimestampNTZType()),
)

#: The typed print sales table written by the print ingest.
PRINT_SALES = _schema(
    ("source_file", StringType()),
    ("row_no", LongType()),
    ("year", IntegerType()),
    ("market", StringType()),
    ("isbn_13", LongType()),
    ("title", StringType()),
    ("author", StringType()),
    ("page_count", IntegerType()),
    ("currency", StringType()),
    ("net_units", LongType()),
    ("amount", DecimalType(18, 2)),
)

#: Currencies of the wide monthly rate table, as its column names.
FX_CURRENCIES = ("gbp", "eur", "jpy", "inr", "cad", "brl", "mxn", "aud")

FX_RATES = _schema(("rate_month", DateType()), *[(c, DoubleType()) for c in FX_CURRENCIES])

FX_QUOTES = _schema(
    ("quote_date", DateType()),
    ("currency", StringType()),
    ("usd_per_unit", DoubleType()),
)

#: Columns each ingest step cannot work without.
REQUIRED = {
    "catalog": ("row_no", "isbn_13", "asin", "product_id", "title", "product_line",
                "royaltied", "public_domain_work", "royaltied_author_id", "pub_date",
                "us_list_price"),
    "authors": ("author_id", "last_name", "full_name"),
    "print_report_lines": ("source_file", "row_no", "isbn_13", "title", "author", "page_count",
                           "reporting_currency_code", "ytd_net_quantity", "ytd_pub_comp"),
    "ebook_report_lines": ("source_file", "sheet", "row_no", "banner", "title", "asin", "isbn",
                           "units_sold", "units_refunded", "net_units_sold", "currency",
                           "royalty"),
    "direct_sales": ("sale_id", "sale_date", "isbn_13", "title", "channel", "quantity",
                     "usdeq_pub_comp"),
    "fx_rates": ("rate_month", *FX_CURRENCIES),
    "fx_quotes": ("quote_date", "currency", "usd_per_unit"),
}

SCHEMAS = {
    "catalog": CATALOG,
    "authors": AUTHORS,
    "print_report_lines": PRINT_REPORT_LINES,
    "ebook_report_lines": EBOOK_REPORT_LINES,
    "direct_sales": DIRECT_SALES,
    "fx_rates": FX_RATES,
    "fx_quotes": FX_QUOTES,
}
