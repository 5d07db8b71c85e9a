"""Ingest steps: raw report lines and sheets to typed tables.

These implement the loading rules shared by every report:

* print lines: the last line of every file is a trailer and is dropped;
  the sale year and market come from the file name;
* e-book lines: sheets 0 (e-books) and 2 (paperbacks) are kept, every line
  is dated from its workbook banner and converted to US dollars at that
  month's rate;
* catalog: flags parsed strictly, age in mean months as of a given date;
* direct sales: already in US dollars;
* exchange rates: the wide monthly table becomes one row per month and
  currency.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.dates import months_in_print, parse_period
from quire.functions.flags import parse_flag
from quire.functions.money import money, round2
from quire.operators.joins import spread_lookup
from quire.sources.schemas import FX_CURRENCIES

#: Currencies an e-book royalty can be converted from; USD converts at 1.0 and
#: the others at the monthly rate of the same-named column of ``fx_rates``.
EBOOK_CURRENCIES = ("USD", "GBP", "EUR", "JPY", "AUD", "CAD", "BRL", "MXN", "INR")

#: Sheet positions of a royalty workbook that carry sales, with their labels.
EBOOK_SHEETS = {0: "e-books", 2: "paperbacks"}

#: Market suffixes of print report file names; no suffix means the US market.
PRINT_MARKETS = ("UK", "GC")


def file_stem(path: Column | str) -> Column:
    """File name without folder and extension."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(F.substring_index(c, "/", -1), r"^([^/]*?)(\.[^./]*)?$", 1)


def print_file_period(source_file: Column | str) -> dict[str, Column]:
    """Sale year and market of a print report, from its file name."""
    stem = file_stem(source_file)
    suffix = F.regexp_extract(stem, "(" + "|".join(PRINT_MARKETS) + ")$", 1)
    year_text = F.regexp_extract(stem, "^(.*?)(" + "|".join(PRINT_MARKETS) + ")?$", 1)
    return {
        "year": year_text.try_cast("int"),
        "market": F.when(suffix == F.lit(""), F.lit("US")).otherwise(suffix),
    }


def drop_trailer(lines: DataFrame, file_col: str = "source_file", row_col: str = "row_no") -> DataFrame:
    """Drop the line with the highest line number of every file.

    The last-line table has one row per file. Where it is too large to ship
    whole, the lines of a file are spread over several tasks.
    """
    last = lines.groupBy(file_col).agg(F.max(row_col).alias("_last_row_no"))
    return (
        spread_lookup(lines, last, file_col, F.col(row_col))
        .filter(F.col(row_col) < F.col("_last_row_no"))
        .drop("_last_row_no")
    )


def ingest_print_reports(lines: DataFrame) -> DataFrame:
    """Typed print sales: one row per report line, trailer lines dropped.

    Nothing is filled, trimmed or converted here; ``amount`` is the
    publisher compensation in the reporting currency as ``DECIMAL(18,2)``.
    Lines with a column ``is_last`` are known to be trailers by it.
    """
    period = print_file_period("source_file")
    body = lines.where(~F.col("is_last")) if "is_last" in lines.columns else drop_trailer(lines)
    return body.select(
        "source_file",
        "row_no",
        period["year"].alias("year"),
        period["market"].alias("market"),
        "isbn_13",
        "title",
        "author",
        "page_count",
        F.col("reporting_currency_code").alias("currency"),
        F.col("ytd_net_quantity").alias("net_units"),
        money("ytd_pub_comp").alias("amount"),
    )


def ebook_rate(currency: Column) -> Column:
    """US dollars per unit of ``currency`` from a joined wide rate row."""
    rate = F.when(currency == F.lit("USD"), F.lit(1.0))
    for code in EBOOK_CURRENCIES[1:]:
        rate = rate.when(currency == F.lit(code), F.col(code.lower()))
    return rate


def ingest_ebook_reports(lines: DataFrame, fx_rates: DataFrame, sheets: dict[int, str] = EBOOK_SHEETS,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed e-book sales from royalty workbook lines.

    ``sheets`` names the sheets to keep, by default all but pages read;
    ``extra`` columns of the lines are kept as well. Every line is dated from its workbook
    banner and joined to the wide monthly rate row of that period (a
    broadcast of the rate table, which holds one row per month). A period missing from the rate
    table fails the job, whatever the line's currency. Unsupported or null
    currencies convert to 0 and are flagged ``unsupported``.
    """
    body = lines.filter(F.col("sheet").isin(*sheets))
    p = parse_period("banner")
    body = body.select(
        "*",
        p["period"].alias("period"),
        p["month"].alias("month"),
        p["year"].alias("_year"),
    )
    # One rate row per month: the table grows by twelve rows a year, so it is
    # always shipped whole to every task.
    fx = F.broadcast(fx_rates.select("rate_month", *FX_CURRENCIES))
    joined = body.join(fx, body["period"] == fx["rate_month"], "left").filter(
        F.when(
            F.col("rate_month").isNull(),
            F.raise_error(F.concat(F.lit("no exchange rates for report month "),
                                   F.coalesce(F.col("period").cast("string"), F.col("banner")))),
        ).otherwise(F.lit(True))
    )
    supported = F.col("currency").isin(*EBOOK_CURRENCIES)
    sheet_label = F.coalesce(*[F.when(F.col("sheet") == k, F.lit(name)) for k, name in sheets.items()])
    return joined.select(
        "source_file",
        sheet_label.alias("sheet"),
        "row_no",
        "period",
        "month",
        F.col("_year").alias("year"),
        "title",
        "asin",
        "isbn",
        "currency",
        "royalty",
        "units_sold",
        "units_refunded",
        (F.col("units_sold") - F.col("units_refunded")).alias("computed_net_units"),
        F.col("net_units_sold").alias("reported_net_units"),
        F.when(supported, money(round2(F.col("royalty") * ebook_rate(F.col("currency")))))
        .otherwise(money(F.lit(0)))
        .alias("revenue_usd"),
        F.when(supported, F.lit("converted")).otherwise(F.lit("unsupported")).alias("fx_status"),
        *extra,
    )


def ingest_catalog(catalog: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Typed catalog with strictly parsed flags and months in print at ``as_of``.

    Repeated ISBNs or ASINs are kept; joins decide how to treat them.
    """
    return catalog.select(
        "row_no",
        "pub_date",
        "isbn_13",
        "asin",
        "product_id",
        F.col("title").alias("catalog_title"),
        "product_line",
        parse_flag("royaltied").alias("royaltied"),
        parse_flag("public_domain_work").alias("public_domain_work"),
        months_in_print("pub_date", as_of).alias("months_in_print"),
        F.col("royaltied_author_id").alias("author_id"),
        money("us_list_price").alias("list_price"),
    )


def ingest_direct_sales(direct_sales: DataFrame) -> DataFrame:
    """Typed direct sales; amounts are already in US dollars."""
    return direct_sales.select(
        "sale_id",
        "sale_date",
        "isbn_13",
        "title",
        "channel",
        "quantity",
        money("usdeq_pub_comp").alias("revenue_usd"),
        "entered_at",
    )


def ingest_authors(authors: DataFrame) -> DataFrame:
    """The royalty author dimension."""
    return authors.select("author_id", "last_name", "full_name")


def ingest_fx_rates(fx_rates: DataFrame) -> DataFrame:
    """One row per month and currency from the wide monthly rate table."""
    return fx_rates.unpivot(
        "rate_month", list(FX_CURRENCIES), "currency", "rate"
    ).select(
        F.col("rate_month").alias("period"),
        F.upper("currency").alias("currency"),
        F.col("rate").cast("double").alias("rate"),
    )
