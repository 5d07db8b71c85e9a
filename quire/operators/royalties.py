"""Author royalties: sale lines, amounts due and statements.

Lines of both channels are reduced per author (and year) before they meet
the author sheet, so an author with a very large share of the lines costs
one partial aggregate per task, not one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.money import MONEY, money, money_sum, round2
from quire.functions.text import cell, statement_key
from quire.operators.enrich import line_count

DEFAULT_ROYALTY_RATE = 0.30
DEFAULT_ROYALTY_YEAR = 2024

SALE_LINE_COLUMNS = ("author_id", "channel", "currency", "title", "product", "units", "revenue_usd")


def channel_lines(enriched_print: DataFrame, enriched_ebook: DataFrame) -> DataFrame:
    """Print and e-book lines with an author, in one shape.

    ``product`` is the product id for print and the ASIN for e-books;
    ``units`` are net units for print and reported net units for e-books.
    """
    p = enriched_print.filter(F.col("author_id").isNotNull() & F.col("source_file").isNotNull()) \
        .select(
            "author_id", F.lit("print").alias("channel"), "year", "currency", "title",
            F.col("product_id").alias("product"), F.col("net_units").alias("units"), "revenue_usd",
        )
    e = enriched_ebook.filter(F.col("author_id").isNotNull()).select(
        "author_id", F.lit("ebook").alias("channel"), "year", "currency", "title",
        F.col("asin").alias("product"), F.col("reported_net_units").alias("units"), "revenue_usd",
    )
    return p.unionByName(e)


def author_sale_lines(authors: DataFrame, enriched_print: DataFrame, enriched_ebook: DataFrame,
                      year: int = DEFAULT_ROYALTY_YEAR) -> DataFrame:
    """Every print and e-book line of ``year`` that belongs to a listed author."""
    lines = channel_lines(enriched_print, enriched_ebook).filter(F.col("year") == F.lit(int(year)))
    return lines.join(authors.select("author_id"), "author_id", "left_semi").select(*SALE_LINE_COLUMNS)


def author_channel_totals(enriched_print: DataFrame, ebook_sales: DataFrame, asin_map: DataFrame,
                          by_year: bool) -> DataFrame:
    """Lines and revenue per author (and year) and channel, aggregated before any lookup.

    E-book lines are first reduced per ASIN (and year), then credited to the
    author of the ASIN's first catalog row, so a best-selling ASIN is summed
    map-side instead of being joined line by line. Print sales, single lines or
    summed per ISBN, already carry their author from the catalog join.
    """
    keys = ["author_id", "year"] if by_year else ["author_id"]
    p = (
        enriched_print.filter(F.col("author_id").isNotNull())
        .groupBy(*keys)
        .agg(line_count(enriched_print).alias("print_lines"), money_sum("revenue_usd").alias("print_revenue"))
    )
    per_asin = (
        ebook_sales.filter(F.col("asin").isNotNull())
        .groupBy("asin", *(["year"] if by_year else []))
        .agg(F.count(F.lit(1)).alias("n"), money_sum("revenue_usd").alias("r"))
    )
    e = (
        per_asin.join(asin_map.filter(F.col("author_id").isNotNull()).select("asin", "author_id"), "asin")
        .groupBy(*keys)
        .agg(F.sum("n").alias("ebook_lines"), F.sum("r").cast(MONEY).alias("ebook_revenue"))
    )
    return p.join(e, keys, "full")


def _due_columns(rate: float) -> list:
    pr = F.coalesce(F.col("print_revenue"), F.lit(0).cast(MONEY))
    er = F.coalesce(F.col("ebook_revenue"), F.lit(0).cast(MONEY))
    total = (pr + er).cast(MONEY)
    pl = F.coalesce(F.col("print_lines"), F.lit(0)).cast("long")
    el = F.coalesce(F.col("ebook_lines"), F.lit(0)).cast("long")
    return [
        pl.alias("print_lines"),
        el.alias("ebook_lines"),
        pr.cast(MONEY).alias("print_revenue"),
        er.cast(MONEY).alias("ebook_revenue"),
        total.alias("total_revenue"),
        money(round2(total.cast("double") * F.lit(float(rate)))).alias("royalty_due"),
        ((pl > 0) & (el > 0)).alias("eligible"),
    ]


def royalties_due(authors: DataFrame, enriched_print: DataFrame, ebook_sales: DataFrame,
                  asin_map: DataFrame, year: int = DEFAULT_ROYALTY_YEAR,
                  rate: float = DEFAULT_ROYALTY_RATE) -> DataFrame:
    """One row per listed author: lines and revenue of ``year`` per channel and the royalty due.

    ``eligible`` is true when both channels had lines. Direct sales and the
    royaltied flag play no part.
    """
    y = F.col("year") == F.lit(int(year))
    totals = author_channel_totals(enriched_print.filter(y), ebook_sales.filter(y), asin_map, False)
    return authors.select("author_id").join(totals, "author_id", "left").select(
        "author_id", *_due_columns(rate)
    )


def author_year_royalties(authors: DataFrame, enriched_print: DataFrame, ebook_sales: DataFrame,
                          asin_map: DataFrame, rate: float = DEFAULT_ROYALTY_RATE) -> DataFrame:
    """Royalties due per listed author for every sale year with at least one line."""
    has_year = F.col("year").isNotNull()
    totals = author_channel_totals(enriched_print.filter(has_year), ebook_sales.filter(has_year),
                                   asin_map, True)
    return totals.join(authors.select("author_id"), "author_id", "left_semi").select(
        "author_id", F.col("year").cast("int").alias("year"), *_due_columns(rate)
    )


def escalating_royalties(author_years: DataFrame, rate: float = DEFAULT_ROYALTY_RATE, higher_rate: float = 0.35,
                         threshold: int = 10_000) -> DataFrame:
    """Royalties per author and year if revenue beyond a lifetime ``threshold`` earns ``higher_rate``.

    ``author_years`` is the output of :func:`author_year_royalties`. A year is
    owed what the author has earned by its end, less what was earned by the end
    of the last year with sales. The year that crosses the threshold is so paid
    at both rates, and net refunds are taken back at the rate they were paid at.
    """
    so_far = Window.partitionBy("author_id").orderBy("year")
    low, high, limit = (F.lit(Decimal(str(x))) for x in (rate, higher_rate, threshold))
    lifetime = F.col("lifetime_revenue")
    earned = F.when(lifetime > limit, limit * low + (lifetime - limit) * high).otherwise(lifetime * low)
    return (
        author_years.withColumn("lifetime_revenue", F.sum("total_revenue").over(so_far).cast(MONEY))
        .withColumn("earned", F.bround(earned, 2).cast(MONEY))
        .select(
            "author_id", "year", "total_revenue", "lifetime_revenue",
            (F.col("earned") - F.coalesce(F.lag("earned").over(so_far), F.lit(0))).cast(MONEY).alias("royalty_due"),
            F.col("royalty_due").alias("flat_royalty"),
        )
    )


def statement_authors(due: DataFrame, authors: DataFrame, require: str = "both") -> DataFrame:
    """Authors who get a statement, with its file key and every figure on it.

    ``require='both'`` keeps eligible authors (lines in both channels);
    ``'any'`` keeps every author with at least one line.
    """
    if require == "both":
        kept = due.filter(F.col("eligible"))
    elif require == "any":
        kept = due.filter((F.col("print_lines") + F.col("ebook_lines")) > 0)
    else:
        raise ValueError("require must be 'both' or 'any'")
    return kept.join(authors, "author_id", "inner").select(
        "author_id",
        statement_key("author_id", "last_name").alias("statement_key"),
        "full_name",
        "print_lines", "ebook_lines", "print_revenue", "ebook_revenue",
        "total_revenue", "royalty_due",
    )


def royalty_statements(due: DataFrame, authors: DataFrame, require: str = "both") -> DataFrame:
    """One row per author who gets a statement, with the statement's figures."""
    return statement_authors(due, authors, require).select(
        "author_id", "statement_key", "full_name", "print_lines", "ebook_lines",
        "total_revenue", "royalty_due",
    )


#: One sales line of a statement: units and US dollars first, then what was sold.
ROW_FORMAT = "%10s %14s | %-20s | %-20s | %-8s"


def statement_lines(kept: DataFrame, sale_lines: DataFrame, year: int,
                    publisher: str, width: int = 20) -> DataFrame:
    """The text of every statement, one row per printed line.

    ``kept`` is the output of :func:`statement_authors`. A statement opens
    with the amount to pay, then lists each channel's sales above their sum.
    Rows carry ``statement_key``, a section number and sort keys so that a
    range-partitioned, sorted write lays each statement out in order;
    detail lines are never collected per author.
    """
    def usd(c: str):
        return F.format_string("%14s USD", F.coalesce(F.col(c).cast("string"), F.lit("0.00")))

    columns = F.format_string(ROW_FORMAT, *map(F.lit, ("Units", "USD", "Title", "Product", "Currency")))
    texts = [
        (0, F.lit(f"{publisher}: statement of royalties, {int(year)}")),
        (0, F.concat(F.lit("To: "), F.coalesce(F.col("full_name"), F.lit("")))),
        (0, F.concat(F.lit("Payable:    "), usd("royalty_due"))),
        (0, F.concat(F.lit("On sales of:"), usd("total_revenue"))),
        (2, F.lit("PRINT")), (2, columns), (4, F.concat(F.lit("Sum of print:  "), usd("print_revenue"))),
        (5, F.lit("E-BOOK")), (5, columns), (7, F.concat(F.lit("Sum of e-book: "), usd("ebook_revenue"))),
    ]
    frame = kept.select("statement_key", F.inline(F.array(*[
        F.struct(F.lit(section).alias("section"), F.lit(f"{k:04d}").alias("k1"), F.lit("").alias("k2"), text.alias("text"))
        for k, (section, text) in enumerate(texts)
    ])))

    keyed = sale_lines.join(kept.select("author_id", "statement_key"), "author_id", "inner")
    text = F.format_string(
        ROW_FORMAT,
        F.coalesce(F.col("units").cast("string"), F.lit("")),
        F.coalesce(F.col("revenue_usd").cast("string"), F.lit("")),
        cell(F.coalesce(F.col("title"), F.lit("")), width),
        cell(F.coalesce(F.col("product"), F.lit("")), width),
        cell(F.coalesce(F.col("currency"), F.lit("")), width),
    )
    details = keyed.select(
        "statement_key",
        F.when(F.col("channel") == F.lit("print"), F.lit(3)).otherwise(F.lit(6)).alias("section"),
        F.coalesce(F.col("title"), F.lit("")).alias("k1"),
        F.concat_ws("|", F.coalesce(F.col("product"), F.lit("")),
                    F.coalesce(F.col("currency"), F.lit(""))).alias("k2"),
        text.alias("text"),
    )
    return frame.unionByName(details)
