"""Works: the catalog rows that are editions of one book, and what they sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.money import MONEY, money_sum
from quire.operators.components import component_roots
from quire.operators.joins import spread_lookup
from quire.operators.matching import clean_text
from quire.session import materialized

CHANNELS = ("print_revenue", "ebook_revenue", "direct_revenue")


def edition_keys(catalog: DataFrame) -> DataFrame:
    """(``row_no``, ``key``): all that a catalog row may share with other editions of its work.

    A key names its kind (``isbn``, ``asin``, ``product`` or ``name``) and the
    value as text. Null and empty values give none. A name is the title and
    author by :func:`clean_text`, which leaves no line break in either.
    """
    values = {
        "isbn": F.col("isbn_13").cast("string"), "asin": F.col("asin"), "product": F.col("product_id"),
        "name": F.concat(clean_text(F.col("title")), F.lit("\n"), clean_text(F.col("author_name"))),
    }
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()])
    return catalog.select("row_no", F.explode(keys).alias("key")).where("key.value != ''")


def _sales(rows: DataFrame, kind: str, value: str, channel: str) -> DataFrame:
    """Revenue per key of one kind, in the column of its channel."""
    sums = rows.groupBy(F.struct(F.lit(kind).alias("kind"), F.expr(value).alias("value")).alias("key")).agg(money_sum("revenue_usd").alias("revenue"))
    return sums.select("key", *[(F.col("revenue") if c == channel else F.lit(None).cast(MONEY)).alias(c) for c in CHANNELS])


def work_lifetime_revenue(catalog: DataFrame, print_sales_usd: DataFrame, ebook_sales: DataFrame, direct_sales: DataFrame) -> DataFrame:
    """One row per work with its editions and its US dollar revenue by channel.

    ``catalog`` is the raw sheet with a unique ``row_no``. Rows that share a key
    of :func:`edition_keys`, directly or through other rows, form a work, which
    is named by the lowest row. A key so belongs to one work, and every sale
    counts once. Sales are summed per key before they meet the catalog.
    """
    keys = edition_keys(catalog)
    first = materialized(keys.groupBy("key").agg(F.min("row_no").alias("first"), F.count("*").alias("rows")))
    shared = spread_lookup(keys, first.where("rows > 1"), "key", F.col("row_no"))
    roots = component_roots(shared.where("row_no != first").select("row_no", "first"))

    def work_of(row: str):
        return F.coalesce("root", row).alias("work_id")

    editions = catalog.join(roots, F.col("row_no") == F.col("node"), "left").groupBy(work_of("row_no")).agg(
        F.min_by("title", "row_no").alias("title"), F.count("*").alias("editions")
    )
    sales = (
        _sales(print_sales_usd, "isbn", "string(isbn_13)", "print_revenue")
        .unionByName(_sales(direct_sales, "isbn", "string(isbn_13)", "direct_revenue"))
        .unionByName(_sales(ebook_sales.where("sheet = 'e-books'"), "asin", "asin", "ebook_revenue"))
        .unionByName(_sales(ebook_sales.where("sheet = 'paperbacks'"), "isbn", "replace(isbn, '-', '')", "ebook_revenue"))
        .groupBy("key").agg(*[F.sum(c).alias(c) for c in CHANNELS])
    )
    sold = (
        first.where("key.kind in ('isbn', 'asin')").join(sales, "key", "left")
        .join(roots, F.col("first") == F.col("node"), "left")
        .groupBy(work_of("first")).agg(F.count_if(F.col("key.kind") == "isbn").alias("isbns"), *[F.sum(c).alias(c) for c in CHANNELS])
    )
    revenue = [F.coalesce(c, F.lit(0)).cast(MONEY) for c in CHANNELS]
    return editions.join(sold, "work_id", "left").select(
        "work_id", "title", "editions", F.coalesce("isbns", F.lit(0)).alias("isbns"),
        *[r.alias(c) for r, c in zip(revenue, CHANNELS)], sum(revenue[1:], revenue[0]).cast(MONEY).alias("total_revenue"),
    )
