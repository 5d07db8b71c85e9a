"""Catalog entries behind sales that name an unknown ISBN, found by title and author."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.joins import spread_lookup

#: Characters that the distributor prints of a title.
PRINTED_TITLE = 50


def clean_text(text: Column, length: int | None = None) -> Column:
    """Upper case by full Unicode rules, with one space for each run of white space; cut to ``length``; null if empty."""
    text = F.trim(F.regexp_replace(F.upper(text), "[ \t\r\n]+", " "))
    return F.nullif(F.trim(F.substring(text, 1, length)) if length else text, F.lit(""))


def uncatalogued_title_matches(print_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog rows with the title and author of sales whose ISBN the catalog lacks.

    ``catalog`` is the raw sheet. Titles and authors compare by
    :func:`clean_text`. Sales are counted per ISBN, title and author first;
    the sales of a common title are dealt to several tasks.
    """
    name = F.struct(clean_text(F.col("title"), PRINTED_TITLE).alias("title"), clean_text(F.col("author")).alias("author"))
    sales = print_sales.where("isbn_13 is not null").groupBy("isbn_13", name.alias("name")).agg(F.count("*").alias("lines"))
    unknown = sales.where("name.title is not null and name.author is not null").join(
        catalog.where("isbn_13 is not null").select("isbn_13").distinct(), "isbn_13", "left_anti"
    )
    entries = catalog.withColumn("author", F.col("author_name")).select(
        name.alias("name"), F.col("row_no").alias("catalog_row_no"), F.col("isbn_13").alias("catalog_isbn_13"), "product_id", F.col("title").alias("catalog_title")
    )
    entry = ["catalog_row_no", "catalog_isbn_13", "product_id", "catalog_title"]
    return spread_lookup(unknown, entries, "name", F.col("isbn_13")).groupBy("isbn_13", *entry).agg(F.sum("lines").alias("lines")).select(
        "isbn_13", "catalog_row_no", "lines", *entry[1:]
    )
