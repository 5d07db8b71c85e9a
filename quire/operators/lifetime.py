"""Lifetime product reports: public-domain and royalty-bearing products.

Revenue is aggregated per product id first and only then joined to the
catalog rows of that product, so the join sees one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.money import MONEY, money_sum
from quire.operators.titles import monthly_average


def product_lifetime_revenue(enriched: DataFrame) -> DataFrame:
    """Summed non-null revenue per product id over rows with a product id and a year."""
    return (
        enriched.filter(F.col("product_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(money_sum("revenue_usd"), F.lit(0).cast(MONEY)).alias("total_revenue"))
    )


def product_lifetimes(enriched: DataFrame, catalog: DataFrame, flag: str | None,
                    only_flagged: bool = True) -> DataFrame:
    """Lifetime revenue, age and monthly average per catalog row of each sold product.

    With ``only_flagged`` the catalog rows are limited to those whose
    ``flag`` is true (null counts as false). A product listed twice gives
    two rows.
    """
    cat = catalog.filter(F.col("product_id").isNotNull())
    if only_flagged and flag:
        cat = cat.filter(F.coalesce(F.col(flag), F.lit(False)))
    cat = cat.select(
        "product_id",
        F.col("row_no").alias("catalog_row_no"),
        F.col("catalog_title").alias("title"),
        "product_line",
        "months_in_print",
        *([flag] if flag else []),
    )
    joined = cat.join(product_lifetime_revenue(enriched), "product_id", "inner")
    return joined.select(
        "product_id", "catalog_row_no", "title", "product_line", "total_revenue",
        "months_in_print", *([flag] if flag else []),
        monthly_average("total_revenue").alias("monthly_avg"),
    )


def lifetime_report(enriched: DataFrame, catalog: DataFrame, flag: str | None,
                    only_flagged: bool = True) -> DataFrame:
    """The product lifetimes, best monthly average first."""
    return product_lifetimes(enriched, catalog, flag, only_flagged).orderBy(
        F.desc_nulls_last("monthly_avg"), "product_id", "catalog_row_no"
    )


def public_domain_report(enriched: DataFrame, catalog: DataFrame, only_flagged: bool = True) -> DataFrame:
    """Lifetime report of public-domain products."""
    return lifetime_report(enriched, catalog, "public_domain_work", only_flagged)


def royaltied_report(enriched: DataFrame, catalog: DataFrame, only_flagged: bool = True) -> DataFrame:
    """Lifetime report of royalty-bearing products."""
    return lifetime_report(enriched, catalog, "royaltied", only_flagged)


def segment_by_product_line(report: DataFrame) -> DataFrame:
    """Products, lifetime revenue and summed monthly average per product line."""
    return (
        report.filter(F.col("product_line").isNotNull())
        .groupBy("product_line")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
            F.coalesce(F.sum("monthly_avg"), F.lit(0.0)).alias("monthly_avg"),
        )
        .orderBy(F.desc_nulls_last("monthly_avg"), "product_line")
    )


def product_year_revenue(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Print revenue per product and sale year, with the product's total over all years.

    Title and flags are those of the product's first catalog row.
    """
    entry = F.min_by(F.struct(F.col("catalog_title").alias("title"), "public_domain_work", "royaltied"), "row_no")
    products = catalog.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(entry.alias("p"))
    sums = enriched.filter(F.col("product_id").isNotNull() & F.col("year").isNotNull()).groupBy("product_id", "year").agg(
        F.coalesce(money_sum("revenue_usd"), F.lit(0).cast(MONEY)).alias("revenue_usd")
    )
    total = F.sum("revenue_usd").over(Window.partitionBy("product_id")).cast(MONEY)
    return sums.withColumn("total_revenue", total).join(products, "product_id").select(
        "product_id", "year", "p.title", "p.public_domain_work", "p.royaltied", "revenue_usd", "total_revenue"
    )


def product_year_pivot(product_years: DataFrame) -> DataFrame:
    """The same table with one column per year found in the data."""
    keys = ["product_id", "title", "public_domain_work", "royaltied", "total_revenue"]
    return product_years.groupBy(*keys).pivot("year").agg(F.first("revenue_usd"))
