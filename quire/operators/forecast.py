"""Next year's print revenue per title, learned from the years before."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.money import MONEY, money_sum
from quire.session import materialized

#: What is known of a title at the end of a year with sales. Revenue is on a
#: logarithmic scale, so that a few best-sellers don't decide the fit.
FEATURES = {
    "last": "level",
    "usual": "total / sold_years",
    "yearly": "total / age",
    "regularity": "sold_years / age",
    "maturity": "ln(age)",
}


def sale_years(print_sales_usd: DataFrame) -> DataFrame:
    """A row per ISBN and year with sales: its revenue, :data:`FEATURES` and the next year's revenue.

    The features look at that year and earlier ones only. ``next_revenue`` is 0
    if the next year has no sales.
    """
    by_year = Window.partitionBy("isbn_13").orderBy("year")
    years = print_sales_usd.where("year is not null").groupBy("isbn_13", "year").agg(
        F.coalesce(money_sum("revenue_usd"), F.lit(0).cast(MONEY)).alias("revenue")
    )
    follows = F.lead("year").over(by_year) == F.col("year") + 1
    known = years.withColumn("level", F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0)))).withColumns({
        "next_revenue": F.when(follows, F.lead("revenue").over(by_year)).otherwise(F.lit(0).cast(MONEY)),
        "total": F.sum("level").over(by_year), "sold_years": F.count("*").over(by_year),
        "age": F.col("year") - F.min("year").over(by_year) + 1,
    })
    return known.select("isbn_13", "year", "revenue", "next_revenue", *[F.expr(e).alias(name) for name, e in FEATURES.items()])


def title_revenue_forecast(print_sales_usd: DataFrame, year: int) -> DataFrame:
    """The revenue of ``year`` expected of every ISBN sold in the year before, beside the actual one.

    A linear regression learns from all earlier pairs of years how a title's
    past bears on its next year, so no sale of ``year`` or later has a part in
    it. Without an earlier pair the last revenue is the forecast.
    """
    years = materialized(sale_years(print_sales_usd))
    past = years.where(F.col("year") < year - 1).withColumn("target", F.log1p(F.greatest(F.col("next_revenue").cast("double"), F.lit(0.0))))
    level = F.col("last")
    if not past.isEmpty():
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(past)
        # the slight penalty keeps the fit defined if features coincide
        model = LinearRegression(labelCol="target", regParam=1e-4).fit(vectors)
        level = sum((F.col(name) * float(c) for name, c in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return years.where(F.col("year") == year - 1).select(
        "isbn_13", F.col("revenue").alias("last_revenue"), F.col("next_revenue").alias("actual_revenue"),
        F.expm1(F.greatest(level, F.lit(0.0))).alias("forecast"),
    )
