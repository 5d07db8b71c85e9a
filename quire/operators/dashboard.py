"""The management dashboard: year-to-date revenue, run rate and goal gap."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.dates import annualizer
from quire.functions.money import MONEY, format_usd, money_sum, round2

DEFAULT_GOAL = 10000.0

#: Dashboard metrics in display order.
DASHBOARD_METRICS = (
    "goal", "run_rate", "gap", "print_ytd", "ebook_ytd", "direct_ytd", "ytd_total",
    "annualized", "distinct_products", "ebook_net_units", "frontlist_count",
    "frontlist_contribution", "trimmed_mean", "titles_needed",
)
_DOLLARS = ("goal", "run_rate", "gap", "print_ytd", "ebook_ytd", "direct_ytd", "ytd_total",
            "annualized")
_COUNTS = ("distinct_products", "ebook_net_units", "frontlist_count", "titles_needed")


def _as_date(d: _dt.date | str) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


def ytd_revenue(enriched_print: DataFrame, ebook_sales: DataFrame, direct_sales: DataFrame,
                as_of: _dt.date | str) -> DataFrame:
    """One row: year-to-date revenue per channel for the year of ``as_of``.

    Print revenue is in whole dollars (half to even); direct sales count
    from 1 January up to ``as_of``.
    """
    d = _as_date(as_of)
    y = d.year
    p = enriched_print.filter(F.col("year") == F.lit(y)).agg(
        F.rint(F.coalesce(money_sum("revenue_usd"), F.lit(0).cast(MONEY)).cast("double"))
        .cast(MONEY).alias("print_ytd")
    )
    e = ebook_sales.filter(F.col("year") == F.lit(y)).agg(
        F.coalesce(money_sum("revenue_usd"), F.lit(0).cast(MONEY)).alias("ebook_ytd")
    )
    s = direct_sales.filter(
        (F.col("sale_date") >= F.lit(_dt.date(y, 1, 1).isoformat()).cast("date"))
        & (F.col("sale_date") <= F.lit(d.isoformat()).cast("date"))
    ).agg(F.coalesce(money_sum("revenue_usd"), F.lit(0).cast(MONEY)).alias("direct_ytd"))
    # Each side is a global aggregate of exactly one row.
    return p.join(e, how="inner").join(s, how="inner")


def revenue_dashboard(enriched_print: DataFrame, ebook_sales: DataFrame, direct_sales: DataFrame,
                      frontlist: DataFrame, trimmed_mean: DataFrame, as_of: _dt.date | str,
                      goal: float = DEFAULT_GOAL) -> DataFrame:
    """The one-row dashboard of :data:`DASHBOARD_METRICS`."""
    ytd = ytd_revenue(enriched_print, ebook_sales, direct_sales, as_of)
    products = ebook_sales.agg(
        (F.count_distinct("asin") + F.count_distinct("isbn")).alias("distinct_products"),
        F.sum("reported_net_units").cast("long").alias("ebook_net_units"),
    )
    front = frontlist.agg(
        F.count(F.lit(1)).alias("frontlist_count"),
        round2(F.coalesce(F.sum("monthly_avg"), F.lit(0.0))).alias("frontlist_contribution"),
    )
    tm = trimmed_mean.select("trimmed_mean")
    row = ytd.join(products, how="inner").join(front, how="inner").join(tm, how="inner")
    total = (F.col("print_ytd") + F.col("ebook_ytd") + F.col("direct_ytd")).cast(MONEY)
    annualized = total.cast("double") * annualizer(as_of)
    run_rate = annualized / F.lit(12.0)
    gap = F.lit(float(goal)) - run_rate
    return row.select(
        F.lit(float(goal)).alias("goal"),
        run_rate.alias("run_rate"),
        gap.alias("gap"),
        "print_ytd", "ebook_ytd", "direct_ytd",
        total.alias("ytd_total"),
        annualized.alias("annualized"),
        F.col("distinct_products").cast("long").alias("distinct_products"),
        "ebook_net_units", "frontlist_count", "frontlist_contribution", "trimmed_mean",
        F.when(F.col("trimmed_mean").isNull() | (F.col("trimmed_mean") == 0), F.lit(None))
        .otherwise(F.try_divide(gap, F.col("trimmed_mean")))
        .cast("long").alias("titles_needed"),
    )


def dashboard_display(dashboard: DataFrame) -> DataFrame:
    """The dashboard's metrics as display text, one row per metric."""
    def text(m: str):
        if m in _DOLLARS:
            return format_usd(m, 0)
        if m == "trimmed_mean":
            return format_usd(m, 2)
        if m == "frontlist_contribution":
            return F.when(F.col(m).isNull(), F.lit(None)).otherwise(F.format_string("%.2f", F.col(m)))
        return F.col(m).cast("string")

    return dashboard.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("metric"), text(m).alias("text"))
        for i, m in enumerate(DASHBOARD_METRICS)
    ])).alias("r")).select("r.position", "r.metric", "r.text")
