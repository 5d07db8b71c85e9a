"""Monthly exchange-rate table built from daily quotes.

For each first of month and currency the rate is the latest quote on or
before that day. Spark has no as-of join, so the lookup is re-expressed on
bounded tables: quotes are first reduced to the last quote of each calendar
month (plus any quote dated on a first of month), which is at most two rows
per currency and month whatever the number of quotes; a running "last
non-null" window over that reduced table then answers every month at once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Currencies of the monthly rate table, in the order of its wide form.
FX_TABLE_CURRENCIES = ("GBP", "EUR", "JPY", "INR", "CAD", "BRL", "MXN", "AUD")


def _month(d: _dt.date | str) -> str:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d if len(d) > 7 else d + "-01")
    return d.replace(day=1).isoformat()


def build_monthly_fx_table(
    spark: SparkSession,
    quotes: DataFrame,
    start: _dt.date | str = "2015-01-01",
    end: _dt.date | str = "2025-03-01",
    currencies: tuple[str, ...] = FX_TABLE_CURRENCIES,
) -> DataFrame:
    """``(period, currency, quote_date, rate)`` for every month and currency.

    ``quote_date`` and ``rate`` are null when no quote exists on or before
    the period. Quotes after the period never count.
    """
    months = spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(_month(start)).cast("date"),
                F.lit(_month(end)).cast("date"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("period")
    )
    ccy = spark.createDataFrame([(c,) for c in currencies], "currency string")
    grid = months.crossJoin(ccy)

    q = quotes.filter(F.col("currency").isin(*currencies)).select(
        "currency", "quote_date", "usd_per_unit"
    )
    quote = F.struct("quote_date", "usd_per_unit")
    month_last = q.groupBy("currency", F.trunc("quote_date", "month").alias("m")).agg(
        F.max_by(quote, "quote_date").alias("q")
    )
    firsts = q.filter(F.dayofmonth("quote_date") == 1).groupBy("currency", "quote_date").agg(
        F.max("usd_per_unit").alias("usd_per_unit")
    ).select("currency", F.struct("quote_date", "usd_per_unit").alias("q"))
    events = (
        month_last.select("currency", "q")
        .unionByName(firsts)
        .select("currency", F.col("q.quote_date").alias("key"), F.lit(0).alias("kind"), "q")
        .unionByName(
            grid.select(
                "currency",
                F.col("period").alias("key"),
                F.lit(1).alias("kind"),
                F.lit(None).cast(quote_type()).alias("q"),
            )
        )
    )
    w = Window.partitionBy("currency").orderBy("key", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asof = events.withColumn("last_q", F.last("q", ignorenulls=True).over(w))
    return asof.filter(F.col("kind") == 1).select(
        F.col("key").alias("period"),
        "currency",
        F.col("last_q.quote_date").alias("quote_date"),
        F.col("last_q.usd_per_unit").alias("rate"),
    )


def quote_type() -> str:
    return "struct<quote_date:date,usd_per_unit:double>"


def fx_table_wide(monthly: DataFrame, currencies: tuple[str, ...] = FX_TABLE_CURRENCIES) -> DataFrame:
    """The monthly table in the wide layout of the rate sheet.

    One row per month: ``rate_month`` and one lower-case column per currency.
    """
    return (
        monthly.groupBy(F.col("period").alias("rate_month"))
        .pivot("currency", list(currencies))
        .agg(F.first("rate"))
        .select("rate_month", *[F.col(c).alias(c.lower()) for c in currencies])
    )


def refreshed_rates(saved: DataFrame, quotes: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """``(period, currency, rate, source)``: the saved monthly rates, and the months from ``start`` to ``end`` that they lack.

    ``saved`` is a wide rate table, whose rates are kept as they are
    (``source`` is ``file``). Other months take the latest quote on or before
    their first day (``quote``), or null for both if there is none.
    """
    kept = saved.unpivot("rate_month", [c.lower() for c in FX_TABLE_CURRENCIES], "currency", "rate").select(
        F.col("rate_month").alias("period"), F.upper("currency").alias("currency"), "rate", F.lit("file").alias("source")
    )
    built = build_monthly_fx_table(saved.sparkSession, quotes, start, end).join(saved, F.col("period") == F.col("rate_month"), "left_anti")
    return kept.unionByName(built.select("period", "currency", "rate", F.when(F.col("rate").isNotNull(), "quote").alias("source")))
