"""Lookups spread over tasks: what Spark may ship whole."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire.operators import arrivals, enrich
from quire.operators.joins import PARTS, spread_lookup
from quire.sources.ingest import ingest_catalog


@pytest.fixture
def small_broadcasts(spark):
    """Tables of up to 40 kB are shipped whole."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "40k")
    yield
    spark.conf.set(name, before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_lookup_is_not_shipped_for_its_size_before_it_is_repeated(spark, small_broadcasts):
    rows = spark.range(20_000).select((F.col("id") % 1100).alias("key"), "id")
    lookup = spark.range(1000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("double"))
    joined = spread_lookup(rows, lookup, "key", F.col("id"), "left")
    # 1,000 rows are below the limit, but 16,000 are not
    assert "BroadcastHashJoin" not in plan_of(joined)
    got = joined.agg(F.count("*"), F.count("double"), F.count_if(F.col("double") != F.col("key") * 2)).first()
    assert tuple(got) == (20_000, 20_000 - 18 * 100, 0) and PARTS == 16


def test_royalty_lines_meet_their_files_without_a_sort_or_sums_per_file(spark):
    line = "source_file string, row_no long, year int, revenue_usd decimal(18,2)"
    usd = Decimal
    printed = spark.createDataFrame([("a", 1, 2020, usd(100), 10), ("b", 1, 2020, usd(50), 10)], f"{line}, isbn_13 long")
    books = spark.createDataFrame([("c", 1, 2020, usd(10), "B"), ("c", 2, 2020, usd(5), "B"), ("d", 1, 2020, usd(10), "B")], f"{line}, asin string")
    on_time, late = dt.datetime(2021, 3, 31, 12), dt.datetime(2021, 4, 2)
    due = arrivals.royalty_true_up(
        spark.createDataFrame([(1,)], "author_id long"),
        printed, spark.createDataFrame([("a", on_time), ("b", late)], "source_file string, loaded_at timestamp"),
        spark.createDataFrame([(10, 1)], "isbn_13 long, author_id long"),
        books, spark.createDataFrame([("c", on_time), ("d", on_time)], "source_file string, loaded_at timestamp"),
        spark.createDataFrame([("d",)], "source_file string"), spark.createDataFrame([("B", 1)], "asin string, author_id long"), dt.date(2025, 1, 1))
    plan = plan_of(due)
    assert plan.count("ShuffledHashJoin [source_file#") == 2 and "Aggregate(keys=[source_file#" not in plan
    assert [tuple(r) for r in due.collect()] == [(1, 2020, usd(125), usd(165), usd("37.5"), usd("49.5"), usd(12))]


def test_authors_of_ebook_lines_are_not_shipped_whole(spark, small_broadcasts, scratch):
    rows = spark.range(1, 1001).select(
        F.col("id").alias("row_no"), F.lit(dt.date(2020, 1, 1)).alias("pub_date"), F.col("id").alias("isbn_13"), F.concat(F.lit("B"), "id").alias("asin"),
        *[F.lit("x").alias(c) for c in ("product_id", "title", "product_line")], *[F.lit("TRUE").alias(c) for c in ("royaltied", "public_domain_work")],
        (F.col("id") % 7).alias("royaltied_author_id"), F.lit(1.0).alias("us_list_price"))
    rows.write.parquet(f"{scratch}/catalog")
    lines = spark.range(3000).select(F.lit("a.xlsx").alias("source_file"), F.col("id").alias("row_no"), F.concat(F.lit("B"), F.col("id") % 1500).alias("asin"))
    joined = enrich.enrich_ebook_sales(lines, ingest_catalog(spark.read.parquet(f"{scratch}/catalog"), dt.date(2025, 1, 1)))
    assert "BroadcastHashJoin" not in plan_of(joined)
    assert joined.count() == 3000 and joined.where("author_id is not null").count() == 2000
