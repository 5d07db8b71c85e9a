"""Works, escalating royalties and forecasts: hand-worked cases, a union-find and held-out sales."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire.operators.forecast import title_revenue_forecast
from quire.operators.royalties import escalating_royalties
from quire.operators.works import work_lifetime_revenue
from quire.plans import reports
from quire.sources.schemas import CATALOG

SALE = "revenue_usd decimal(18,2)"


def test_a_year_across_the_threshold_is_paid_at_both_rates(spark):
    rows = [(1, 2020, "9000"), (1, 2021, "3000"), (1, 2023, "-4000"), (2, 2020, "-10.05"), (2, 2022, "10.10")]
    years = spark.createDataFrame([(a, y, Decimal(t), Decimal("7")) for a, y, t in rows], "author_id long, year int, total_revenue decimal(18,2), royalty_due decimal(18,2)")
    got = {(r.author_id, r.year): (str(r.lifetime_revenue), str(r.royalty_due)) for r in escalating_royalties(years).collect()}
    assert got == {
        (1, 2020): ("9000.00", "2700.00"),
        (1, 2021): ("12000.00", "1000.00"),  # 1,000 at 0.30 and 2,000 at 0.35
        (1, 2023): ("8000.00", "-1300.00"),  # 2,000 taken back at 0.35 and 2,000 at 0.30
        (2, 2020): ("-10.05", "-3.02"),  # -3.015 is half way; the even cent is -3.02
        (2, 2022): ("0.05", "3.04"),  # 0.015 becomes 0.02
    }


def works_of(rows: list[dict]) -> dict[int, int]:
    """The lowest row of each row's work, by union-find over everything that rows share."""
    parent = {r["row_no"]: r["row_no"] for r in rows}

    def top(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    holder: dict = {}
    for r in rows:
        title, author = (" ".join((r[c] or "").upper().split()) for c in ("title", "author_name"))
        for key in (("isbn", r["isbn_13"]), ("asin", r["asin"]), ("product", r["product_id"]), ("name", (title, author) if title and author else None)):
            if key[1] not in (None, ""):
                a, b = top(holder.setdefault(key, r["row_no"])), top(r["row_no"])
                parent[max(a, b)] = min(a, b)
    return {x: top(x) for x in parent}


def test_works_of_a_chain_and_of_rows_without_keys(spark):
    # made-up entries: 9 and 5 share a name, 5 and 2 a product, 2 and 7 an ASIN
    entries = [
        dict(row_no=9, title="Straße ", author_name="a  b", isbn_13=19), dict(row_no=5, title="STRASSE", author_name="A B", product_id="P", isbn_13=15),
        dict(row_no=2, title=None, product_id="P", asin="X", isbn_13=15), dict(row_no=7, title="Other", asin="X"),
        dict(row_no=3, title="", author_name="", product_id="", asin=""), dict(row_no=4, title="", author_name="", product_id="", asin=""),
        dict(row_no=6, title="STRASSE", author_name=None),
    ]
    catalog = spark.createDataFrame([tuple(e.get(f.name) for f in CATALOG) for e in entries], CATALOG)
    printed = spark.createDataFrame([(15, Decimal(10)), (15, Decimal(10)), (19, None), (99, Decimal(5))], f"isbn_13 long, {SALE}")
    ebooks = spark.createDataFrame(
        [("e-books", "X", "15", Decimal(1)), ("paperbacks", "X", "1-9", Decimal(2)), ("e-books", None, None, Decimal(4)), ("e-books", "", None, Decimal(8))],
        f"sheet string, asin string, isbn string, {SALE}",
    )
    found = work_lifetime_revenue(catalog, printed, ebooks, printed.limit(0)).collect()
    assert sorted(tuple(str(v) for v in r) for r in found) == [
        ("2", "None", "4", "2", "20.00", "3.00", "0.00", "23.00"), *((n, t, "1", "0", "0.00", "0.00", "0.00", "0.00") for n, t in (("3", ""), ("4", ""), ("6", "STRASSE")))
    ]
    assert work_lifetime_revenue(catalog.limit(0), printed, ebooks, printed).isEmpty()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_every_sale_counts_once_in_its_work(spark, data_dir, sample):
    root = f"{data_dir}/{sample}"
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/catalog.parquet").collect()]
    work = works_of(rows)
    by_isbn, by_asin = ({r[c]: work[r["row_no"]] for r in rows if r[c] is not None} for c in ("isbn_13", "asin"))
    total = dict.fromkeys(work.values(), Decimal(0))
    sales = [(by_isbn.get(r.isbn_13), r.revenue_usd) for r in reports.enrich_print_sales(spark, root).where("source_file is not null").dropDuplicates(["source_file", "row_no"]).collect()]
    sales += [(by_isbn.get(r.isbn_13), r.revenue_usd) for r in reports.ingest_direct_sales(spark, root).collect()]
    texts = {str(isbn): w for isbn, w in by_isbn.items()}
    sales += [(by_asin.get(r.asin) if r.sheet == "e-books" else texts.get((r.isbn or "").replace("-", "")), r.revenue_usd)
              for r in reports.ingest_ebook_reports(spark, root).collect()]
    for w, revenue in sales:
        if w is not None:
            total[w] += revenue or 0
    found = {r.work_id: r for r in reports.work_lifetime_revenue(spark, root).collect()}
    assert {w: r.total_revenue for w, r in found.items()} == total
    assert all(found[w].editions == sum(v == w for v in work.values()) for w in list(found)[:50])


def error(rows: list, guess) -> float:
    return math.sqrt(sum((math.log1p(max(0, guess(r))) - math.log1p(max(0, r.actual_revenue))) ** 2 for r in rows) / len(rows))


def test_forecast_beats_last_year_and_the_best_constant(spark, data_dir):
    rows = reports.title_revenue_forecast(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) >= 500 and min(r.forecast for r in rows) >= 0
    constant = math.expm1(sum(math.log1p(max(0, r.actual_revenue)) for r in rows) / len(rows))
    mine = error(rows, lambda r: r.forecast)
    assert mine < 0.75 * error(rows, lambda r: r.last_revenue)
    assert mine < error(rows, lambda r: constant)


def test_forecast_ignores_the_forecast_year(spark):
    sales = spark.range(400).select(
        (F.col("id") % 60).alias("isbn_13"), (2018 + F.hash("id") % 3).cast("int").alias("year"), (F.col("id") * 3).cast("decimal(18,2)").alias("revenue_usd")
    )
    later = sales.select("isbn_13", F.lit(2021).alias("year"), F.lit(10**6).cast("decimal(18,2)").alias("revenue_usd"))
    now, then = ({r.isbn_13: (r.last_revenue, r.forecast) for r in title_revenue_forecast(s, 2021).collect()} for s in (sales, sales.union(later)))
    assert now and now.keys() == then.keys()
    assert all(now[i] == pytest.approx(then[i]) for i in now)


def test_forecast_without_a_past(spark):
    sales = spark.createDataFrame([(1, 2023, Decimal(10)), (1, 2024, Decimal(7)), (2, 2023, Decimal(-5)), (3, 2023, None), (4, 2024, Decimal(1))], f"isbn_13 long, year int, {SALE}")
    rows = sorted((r.isbn_13, float(r.last_revenue), float(r.actual_revenue), round(r.forecast, 6)) for r in title_revenue_forecast(sales, 2024).collect())
    assert rows == [(1, 10, 7, 10), (2, -5, 0, 0), (3, 0, 0, 0)]
