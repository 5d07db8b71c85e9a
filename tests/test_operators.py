"""Operators on small hand-built tables, including awkward rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators import enrich, lifetime, royalties, stats, titles, validation
from quire.operators.dashboard import dashboard_display
from quire.operators.fx import build_monthly_fx_table
from quire.sources import ingest
from quire.sources.schemas import EBOOK_REPORT_LINES, FX_RATES, PRINT_REPORT_LINES

TS = dt.datetime(2025, 1, 10, 8, 0)


def print_lines(spark, rows):
    full = [dict(source_file=None, row_no=None, isbn_13=None, title=None, author=None, page_count=None,
                 reporting_currency_code=None, ytd_net_quantity=None, ytd_pub_comp=None, loaded_at=TS) | r
            for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in PRINT_REPORT_LINES) for r in full], PRINT_REPORT_LINES)


def ebook_lines(spark, rows):
    base = {f.name: None for f in EBOOK_REPORT_LINES}
    base.update(sheet=0, banner="January 2024", loaded_at=TS)
    full = [base | r for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in EBOOK_REPORT_LINES) for r in full],
                                 EBOOK_REPORT_LINES)


def fx(spark, months):
    return spark.createDataFrame([(m, 1.5, 1.1, 0.007, 0.012, 0.7, 0.2, 0.05, 0.65) for m in months], FX_RATES)


def test_trailer_is_the_last_line_of_each_file(spark):
    lines = print_lines(spark, [
        dict(source_file="printdata/a/2020.xls", row_no=1, isbn_13=1, ytd_pub_comp=10.0),
        dict(source_file="printdata/a/2020.xls", row_no=2),  # blank line mid-file is kept
        dict(source_file="printdata/a/2020.xls", row_no=3, isbn_13=3, ytd_pub_comp=5.0),
        dict(source_file="printdata/a/2020UK.xls", row_no=1, isbn_13=1, ytd_pub_comp=7.0),
        dict(source_file="printdata/a/2020UK.xls", row_no=2, title="End of Report"),
        dict(source_file="printdata/b/2021GC.xls", row_no=1),
    ])
    got = ingest.ingest_print_reports(lines).orderBy("source_file", "row_no").collect()
    assert [(r.source_file, r.row_no, r.year, r.market) for r in got] == [
        ("printdata/a/2020.xls", 1, 2020, "US"),
        ("printdata/a/2020.xls", 2, 2020, "US"),
        ("printdata/a/2020UK.xls", 1, 2020, "UK"),
    ]
    assert str(got[0].amount) == "10.00"


def test_ebook_conversion_and_status(spark):
    lines = ebook_lines(spark, [
        dict(source_file="f", row_no=3, currency="USD", royalty=10.0, units_sold=3, units_refunded=1,
             net_units_sold=2),
        dict(source_file="f", row_no=4, currency="GBP", royalty=10.0),
        dict(source_file="f", row_no=5, currency="SEK", royalty=10.0),
        dict(source_file="f", row_no=6, currency="usd", royalty=10.0),
        dict(source_file="f", row_no=7, currency=None, royalty=10.0),
        dict(source_file="f", row_no=8, currency="GBP", royalty=None),
        dict(source_file="f", row_no=9, sheet=1, currency="USD", royalty=99.0),
        dict(source_file="f", row_no=10, sheet=2, currency="USD", royalty=1.0, banner="January  2024 "),
    ])
    got = ingest.ingest_ebook_reports(lines, fx(spark, [dt.date(2024, 1, 1)])).orderBy("row_no").collect()
    assert [(r.row_no, None if r.revenue_usd is None else str(r.revenue_usd), r.fx_status) for r in got] == [
        (3, "10.00", "converted"), (4, "15.00", "converted"), (5, "0.00", "unsupported"),
        (6, "0.00", "unsupported"), (7, "0.00", "unsupported"), (8, None, "converted"),
        (10, "1.00", "converted"),
    ]
    assert got[0].computed_net_units == 2 and got[0].sheet == "e-books" and got[-1].sheet == "paperbacks"
    assert got[0].period == dt.date(2024, 1, 1) and got[0].month == "January" and got[0].year == 2024


def test_missing_rate_month_fails(spark):
    lines = ebook_lines(spark, [dict(source_file="f", row_no=3, currency="USD", royalty=1.0,
                                     banner="February 2024")])
    with pytest.raises(Exception, match="no exchange rates"):
        ingest.ingest_ebook_reports(lines, fx(spark, [dt.date(2024, 1, 1)])).collect()


def test_print_conversion_at_spot(spark):
    lines = print_lines(spark, [
        dict(source_file="p/2020.xls", row_no=1, reporting_currency_code="USD", ytd_pub_comp=10.0),
        dict(source_file="p/2020.xls", row_no=2, reporting_currency_code="GBP", ytd_pub_comp=10.0),
        dict(source_file="p/2020.xls", row_no=3, reporting_currency_code="EUR", ytd_pub_comp=10.0),
        dict(source_file="p/2020.xls", row_no=4),
    ])
    got = enrich.prepare_print_sales(ingest.ingest_print_reports(lines), 1.5).orderBy("row_no").collect()
    assert [str(r.revenue_usd) for r in got] == ["10.00", "15.00", "10.00"]
    assert got[0].isbn_13 == 0 and got[0].net_units == 0


def catalog_rows(spark, rows):
    cols = ("row_no", "isbn_13", "asin", "product_id", "title", "author_name", "imprint", "product_line",
            "royaltied", "public_domain_work", "royaltied_author_id", "pub_date", "us_list_price")
    from quire.sources.schemas import CATALOG
    full = [dict.fromkeys(cols) | dict(pub_date=dt.date(2020, 1, 1)) | r for r in rows]
    return ingest.ingest_catalog(spark.createDataFrame([tuple(r[c] for c in cols) for r in full], CATALOG),
                                 dt.date(2025, 4, 15))


def test_full_outer_join_keeps_both_sides_and_multiplies_duplicates(spark):
    cat = catalog_rows(spark, [
        dict(row_no=1, isbn_13=100, product_id="P1"), dict(row_no=2, isbn_13=100, product_id="P1b"),
        dict(row_no=3, isbn_13=200), dict(row_no=4, isbn_13=None),
    ])
    sales = ingest.ingest_print_reports(print_lines(spark, [
        dict(source_file="p/2020.xls", row_no=1, isbn_13=100, ytd_pub_comp=1.0),
        dict(source_file="p/2020.xls", row_no=2, isbn_13=None, ytd_pub_comp=2.0),
        dict(source_file="p/2020.xls", row_no=3, isbn_13=300, ytd_pub_comp=3.0),
        dict(source_file="p/2020.xls", row_no=4),
    ]))
    got = enrich.enrich_print_sales(sales, cat).collect()
    pairs = sorted((r.row_no or 0, r.catalog_row_no or 0, r.isbn_13) for r in got)
    assert pairs == [(0, 3, 200), (0, 4, None), (1, 1, 100), (1, 2, 100), (2, 0, 0), (3, 0, 300)]


def test_first_catalog_row_per_asin_and_null_asins_never_match(spark):
    cat = catalog_rows(spark, [
        dict(row_no=5, asin="B1", royaltied_author_id=50), dict(row_no=2, asin="B1", royaltied_author_id=20),
        dict(row_no=1, asin=None, royaltied_author_id=10), dict(row_no=3, asin="B2", royaltied_author_id=None),
    ])
    amap = {r.asin: (r.catalog_row_no, r.author_id) for r in enrich.asin_author_map(cat).collect()}
    assert amap == {"B1": (2, 20), "B2": (3, None)}
    lines = ebook_lines(spark, [dict(source_file="f", row_no=3, asin="B1", currency="USD", royalty=1.0),
                                dict(source_file="f", row_no=4, asin=None, currency="USD", royalty=1.0),
                                dict(source_file="f", row_no=5, asin="B9", currency="USD", royalty=1.0)])
    sales = ingest.ingest_ebook_reports(lines, fx(spark, [dt.date(2024, 1, 1)]))
    got = {r.row_no: r.author_id for r in enrich.enrich_ebook_sales(sales, cat).collect()}
    assert got == {3: 20, 4: None, 5: None}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1001])
def test_exact_quantiles_match_numpy(spark, n):
    rnd = random.Random(n)
    vals = [float(rnd.choice([0, 0, 0, 1, 2.5, -3]) if rnd.random() < 0.3 else rnd.gauss(0, 100))
            for _ in range(n)]
    df = spark.createDataFrame([("a", v) for v in vals] + [("b", v * 2) for v in vals[: n // 2 + 1]],
                               "measure string, value double")
    probs = (0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0)
    got = {r.measure: r for r in stats.exact_quantiles(df, probs, partitions=5).collect()}
    for key, data in (("a", vals), ("b", [v * 2 for v in vals[: n // 2 + 1]])):
        want = np.quantile(np.array(data), probs, method="linear")
        assert got[key].n == len(data)
        for p, w in zip(probs, want):
            assert got[key][stats.pct_name(p)] == pytest.approx(w, rel=1e-12, abs=1e-9)


def test_bounds_and_trimming_remove_tails(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "revenue_usd double")
    b = stats.quantile_bounds(df, "revenue_usd").first()
    assert (b.row_count, b.lower, b.upper) == (4, pytest.approx(1.15), pytest.approx(8.95))
    kept = sorted(r[0] for r in stats.trim_between(df, stats.quantile_bounds(df, "revenue_usd"),
                                                   "revenue_usd").collect())
    assert kept == [2.0, 3.0]
    two = spark.createDataFrame([(1.0,), (2.0,)], "revenue_usd double")
    assert stats.trim_between(two, stats.quantile_bounds(two, "revenue_usd"), "revenue_usd").count() == 0
    empty = spark.createDataFrame([], "revenue_usd double")
    e = stats.quantile_bounds(empty, "revenue_usd").first()
    assert (e.row_count, e.lower, e.upper) == (0, None, None)


def test_describe_handles_empty_and_single_values(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    got = {r.measure: r for r in stats.describe(df, ["a", "b"]).collect()}
    assert got["a"]["count"] == 2 and got["a"].std == pytest.approx(2 ** 0.5) and got["a"].p50 == 2.0
    assert got["b"]["count"] == 0 and got["b"].mean is None and got["b"].p50 is None


def enriched(spark, rows):
    """Minimal enriched print rows: title, year, revenue and catalog keys."""
    schema = ("title string, year int, revenue_usd decimal(18,2), product_id string, "
              "source_file string, author_id long, net_units long, currency string")
    from decimal import Decimal
    full = [(r.get("title"), r.get("year"), None if r.get("rev") is None else Decimal(str(r["rev"])),
             r.get("product_id"), r.get("source_file", "f"), r.get("author_id"), r.get("net_units", 1),
             r.get("currency", "USD")) for r in rows]
    return spark.createDataFrame(full, schema)


def test_pivot_margin_is_found_by_flag(spark):
    df = enriched(spark, [dict(title="A", year=2020, rev=10), dict(title="B", year=2021, rev=-4),
                          dict(title="B", year=2021, rev=None)])
    rows = titles.title_year_pivot(df, [2020, 2021]).collect()
    margin = [r for r in rows if r.is_total]
    assert len(margin) == 1 and margin[0].title is None
    assert (str(margin[0].y2020), str(margin[0].y2021)) == ("10.00", "-4.00")
    assert [r.title for r in rows] == ["A", None, "B"]


def test_alignment_closes_gap_years_and_keeps_zeros(spark):
    df = enriched(spark, [dict(title="A", year=2017, rev=5), dict(title="A", year=2019, rev=0),
                          dict(title="A", year=2019, rev=None)])
    got = [(r.position, r.year, str(r.revenue_usd)) for r in
           titles.sales_year_alignment(df, range(2016, 2020)).orderBy("position").collect()]
    assert got == [(0, 2017, "5.00"), (1, 2019, "0.00")]


def test_royalties_due_and_eligibility(spark):
    authors = spark.createDataFrame([(1, "One", "A One"), (2, "Two", "B Two"), (3, "Three", None)],
                                    "author_id long, last_name string, full_name string")
    pr = enriched(spark, [dict(title="T", year=2024, rev=100, author_id=1, product_id="P"),
                          dict(title="U", year=2024, rev=30, author_id=2, product_id="Q"),
                          dict(title="U", year=2023, rev=999, author_id=2, product_id="Q")])
    pr = pr.withColumn("currency", F.lit("USD"))
    eb = spark.createDataFrame(
        [(2024, "USD", "T", "B1", 2, 50.0), (2024, "USD", "T", None, 2, 7.0)],
        "year int, currency string, title string, asin string, reported_net_units long, revenue_usd double",
    ).withColumn("revenue_usd", F.col("revenue_usd").cast("decimal(18,2)"))
    amap = spark.createDataFrame([("B1", 1)], "asin string, author_id long")
    got = {r.author_id: r for r in royalties.royalties_due(authors, pr, eb, amap, 2024).collect()}
    assert str(got[1].royalty_due) == "45.00" and got[1].eligible
    assert str(got[2].total_revenue) == "30.00" and not got[2].eligible
    assert got[3].print_lines == 0 and str(got[3].royalty_due) == "0.00"


def test_large_format_threshold(spark):
    from decimal import Decimal
    ty = spark.createDataFrame(
        [("a", 800, Decimal("10.00"), 1, Decimal("1.00"), 1.0),
         ("b", 100, Decimal("99.00"), 1, Decimal("1.00"), 1.0),
         ("c", 799, Decimal("98.99"), 1, Decimal("1.00"), 1.0)],
        "title string, page_count int, list_price decimal(18,2), net_units long, "
        "revenue_usd decimal(18,2), monthly_avg double")
    assert sorted(r.title for r in titles.large_format_report(ty).collect()) == ["a", "b"]


def test_duplicate_files_need_equal_multisets(spark):
    rows = []
    for f, t in (("d/a.xlsx", 1), ("d/a (1).xlsx", 2), ("d/b.xlsx", 3), ("e/a.xlsx", 4)):
        rows.append(dict(source_file=f, row_no=3, asin="B1", title=None, royalty=1.0,
                         loaded_at=dt.datetime(2024, 1, t)))
        rows.append(dict(source_file=f, row_no=4, asin=None, title="B1", royalty=1.0,
                         loaded_at=dt.datetime(2024, 1, t)))
    # b.xlsx swaps which column is null: same values, different lines.
    rows[4]["asin"], rows[4]["title"] = None, "B1"
    rows[5]["asin"], rows[5]["title"] = "B1", None
    got = [tuple(r) for r in validation.duplicate_ebook_files(ebook_lines(spark, rows)).collect()]
    assert got == [("d/a (1).xlsx", "d/a.xlsx", 2, dt.datetime(2024, 1, 2))]


def test_monthly_fx_is_latest_quote_on_or_before(spark):
    rnd = random.Random(7)
    quotes = []
    day = dt.date(2019, 11, 20)
    while day < dt.date(2020, 6, 5):
        for c in ("GBP", "EUR"):
            if rnd.random() < 0.6 and not (c == "EUR" and dt.date(2020, 1, 15) <= day < dt.date(2020, 4, 2)):
                quotes.append((day, c, rnd.random()))
        day += dt.timedelta(days=1)
    qdf = spark.createDataFrame(quotes, "quote_date date, currency string, usd_per_unit double")
    got = {(r.period, r.currency): (r.quote_date, r.rate) for r in
           build_monthly_fx_table(spark, qdf, "2019-10-01", "2020-06-01", ("GBP", "EUR")).collect()}
    for (period, c), (qd, rate) in got.items():
        cands = [q for q in quotes if q[1] == c and q[0] <= period]
        want = max(cands, default=None)
        assert (qd, rate) == ((want[0], want[2]) if want else (None, None))
    assert len(got) == 9 * 2


def test_lifetime_report_lists_each_catalog_row(spark):
    cat = catalog_rows(spark, [dict(row_no=1, product_id="P", public_domain_work="TRUE"),
                               dict(row_no=2, product_id="P", public_domain_work="TRUE"),
                               dict(row_no=3, product_id="Q", public_domain_work="yes")])
    df = enriched(spark, [dict(title="x", year=2020, rev=10, product_id="P"),
                          dict(title="y", year=2020, rev=5, product_id="Q")])
    got = lifetime.public_domain_report(df, cat).collect()
    assert sorted(r.catalog_row_no for r in got) == [1, 2]
    every = lifetime.public_domain_report(df, cat, only_flagged=False).collect()
    assert sorted(r.catalog_row_no for r in every) == [1, 2, 3]


def test_dashboard_display_formats(spark):
    from decimal import Decimal
    row = spark.createDataFrame(
        [(10000.0, 1234.5, -250.4, Decimal("1000.00"), Decimal("0.00"), Decimal("3.50"),
          Decimal("1003.50"), 14814.0, 12, 40, 3, 7.5, 100.125, None)],
        "goal double, run_rate double, gap double, print_ytd decimal(18,2), ebook_ytd decimal(18,2), "
        "direct_ytd decimal(18,2), ytd_total decimal(18,2), annualized double, distinct_products long, "
        "ebook_net_units long, frontlist_count long, frontlist_contribution double, trimmed_mean double, "
        "titles_needed long")
    got = {r.metric: (r.position, r.text) for r in dashboard_display(row).collect()}
    assert got["goal"] == (1, "$10,000") and got["run_rate"] == (2, "$1,234") and got["gap"] == (3, "$-250")
    assert got["direct_ytd"][1] == "$4" and got["frontlist_contribution"][1] == "7.50"
    assert got["trimmed_mean"][1] == "$100.12" and got["titles_needed"] == (14, None)
    assert got["distinct_products"][1] == "12"


def test_workbook_lines_are_summed_as_they_are_read(spark):
    lines = spark.range(10).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in EBOOK_REPORT_LINES if f.name != "row_no"], F.col("id").alias("row_no"))
    plan = validation.duplicate_ebook_files(lines)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
