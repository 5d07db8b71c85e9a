"""Every report over a publisher with five titles, with figures worked out by hand.

The titles, people and sales are made up for the test. "Beta" is listed twice,
so its sales count twice where sales meet the catalog; the December workbook
was downloaded twice; one book sold under an ISBN that the catalog lacks.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from quire.plans import reports
from quire.sources.schemas import SCHEMAS

JAN, DEC = "January 2025", "December 2024"
TABLES = {
    "catalog": [
        dict(row_no=1, isbn_13=101, asin="B1", product_id="P1", title="Alpha", product_line="Fiction", royaltied="TRUE", public_domain_work="FALSE",
             royaltied_author_id=1, pub_date=dt.date(2025, 1, 14), us_list_price=10.0),  # 91 days in print, 2.99 months
        dict(row_no=2, isbn_13=102, asin="B2", product_id="P2", title="Beta", product_line="Science", royaltied="FALSE", public_domain_work="TRUE",
             royaltied_author_id=2, pub_date=dt.date(2015, 4, 15), us_list_price=120.0),  # 3,653 days, 120.02 months
        dict(row_no=3, isbn_13=102, asin="B2", product_id="P2", title="Beta", product_line="Science", royaltied="FALSE", public_domain_work="TRUE",
             royaltied_author_id=2, pub_date=dt.date(2015, 4, 15), us_list_price=130.0),
        dict(row_no=4, isbn_13=103, title="GAMMA strasse", author_name="X "),
        dict(row_no=5, isbn_13=104, product_id="P5", title="Delta", product_line="Fiction", royaltied="FALSE", public_domain_work="FALSE",
             royaltied_author_id=1, pub_date=dt.date(2025, 1, 14), us_list_price=10.0),
    ],
    "authors": [dict(author_id=1, last_name="One", full_name="Ann One"), dict(author_id=2, last_name=None, full_name="Bob"), dict(author_id=3)],
    "print_report_lines": [
        dict(source_file=f"printdata/a/{name}.xls", row_no=n, isbn_13=isbn, title=title, author=author, page_count=pages,
             reporting_currency_code=currency, ytd_net_quantity=units, ytd_pub_comp=amount, loaded_at=dt.datetime(2025, month, 10))
        for name, month, n, isbn, title, author, pages, currency, units, amount in (
            ("2024", 1, 1, 101, "Alpha", "Ann", 100, "USD", 10, 100.0), ("2024", 1, 2, 102, "Beta", "Bob", 900, "USD", 2, 50.0),
            ("2024", 1, 3, 999, "gamma \tStraße", "x", 1, "USD", 1, 5.0), ("2024", 1, 4, 104, "Delta", "Ann", 90, "USD", 3, 30.0),
            ("2024", 1, 5, None, "End of Report", None, None, None, None, 77.0),
            ("2025UK", 3, 1, 101, "Alpha", "Ann", 100, "GBP", 4, 10.0), ("2025UK", 3, 2, 101, "Alpha", "Ann", 100, "GBP", -1, None),
            ("2025UK", 3, 3, None, None, None, None, None, None, None),
        )  # 10.00 pounds at 1.3328 are 13.33 dollars
    ],
    "ebook_report_lines": [
        dict(source_file=f"ebookdata/a/{name}.xlsx", banner=banner, loaded_at=dt.datetime(2025, *day), sheet=sheet, row_no=n, title=title, asin=asin, isbn=isbn,
             units_sold=sold, units_refunded=back, net_units_sold=net, pages_read=pages, currency=currency, royalty=royalty)
        for name, banner, day, sheet, n, title, asin, isbn, sold, back, net, pages, currency, royalty in (
            ("jan", JAN, (2, 5), 0, 3, "Alpha", "B1", None, 5, 1, 4, None, "USD", 20.0), ("jan", JAN, (2, 5), 0, 4, "Beta", "B2", None, 2, 0, 2, None, "GBP", 10.0),
            ("jan", JAN, (2, 5), 1, 3, "Alpha", "B1", None, None, None, None, 200, "USD", 1.0), ("jan", JAN, (2, 5), 2, 3, "Alpha", None, "101", 1, 0, 1, None, "USD", 3.0),
            *((name, DEC, day, 0, n, title, asin, None, 1, 0, 1, None, currency, royalty) for name, day in (("dec", (1, 5)), ("dec (1)", (1, 6)))
              for n, title, asin, currency, royalty in ((3, "Alpha", "B1", "USD", 10.0), (4, "Beta", "B2", "SEK", 99.0))),
        )
    ],
    "direct_sales": [
        dict(sale_id=i, sale_date=sold, isbn_13=101, channel=channel, quantity=2, usdeq_pub_comp=amount, entered_at=dt.datetime(*entered))
        for i, sold, channel, amount, entered in (
            (1, dt.date(2025, 2, 1), "website", 40.0, (2025, 2, 2)), (1, dt.date(2025, 2, 1), "website", 40.0, (2025, 2, 2)),
            (2, dt.date(2024, 5, 1), "event", 7.0, (2024, 8, 1)), (3, dt.date(2025, 5, 1), "website", 1000.0, (2025, 5, 2)),
        )
    ],
    "fx_rates": [dict(rate_month=m, gbp=1.25, eur=1.1, jpy=0.01, inr=0.01, cad=0.7, brl=0.2, mxn=0.05, aud=0.6) for m in (dt.date(2024, 12, 1), dt.date(2025, 1, 1))],
}

#: The columns compared, and all rows; money as text.
EXPECTED = {
    "title_year_report": ("title year list_price net_units revenue_usd monthly_avg", [
        ("Alpha", 2024, "10.00", 10, "100.00", 33.44), ("Alpha", 2025, "10.00", 3, "13.33", 4.46), ("Delta", 2024, "10.00", 3, "30.00", 10.03),
        ("Beta", 2024, "120.00", 2, "50.00", 0.42), ("Beta", 2024, "130.00", 2, "50.00", 0.42)]),
    "frontlist_report": ("title year months_in_print monthly_avg", [("Alpha", 2024, 2.99, 33.44), ("Delta", 2024, 2.99, 10.03), ("Alpha", 2025, 2.99, 4.46)]),
    "product_line_report": ("product_line net_units revenue_usd monthly_avg", [("Fiction", 16, "143.33", 47.93), ("Science", 4, "100.00", 0.84)]),
    "large_format_report": ("title label net_units revenue_usd monthly_avg", [("Beta", "Beta", 4, "100.00", 0.84)]),
    "top_title_years": ("rank title year", [(1, "Alpha", 2024), (2, "Delta", 2024), (3, "Alpha", 2025), (4, "Beta", 2024), (5, "Beta", 2024)]),
    "latest_year_print_revenue": ("year revenue_usd", [(2025, "13.00")]),
    "product_line_year_revenue": ("product_line year lines net_units revenue_usd", [
        ("Fiction", 2024, 2, 13, "130.00"), ("Fiction", 2025, 2, 3, "13.33"), ("Science", 2024, 2, 4, "100.00")]),
    "public_domain_report": ("product_id catalog_row_no total_revenue monthly_avg", [("P2", 2, "100.00", 0.83), ("P2", 3, "100.00", 0.83)]),
    "royaltied_report": ("product_id catalog_row_no total_revenue monthly_avg", [("P1", 1, "113.33", 37.9)]),
    "public_domain_by_product_line": ("product_line products total_revenue monthly_avg", [("Science", 2, "200.00", 1.66)]),
    "frontlist_summary": ("frontlist_rows distinct_isbns monthly_avg_total", [(3, 2, 47.93)]),
    # of 13.33, 30 and 100, the bounds are 14.997 and 93
    "frontlist_revenue_bounds": ("row_count lower upper", [(3, 14.997, 93.0)]),
    "frontlist_trimmed_rows": ("title year", [("Delta", 2024)]),
    "frontlist_trimmed_mean": ("row_count trimmed_mean", [(1, 10.03)]),
    "ebook_units_by_title": ("title net_units", [("Alpha", 7), ("Beta", 4)]),
    "ebook_lines_by_month": ("month lines", [("January", 3), ("December", 4)]),
    "distinct_products": ("distinct_asins distinct_isbns reported_total", [(2, 1, 3)]),
    "approx_distinct_products": ("distinct_asins distinct_isbns reported_total", [(2, 1, 3)]),
    "ebook_channel_totals": ("revenue_usd reported_net_units", [("55.50", 11)]),
    "ebook_title_totals": ("title revenue_usd", [("Alpha", "43.00"), ("Beta", "12.50")]),
    "top_ebook_titles": ("title revenue_usd", [("Alpha", "43.00"), ("Beta", "12.50")]),
    "ebook_summary_report": ("lifetime_revenue_usd distinct_asins net_units", [("52.50", 2, 10)]),
    "duplicate_ebook_files": ("source_file original_file lines", [("ebookdata/a/dec (1).xlsx", "ebookdata/a/dec.xlsx", 2)]),
    "channel_year_revenue": ("channel year lines revenue_usd", [
        ("print", 2024, 4, "185.00"), ("print", 2025, 2, "13.33"), ("ebook", 2024, 4, "20.00"), ("ebook", 2025, 3, "35.50"),
        ("direct", 2024, 1, "7.00"), ("direct", 2025, 3, "1080.00")]),
    "direct_sales_monthly": ("month channel sales quantity revenue_usd", [
        (dt.date(2024, 5, 1), "event", 1, 2, "7.00"), (dt.date(2025, 2, 1), "website", 2, 4, "80.00"), (dt.date(2025, 5, 1), "website", 1, 2, "1000.00")]),
    "royalties_due": ("author_id print_lines ebook_lines print_revenue ebook_revenue royalty_due eligible", [
        (1, 2, 2, "130.00", "20.00", "45.00", True), (2, 2, 2, "100.00", "0.00", "30.00", True), (3, 0, 0, "0.00", "0.00", "0.00", False)]),
    "author_year_royalties": ("author_id year total_revenue royalty_due", [
        (1, 2024, "150.00", "45.00"), (1, 2025, "33.33", "10.00"), (2, 2024, "100.00", "30.00"), (2, 2025, "12.50", "3.75")]),
    "escalating_royalties": ("author_id year total_revenue lifetime_revenue royalty_due flat_royalty", [
        (1, 2024, "150.00", "150.00", "45.00", "45.00"), (1, 2025, "33.33", "183.33", "10.00", "10.00"),
        (2, 2024, "100.00", "100.00", "30.00", "30.00"), (2, 2025, "12.50", "112.50", "3.75", "3.75")]),
    "work_lifetime_revenue": ("work_id title editions isbns print_revenue ebook_revenue direct_revenue total_revenue", [
        (1, "Alpha", 1, 1, "113.33", "43.00", "1087.00", "1243.33"), (2, "Beta", 2, 1, "50.00", "12.50", "0.00", "62.50"),
        (4, "GAMMA strasse", 1, 1, "0.00", "0.00", "0.00", "0.00"), (5, "Delta", 1, 1, "30.00", "0.00", "0.00", "30.00")]),
    # nothing was sold in 2023
    "title_revenue_forecast": ("isbn_13 last_revenue actual_revenue", []),
    "author_sale_lines": ("author_id channel title units revenue_usd", [
        (1, "print", "Alpha", 10, "100.00"), (1, "print", "Delta", 3, "30.00"), (2, "print", "Beta", 2, "50.00"), (2, "print", "Beta", 2, "50.00"),
        (1, "ebook", "Alpha", 1, "10.00"), (1, "ebook", "Alpha", 1, "10.00"), (2, "ebook", "Beta", 1, "0.00"), (2, "ebook", "Beta", 1, "0.00")]),
    "royalty_statements": ("author_id statement_key royalty_due", [(1, "1One", "45.00"), (2, "2", "30.00")]),
    # 128.50 in 104 of 365 days; 9,962.42 are missing, 993 times 10.03
    "revenue_dashboard": ("goal run_rate gap print_ytd ebook_ytd direct_ytd ytd_total annualized distinct_products ebook_net_units frontlist_count"
                          " frontlist_contribution trimmed_mean titles_needed", [
        (10000.0, 37.582131, 9962.417869, "13.00", "35.50", "80.00", "128.50", 450.985577, 3, 11, 3, 47.93, 10.03, 993)]),
    "revenue_restatements": ("channel year arrival_month lines_added revenue_added revenue_known", [
        ("print", 2024, dt.date(2025, 1, 1), 4, "185.00", "185.00"), ("print", 2025, dt.date(2025, 3, 1), 2, "13.33", "13.33"),
        ("ebook", 2024, dt.date(2025, 1, 1), 4, "20.00", "20.00"), ("ebook", 2025, dt.date(2025, 2, 1), 3, "35.50", "35.50"),
        ("direct", 2024, dt.date(2024, 8, 1), 1, "7.00", "7.00"), ("direct", 2025, dt.date(2025, 2, 1), 2, "80.00", "80.00"),
        ("direct", 2025, dt.date(2025, 5, 1), 1, "1000.00", "1080.00")]),
    # the copy of the December workbook was stated, and is taken back
    "royalty_true_up": ("author_id year stated_revenue restated_revenue stated_royalty restated_royalty adjustment", [
        (1, 2024, "150.00", "140.00", "45.00", "42.00", "-3.00"), (2, 2024, "100.00", "100.00", "30.00", "30.00", "0.00")]),
    "uncatalogued_title_matches": ("isbn_13 catalog_row_no lines catalog_isbn_13 product_id catalog_title", [(999, 4, 1, 103, None, "GAMMA strasse")]),
    "print_revenue_reconciliation": ("year outcome lines net_units revenue_usd repeated_lines repeated_revenue", [
        (2024, "uncatalogued", 1, 1, "5.00", 0, "0.00"), (2024, "reported", 4, 17, "230.00", 1, "50.00"), (2025, "reported", 2, 3, "13.33", 0, "0.00")]),
    "active_products_by_span": ("period month_asins month_isbns year_asins year_isbns total_asins total_isbns", [
        (dt.date(2024, 12, 1), 2, 0, 2, 0, 2, 0), (dt.date(2025, 1, 1), 2, 1, 2, 1, 2, 1)]),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("publisher")
    for name, rows in TABLES.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def comparable(row) -> tuple:
    return tuple(str(v) if isinstance(v, Decimal) else round(v, 6) if isinstance(v, float) and math.isfinite(v) else v for v in row)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_by_hand(spark, root, name):
    columns, rows = EXPECTED[name]
    got = getattr(reports, name)(spark, root).select(*columns.split()).collect()
    assert sorted(map(comparable, got), key=repr) == sorted(rows, key=repr)


def test_subtotals_by_hand(spark, root):
    rows = {tuple(r[:6]): comparable(r[6:]) for r in reports.print_revenue_subtotals(spark, root).collect()}
    assert len(rows) == 4 + 4 + 4 + 2 + 3 + 2 + 2 + 1
    assert rows[None, None, None, True, True, True] == (7, 21, "248.33")
    assert rows[None, None, None, False, True, True] == rows[None, "US", 2024, False, False, False] == (1, 1, "5.00")
    assert rows["Fiction", None, None, False, True, True] == (4, 16, "143.33")
    assert rows[None, "UK", None, True, False, True] == rows[None, None, 2025, True, True, False] == (2, 3, "13.33")


def test_summaries_of_other_months_stay(spark, root, scratch):
    from quire.operators.product_sketches import active_products, add_to_summaries

    sales = reports.ingest_ebook_reports(spark, root)
    for part in ("period < '2025-01-01'", "asin = 'B1' and period >= '2025-01-01'", "period >= '2025-01-01'", "period >= '2025-01-01'"):
        add_to_summaries(sales.where(part), f"{scratch}/months")
    assert sorted(active_products(spark, f"{scratch}/months").collect()) == sorted(reports.active_products_by_span(spark, root).collect())
