"""Files as they are delivered and exported, and trailing revenue worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import os
import subprocess
import sys
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quire import sinks
from quire.operators import channels, ebook, enrich, lifetime, titles
from quire.sources import ingest
from quire.plans.reports import build_monthly_fx_table
from quire.plans.runs import refresh_rate_file, title_performance_from_files
from quire.session import shared_dir
from quire.sinks.files import move_all
from quire.sources.sheets import read_rate_sheet
from quire.sources.tables import MissingColumnError, read_source

HEADER = "ISBN_13\tTitle\tAuthor\tPage_Count\tReporting_Currency_Code\tYTD_net_quantity\tYTD_pub_comp"


def test_a_replaced_source_is_read_anew(spark, data_dir, scratch):
    table = pq.read_table(f"{data_dir}/sf0.001/print_report_lines.parquet")
    files = table.column("source_file").unique().to_pylist()
    path = f"{scratch}/print_report_lines.parquet"

    def sales(kept):
        part = table.filter(pa.compute.is_in(table["source_file"], pa.array(kept)))
        pq.write_table(part, path)
        spark.catalog.refreshByPath(path)
        return part.num_rows - len(kept), ingest.ingest_print_reports(read_source(spark, scratch, "print_report_lines")).count()

    assert len(set(sales(files[:3]))) == 1
    assert len(set(sales(files))) == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    pq.write_table(table.drop_columns(["ytd_pub_comp"]), path)
    with pytest.raises(MissingColumnError):
        read_source(spark, scratch, "print_report_lines")


def test_csv_keeps_text(spark, scratch):
    texts = [" both ends ", 'a "quoted", one', "two\nlines", "plain"]
    sinks.export_csv(spark.createDataFrame([(t,) for t in texts], "title string"), f"{scratch}/x")
    read = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch}/x")
    assert sorted(r.title for r in read.collect()) == sorted(texts)


def test_hot_isbn_is_summed_before_the_catalog_join(spark):
    sales = spark.createDataFrame(
        [("f", k, 2020, "US", 5, "T", "A", 100, "USD", 1, Decimal("1.50"), Decimal("1.50")) for k in range(50)],
        "source_file string, row_no long, year int, market string, isbn_13 long, title string, author string, page_count int,"
        " currency string, net_units long, amount decimal(18,2), revenue_usd decimal(18,2)",
    )
    row = titles.title_sales(sales).collect()
    assert [(r.isbn_13, r.net_units, str(r.revenue_usd), r.row_no) for r in row] == [(5, 50, "75.00", None)]


def catalog(spark):
    return spark.createDataFrame(
        [(2, 1, "B01", "p1", "Later", True), (1, 1, None, "p1", "First", False), (3, 2, "B02", None, "Unsold", None)],
        "row_no long, isbn_13 long, asin string, product_id string, catalog_title string, royaltied boolean",
    ).withColumns({"author_id": F.lit(9), "public_domain_work": F.lit(False)})


def test_trailing_revenue_by_hand(spark):
    money = "decimal(18,2)"
    printed = spark.createDataFrame([(1, 2025, Decimal("10.00")), (1, 2024, Decimal("24.02")), (1, 2023, Decimal("99.00"))], f"isbn_13 long, year int, revenue_usd {money}")
    books = spark.createDataFrame(
        [("e-books", "B01", None, dt.date(2024, 4, 1), Decimal("3.00")), ("e-books", "B01", None, dt.date(2024, 3, 1), Decimal("50.00")),
         ("paperbacks", None, "1", dt.date(2025, 3, 1), Decimal("2.00")), ("e-books", "B01", None, dt.date(2025, 4, 1), Decimal("70.00"))],
        f"sheet string, asin string, isbn string, period date, revenue_usd {money}",
    )
    direct = spark.createDataFrame([(1, dt.date(2025, 3, 31), Decimal("1.00")), (1, dt.date(2024, 3, 31), Decimal("5.00"))], f"isbn_13 long, sale_date date, revenue_usd {money}")
    cat = catalog(spark)
    rows = {r.isbn_13: r for r in channels.title_run_rate(printed, books, direct, cat, enrich.asin_author_map(cat), dt.date(2025, 4, 15)).collect()}
    # print: 10.00 and nine twelfths of 24.02, which is 18.015
    assert [str(x) for x in rows[1][1:6]] == ["First", "28.02", "5.00", "1.00", "34.02"] and rows[1].run_rate == pytest.approx(2.835)
    assert [str(x) for x in rows[2][1:6]] == ["Unsold", "0.00", "0.00", "0.00", "0.00"]


def test_product_years_and_pages_by_hand(spark):
    cat = catalog(spark)
    sold = spark.createDataFrame([("p1", 2020, Decimal("1.00")), ("p1", 2020, None), ("p1", 2021, Decimal("2.50")), (None, 2021, Decimal("9.00"))],
                                 "product_id string, year int, revenue_usd decimal(18,2)")
    years = lifetime.product_year_revenue(sold, cat)
    assert [(r.year, r.title, r.royaltied, str(r.revenue_usd), str(r.total_revenue)) for r in years.orderBy("year").collect()] == [
        (2020, "First", False, "1.00", "3.50"), (2021, "First", False, "2.50", "3.50")
    ]
    assert lifetime.product_year_pivot(years).columns[-2:] == ["2020", "2021"]
    pages = spark.createDataFrame([("B01", dt.date(2024, 1, 1), 500, Decimal("2.00")), ("B01", dt.date(2024, 1, 1), None, None), (None, dt.date(2024, 1, 1), 0, Decimal("1.00"))],
                                  "asin string, period date, pages_read long, revenue_usd decimal(18,2)")
    rows = {r.asin: r for r in ebook.pages_read_revenue(pages, enrich.asin_author_map(cat)).collect()}
    assert (rows["B01"].lines, rows["B01"].pages_read, rows["B01"].usd_per_1000_pages, rows["B01"].author_id) == (2, 500, 4.0, 9)
    assert rows[None].usd_per_1000_pages is None


def test_statement_lists_sales_between_heading_and_sums(spark, scratch):
    # a made-up author and sale
    from quire.operators.royalties import statement_lines

    kept = spark.createDataFrame([(7, "7Doe", "Jo Doe", Decimal("10.00"), Decimal("4.00"), Decimal("14.00"), Decimal("4.20")), (12, "12O'Brien #1%41", None, Decimal("10.00"), Decimal("4.00"), Decimal("14.00"), Decimal("4.20"))],
                                 "author_id long, statement_key string, full_name string, print_revenue decimal(18,2), ebook_revenue decimal(18,2),"
                                 " total_revenue decimal(18,2), royalty_due decimal(18,2)")
    sales = spark.createDataFrame([(7, "print", "A very long title that is cut", "p1", "USD", 2, Decimal("10.00")), (7, "ebook", "Short", "B01", "EUR", 1, Decimal("4.00"))],
                                  "author_id long, channel string, title string, product string, currency string, units long, revenue_usd decimal(18,2)")
    sinks.write_statements(statement_lines(kept, sales, 2024, "Press"), f"{scratch}/s")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/s/statement_key=7Doe/*.txt")))
    order = ["Press: statement of royalties, 2024", "Jo Doe", "4.20 USD", "14.00 USD", "A very long title th |", "10.00 USD", "| Short", "Sum of e-book:"]
    at = [text.index(x) for x in order]
    assert at == sorted(at)
    # folders have the exact key, whatever characters it holds
    assert "Press" in "".join(open(p).read() for p in glob.glob(f"{scratch}/s/statement_key=12O'Brien #1%41/*.txt"))
    assert len(glob.glob(f"{scratch}/s/statement_key=*")) == 2


def test_saved_rates_are_kept_and_missing_months_added(spark, scratch):
    with open(f"{scratch}/rates.csv", "w") as f:
        f.write(",AUD,GBP,EUR,JPY,INR,CAD,BRL,MXN\n2019-12-01,0.1,1.25,,3,4,5,6,7\n2020-02-01,0.2,1.5,1.1,3,4,5,6,7\n")
    quotes = spark.createDataFrame(
        [(dt.date(2020, 1, 1), "GBP", 9.0), (dt.date(2020, 1, 2), "GBP", 8.0), (dt.date(2019, 11, 30), "EUR", 7.0), (dt.date(2020, 3, 2), "AUD", 6.0)],
        "quote_date date, currency string, usd_per_unit double",
    )
    for _ in range(2):  # a second refresh changes no rate
        rates = {(str(r.period)[:7], r.currency): r.rate for r in refresh_rate_file(spark, f"{scratch}/rates.csv", quotes, "2020-01", "2020-03").collect()}
        assert len(rates) == 4 * 8 and rates["2019-12", "GBP"] == 1.25 and rates["2019-12", "EUR"] is None and rates["2020-02", "AUD"] == 0.2
        assert rates["2020-01", "GBP"] == 9.0 and rates["2020-03", "GBP"] == 8.0 and rates["2020-01", "EUR"] == 7.0 and rates["2020-03", "AUD"] is None
    saved = read_rate_sheet(spark, f"{scratch}/rates.csv").orderBy("rate_month").collect()
    assert [(str(r.rate_month), r.gbp, r.aud) for r in saved] == [
        ("2019-12-01", 1.25, 0.1), ("2020-01-01", 9.0, None), ("2020-02-01", 1.5, 0.2), ("2020-03-01", 8.0, None)
    ]
    assert os.listdir(scratch) == ["rates.csv"] or sorted(os.listdir(scratch)) == [".rates.csv.crc", "rates.csv"]


def test_rates_built_from_quotes_are_written_in_both_forms(spark, scratch):
    pq.write_table(pa.table({"quote_date": [dt.date(2024, 1, 1)], "currency": ["GBP"], "usd_per_unit": [1.3]}), f"{scratch}/fx_quotes.parquet")
    assert build_monthly_fx_table(spark, scratch, "2024-01-01", "2024-02-01").count() == 16
    written = f"{shared_dir(spark)}/monthly_rates"
    assert spark.read.parquet(written).where("rate = 1.3").count() == 2
    assert [(str(r.rate_month), r.gbp, r.eur) for r in spark.read.parquet(f"{written}_wide").orderBy("rate_month").collect()] == [
        ("2024-01-01", 1.3, None), ("2024-02-01", 1.3, None)
    ]


def test_reports_run_in_a_new_session_without_a_shared_folder(data_dir, scratch):
    code = (
        "from quire.session import local_session\nfrom quire.plans import reports\nimport sys\n"
        "spark = local_session()\nassert spark.conf.get('spark.checkpoint.dir', None) is None\n"
        "print(reports.revenue_dashboard(spark, sys.argv[1]).count(), 'row')"
    )
    done = subprocess.run([sys.executable, "-c", code, f"{data_dir}/sf0.001"], capture_output=True, text=True, timeout=300,
                          env=os.environ | {"SPARK_CONF_DIR": scratch})  # without the machine's Spark defaults
    assert "1 row" in done.stdout, done.stderr[-2000:]


def test_title_years_from_files_by_hand(spark, scratch):
    os.makedirs(f"{scratch}/printdata/a")
    sales = ['9\t"Tab\tand ""quotes"""\tA\t\tGBP\t1,000\t"1,000.00"', '9\t"Tab\tand ""quotes"""\tA\t\tUSD\t-1\t-32.80', "8\tNot listed\tA\t1\tUSD\t1\t1"]
    with open(f"{scratch}/printdata/a/2021UK.xls", "wb") as f:
        f.write("\r".join([HEADER, *sales, "\t\t\t\t\t\t", ""]).encode("cp1252"))
    with open(f"{scratch}/catalog.csv", "w") as f:
        f.write("ISBN_13,ASIN,Product_ID,Title,Product_Line,Royaltied,Public_Domain_Work,Royaltied_Author_ID,Pub_Date,US_List_Price\n"
                '9,,P,"a, b",Line,TRUE,FALSE,,3/16/2025,\n')
    rows = title_performance_from_files(spark, scratch, f"{scratch}/catalog.csv", dt.date(2025, 4, 15), gbp_spot=1.5).collect()
    # 30 days in print are 0.99 months; 1,500.00 less 32.80 is 1,467.20
    assert [(r.title, r.months_in_print, r.year, r.net_units, str(r.revenue_usd), r.monthly_avg) for r in rows] == [
        ('Tab\tand "quotes"', 0.99, 2021, 999, "1467.20", 1482.02)
    ]


def test_many_files_take_their_names(spark, scratch):
    moves = []
    for n in range(60):
        os.makedirs(f"{scratch}/old/{n}")
        with open(f"{scratch}/old/{n}/part", "w") as file:
            file.write(str(n))
        moves.append((f"{scratch}/old/{n}/part", f"{scratch}/new/{n % 7}/é {n % 50}%.txt"))
    move_all(spark, moves[:50])
    move_all(spark, moves[50:])  # files of these names are there already, in other or the same folders
    names = {target: source for source, target in moves}
    assert {name: int(open(name).read()) for name in names} == {name: int(source.split("/")[-2]) for name, source in names.items()}
    move_all(spark, [])
