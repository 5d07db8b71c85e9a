"""Runs over many small files: each is read and named once."""

from __future__ import annotations

import os

from quire.plans import runs
from quire.sinks.files import move_all

HEADER = "isbn_13\ttitle\tauthor\tpage_count\treporting_currency_code\tytd_net_quantity\tytd_pub_comp"


def test_report_files_are_read_once(spark, scratch):
    # made-up sales and catalog
    os.makedirs(f"{scratch}/reports")
    for name, units in (("2020.xls", 3), ("2021UK.xls", 4)):
        with open(f"{scratch}/reports/{name}", "w") as f:
            f.write(f"{HEADER}\n1\tT\tA\t12\tUSD\t{units}\t10.00\nEnd of Report\t\t\t\t\t99\t99\n")
    with open(f"{scratch}/catalog.csv", "w") as f:
        f.write("isbn_13,asin,product_id,title,product_line,royaltied,public_domain_work,royaltied_author_id,pub_date,us_list_price\n1,B1,P1,T,L,TRUE,FALSE,7,2019-01-01,9.99\n")
    report = runs.title_performance_from_files(spark, f"{scratch}/reports", f"{scratch}/catalog.csv")
    assert report._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1
    assert sorted((r.year, r.net_units, float(r.revenue_usd)) for r in report.collect()) == [(2020, 3, 10.0), (2021, 4, 10.0)]


def test_moves_replace_a_file_and_keep_the_rest(spark, scratch):
    for name in ("a", "b", "taken"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(name)
    move_all(spark, [(f"{scratch}/a", f"{scratch}/new/a"), (f"{scratch}/b", f"{scratch}/taken")])
    assert open(f"{scratch}/new/a").read() == "a" and open(f"{scratch}/taken").read() == "b"
    assert sorted(x for x in os.listdir(scratch) if not x.startswith(".")) == ["new", "taken"]
