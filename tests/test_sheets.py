"""Rate and catalog sheets as exported: header spellings, empty fields, unreadable values."""

from __future__ import annotations

import datetime as dt

import pytest

from quire.sources.sheets import read_catalog_sheet, read_rate_sheet
from quire.sources.tables import MissingColumnError

CATALOG_HEADER = "isbn_13,ASIN,product_id,title,product_line,royaltied,public_domain_work,royaltied_author_id,Pub Date,us_list_price"


def _file(folder: str, text: str) -> str:
    path = f"{folder}/sheet.csv"
    with open(path, "w") as f:
        f.write(text)
    return path


def test_rate_sheet(spark, scratch):
    path = _file(scratch, ",GBP,EUR,JPY,INR,CAD,BRL,MXN,AUD\n2024-01-01,1.5,1.1,0.007,0.012,0.7,0.2,0.05,\n")
    row = read_rate_sheet(spark, path).first()
    assert (row.rate_month, row.gbp, row.jpy, row.mxn, row.aud) == (dt.date(2024, 1, 1), 1.5, 0.007, 0.05, None)


def test_catalog_sheet(spark, scratch):
    path = _file(scratch, CATALOG_HEADER + '\n9780000000001,B1,P1,"One,\ntwo",Line,TRUE,,7,3/9/2020,"1,299.50"\n,,P2,Three,,,FALSE,,2021-02-03,\n')
    rows = read_catalog_sheet(spark, path).orderBy("row_no").collect()
    assert [(r.row_no, r.isbn_13, r.asin, r.title, r.royaltied, r.royaltied_author_id, r.pub_date, r.us_list_price) for r in rows] == [
        (1, 9780000000001, "B1", "One,\ntwo", "TRUE", 7, dt.date(2020, 3, 9), 1299.5),
        (2, None, None, "Three", None, None, dt.date(2021, 2, 3), None),
    ]


def test_bad_sheets_fail(spark, scratch):
    with pytest.raises(Exception, match="unreadable gbp: 1.x"):
        read_rate_sheet(spark, _file(scratch, ",GBP,EUR,JPY,INR,CAD,BRL,MXN,AUD\n2024-01-01,1.x,1,1,1,1,1,1,1\n")).collect()
    with pytest.raises(MissingColumnError):
        read_catalog_sheet(spark, _file(scratch, "title\nA\n"))
