"""The monthly run over new files only, against one run over all files."""

from __future__ import annotations

import datetime as dt

import pytest

from quire import sinks
from quire.plans.inputs import Params
from quire.plans.runs import run_new_files, run_reports
from tests.compare import assert_same_rows, spark_rows

BY_YEAR = {"tables/print_sales", "tables/ebook_sales", "reports/title_years"}
OUTPUTS = sorted(BY_YEAR | {f"reports/{r}" for r in ("catalog", "frontlist", "product_lines", "title_pivot", "by_years", "public_domain", "royaltied", "dashboard")}
                 | {f"tables/{t}" for t in ("public_domain", "royaltied")})


def test_runs_over_new_files_end_where_a_full_run_does(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    full = dict(map(tuple, run_reports(spark, root, f"{scratch}/full").collect()))
    out = f"{scratch}/parts"
    with pytest.raises(Exception):  # a stop midway, after print sales were stored: the goal is no number
        run_new_files(spark, root, out, Params(goal="none"), dt.datetime(2024, 6, 1))
    assert spark.read.parquet(f"{out}/processed_files").count() == 0
    run_new_files(spark, root, out, arrived_before=dt.datetime(2024, 6, 1))
    second = run_new_files(spark, root, out).collect()

    def counts(rows):
        totals: dict[str, int] = {}
        for r in rows:
            totals[r.name] = totals.get(r.name, 0) + r.row_count
        return totals

    assert counts(second) == full
    new = {(r.name, r.year): r.new_files for r in second}
    assert new["print_sales", 2016] == 0 < new["print_sales", 2024] and new["catalog", None] is None
    for name in OUTPUTS:
        want = spark.read.parquet(f"{scratch}/full/{name}")
        got = spark.read.parquet(f"{out}/{name}").select(want.columns)
        assert_same_rows(spark_rows(got), spark_rows(want))
    assert spark.table("print_sales").count() == full["print_sales"]
    again = run_new_files(spark, root, out).collect()
    assert counts(again) == full and {r.new_files for r in again} == {0, None}


def test_rows_are_computed_once_to_replace_years(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    rows = spark.range(10).selectExpr("id", "cast(2020 + id % 2 as int) as year")
    sinks.replace_years(rows, f"{scratch}/table")
    sinks.replace_years(rows.where("year = 2021 and id < 4").mapInPandas(counted, rows.schema), f"{scratch}/table")
    assert seen.value == 2
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/table").collect()) == [0, 1, 2, 3, 4, 6, 8]
