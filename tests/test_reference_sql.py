"""Every report with reference SQL equals DuckDB's result of that SQL.

Runs on the smallest sample and on the sample with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from quire.plans import reports
from quire.plans.oracle import oracle_queries
from quire.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows, duck_rows, spark_rows

NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_dir):
    root = f"{data_dir}/{request.param}"
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} sample")
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, sample, name):
    root, con = sample
    cols, want = duck_rows(con, oracle_queries()[name])
    df = getattr(reports, name)(spark, root)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), want)
