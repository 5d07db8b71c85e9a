"""Column helpers on hand-made values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quire.functions import (
    annualizer,
    format_usd,
    months_in_print,
    parse_flag,
    parse_period,
    round2,
    short_label,
    statement_key,
)


def test_round2_is_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (-0.125,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [0.12, 1.01, 0.55, -0.12, 2.68]


def test_months_in_print_uses_mean_month(spark):
    as_of = dt.date(2025, 4, 15)
    df = spark.createDataFrame(
        [(as_of - dt.timedelta(days=365),), (as_of - dt.timedelta(days=366),), (as_of,),
         (as_of + dt.timedelta(days=31),), (None,)], "d date")
    got = [r[0] for r in df.select(months_in_print("d", as_of)).collect()]
    assert got == [11.99, 12.02, 0.0, -1.02, None]


def test_annualizer_is_null_on_first_of_january(spark):
    row = spark.range(1).select(annualizer("2025-01-01").alias("a"), annualizer("2025-04-15").alias("b"),
                                annualizer("2024-12-31").alias("c")).first()
    assert row.a is None
    assert row.b == 365 / 104
    assert row.c == 365 / 365


def test_parse_period_tolerates_extra_spaces(spark):
    df = spark.createDataFrame([("December 2020",), ("March  2022",), ("July 2019 ",)], "b string")
    p = parse_period("b")
    got = df.select(p["period"], p["month"], p["year"]).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2020, 12, 1), "December", 2020),
        (dt.date(2022, 3, 1), "March", 2022),
        (dt.date(2019, 7, 1), "July", 2019),
    ]


def test_parse_flag_reads_exact_text_only(spark):
    df = spark.createDataFrame([("TRUE",), ("FALSE",), ("true",), ("False",), ("",), (None,), ("yes",),
                                ("TRUE ",)], "f string")
    assert [r[0] for r in df.select(parse_flag("f")).collect()] == [True, False] + [None] * 6


def test_short_label_takes_last_characters(spark):
    df = spark.createDataFrame([("A Field Guide to Medieval Trade, Volume 4",), ("Short",), ("Café’s end ",)],
                               "t string")
    got = [r[0] for r in df.select(short_label("t", 10)).collect()]
    assert got == ["e, Volume 4"[-10:], "Short", "Café’s end "[-10:]]


def test_statement_key_replaces_unsafe_characters(spark):
    df = spark.createDataFrame([(7, "O'Brien/Smith"), (8, None), (9, 'a:b*c?"d<e>f|g\\h\tend')],
                               "id long, n string")
    got = [r[0] for r in df.select(statement_key("id", "n")).collect()]
    assert got == ["7O'Brien_Smith", "8", "9a_b_c__d_e_f_g_h_end"]


def test_format_usd(spark):
    df = spark.createDataFrame([(1234.5,), (-1234.0,), (2.5,), (None,), (1234567.891,)], "x double")
    got = [tuple(r) for r in df.select(format_usd("x", 0), format_usd("x", 2)).collect()]
    assert got == [("$1,234", "$1,234.50"), ("$-1,234", "$-1,234.00"), ("$2", "$2.50"),
                   (None, None), ("$1,234,568", "$1,234,567.89")]


def test_money_columns_stay_decimal(spark):
    from quire.functions import money, money_sum
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "x double")
    row = df.agg(money_sum("x").alias("s")).first()
    assert str(row.s) == "0.30"
    assert df.select(money("x")).schema[0].dataType.simpleString() == "decimal(18,2)"
    assert df.select(F.lit(1)).count() == 3
