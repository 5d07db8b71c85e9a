"""Validation reports: key conflicts, flag cells, file inventory, copies, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.dates import parse_period
from quire.functions.flags import parse_flag
from quire.sources.ingest import EBOOK_SHEETS, print_file_period

FLAG_COLUMNS = ("royaltied", "public_domain_work")


def catalog_key_conflicts(catalog: DataFrame) -> DataFrame:
    """ISBNs and ASINs claimed by two or more catalog rows."""
    keys = catalog.select(
        "row_no",
        F.explode(F.array(
            F.struct(F.lit("isbn_13").alias("key_type"), F.col("isbn_13").cast("string").alias("key_value")),
            F.struct(F.lit("asin").alias("key_type"), F.col("asin").alias("key_value")),
        )).alias("k"),
    ).select("k.key_type", "k.key_value", "row_no").filter(F.col("key_value").isNotNull())
    # counted first, so that row numbers are collected for conflicts only
    shared = keys.groupBy("key_type", "key_value").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("row_no").alias("first_row_no")
    ).filter(F.col("row_count") >= 2)
    return keys.join(shared, ["key_type", "key_value"]).groupBy(*shared.columns).agg(
        F.array_sort(F.collect_list("row_no")).alias("row_nos")
    )


def flag_value_audit(raw_catalog: DataFrame) -> DataFrame:
    """Every raw flag cell value with its frequency and how it is read."""
    cells = raw_catalog.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("flag"), F.col(c).alias("raw_value")) for c in FLAG_COLUMNS
    ])).alias("c")).select("c.flag", "c.raw_value")
    return cells.groupBy("flag", "raw_value").agg(F.count(F.lit(1)).alias("row_count")).select(
        "flag", "raw_value", "row_count", parse_flag("raw_value").alias("parsed")
    )


def report_file_inventory(print_lines: DataFrame, ebook_lines: DataFrame) -> DataFrame:
    """One row per received report file: channel, period, line counts, arrival."""
    p = print_lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.max("loaded_at").alias("loaded_at")
    )
    year = print_file_period("source_file")["year"]
    p = p.select(
        F.lit("print").alias("channel"), "source_file",
        F.make_date(year, F.lit(1), F.lit(1)).alias("period"),
        "lines", (F.col("lines") - 1).alias("data_lines"), "loaded_at",
    )
    # lines are counted per banner first: the largest text of a group needs its rows sorted
    e = ebook_lines.groupBy("source_file", "banner").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("sheet").isin(*EBOOK_SHEETS)).alias("data_lines"),
        F.max("loaded_at").alias("loaded_at"),
    ).groupBy("source_file").agg(
        F.sum("lines").alias("lines"),
        F.sum("data_lines").alias("data_lines"),
        F.max("banner").alias("banner"),
        F.max("loaded_at").alias("loaded_at"),
    )
    e = e.select(
        F.lit("ebook").alias("channel"), "source_file",
        parse_period("banner")["period"].alias("period"),
        "lines", "data_lines", "loaded_at",
    )
    return p.unionByName(e)


def late_report_files(inventory: DataFrame, max_days: int = 45) -> DataFrame:
    """Files that arrived more than ``max_days`` after the end of their period."""
    period_end = F.when(F.col("channel") == F.lit("print"), F.add_months("period", 12)) \
        .otherwise(F.add_months("period", 1))
    # period_end is at midnight, so whole days elapsed equal the date difference.
    late = inventory.select(
        "channel", "source_file", period_end.alias("period_end"), "loaded_at",
        F.datediff(F.to_date("loaded_at"), period_end).cast("int").alias("days_late"),
    )
    return late.filter(F.col("days_late") > F.lit(int(max_days)))


def duplicate_ebook_files(ebook_lines: DataFrame) -> DataFrame:
    """Workbooks that repeat an earlier workbook of the same folder line for line.

    Each file is summarised by an order-independent fingerprint of its lines
    (row count and two sums of 64-bit line hashes over every column but the
    file name and arrival time, null positions included), so the comparison
    is a grouping of one row per file; no lines or file pairs are joined.
    The hashes cover the banner too. All sums are numbers, so that lines are
    added up as they are read; a text among them would have Spark sort them.
    """
    content = [c for c in ebook_lines.columns if c not in ("source_file", "loaded_at")]
    tagged = []
    for c in content:
        tagged += [F.col(c).isNull(), F.col(c)]
    h1 = F.xxhash64(*tagged).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *tagged).cast("decimal(38,0)")
    files = ebook_lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
        F.max("loaded_at").alias("loaded_at"),
    ).withColumn("folder", F.regexp_extract("source_file", r"^(.*)/", 1))
    group = ["folder", "lines", "h1", "h2"]
    w = Window.partitionBy(*group).orderBy(F.col("loaded_at").asc_nulls_last(), "source_file")
    ranked = files.select(
        "source_file", "lines", "loaded_at",
        F.first("source_file").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("original_file"),
        F.row_number().over(w).alias("_n"),
    )
    return ranked.filter(F.col("_n") > 1).select("source_file", "original_file", "lines", "loaded_at")


def column_profile(df: DataFrame, types: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Type and non-null count of every column, with the row count.

    ``types`` optionally names the type to report per column; by default the
    DataFrame's own simple type string is used. One aggregation pass.
    """
    types = list(types) if types else [(f.name, f.dataType.simpleString()) for f in df.schema]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c, _ in types])
    return counts.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
            F.col(c).cast("long").alias("non_null"), F.col("_rows").cast("long").alias("row_count"),
        )
        for c, t in types
    ])).alias("r")).select("r.*")
