"""Whole runs: the monthly reporting job and the title performance exports.

Each run writes its outputs below one folder, replacing earlier outputs,
and returns a manifest of ``(name, row_count)``. Shared intermediate tables
(typed sales, the enriched print sales, the title-year table) are written
once and read back, which cuts their lineage: later reports and a lost
executor never recompute the joins behind them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import sinks
from quire.operators import dashboard, enrich, fx, lifetime, royalties, stats, titles, validation
from quire.plans.inputs import DEFAULT_AS_OF, Inputs, Params
from quire.plans.reports import trimmed_mean_of
from quire.session import shared_dir
from quire.sinks.files import write_one_file
from quire.sources import ingest
from quire.sources.report_files import read_print_report_files
from quire.sources.sheets import read_catalog_sheet, read_rate_sheet

#: Measures of the frontlist statistics in the title performance exports.
EXPORT_DESCRIBE_MEASURES = ("months_in_print", "net_units", "revenue_usd", "monthly_avg")


def _manifest(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "name string, row_count bigint")


def _materialized(df: DataFrame, path: str) -> DataFrame:
    sinks.write_report(df, path)
    return df.sparkSession.read.parquet(path)


def _table(df: DataFrame, name: str, out: str) -> DataFrame:
    path = f"{out}/tables/{name}"
    sinks.replace_table(df, name, path)
    return df.sparkSession.read.parquet(path)


def _sold_titles(i: Inputs, out: str, print_sales: DataFrame) -> DataFrame:
    """The stored print sales summed per title and year, with their catalog rows."""
    sales = titles.title_sales(enrich.prepare_print_sales(print_sales, i.params.gbp_spot))
    return _materialized(enrich.enrich_sold(sales, i.catalog), f"{out}/work/sold_titles")


def _write_reports(i: Inputs, out: str, print_sales: DataFrame, ebook_sales: DataFrame, sold_titles: DataFrame,
                   title_years: DataFrame | None = None) -> list[tuple[str, int]]:
    """Write every report, statement and table that follows from the stored sales; their names and row counts.

    Print sales are summed before they meet the catalog; only the lines on
    statements meet it singly. ``sold_titles`` come from :func:`_sold_titles`;
    title-years are written too unless given.
    """
    p = i.params
    catalog = _materialized(i.catalog, f"{out}/reports/catalog")
    sales = enrich.prepare_print_sales(print_sales, p.gbp_spot)
    sold_isbns = _materialized(enrich.with_catalog(enrich.sales_by_isbn(sales), catalog), f"{out}/work/sold_isbns")
    reports = {"catalog": catalog}
    if title_years is None:
        reports["title_years"] = title_years = _materialized(titles.title_year_report(sold_titles), f"{out}/reports/title_years")
    for name, report in (
        ("frontlist", titles.frontlist_report(title_years)),
        ("product_lines", titles.product_line_report(title_years)),
        ("title_pivot", titles.title_year_pivot(sold_titles, p.years)),
        ("by_years", titles.sales_year_alignment(sold_titles, p.years)),
        ("public_domain", lifetime.public_domain_report(sold_isbns, catalog)),
        ("royaltied", lifetime.royaltied_report(sold_isbns, catalog)),
    ):
        reports[name] = _materialized(report, f"{out}/reports/{name}")
    _table(reports["public_domain"], "public_domain", out)
    _table(reports["royaltied"], "royaltied", out)
    _table(i.direct_sales, "direct_sales", out)
    _table(i.fx_rates, "fx_rates", out)
    _table(ingest.ingest_fx_rates(i.fx_rates), "monthly_rates", out)
    counts = [(name, df.count()) for name, df in reports.items()]

    due = royalties.royalties_due(i.authors, sold_isbns, ebook_sales, enrich.asin_author_map(catalog), p.year, p.rate)
    kept = _materialized(royalties.statement_authors(due, i.authors), f"{out}/work/statement_authors")
    of_year = F.col("year") == p.year
    lines = royalties.author_sale_lines(
        i.authors, enrich.enrich_sold(sales.filter(of_year), catalog), enrich.enrich_ebook_sales(ebook_sales.filter(of_year), catalog), p.year
    )
    sinks.write_statements(royalties.statement_lines(kept, lines, p.year, p.publisher), f"{out}/statements")

    front = reports["frontlist"]
    mean = trimmed_mean_of(stats.trim_between(front, stats.quantile_bounds(front, "revenue_usd"), "revenue_usd"))
    board = dashboard.revenue_dashboard(sold_isbns, ebook_sales, i.direct_sales, front, mean, p.as_of, p.goal)
    return [*counts, ("statements", kept.count()), ("dashboard", _materialized(board, f"{out}/reports/dashboard").count())]


def run_reports(spark: SparkSession, root: str, out: str, params: Params | None = None) -> DataFrame:
    """Ingest every source under ``root`` and write all reports below ``out``.

    Writes the eight reports (``reports/<name>``), replaces the print sales,
    e-book sales, direct sales, exchange rate (wide and long), public domain
    and royaltied tables (``tables/<name>``),
    writes one statement per eligible author (``statements/``) and the
    dashboard. All dates come from ``params``.
    """
    i = Inputs(spark, root, params or Params())
    out = out.rstrip("/")
    sales = {name: _table(df, name, out) for name, df in (("print_sales", i.print_sales), ("ebook_sales", i.ebook_sales))}
    return _manifest(spark, [*((name, df.count()) for name, df in sales.items()), *_write_reports(i, out, **sales, sold_titles=_sold_titles(i, out, sales["print_sales"]))])


FILE_RECORD = "channel string, source_file string, year int"


def _add_files(lines: DataFrame, ingested: Callable[[DataFrame], DataFrame], files: DataFrame, name: str, out: str) -> DataFrame:
    """Add the sales of new report files to the table ``name``, kept by year, and return the table.

    Only the years of ``files`` are replaced. What the table already holds of
    these files, from a run that was stopped, is replaced with them.
    """
    spark, path = lines.sparkSession, f"{out}/tables/{name}"
    new = ingested(lines.join(files.select("source_file"), "source_file", "left_semi"))
    new.limit(0).write.mode("append").partitionBy("year").parquet(path)
    stored = spark.read.schema(new.schema).parquet(path).select(new.columns)
    kept = stored.join(files.select("year").distinct(), "year", "left_semi").join(files.select("source_file"), "source_file", "left_anti")
    # only these rows are set aside before their years are replaced; the new files are read once
    kept = _materialized(kept, f"{out}/work/kept_{name}")
    sinks.replace_years(kept.unionByName(new), path)
    sinks.register_table(spark, name, path)
    return spark.read.schema(new.schema).parquet(path).select(new.columns)


def run_new_files(spark: SparkSession, root: str, out: str, params: Params | None = None, arrived_before: _dt.datetime | None = None) -> DataFrame:
    """The monthly run over report files that earlier runs to ``out`` haven't seen; ends where a run over all files would.

    ``arrived_before`` leaves later files to the next run. Sales and title-years
    are kept by year, and only the years of new files are replaced; all other
    outputs are renewed from them. Processed files are recorded in
    ``processed_files`` last, so that a rerun after a stop counts each once.

    Returns ``name``, ``year``, ``row_count`` and ``new_files``; the last is the
    number of new files of that year, and null with the year for outputs that
    aren't kept by year.
    """
    i = Inputs(spark, root, params or Params())
    out = out.rstrip("/")
    shared_dir(spark)
    record = f"{out}/processed_files"
    spark.createDataFrame([], FILE_RECORD).write.mode("append").parquet(record)
    arrived = validation.report_file_inventory(i.raw("print_report_lines"), i.raw("ebook_report_lines"))
    if arrived_before:
        arrived = arrived.filter(F.col("loaded_at") < F.lit(arrived_before).cast("timestamp_ntz"))
    new = arrived.select("channel", "source_file", F.year("period").alias("year")).join(
        spark.read.schema(FILE_RECORD).parquet(record), ["channel", "source_file"], "left_anti"
    ).checkpoint(eager=True)
    of = {channel: new.filter(F.col("channel") == channel) for channel in ("print", "ebook")}

    print_sales = _add_files(i.raw("print_report_lines"), ingest.ingest_print_reports, of["print"], "print_sales", out)
    ebook_sales = _add_files(i.raw("ebook_report_lines"), lambda lines: ingest.ingest_ebook_reports(lines, i.fx_rates), of["ebook"], "ebook_sales", out)
    sold_titles = _sold_titles(i, out, print_sales)
    changed_titles = titles.title_year_report(sold_titles.join(of["print"].select("year").distinct(), "year", "left_semi"))
    sinks.replace_years(changed_titles, f"{out}/reports/title_years")
    title_years = spark.read.schema(changed_titles.schema).parquet(f"{out}/reports/title_years").select(changed_titles.columns)

    others = _manifest(spark, _write_reports(i, out, print_sales, ebook_sales, sold_titles, title_years))
    by_year = None
    for name, df, channel in (("print_sales", print_sales, "print"), ("ebook_sales", ebook_sales, "ebook"), ("title_years", title_years, "print")):
        files = of[channel].groupBy("year").agg(F.count("*").alias("new_files"))
        rows = df.groupBy("year").agg(F.count("*").alias("row_count")).join(files, "year", "left").select(
            F.lit(name).alias("name"), "year", "row_count", F.coalesce("new_files", F.lit(0)).alias("new_files")
        )
        by_year = rows if by_year is None else by_year.unionByName(rows)
    result = _materialized(by_year.unionByName(others, allowMissingColumns=True), f"{out}/work/manifest")
    new.write.mode("append").parquet(record)
    return result


def run_title_exports(spark: SparkSession, root: str, out: str, params: Params | None = None) -> DataFrame:
    """Export title-years, frontlist, frontlist statistics and the public-domain report as CSV.

    The title-years here are grouped on the eight shorter keys.
    """
    p = params or Params()
    i = Inputs(spark, root, p)
    out = out.rstrip("/")
    enriched_path = f"{out}/work/enriched_print"
    sinks.write_report(i.enriched_print, enriched_path)
    enriched = spark.read.parquet(enriched_path)
    ty = titles.title_year_report(enriched, titles.TITLE_YEAR_EXPORT_KEYS)
    front = titles.frontlist_report(ty)
    outputs = {
        "title_years": ty,
        "frontlist": front,
        "frontlist_describe": stats.describe(front, EXPORT_DESCRIBE_MEASURES),
        "public_domain": lifetime.public_domain_report(enriched, i.catalog),
    }
    counts = []
    for name, df in outputs.items():
        path = f"{out}/{name}"
        sinks.export_csv(df, path)
        counts.append((name, spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()))
    return _manifest(spark, counts)


def full_reporting_run(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF,
                       year: int = 2024, gbp_spot: float = enrich.DEFAULT_GBP_SPOT,
                       rate: float = 0.30, goal: float = 10000.0) -> DataFrame:
    """The monthly run written below the session's shared folder; returns the manifest."""
    out = f"{shared_dir(spark)}/reporting_run"
    return run_reports(spark, root, out, Params(as_of=as_of, year=year, gbp_spot=gbp_spot,
                                                rate=rate, goal=goal))


def title_performance_exports(spark: SparkSession, root: str) -> DataFrame:
    """The title performance CSV exports below the session's shared folder."""
    return run_title_exports(spark, root, f"{shared_dir(spark)}/title_exports")


def title_performance_from_files(spark: SparkSession, reports: str, catalog: str, as_of: _dt.date = DEFAULT_AS_OF,
                                 gbp_spot: float = enrich.DEFAULT_GBP_SPOT) -> DataFrame:
    """Title-years from the distributor's report files below ``reports`` and a catalog CSV file.

    Grouped on the eight shorter keys, so that a title without author id, page
    count or list price is reported too.
    """
    sales = enrich.prepare_print_sales(ingest.ingest_print_reports(read_print_report_files(spark, reports, mark_last=True)), gbp_spot)
    listed = ingest.ingest_catalog(read_catalog_sheet(spark, catalog), as_of)
    return titles.title_year_report(enrich.enrich_sold(titles.title_sales(sales), listed), titles.TITLE_YEAR_EXPORT_KEYS)


def refresh_rate_file(spark: SparkSession, path: str, quotes: DataFrame, start: _dt.date | str = "2015-01-01",
                      end: _dt.date | str = "2025-04-01") -> DataFrame:
    """Add the months that the saved rate sheet at ``path`` lacks, and return all its rates with their source.

    The CSV file is replaced in one step by a complete new one; a second
    refresh leaves its rates as they are.
    """
    shared_dir(spark)
    rates = fx.refreshed_rates(read_rate_sheet(spark, path), quotes, start, end).checkpoint(eager=True)
    wide = fx.fx_table_wide(rates).orderBy("rate_month")
    write_one_file(wide.toDF("", *fx.FX_TABLE_CURRENCIES), path)
    return rates


def incremental_reporting_run(spark: SparkSession, root: str, cutoff: _dt.datetime = _dt.datetime(2025, 1, 1)) -> DataFrame:
    """A first run over the report files that arrived before ``cutoff``, then one over the rest; the second one's result."""
    out = f"{shared_dir(spark)}/incremental_run-{uuid.uuid4().hex}"
    run_new_files(spark, root, out, arrived_before=cutoff)
    return run_new_files(spark, root, out)
