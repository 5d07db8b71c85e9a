"""Every named report as a function of ``(spark, root)``.

``root`` is a folder holding the raw sources as Parquet
(``catalog.parquet``, ``print_report_lines.parquet`` and so on). Keyword
parameters default to the standard monthly run; each function returns a
lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import (
    approx,
    arrivals,
    channels,
    dashboard,
    ebook,
    enrich,
    forecast,
    fx,
    lifetime,
    matching,
    product_sketches,
    royalties,
    stats,
    titles,
    validation,
    works,
)
from quire.plans.inputs import DEFAULT_AS_OF, Inputs, Params
from quire.session import shared_dir
from quire.sinks import write_report
from quire.sources import ingest
from quire.sources.tables import read_source


def _inputs(spark: SparkSession, root: str, **kw) -> Inputs:
    return Inputs(spark, root, Params(**kw))


# ---------------------------------------------------------------- ingest


def ingest_print_reports(spark: SparkSession, root: str) -> DataFrame:
    """Typed print sales with sale year and market; trailer lines dropped."""
    return _inputs(spark, root).print_sales


def ingest_ebook_reports(spark: SparkSession, root: str) -> DataFrame:
    """Typed e-book and paperback sales, dated and converted to US dollars."""
    return _inputs(spark, root).ebook_sales


def ingest_catalog(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The catalog with parsed flags and months in print at ``as_of``."""
    return _inputs(spark, root, as_of=as_of).catalog


def ingest_direct_sales(spark: SparkSession, root: str) -> DataFrame:
    """Typed direct sales in US dollars."""
    return _inputs(spark, root).direct_sales


def ingest_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rates, one row per month and currency."""
    return ingest.ingest_fx_rates(read_source(spark, root, "fx_rates"))


def build_monthly_fx_table(spark: SparkSession, root: str, start: str = "2015-01-01",
                           end: str = "2025-03-01") -> DataFrame:
    """Monthly rates sampled from daily quotes (latest quote on or before each first).

    The table is also written to the shared folder: ``monthly_rates`` with a row
    per month and currency, ``monthly_rates_wide`` with a column per currency.
    """
    path = f"{shared_dir(spark)}/monthly_rates"
    write_report(fx.build_monthly_fx_table(spark, read_source(spark, root, "fx_quotes"), start, end), path)
    rates = spark.read.parquet(path)
    write_report(fx.fx_table_wide(rates), f"{path}_wide")
    return rates


def enrich_print_sales(spark: SparkSession, root: str,
                       gbp_spot: float = enrich.DEFAULT_GBP_SPOT) -> DataFrame:
    """Print sales in US dollars, full-outer joined to the catalog."""
    return _inputs(spark, root, gbp_spot=gbp_spot).enriched_print


def enrich_ebook_sales(spark: SparkSession, root: str) -> DataFrame:
    """E-book lines with the royalty author of their ASIN."""
    return _inputs(spark, root).enriched_ebook


def asin_author_map(spark: SparkSession, root: str) -> DataFrame:
    """First catalog entry per ASIN."""
    return _inputs(spark, root).asin_map


# ---------------------------------------------------------- validation


def uncatalogued_print_sales(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return titles.uncatalogued_print_sales(i.print_sales_usd, i.catalog)


def unsold_catalog_titles(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return titles.unsold_catalog_titles(i.print_sales_usd, i.catalog)


def catalog_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return validation.catalog_key_conflicts(read_source(spark, root, "catalog"))


def flag_value_audit(spark: SparkSession, root: str) -> DataFrame:
    return validation.flag_value_audit(read_source(spark, root, "catalog"))


def report_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return validation.report_file_inventory(
        read_source(spark, root, "print_report_lines"), read_source(spark, root, "ebook_report_lines")
    )


def late_report_files(spark: SparkSession, root: str, max_days: int = 45) -> DataFrame:
    return validation.late_report_files(report_file_inventory(spark, root), max_days)


def duplicate_ebook_files(spark: SparkSession, root: str) -> DataFrame:
    return validation.duplicate_ebook_files(read_source(spark, root, "ebook_report_lines"))


def net_units_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return ebook.net_units_mismatch(_inputs(spark, root).ebook_sales)


def unconverted_ebook_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ebook.unconverted_ebook_revenue(_inputs(spark, root).ebook_sales)


def enriched_print_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the enriched print sales."""
    df = _inputs(spark, root).enriched_print
    types = [(f.name, "decimal(18,2)" if f.dataType.typeName() == "decimal" else
              {"long": "bigint", "integer": "int"}.get(f.dataType.typeName(), f.dataType.typeName()))
             for f in df.schema]
    return validation.column_profile(df, types)


# ------------------------------------------------------------- channels


def print_market_year_revenue(spark: SparkSession, root: str,
                              gbp_spot: float = enrich.DEFAULT_GBP_SPOT) -> DataFrame:
    return titles.print_market_year_revenue(_inputs(spark, root, gbp_spot=gbp_spot).print_sales_usd)


def ebook_month_currency_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ebook.ebook_month_currency_revenue(_inputs(spark, root).ebook_sales)


def channel_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return channels.channel_year_revenue(
        titles.print_market_year_revenue(i.print_sales_usd), i.ebook_sales, i.direct_sales
    )


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Channel shares of yearly revenue and their change on the prior year."""
    return channels.channel_mix(channel_year_revenue(spark, root))


def title_lifetime_revenue(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return channels.title_lifetime_revenue(i.print_sales_usd, i.ebook_sales, i.direct_sales,
                                           i.catalog, i.asin_map)


def product_line_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    return titles.product_line_year_revenue(_inputs(spark, root).sold_isbns)


def direct_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    return channels.direct_sales_monthly(_inputs(spark, root).direct_sales)


# --------------------------------------------------------------- e-books


def ebook_units_by_title(spark: SparkSession, root: str) -> DataFrame:
    return ebook.ebook_units_by_title(_inputs(spark, root).ebook_sales)


def ebook_title_totals(spark: SparkSession, root: str) -> DataFrame:
    return ebook.ebook_title_totals(_inputs(spark, root).ebook_sales)


def top_ebook_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ebook.top_ebook_titles(ebook.ebook_title_totals(_inputs(spark, root).ebook_sales), k)


def ebook_lines_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ebook.ebook_lines_by_month(_inputs(spark, root).ebook_sales)


def distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return ebook.distinct_products(_inputs(spark, root).ebook_sales)


def ebook_channel_totals(spark: SparkSession, root: str) -> DataFrame:
    return ebook.ebook_channel_totals(_inputs(spark, root).ebook_sales)


def ebook_refund_rates(spark: SparkSession, root: str) -> DataFrame:
    return ebook.ebook_refund_rates(_inputs(spark, root).ebook_sales)


def title_month_ebook_revenue(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return ebook.title_month_ebook_revenue(i.ebook_sales, i.asin_map)


def ebook_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the e-book sheet (see :func:`ebook_summary_tables`)."""
    return ebook.ebook_summary(_inputs(spark, root).ebook_sales).summary


def ebook_summary_tables(spark: SparkSession, root: str) -> ebook.EbookSummary:
    """The e-book summary with its lines-by-month and top-titles tables."""
    return ebook.ebook_summary(_inputs(spark, root).ebook_sales)


# ---------------------------------------------------------------- titles


def title_year_report(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF,
                      gbp_spot: float = enrich.DEFAULT_GBP_SPOT) -> DataFrame:
    """Units, revenue and monthly average per title and sale year."""
    return titles.title_year_report(_inputs(spark, root, as_of=as_of, gbp_spot=gbp_spot).sold_titles)


def frontlist_report(spark: SparkSession, root: str, months: float = 12,
                     as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return titles.frontlist_report(title_year_report(spark, root, as_of), months)


def _frontlist(spark: SparkSession, root: str) -> DataFrame:
    """The frontlist without an order, for reports that summarize it."""
    return titles.frontlist(title_year_report(spark, root))


def product_line_report(spark: SparkSession, root: str) -> DataFrame:
    return titles.product_line_report(title_year_report(spark, root))


def large_format_report(spark: SparkSession, root: str, min_pages: int = 800,
                        min_price: float = 99.0) -> DataFrame:
    return titles.large_format_report(title_year_report(spark, root), min_pages, min_price)


def top_title_years(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return titles.top_title_years(title_year_report(spark, root), k)


def title_year_pivot(spark: SparkSession, root: str, years: Sequence[int] = Params().years) -> DataFrame:
    return titles.title_year_pivot(_inputs(spark, root).sold_titles, years)


def sales_year_alignment(spark: SparkSession, root: str, years: Sequence[int] = Params().years) -> DataFrame:
    return titles.sales_year_alignment(_inputs(spark, root).sold_titles, years)


def latest_year_print_revenue(spark: SparkSession, root: str) -> DataFrame:
    return titles.latest_year_print_revenue(_inputs(spark, root).sold_titles)


def public_domain_report(spark: SparkSession, root: str, only_flagged: bool = True) -> DataFrame:
    i = _inputs(spark, root)
    return lifetime.public_domain_report(i.sold_isbns, i.catalog, only_flagged)


def royaltied_report(spark: SparkSession, root: str, only_flagged: bool = True) -> DataFrame:
    i = _inputs(spark, root)
    return lifetime.royaltied_report(i.sold_isbns, i.catalog, only_flagged)


def _public_domain(spark: SparkSession, root: str) -> DataFrame:
    i = _inputs(spark, root)
    return lifetime.product_lifetimes(i.sold_isbns, i.catalog, "public_domain_work")


def public_domain_by_product_line(spark: SparkSession, root: str) -> DataFrame:
    return lifetime.segment_by_product_line(_public_domain(spark, root))


# ------------------------------------------------------------ statistics


def title_year_describe(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe(title_year_report(spark, root), titles.DESCRIBE_MEASURES)


def frontlist_describe(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe(_frontlist(spark, root), titles.DESCRIBE_MEASURES)


def public_domain_describe(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe(_public_domain(spark, root),
                          ("total_revenue", "months_in_print", "monthly_avg"))


def large_format_describe(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe(large_format_report(spark, root),
                          ("net_units", "revenue_usd", "monthly_avg"), stats.QUARTILES)


def frontlist_revenue_bounds(spark: SparkSession, root: str, lo: float = 0.05,
                             hi: float = 0.95) -> DataFrame:
    return stats.quantile_bounds(_frontlist(spark, root), "revenue_usd", lo, hi)


def frontlist_trimmed_rows(spark: SparkSession, root: str) -> DataFrame:
    return stats.trimmed(_frontlist(spark, root), "revenue_usd")


def trimmed_mean_of(trimmed: DataFrame) -> DataFrame:
    return trimmed.agg(
        F.count(F.lit(1)).alias("row_count"), F.avg("monthly_avg").alias("trimmed_mean")
    )


def frontlist_trimmed_mean(spark: SparkSession, root: str) -> DataFrame:
    return trimmed_mean_of(frontlist_trimmed_rows(spark, root))


def frontlist_summary(spark: SparkSession, root: str) -> DataFrame:
    from quire.functions.money import round2

    return _frontlist(spark, root).agg(
        F.count(F.lit(1)).alias("frontlist_rows"),
        F.count_distinct("isbn_13").alias("distinct_isbns"),
        round2(F.coalesce(F.sum("monthly_avg"), F.lit(0.0))).alias("monthly_avg_total"),
    )


def approx_title_year_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_quantiles(title_year_report(spark, root), ("revenue_usd", "monthly_avg"))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_products(_inputs(spark, root).ebook_sales)


def approx_ebook_title_units(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_ebook_title_units(_inputs(spark, root).ebook_sales)


# ------------------------------------------------------------- royalties


def royalties_due(spark: SparkSession, root: str, year: int = 2024, rate: float = 0.30) -> DataFrame:
    i = _inputs(spark, root)
    return royalties.royalties_due(i.authors, i.sold_isbns, i.ebook_sales, i.asin_map, year, rate)


def author_sale_lines(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    i = _inputs(spark, root)
    return royalties.author_sale_lines(i.authors, i.sold_print, i.enriched_ebook, year)


def author_year_royalties(spark: SparkSession, root: str, rate: float = 0.30) -> DataFrame:
    i = _inputs(spark, root)
    return royalties.author_year_royalties(i.authors, i.sold_isbns, i.ebook_sales, i.asin_map, rate)


def royalty_statements(spark: SparkSession, root: str, year: int = 2024,
                       require: str = "both") -> DataFrame:
    i = _inputs(spark, root)
    due = royalties.royalties_due(i.authors, i.sold_isbns, i.ebook_sales, i.asin_map, year)
    return royalties.royalty_statements(due, i.authors, require)


# ------------------------------------------------------------- dashboard


def revenue_dashboard(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF,
                      goal: float = 10000.0) -> DataFrame:
    i = _inputs(spark, root, as_of=as_of, goal=goal)
    shared_dir(spark)
    front = titles.frontlist(titles.title_year_report(i.sold_titles)).checkpoint(eager=True)
    tmean = trimmed_mean_of(stats.trim_between(front, stats.quantile_bounds(front, "revenue_usd"),
                                               "revenue_usd"))
    return dashboard.revenue_dashboard(i.sold_isbns, i.ebook_sales, i.direct_sales, front, tmean,
                                       as_of, goal)


def dashboard_display(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.dashboard_display(revenue_dashboard(spark, root))


def frontlist_trimmed_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and median of the trimmed frontlist's measures."""
    return stats.describe(frontlist_trimmed_rows(spark, root), titles.DESCRIBE_MEASURES, probs=(0.5,))


def title_run_rate(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing twelve-month revenue per catalog ISBN over all channels, and its monthly rate."""
    i = _inputs(spark, root, as_of=as_of)
    return channels.title_run_rate(i.print_sales_usd, i.ebook_sales, i.direct_sales, i.catalog, i.asin_map, as_of)


def product_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Yearly and lifetime print revenue per product; also written with a column per year."""
    i = _inputs(spark, root)
    years = lifetime.product_year_revenue(i.sold_titles, i.catalog)
    write_report(lifetime.product_year_pivot(years), f"{shared_dir(spark)}/product_years")
    return years


def pages_read_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Pages read and their royalties per e-book and month."""
    i = _inputs(spark, root)
    lines = ingest.ingest_ebook_reports(i.raw("ebook_report_lines"), i.fx_rates, {1: "pages read"}, ("pages_read",))
    return ebook.pages_read_revenue(lines, i.asin_map)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each channel's yearly revenue grew with every month's arrivals."""
    i = _inputs(spark, root)
    return arrivals.revenue_restatements(
        i.print_sales_usd, arrivals.file_arrivals(i.raw("print_report_lines")),
        i.ebook_sales, arrivals.file_arrivals(i.raw("ebook_report_lines")), i.direct_sales,
    )


def royalty_true_up(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF, statement_day: tuple[int, int] = (3, 31)) -> DataFrame:
    """Royalties per author and year as first stated and as they stand after late files and copies."""
    i = _inputs(spark, root, as_of=as_of)
    workbooks = i.raw("ebook_report_lines")
    return arrivals.royalty_true_up(
        i.authors, i.print_sales_usd, arrivals.file_arrivals(i.raw("print_report_lines")), i.catalog, i.ebook_sales,
        arrivals.file_arrivals(workbooks), validation.duplicate_ebook_files(workbooks), i.asin_map, as_of, statement_day,
    )


def uncatalogued_title_matches(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entries with the title and author of print sales whose ISBN the catalog lacks."""
    i = _inputs(spark, root)
    return matching.uncatalogued_title_matches(i.print_sales, i.raw("catalog"))


def print_revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Print sales by product line, market and year with every subtotal."""
    i = _inputs(spark, root)
    return titles.print_revenue_subtotals(enrich.with_catalog(enrich.sales_by_isbn(i.print_sales_usd, "market"), i.catalog))


def print_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Print sales per year by whether the title-year report counts them, and why not."""
    i = _inputs(spark, root)
    return titles.print_revenue_reconciliation(i.print_sales_usd, i.catalog)


def active_products_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Estimated products with e-book channel sales per month, per twelve months and to date.

    Summaries of every month are stored in the shared folder and answer all spans.
    """
    path = f"{shared_dir(spark)}/product_months-{uuid.uuid4().hex}"
    product_sketches.add_to_summaries(_inputs(spark, root).ebook_sales, path)
    return product_sketches.active_products(spark, path)


def escalating_royalties(spark: SparkSession, root: str, rate: float = 0.30, higher_rate: float = 0.35,
                         threshold: int = 10_000) -> DataFrame:
    """Royalties per author and year at a rate that rises with lifetime revenue, beside the flat ones."""
    return royalties.escalating_royalties(author_year_royalties(spark, root, rate), rate, higher_rate, threshold)


def work_lifetime_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime revenue per work over all channels, its editions taken together."""
    i = _inputs(spark, root)
    printed = enrich.prepare_print_sales(i.print_sales.where("isbn_13 is not null"))
    return works.work_lifetime_revenue(i.raw("catalog"), printed, i.ebook_sales, i.direct_sales)


def title_revenue_forecast(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Print revenue that each ISBN sold in the year before is expected to bring in ``year``."""
    printed = enrich.prepare_print_sales(_inputs(spark, root).print_sales.where("isbn_13 is not null"))
    return forecast.title_revenue_forecast(printed, year)
