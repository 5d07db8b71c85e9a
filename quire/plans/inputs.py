"""One input set: the raw sources of a folder, read and ingested once."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quire.operators import enrich, titles
from quire.sources import ingest
from quire.sources.tables import read_source

DEFAULT_AS_OF = _dt.date(2025, 4, 15)


@dataclass
class Params:
    """Run parameters; no date is ever taken from the clock."""

    as_of: _dt.date = DEFAULT_AS_OF
    year: int = 2024
    gbp_spot: float = enrich.DEFAULT_GBP_SPOT
    rate: float = 0.30
    goal: float = 10000.0
    publisher: str = "the publisher"
    first_year: int = 2016

    @property
    def years(self) -> range:
        """The sale years of the cross-tabs, up to that of ``as_of``."""
        return range(self.first_year, self.as_of.year + 1)


@dataclass
class Inputs:
    """Lazily read and ingested tables of one input folder.

    Each property is a lazy DataFrame built once per ``Inputs`` object, so
    reports composed from the same object share their plan fragments.
    """

    spark: SparkSession
    root: str
    params: Params = field(default_factory=Params)

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    @cached_property
    def fx_rates(self) -> DataFrame:
        return self.raw("fx_rates")

    @cached_property
    def catalog(self) -> DataFrame:
        return ingest.ingest_catalog(self.raw("catalog"), self.params.as_of)

    @cached_property
    def authors(self) -> DataFrame:
        return ingest.ingest_authors(self.raw("authors"))

    @cached_property
    def print_sales(self) -> DataFrame:
        return ingest.ingest_print_reports(self.raw("print_report_lines"))

    @cached_property
    def print_sales_usd(self) -> DataFrame:
        return enrich.prepare_print_sales(self.print_sales, self.params.gbp_spot)

    @cached_property
    def ebook_sales(self) -> DataFrame:
        return ingest.ingest_ebook_reports(self.raw("ebook_report_lines"), self.fx_rates)

    @cached_property
    def direct_sales(self) -> DataFrame:
        return ingest.ingest_direct_sales(self.raw("direct_sales"))

    @cached_property
    def enriched_print(self) -> DataFrame:
        return enrich.enrich_print_sales(self.print_sales, self.catalog, self.params.gbp_spot)

    @cached_property
    def sold_print(self) -> DataFrame:
        """Enriched print rows that have a sales side (no unsold catalog rows)."""
        return enrich.enrich_sold(self.print_sales_usd, self.catalog)

    @cached_property
    def sold_titles(self) -> DataFrame:
        """``sold_print`` with the lines of a title, year and page count summed, for reports that sum them anyway."""
        return enrich.enrich_sold(titles.title_sales(self.print_sales_usd), self.catalog)

    @cached_property
    def sold_isbns(self) -> DataFrame:
        """Print sales per ISBN and year with their catalog rows, for reports that need nothing else of a sale."""
        return enrich.with_catalog(enrich.sales_by_isbn(self.print_sales_usd), self.catalog)

    @cached_property
    def asin_map(self) -> DataFrame:
        return enrich.asin_author_map(self.catalog)

    @cached_property
    def enriched_ebook(self) -> DataFrame:
        return enrich.enrich_ebook_sales(self.ebook_sales, self.catalog)
