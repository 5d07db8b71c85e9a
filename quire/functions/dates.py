"""Date helpers: report periods, publication age and the YTD annualizer."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.money import round2

#: Mean Gregorian month in days (365.2425 / 12), the unit of ``months_in_print``.
MEAN_MONTH_DAYS = 30.436875


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(d: _dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def banner_tokens(banner: Column | str) -> Column:
    """Whitespace-separated tokens of a ``Month YYYY`` banner."""
    return F.split(F.trim(_col(banner)), r"\s+")


def parse_period(banner: Column | str) -> dict[str, Column]:
    """Parse a ``Month YYYY`` banner.

    Returns the first day of that month (``period``), the English month name
    (``month``) and the year (``year``). Extra spaces around or between the
    tokens are ignored; anything after the second token is ignored too.
    """
    tokens = banner_tokens(banner)
    month = tokens.getItem(0)
    year_text = tokens.getItem(1)
    period = F.to_date(F.concat_ws(" ", month, year_text), "MMMM yyyy")
    return {"period": period, "month": month, "year": year_text.cast("int")}


def months_in_print(pub_date: Column | str, as_of: _dt.date | str) -> Column:
    """Publication age in mean months, rounded to two places half to even.

    Negative for future publication dates, null for a null date.
    """
    days = F.datediff(_date_lit(as_of), _col(pub_date))
    return round2(days.cast("double") / F.lit(MEAN_MONTH_DAYS))


def annualizer(as_of: _dt.date | str) -> Column:
    """``365 / days elapsed since 1 January``; null on 1 January itself."""
    elapsed = F.dayofyear(_date_lit(as_of)) - F.lit(1)
    return F.try_divide(F.lit(365.0), elapsed.cast("double"))
