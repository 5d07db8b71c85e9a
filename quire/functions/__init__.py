"""Column-level helpers: money, dates, text and flag parsing.

All helpers build native Spark expressions, so they stay inside
whole-stage code generation.
"""

from quire.functions.dates import annualizer, months_in_print, parse_period
from quire.functions.flags import parse_flag
from quire.functions.money import (
    MONEY,
    format_usd,
    money,
    money_sum,
    round2,
    round_whole,
)
from quire.functions.text import short_label, statement_key

__all__ = [
    "MONEY",
    "annualizer",
    "format_usd",
    "money",
    "money_sum",
    "months_in_print",
    "parse_flag",
    "parse_period",
    "round2",
    "round_whole",
    "short_label",
    "statement_key",
]
