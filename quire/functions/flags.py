"""Catalog flag parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_flag(raw: Column | str) -> Column:
    """True for exactly ``TRUE``, false for exactly ``FALSE``, else null.

    Case and surrounding spaces matter: ``true`` or ``FALSE `` are treated as
    unreadable and come back null, so they can be audited rather than
    guessed.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.when(c == F.lit("TRUE"), F.lit(True)).when(c == F.lit("FALSE"), F.lit(False))
