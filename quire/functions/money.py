"""Money arithmetic.

Amounts are held as ``DECIMAL(18,2)`` at rest and in sums, so totals do not
depend on partitioning or summation order. Rounding to cents follows the
"round half to even on the scaled double" rule: ``rint(x * 100) / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: Column | str) -> Column:
    """Round a double to two places, half to even on ``x * 100``."""
    return F.rint(_col(x).cast("double") * F.lit(100.0)) / F.lit(100.0)


def round_whole(x: Column | str) -> Column:
    """Round to whole units, half to even."""
    return F.rint(_col(x).cast("double"))


def money(x: Column | str) -> Column:
    """Cast to the money type ``DECIMAL(18,2)``."""
    return _col(x).cast(MONEY)


def money_sum(x: Column | str) -> Column:
    """Sum of the non-null money values, back in ``DECIMAL(18,2)``.

    Null when every value is null; wrap in ``coalesce`` where an empty sum
    must read 0.
    """
    return F.sum(money(x)).cast(MONEY)


def format_usd(x: Column | str, places: int = 0) -> Column:
    """``$1,234`` style text; negatives read ``$-1,234``; null stays null.

    The number is rounded half to even to ``places`` before formatting.
    """
    v = _col(x).cast("double")
    rounded = F.rint(v * F.lit(10.0**places)) / F.lit(10.0**places)
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("$"), F.format_number(rounded, places))
    )
