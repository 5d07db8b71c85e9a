"""Text helpers for report labels and statement names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_label(title: Column | str, n: int = 25) -> Column:
    """The last ``n`` characters (code points) of a title, or all of it."""
    return F.right(_col(title), F.lit(int(n)))


#: Characters that are unsafe in file names on common file systems; they and
#: every control character are replaced by ``_`` in a statement key.
UNSAFE_NAME_CHARS = r'[/\\:*?"<>|\p{Cc}]'


def statement_key(author_id: Column | str, last_name: Column | str) -> Column:
    """Author id in decimal digits followed by the sanitised last name."""
    safe = F.regexp_replace(_col(last_name), UNSAFE_NAME_CHARS, "_")
    return F.concat(_col(author_id).cast("string"), F.coalesce(safe, F.lit("")))


def cell(text: Column | str, width: int = 20) -> Column:
    """A statement cell: the text cut to ``width`` characters."""
    return F.substring(_col(text).cast("string"), 1, int(width))
