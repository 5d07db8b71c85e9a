"""Captured URLs judged by the list entries in force when they were fetched.

A dated list says when a host or a path was added and removed. Each entry
becomes an interval of validity that the next one for the same pattern ends.
Every capture looks up its host, the hosts above it and the paths above its own,
and the interval that holds its fetch date decides. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.joins import spread_lookup


def validity(entries: DataFrame) -> DataFrame:
    """(``pattern``, ``category``, ``valid_from``, ``valid_to``) from (``pattern``, ``category``, ``listed_on``, ``action``).

    ``action`` is ``add`` or ``remove``; on one day, ``remove`` comes last.
    ``valid_to`` is the first day out of force, null while in force. Entries
    without pattern or date are ignored, repeated ones count once.
    """
    rows = entries.select(F.lower("pattern").alias("pattern"), F.coalesce("category", F.lit("")).alias("category"), "listed_on", "action")
    rows = rows.where("pattern is not null and listed_on is not null and action in ('add', 'remove')").distinct()
    after = F.lead("listed_on").over(Window.partitionBy("pattern", "category").orderBy("listed_on", "action"))
    spans = rows.withColumn("valid_to", after).where("action = 'add' and (valid_to is null or valid_to > listed_on)")
    return spans.select("pattern", "category", F.col("listed_on").alias("valid_from"), "valid_to")


#: Scheme, user, host, port and path of a URL as browsers read it, whatever characters it holds.
ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?[/\\]{2}(?:[^/\\?#]*@)?(\[[^\]/\\?#]*\]|[^:/\\?#]*)[^/\\?#]*([^?#]*)"


def lookup_keys(url: Column) -> Column:
    """The patterns that would list ``url``: its host and the hosts above it, then the host with each path above its own.

    Null without a host. Characters that a strict parser refuses, such as spaces,
    ``|``, ``{``, a bare ``%``, or ``_`` in a host, are taken as they are.
    """
    url = F.trim(url, F.lit(" \t\r\n"))
    host = F.rtrim(F.lower(F.regexp_extract(url, ADDRESS, 1)), F.lit("."))
    names = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, ADDRESS, 2)), r"[/\\]"), lambda s: s != "")
    paths = F.transform(
        F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i), "/")),
    )
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(hosts, paths)))


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``fetched_on``, ``blocked`` and ``matches`` for every capture.

    ``matches`` lists the patterns in force on ``fetched_on`` with their
    categories. A capture without readable URL or date matches nothing.
    Repeated captures stay, each with its result.
    """
    captures = captures.select("page_id", "url", "fetched_on")
    wanted = captures.where("fetched_on is not null").distinct().withColumn("pattern", F.explode(lookup_keys(F.col("url"))))
    in_force = (F.col("fetched_on") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to")))
    # captures of a common host are dealt to several tasks
    found = spread_lookup(wanted, validity(entries), "pattern", F.col("page_id")).where(in_force).groupBy("page_id", "url", "fetched_on").agg(
        F.array_sort(F.collect_set(F.struct("pattern", "category"))).alias("matches")
    )
    same = [F.col(f"c.{name}").eqNullSafe(F.col(f"f.{name}")) for name in ("page_id", "url", "fetched_on")]
    return captures.alias("c").join(found.alias("f"), same, "left").select(
        "c.page_id", "c.url", "c.fetched_on", F.col("f.matches").isNotNull().alias("blocked"), "f.matches"
    )
