"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.joins import BROADCAST_ROWS, spread_lookup
from quire.session import materialized


def _unsettled(links: DataFrame) -> DataFrame:
    """(``node``, ``least``): the nodes below the top of a star that aren't leaves with one link, and their smallest neighbour."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    around = both.groupBy("node").agg(
        F.min("root").alias("least"), F.max("root").alias("most"), F.max(F.when(F.col("root") < F.col("node"), F.col("root"))).alias("below")
    )
    return around.where("least < node and (most > node or below > least)").select("node", "least")


def looked_up(links: DataFrame, lookup: DataFrame, key: str, other: str, how: str = "inner") -> DataFrame:
    """``links`` joined to ``lookup`` on ``key``: in place if it is small, else with a hub's links dealt to several tasks."""
    if lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return links.join(F.broadcast(lookup), key, how)
    return spread_lookup(links, lookup, key, F.col(other), how)


def _contracted(links: DataFrame, unsettled: DataFrame) -> DataFrame:
    """``links`` after one large-star and one small-star step."""
    # every larger neighbour of a node moves to the node's smallest neighbour
    up = looked_up(links, unsettled.withColumnRenamed("node", "root"), "root", "node", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )
    # of several smaller neighbours of a node, all move to the smallest
    below = materialized(up.groupBy("node").agg(F.min("root").alias("least"), F.max("root").alias("most")))
    moved = looked_up(up, below.where("least < most").select("node", "least"), "node", "root").select(
        F.col("root").alias("node"), F.col("least").alias("root")
    )
    return moved.where("node != root").unionByName(below.select("node", F.col("least").alias("root"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every linked node other than the smallest of its component.

    ``links`` has two columns of one narrow, orderable type; a link may come several
    times and in both directions. Stars are contracted until each node has
    one link, to the smallest of its component, in a number of steps that
    grows with the logarithm of the component size. Each step is
    checkpointed, and no task receives all links of a hub.
    """
    a, b = links.columns
    now = materialized(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct())
    while not (unsettled := materialized(_unsettled(now))).isEmpty():
        now = materialized(_contracted(now, unsettled))
    return now
