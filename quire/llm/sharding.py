"""Random order for training data: a two-pass shuffle into shards.

The first pass scatters records uniformly into buckets small enough for a
task's memory, by a seeded hash. The second shuffles each bucket (Fisher-Yates)
and writes it. Buckets follow one another in the global order; record ``g`` of
that order goes to shard ``g mod n`` as its record ``g div n``, so that the
shards' sizes differ by one record at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.common import small_side
from quire.session import materialized

BUCKET_BYTES = 16 << 20


def bucket_starts(counts: DataFrame) -> DataFrame:
    """(``_bucket``, ``_start``): the records in all buckets before each one, summed in groups of buckets first."""
    group = F.expr("_bucket div 4096")
    groups = counts.groupBy(group.alias("_group")).agg(F.sum("count").alias("_n"))
    groups = groups.select("_group", (F.sum("_n").over(Window.orderBy("_group")) - F.col("_n")).alias("_before"))
    within = F.sum("count").over(Window.partitionBy("_group").orderBy("_bucket")) - F.col("count")
    return counts.withColumn("_group", group).withColumn("_within", within).join(groups, "_group").select(
        "_bucket", (F.col("_before") + F.col("_within")).alias("_start")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write ``docs`` to ``path`` in ``shard=0`` ... folders and return what was written.

    ``slot`` is a record's place in its shard, gapless from 0. Null and empty
    texts are records like any other. Columns ``shard`` and ``slot`` of
    ``docs`` are replaced. Buckets go by ``key`` and ``text``, so that only
    records with both equal must share one.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    n_buckets = total // BUCKET_BYTES + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(n_buckets))
    starts = materialized(bucket_starts(docs.groupBy(bucket.alias("_bucket")).count()))

    row = F.struct(F.col(key).alias("_key"), F.struct(*docs.columns).alias("_record"))
    # as many tasks as buckets: a task holds one or a few of them at a time
    scattered = docs.select("*", bucket.alias("_bucket")).repartition(n_buckets, "_bucket")
    buckets = scattered.groupBy("_bucket").agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    order = buckets.join(small_side(starts), "_bucket").select("_start", F.posexplode(F.shuffle("_rows", seed)).alias("_at", "_row"))
    at = F.col("_start") + F.col("_at")
    placed = order.select("_row._record.*", F.expr(f"cast((_start + _at) div {n_shards} as long)").alias("slot"), (at % n_shards).cast("int").alias("shard"))
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
