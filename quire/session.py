"""Session helpers: the shared working folder and a local session for tools."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    Outputs and lineage cuts of the jobs go below it. On a cluster the
    setting must be present. A local session without it gets a fresh
    temporary folder, which becomes its checkpoint folder too.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured and not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="quire-"))
    return (configured or sc.getCheckpointDir()).rstrip("/")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared folder.

    Lost executors then cost no recomputation, and several readers share
    the work.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(app: str = "quire", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the reporting jobs expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
