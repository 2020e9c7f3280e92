"""Session settings and the shared work folder.

Jobs that keep state (streaming checkpoints, landed layers, incremental
bookkeeping) need a folder every executor can reach.  On a cluster that is the
folder named by ``spark.checkpoint.dir``; it is read from the session, never
guessed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on: UTC rendering of times, adaptive execution for
# partition coalescing and skewed joins (set spark.sql.shuffle.partitions for
# the largest shuffle, about its bytes / 128 MB; adaptive execution merges the
# small ones down to the advisory size), and a state store that can spill to
# disk.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "tickwise", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings (plus ``conf`` overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Session settings every job expects: times in UTC, and JSON objects may repeat a key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``, else from the folder set on the
    context with ``setCheckpointDir``.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Use ``fallback`` as the checkpoint folder only when none is configured."""
    if not has_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(fallback)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tickwise/{job}/{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per task slot.

    A scan of a few small files yields fewer partitions than the cluster has
    slots; decoding or scoring those rows would then use a fraction of the
    cluster.  Such input is spread round-robin; input that already has enough
    partitions (any large table) is returned unchanged, with no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
