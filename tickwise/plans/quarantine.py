"""Validating price messages: good ones land, bad ones go to quarantine.

The topic is read as a stream with its own checkpoint, so a rerun or a
restart validates every message exactly once.  Each micro-batch is checked
once and written, with status and raw text, in a folder of its own in the
quarantine table, which several jobs may share (a replayed batch keeps or
replaces its own folder); the ``ok`` rows are then copied from there into the
price layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.feeds import quarantine_status
from tickwise.sources.lake import LANDED
from tickwise.sources.topics import TopicSource, read_topic, read_topic_stream
from tickwise.streaming.landing import batch_name, land_batch

LAYER_COLUMNS = ["asset", "price", "timestamp", "event_time"]


def run_quarantine(
    spark: SparkSession,
    source: TopicSource,
    layer_path: str,
    quarantine_path: str,
    checkpoint: str,
) -> DataFrame:
    """Route every message of the topic; returns all messages with their status.

    ``layer_path`` receives the ``ok`` rows and may be a layer that live feeds
    also write.  ``quarantine_path`` holds every message in a folder for its
    status, so a reader of the rejected ones never opens the files of the rest.
    """
    quarantine_path = quarantine_path.rstrip("/")
    schema = quarantine_status(read_topic(spark, source)).schema

    def route(batch: DataFrame, epoch_id: int) -> None:
        name = batch_name(spark, checkpoint, epoch_id)
        land_batch(quarantine_status(batch), quarantine_path, name, partition_by=("status",))
        checked = spark.read.schema(schema).parquet(f"{quarantine_path}/{LANDED}={name}")
        land_batch(checked.where(F.col("status") == "ok").select(*LAYER_COLUMNS), layer_path, name)

    query = (
        read_topic_stream(spark, source)
        .writeStream.foreachBatch(route)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(quarantine_path).select(*schema.names)
