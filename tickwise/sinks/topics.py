"""Publishing messages to a topic, without a message key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.schemas import TOPIC_ENVELOPE
from tickwise.sources.lake import is_absent
from tickwise.sources.topics import TopicSource


def publish_messages(messages: DataFrame, target: TopicSource, value_col: str = "value") -> None:
    """Send each row's ``value_col`` text to the topic as UTF-8 bytes.

    For Kafka the broker assigns partitions and offsets.  For an archived
    topic folder the rows are appended with the writing task as partition and
    offsets that continue after the highest offset already in the folder, so
    (partition, offset) keeps identifying one message across publishes.
    """
    values = messages.select(F.col(value_col).cast("binary").alias("value"))
    if target.is_kafka:
        (
            values.write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
            .save()
        )
        return
    try:
        existing = messages.sparkSession.read.schema(TOPIC_ENVELOPE).parquet(target.path)
        last = existing.agg(F.max("msg_offset")).first()[0]
    except AnalysisException as err:
        if not is_absent(err):
            raise
        last = None
    base = 0 if last is None else last + 1
    archived = values.select(
        F.spark_partition_id().alias("kafka_partition"),
        (F.monotonically_increasing_id() + F.lit(base)).alias("msg_offset"),
        F.current_timestamp().alias("arrived_at"),
        "value",
    )
    archived.write.mode("append").parquet(target.path)
