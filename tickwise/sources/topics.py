"""Reading message topics.

A topic is either a Kafka topic (``bootstrap_servers`` set) or a folder of
Parquet files with Kafka's envelope (``kafka_partition``, ``msg_offset``,
``arrived_at``, ``value``), which is how a retained topic is archived and how
it is replayed offline.  Both give the same columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import TOPIC_ENVELOPE
from tickwise.sources.lake import is_file


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's messages come from.

    For Kafka, ``topic`` and ``bootstrap_servers`` are set.  For an archived
    topic, ``path`` is a Parquet file or a folder of them, optionally narrowed
    with ``glob`` (a file-name pattern).  ``min_partitions`` spreads the messages
    over at least that many tasks, so a topic with few partitions (or an
    archive of few files) still decodes in parallel: Kafka splits offset
    ranges; an archive that Spark splits into fewer parts is spread
    round-robin, and a larger one is read as it is split, with no shuffle.
    """

    topic: str | None = None
    bootstrap_servers: str | None = None
    path: str | None = None
    glob: str | None = None
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = 5_000_000
    min_partitions: int | None = None

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value"),
    )


#: File streams skip files much older than the newest one; copies keep old times.
KEEP_ALL_FILES = "36500d"


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as a stream from the earliest retained message."""
    if source.is_kafka:
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
        )
        if source.max_offsets_per_trigger:  # else a first run takes the whole topic at once
            raw = raw.option("maxOffsetsPerTrigger", source.max_offsets_per_trigger)
        if source.min_partitions:
            raw = raw.option("minPartitions", source.min_partitions)
        return _from_kafka(raw.load())
    reader = spark.readStream.schema(TOPIC_ENVELOPE).option("maxFileAge", KEEP_ALL_FILES)
    folder, names = source.path, source.glob
    if is_file(spark, folder):  # a stream reads folders: this one's, narrowed to the file
        folder, _, names = folder.rpartition("/")
    if names:
        reader = reader.option("pathGlobFilter", names)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    stream = reader.parquet(folder)
    if source.min_partitions and read_topic(spark, source).rdd.getNumPartitions() < source.min_partitions:
        stream = stream.repartition(source.min_partitions)
    return stream


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The retained messages of the topic as a batch table."""
    if source.is_kafka:
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        if source.min_partitions:
            raw = raw.option("minPartitions", source.min_partitions)
        return _from_kafka(raw.load())
    reader = spark.read.schema(TOPIC_ENVELOPE)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.parquet(source.path)
