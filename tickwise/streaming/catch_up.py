"""Working off a retained topic in batches of limited size.

Kafka limits what a micro-batch reads.  An archive can only limit the number of
files, and one file may hold the whole backlog.  So each micro-batch is cut
into parts by offset: the cut is first written to a ledger, then the parts land
one after another, each in a folder of its own.  A restart follows the cut in
the ledger, whatever limit it is given, and goes on with the first part that
has not landed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.sentiment import Lexicon
from tickwise.sources.lake import LANDED, path_exists
from tickwise.sources.topics import TopicSource, read_topic_stream
from tickwise.streaming.ingest import news_rows, price_rows
from tickwise.streaming.landing import batch_name, land_batch
from tickwise.streaming.runner import await_all, start_batches

MAX_MESSAGES = 100_000
#: Finest pieces that a part is made of, as a share of its limit.
_PIECES = 8
LEDGER = "part int, kafka_partition int, first_offset long, last_offset long, messages long"


def cut_by_offset(messages: DataFrame, max_messages: int) -> list[tuple]:
    """Ledger rows of parts that hold at most ``max_messages`` each.

    Offsets are counted in ranges, so what reaches the driver is a few rows
    for each part and partition.  Parts follow the offsets of a partition.
    """
    width = max(1, max_messages // _PIECES)
    ranges = messages.groupBy("kafka_partition", F.expr(f"msg_offset div {width}").alias("piece")).agg(
        F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"), F.count("*").alias("messages")
    )
    parts: list[tuple] = []
    part = held = 0
    for row in ranges.orderBy("kafka_partition", "piece").toLocalIterator():
        if held and held + row.messages > max_messages:
            part, held = part + 1, 0
        held += row.messages
        if parts and parts[-1][:2] == (part, row.kafka_partition):
            _, _, first, _, before = parts.pop()
            parts.append((part, row.kafka_partition, first, row.last, before + row.messages))
        else:
            parts.append((part, row.kafka_partition, row.first, row.last, row.messages))
    return parts


def _within(ranges: list) -> Column:
    held = [(F.col("kafka_partition") == x.kafka_partition) & F.col("msg_offset").between(x.first_offset, x.last_offset) for x in ranges]
    return reduce(Column.__or__, held)


def start_catch_up(
    spark: SparkSession,
    source: TopicSource,
    rows_of: Callable[[DataFrame], DataFrame],
    layer_path: str,
    ledger_path: str,
    checkpoint: str,
    max_messages: int = MAX_MESSAGES,
) -> StreamingQuery:
    """Land ``rows_of(messages)`` for the whole topic, at most ``max_messages`` at a time, each message once."""
    if max_messages < 1:
        raise ValueError("max_messages must be at least 1")
    ledger_path = ledger_path.rstrip("/")

    def land(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        folder = f"{ledger_path}/{LANDED}={name}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            cut = spark.createDataFrame(cut_by_offset(batch, max_messages), LEDGER)
            land_batch(cut.coalesce(1), ledger_path, name)
        parts: dict[int, list] = {}
        for row in spark.read.schema(LEDGER).parquet(folder).collect():
            parts.setdefault(row.part, []).append(row)
        for part in sorted(parts):
            land_batch(rows_of(batch.where(_within(parts[part]))), layer_path, f"{name}.{part}")

    stream = read_topic_stream(spark, replace(source, max_offsets_per_trigger=max_messages))
    return start_batches(stream, land, checkpoint)


def catch_up(
    spark: SparkSession,
    price_source: TopicSource,
    news_source: TopicSource,
    lexicon: Lexicon,
    price_layer: str,
    news_layer: str,
    ledger_root: str,
    checkpoint_root: str,
    max_messages: int = MAX_MESSAGES,
) -> DataFrame:
    """Work off both topics side by side; what the ledger tells for each feed and partition.

    Gives ``feed, kafka_partition, messages, first_offset, last_offset`` and
    ``largest_batch``, the most messages of the partition in one batch.
    """
    feeds = {
        "prices": (price_source, price_rows, price_layer),
        "news": (news_source, lambda messages: news_rows(messages, lexicon), news_layer),
    }
    root, checkpoints = ledger_root.rstrip("/"), checkpoint_root.rstrip("/")
    await_all(
        [
            start_catch_up(spark, source, rows_of, layer, f"{root}/{feed}", f"{checkpoints}/{feed}", max_messages)
            for feed, (source, rows_of, layer) in feeds.items()
        ]
    )
    return ledger_totals(spark, root, "prices").union(ledger_totals(spark, root, "news"))


def ledger_totals(spark: SparkSession, ledger_root: str, feed: str) -> DataFrame:
    """One row for each partition of a feed that has landed messages."""
    path = f"{ledger_root}/{feed}"
    rows = spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER)
    return (
        rows.groupBy("kafka_partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.max("messages").alias("largest_batch"),
        )
        .select(F.lit(feed).alias("feed"), "*")
    )
