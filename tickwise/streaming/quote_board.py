"""A live board of every asset's latest price.

The stream keeps one row of state per asset: its newest message by event time,
then by arrival, partition and offset.  So a late or repeated message never
replaces a newer price, and the board does not depend on how the topic is
divided into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.feeds import decode_prices
from tickwise.sources.topics import TopicSource, read_topic_stream
from tickwise.streaming.keyed_table import KeyedTable
from tickwise.streaming.runner import with_trigger

BOARD_KEYS = ["asset"]
_ENVELOPE = ["arrived_at", "kafka_partition", "msg_offset"]


def latest_prices(messages: DataFrame) -> DataFrame:
    """``asset, last_price, last_event_time`` of each asset's newest message.

    Messages without asset, price or event time are ignored; zero and negative
    prices count.  They are left out within the aggregate: a filter before it
    would decode every message once more.
    """
    usable = F.expr("asset IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL")
    newest = F.max(F.when(usable, F.struct("event_time", *_ENVELOPE, "price"))).alias("newest")
    latest = decode_prices(messages, keep=_ENVELOPE).groupBy("asset").agg(newest).where("newest IS NOT NULL")
    return latest.selectExpr("asset", "newest.price AS last_price", "newest.event_time AS last_event_time")


def start_quote_board(
    spark: SparkSession,
    source: TopicSource,
    table: KeyedTable,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` (keyed by `BOARD_KEYS`) at the latest price of every asset."""
    writer = latest_prices(read_topic_stream(spark, source)).writeStream.outputMode("update").foreachBatch(table.write_batch)
    return with_trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


def with_previous_close(board: DataFrame, bars: DataFrame) -> DataFrame:
    """The board with each asset's last vendor close before the day of its price, and the change since.

    Bars whose close is NULL, NaN or 0 are left out; of several bars of one day
    the greatest close counts.
    """
    closes = bars.where("close IS NOT NULL AND NOT isnan(close) AND close <> 0").select("asset", "bar_date", F.col("close").cast("double").alias("close"))
    earlier = closes.join(board.select("asset", "last_event_time"), "asset").where("bar_date < to_date(last_event_time)")
    last = earlier.groupBy("asset").agg(F.max(F.struct("bar_date", "close")).getField("close").alias("previous_close"))
    return board.join(last, "asset", "left").select(
        "asset",
        "last_price",
        "last_event_time",
        "previous_close",
        ((F.col("last_price") - F.col("previous_close")) / F.abs("previous_close")).alias("change"),
    )
