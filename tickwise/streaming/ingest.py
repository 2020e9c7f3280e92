"""Landing the price and headline topics in the stream layers.

Both feeds read their topic from the earliest retained message, decode each
message against the fixed message schema (a bad message becomes a row of
NULLs; nothing is dropped), add the parsed event time, and append to a
Parquet layer.  The headline feed also scores each title with the lexicon.
Each feed has its own checkpoint, so a stop and a restart land every message
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.timefmt import event_date
from tickwise.operators.feeds import decode_news, decode_prices
from tickwise.operators.monitoring import HEADLINE_KEY
from tickwise.operators.sentiment import Lexicon, score_headlines
from tickwise.schemas import STREAM_NEWS
from tickwise.sources.lake import EVENT_DAY
from tickwise.sources.topics import TopicSource, read_topic_stream
from tickwise.streaming.keyed_table import KeyedTable
from tickwise.streaming.landing import batch_name, land_batch, land_by_day, read_days
from tickwise.streaming.runner import await_all, start_batches, with_trigger

DAY_KEYS = ["execution_date", "asset"]


def price_rows(messages: DataFrame) -> DataFrame:
    """Stream price layer rows: ``asset, price, timestamp, event_time``."""
    return decode_prices(messages)


def news_rows(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Stream news layer rows, scored: ``asset ... event_time, sentiment_polarity``."""
    return score_headlines(decode_news(messages), lexicon)


def start_price_ingest(
    spark: SparkSession,
    source: TopicSource,
    layer_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Land the price topic in ``layer_path``, one row per message, exactly once."""

    def land(batch: DataFrame, batch_id: int) -> None:
        land_batch(price_rows(batch), layer_path, batch_name(spark, checkpoint, batch_id))

    return start_batches(read_topic_stream(spark, source), land, checkpoint, available_now, interval)


def start_news_ingest(
    spark: SparkSession,
    source: TopicSource,
    lexicon: Lexicon,
    layer_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Land the headline topic, scored, in ``layer_path``, one row per message."""

    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_news(batch).persist()  # read twice: for the titles and for the rows
        land_batch(score_headlines(decoded, lexicon), layer_path, batch_name(spark, checkpoint, batch_id))
        decoded.unpersist()

    return start_batches(read_topic_stream(spark, source), land, checkpoint, available_now, interval)


def run_feeds(
    spark: SparkSession,
    price_source: TopicSource,
    news_source: TopicSource,
    lexicon: Lexicon,
    price_layer: str,
    news_layer: str,
    checkpoint_root: str,
    available_now: bool = True,
    interval: str | None = None,
) -> None:
    """Run both feeds side by side, each with its own checkpoint.

    Returns when both have drained (``available_now``) and raises as soon as
    either fails, after stopping the other.
    """
    root = checkpoint_root.rstrip("/")
    queries = [
        start_price_ingest(spark, price_source, price_layer, f"{root}/prices", available_now, interval),
        start_news_ingest(spark, news_source, lexicon, news_layer, f"{root}/news", available_now, interval),
    ]
    await_all(queries)


def start_headline_dedup(
    spark: SparkSession,
    source: TopicSource,
    lexicon: Lexicon,
    layer_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Land each distinct headline once, however far apart its sightings arrive.

    A headline is the exact (asset, title, publisher, timestamp), NULL matching
    NULL; messages without a title are left out.  Each micro-batch drops its
    own repeats first and then the headlines that the layer already holds.
    The timestamp fixes a headline's event day, and the layer is divided by it
    first, so only the days of the batch are listed and read, and no state is kept.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        sighted = decode_news(batch).where("title IS NOT NULL").dropDuplicates(HEADLINE_KEY)
        sighted = sighted.withColumn(EVENT_DAY, event_date("timestamp")).persist()
        days = [row[0] for row in sighted.select(EVENT_DAY).distinct().collect()]
        landed = read_days(batch.sparkSession, layer_path, STREAM_NEWS, days, but=name)
        landed = landed.select([F.col(k).alias(f"landed_{k}") for k in HEADLINE_KEY])
        same = [F.col(k).eqNullSafe(F.col(f"landed_{k}")) for k in HEADLINE_KEY]
        fresh = score_headlines(sighted.join(landed, same, "left_anti"), lexicon)
        # A few files a day, whatever the number of tasks.
        fresh = fresh.repartition(EVENT_DAY, F.pmod(F.xxhash64("title"), F.lit(4)))
        land_by_day(fresh, layer_path, name)
        sighted.unpersist()

    return start_batches(read_topic_stream(spark, source), land, checkpoint, available_now, interval)


def _start_keyed(
    aggregate: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool, interval: str | None
) -> StreamingQuery:
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def start_daily_price_stats(
    spark: SparkSession,
    source: TopicSource,
    table: KeyedTable,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep per-day price statistics per asset current as messages stream in.

    The aggregate has no watermark, so a late message updates its own day
    however late it arrives; the state holds one row per day and asset.
    """
    rows = price_rows(read_topic_stream(spark, source))
    daily = rows.select(event_date("timestamp").alias("execution_date"), "asset", "price")
    aggregate = daily.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("price").alias("total_price_records"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return _start_keyed(aggregate, table, checkpoint, available_now, interval)


def start_daily_sentiment(
    spark: SparkSession,
    source: TopicSource,
    lexicon: Lexicon,
    table: KeyedTable,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep per-day lexicon sentiment per asset current; every sighting counts.

    Each micro-batch is scored and summed per day and asset, and its sums are
    merged with the table as it stood before that batch.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        decoded = decode_news(batch).persist()
        scored = score_headlines(decoded, lexicon)
        part = (
            scored.select(event_date("timestamp").alias("execution_date"), "asset", "sentiment_polarity")
            .groupBy(*DAY_KEYS)
            .agg(F.sum("sentiment_polarity").alias("s"), F.count(F.lit(1)).alias("n"))
        )
        before = table.read(spark, before_epoch=epoch_id)
        if before is None:
            merged = part.select(*DAY_KEYS, F.col("s"), F.col("n"))
        else:
            old = before.select(
                *[F.col(k).alias(f"old_{k}") for k in DAY_KEYS],
                (F.col("avg_sentiment") * F.col("total_news_records")).alias("old_s"),
                F.col("total_news_records").alias("old_n"),
            )
            on = [part[k].eqNullSafe(old[f"old_{k}"]) for k in DAY_KEYS]
            merged = part.join(old, on=on, how="left").select(
                *DAY_KEYS,
                (F.col("s") + F.coalesce("old_s", F.lit(0.0))).alias("s"),
                (F.col("n") + F.coalesce("old_n", F.lit(0))).alias("n"),
            )
        table.write_batch(
            merged.select(
                *DAY_KEYS,
                (F.col("s") / F.col("n")).alias("avg_sentiment"),
                F.col("n").alias("total_news_records"),
            ),
            epoch_id,
        )
        decoded.unpersist()

    return start_batches(read_topic_stream(spark, source), merge, checkpoint, available_now, interval)


__all__ = [
    "await_all",
    "news_rows",
    "price_rows",
    "run_feeds",
    "start_daily_price_stats",
    "start_daily_sentiment",
    "start_headline_dedup",
    "start_news_ingest",
    "start_price_ingest",
]
