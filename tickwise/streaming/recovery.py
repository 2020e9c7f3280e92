"""Starting live feeds again after their checkpoints are lost.

Without a checkpoint nobody knows which messages have landed.  So each topic is
read from its start with a new checkpoint, into a work folder.  Then its rows
are compared with the layer's by count, and only what the layer lacks is
appended.  From then on the feed goes on from the new checkpoint.

Each step leaves a complete folder behind, so a run that failed midway can be
repeated with the same folders and lands no row twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timefmt import event_date, event_time
from tickwise.operators.feeds import decode_news, decode_prices
from tickwise.operators.monitoring import HEADLINE_KEY
from tickwise.operators.sentiment import Lexicon, score_headlines
from tickwise.sources.lake import path_exists, read_layer
from tickwise.sources.topics import TopicSource, read_topic_stream
from tickwise.streaming.landing import batch_name, land_batch
from tickwise.streaming.runner import start_batches

PRICE_KEY = ["asset", "price", "timestamp"]
#: Copies of one row that are made at once.
_COPIES = 10_000


def missing_rows(messages: DataFrame, layer: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """For every distinct row of ``messages`` how often it occurs there, and how often the layer lacks it.

    Rows are equal when all columns of ``key`` are, NULL equal to NULL.  Both
    sides are counted in one aggregation, so no row with very many copies is
    gathered anywhere.
    """
    rows = messages.select(*key, F.lit(1).alias("sent"), F.lit(0).alias("landed"))
    if layer is not None:
        rows = rows.union(layer.select(*key, F.lit(0), F.lit(1)))
    counts = rows.groupBy(*key).agg(F.sum("sent").alias("messages"), F.sum("landed").alias("landed"))
    return counts.where("messages > 0").select(*key, "messages", F.expr("greatest(messages - landed, 0L)").alias("missing"))


def repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column."""
    pieces = rows.withColumn("_from", F.explode(F.expr(f"CASE WHEN {times} > 0 THEN sequence(1L, {times}, {_COPIES}L) END")))
    copies = pieces.withColumn("_copy", F.explode(F.expr(f"sequence(_from, least(_from + {_COPIES - 1}, {times}))")))
    return copies.drop(times, "_from", "_copy")


def recover_feed(
    spark: SparkSession,
    source: TopicSource,
    decode: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    layer: Sequence[str],
    work: str,
    checkpoint: str,
) -> DataFrame:
    """Append to ``layer`` what it lacks of a topic; messages, found and appended rows per event day.

    ``layer`` lists the folders that hold the layer, the one to append to last.
    ``decode`` gives the rows of messages with the columns of ``key``, and
    ``finish`` adds the layer's other columns to such rows.
    """
    drained, compared = f"{work}/messages", f"{work}/compared"
    if not path_exists(spark, f"{compared}/_SUCCESS"):

        def drain(batch: DataFrame, batch_id: int) -> None:
            land_batch(decode(batch).select(*key), drained, batch_name(spark, checkpoint, batch_id))

        start_batches(read_topic_stream(spark, source), drain, checkpoint).awaitTermination()
        messages = read_layer(spark, drained)
        if messages is None:
            messages = decode(spark.createDataFrame([], read_topic_stream(spark, source).schema))
        missing_rows(messages, read_layer(spark, layer), key).write.mode("overwrite").parquet(compared)
    counts = spark.read.parquet(compared)
    land_batch(finish(repeated(counts.drop("messages"), "missing")), layer[-1], batch_name(spark, checkpoint, "recovered"))
    return (
        counts.groupBy(event_date("timestamp").alias("execution_date"))
        .agg(F.sum("messages").alias("messages"), F.sum("missing").alias("appended"))
        .selectExpr("execution_date", "messages", "messages - appended AS found", "appended")
    )


def recover_feeds(
    spark: SparkSession,
    price_source: TopicSource,
    news_source: TopicSource,
    lexicon: Lexicon,
    price_layer: Sequence[str],
    news_layer: Sequence[str],
    work: str,
    checkpoint_root: str,
) -> DataFrame:
    """Recover both feeds; afterwards ``run_feeds`` goes on with the same ``checkpoint_root``.

    Stop the feeds before.  ``work`` is a folder for this recovery alone: give
    the same one to repeat a failed run, and a new one after another loss.
    """
    work, root = work.rstrip("/"), checkpoint_root.rstrip("/")

    def timed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("event_time", event_time("timestamp"))

    prices = recover_feed(spark, price_source, decode_prices, timed, PRICE_KEY, price_layer, f"{work}/prices", f"{root}/prices")
    news = recover_feed(
        spark, news_source, decode_news, lambda rows: score_headlines(timed(rows), lexicon), HEADLINE_KEY, news_layer, f"{work}/news", f"{root}/news"
    )
    return prices.select(F.lit("prices").alias("feed"), "*").union(news.select(F.lit("news").alias("feed"), "*"))
