"""The daily summary: one row per event day and asset.

Prices and news each come from two layers, a backfilled history and a live
stream, which are unioned by column name as a bag.  Each side is aggregated
per ``(execution_date, asset)`` before the two are joined, so the join is
one-to-one and small however many raw rows there are; Spark's partial
aggregation also absorbs a symbol that carries a large share of the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.timefmt import event_date
from tickwise.schemas import SUMMARY_COLUMNS

KEYS = ["execution_date", "asset"]
SCORE_COLUMNS = ("sentiment_polarity", "sentiment_score")


def union_layers(*layers: DataFrame | None) -> DataFrame | None:
    """Bag union by column name; a column missing from a layer reads as NULL."""
    present = [layer for layer in layers if layer is not None]
    if not present:
        return None
    result = present[0]
    for layer in present[1:]:
        result = result.unionByName(layer, allowMissingColumns=True)
    return result


def daily_price_stats(prices: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum of the non-NULL prices per day and asset.

    NULL days and NULL assets form their own groups.
    """
    return (
        prices.select(event_date("timestamp").alias("execution_date"), "asset", "price")
        .groupBy(*KEYS)
        .agg(
            F.count("price").alias("total_price_records"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def score_column(news: DataFrame) -> str | None:
    """The table's score column, or None when news cannot be summarised.

    The choice is per table: ``sentiment_polarity`` when present, else
    ``sentiment_score``; without either, or without ``asset``, there is none.
    """
    if "asset" not in news.columns:
        return None
    for name in SCORE_COLUMNS:
        if name in news.columns:
            return name
    return None


def daily_sentiment(news: DataFrame, score: str) -> DataFrame:
    """Mean and count of the non-NULL scores per day and asset, repeats included."""
    return (
        news.select(
            event_date("timestamp").alias("execution_date"),
            "asset",
            F.col(score).cast("double").alias("score"),
        )
        .groupBy(*KEYS)
        .agg(
            F.avg("score").alias("avg_sentiment"),
            F.count("score").alias("total_news_records"),
        )
    )


def join_price_sentiment(price_stats: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join on day and asset: news-only groups vanish, NULL keys never match."""
    return price_stats.join(sentiment, on=KEYS, how="left")


def without_news(price_stats: DataFrame) -> DataFrame:
    """Sentiment 0.0 and news count 0 on every row, for when no news is usable."""
    return price_stats.withColumns(
        {"avg_sentiment": F.lit(0.0), "total_news_records": F.lit(0).cast("long")}
    )


def stamp(summary: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add ``created_at``: one timestamp, fixed once per run, on every row."""
    return summary.withColumn("created_at", F.lit(run_ts).cast("timestamp")).select(
        *SUMMARY_COLUMNS
    )


def daily_summary(
    prices: DataFrame,
    news: DataFrame | None,
    run_ts: dt.datetime,
) -> DataFrame:
    """The stamped daily summary of ``prices`` and (if usable) ``news``."""
    stats = daily_price_stats(prices)
    score = score_column(news) if news is not None else None
    if score is None:
        joined = without_news(stats)
    else:
        joined = join_price_sentiment(stats, daily_sentiment(news, score))
    return stamp(joined, run_ts)


def summary_of_layers(
    history_prices: DataFrame | None,
    stream_prices: DataFrame | None,
    history_news: DataFrame | None,
    stream_news: DataFrame | None,
    run_ts: dt.datetime,
) -> DataFrame | None:
    """The summary over the four layers; None when no price layer exists."""
    prices = union_layers(history_prices, stream_prices)
    if prices is None:
        return None
    news = union_layers(history_news, stream_news)
    return daily_summary(prices, news, run_ts)


def daily_sentiment_distinct(news: DataFrame, score: str = "sentiment_polarity") -> DataFrame:
    """Daily sentiment counting each distinct headline sighting once.

    Rows equal in asset, title, publisher, timestamp and score are one
    headline.  The dedup is a hash aggregate on those five columns, so a
    headline seen many times costs one row after the map-side combine.
    """
    distinct = news.select(
        "asset",
        "title",
        "publisher",
        "timestamp",
        F.col(score).cast("double").alias("score"),
    ).dropDuplicates()
    return (
        distinct.select(event_date("timestamp").alias("execution_date"), "asset", "score")
        .groupBy(*KEYS)
        .agg(
            F.avg("score").alias("avg_sentiment"),
            F.count("score").alias("total_news_records"),
        )
    )


def layer_overlap(history_prices: DataFrame, stream_prices: DataFrame) -> DataFrame:
    """Days and assets priced by both layers, with each layer's count and mean.

    ``rel_gap`` is the stream mean's relative distance from the history mean
    (NULL when the history mean is 0).
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("price").isNotNull())
            .select(event_date("timestamp").alias("execution_date"), "asset", "price")
            .where(F.col("execution_date").isNotNull() & F.col("asset").isNotNull())
            .groupBy(*KEYS)
            .agg(F.count("price").alias(f"{name}_rows"), F.avg("price").alias(f"{name}_avg"))
        )

    both = side(history_prices, "history").join(side(stream_prices, "stream"), on=KEYS, how="inner")
    rel_gap = F.try_divide(F.col("stream_avg") - F.col("history_avg"), F.abs("history_avg"))
    return both.select(
        *KEYS,
        "history_rows",
        "stream_rows",
        "history_avg",
        "stream_avg",
        F.when(F.col("history_avg") != 0, rel_gap).alias("rel_gap"),
    )
