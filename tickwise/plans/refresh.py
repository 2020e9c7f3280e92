"""The whole daily cycle in one run.

1. Land both topics in the stream layers (exactly once, through the feeds'
   checkpoints, so rerunning on already-landed messages lands nothing new).
2. Rebuild the daily summary over the enlarged layers and publish it.
3. Add the rolling seven-row price/sentiment correlation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.numeric import pearson
from tickwise.operators.analytics import ROLLING_ROWS
from tickwise.operators.sentiment import Lexicon
from tickwise.plans.daily_batch import SummarySinks, run_daily_summary
from tickwise.sources.lake import LakeLayers, as_paths
from tickwise.sources.topics import TopicSource
from tickwise.streaming.ingest import run_feeds

REFRESH_COLUMNS = [
    "execution_date",
    "asset",
    "total_price_records",
    "avg_price",
    "avg_sentiment",
    "total_news_records",
    "rolling_7d_corr",
]


def run_daily_refresh(
    spark: SparkSession,
    price_topic: TopicSource,
    news_topic: TopicSource,
    lexicon: Lexicon,
    layers: LakeLayers,
    landed_root: str,
    checkpoint_root: str,
    sinks: SummarySinks,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Land, summarise, publish and correlate; returns the correlated summary.

    The landed folders under ``landed_root`` are added to the stream layers
    in ``layers``.
    """
    root = landed_root.rstrip("/")
    price_layer, news_layer = f"{root}/stream_prices", f"{root}/stream_news"
    run_feeds(spark, price_topic, news_topic, lexicon, price_layer, news_layer, checkpoint_root)
    enlarged = LakeLayers(
        history_prices=layers.history_prices,
        stream_prices=as_paths(layers.stream_prices) + [price_layer],
        history_news=layers.history_news,
        stream_news=as_paths(layers.stream_news) + [news_layer],
    )
    published = run_daily_summary(spark, enlarged, sinks, run_ts)
    if published is None:
        raise RuntimeError("no price rows to summarise")
    window = (
        Window.partitionBy("asset")
        .orderBy(F.col("execution_date").asc_nulls_last())
        .rowsBetween(-(ROLLING_ROWS - 1), Window.currentRow)
    )
    correlated = published.withColumn(
        "rolling_7d_corr", pearson("avg_price", "avg_sentiment", window)
    )
    return correlated.select(*REFRESH_COLUMNS)
