import os
import uuid

from tickwise.cli import main


def test_daily_summary_and_backfill_commands(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    out = os.path.join(scratch, uuid.uuid4().hex)
    code = main(
        [
            "daily-summary",
            "--history-prices", f"{tables}/history_prices.parquet",
            "--stream-prices", f"{tables}/stream_prices.parquet",
            "--history-news", f"{tables}/history_news.parquet",
            "--stream-news", f"{tables}/stream_news.parquet",
            "--summary", f"{out}/summary",
            "--search-endpoint", f"file://{out}/search",
            "--search-index", "daily-summary",
        ]
    )
    assert code == 0
    assert spark.read.parquet(f"{out}/summary").count() > 0
    assert os.listdir(f"{out}/search")

    code = main(
        [
            "backfill",
            "--bars", f"{tables}/daily_bars.parquet",
            "--as-of", "2024-04-01",
            "--prices-out", f"{out}/history_prices",
            "--news-out", f"{out}/history_news",
        ]
    )
    assert code == 0
    prices = spark.read.parquet(f"{out}/history_prices")
    news = spark.read.parquet(f"{out}/history_news")
    assert prices.count() == news.count() > 0


def test_feeds_and_incremental_commands(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    out = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(f"{out}/prices_topic")
    os.makedirs(f"{out}/news_topic")
    spark.read.parquet(f"{tables}/quote_messages.parquet").write.mode("overwrite").parquet(f"{out}/prices_topic/a")
    spark.read.parquet(f"{tables}/headline_messages.parquet").write.mode("overwrite").parquet(f"{out}/news_topic/a")
    feeds = [
        "feeds",
        "--price-topic", f"{out}/prices_topic/a",
        "--news-topic", f"{out}/news_topic/a",
        "--lexicon", f"{tables}/sentiment_lexicon.parquet",
        "--price-layer", f"{out}/stream_prices",
        "--news-layer", f"{out}/stream_news",
        "--checkpoints", f"{out}/checkpoints",
        "--available-now",
    ]
    assert main(feeds) == 0
    assert main(feeds) == 0
    assert spark.read.parquet(f"{out}/stream_prices").count() == 1600
    assert spark.read.parquet(f"{out}/stream_news").count() == 650

    code = main(
        [
            "incremental-summary",
            "--history-prices", f"{tables}/history_prices.parquet",
            "--stream-prices", f"{out}/stream_prices",
            "--history-news", f"{tables}/history_news.parquet",
            "--stream-news", f"{out}/stream_news",
            "--summary", f"{out}/summary",
            "--state", f"{out}/state",
        ]
    )
    assert code == 0
    summary = spark.read.parquet(f"{out}/summary")
    assert summary.count() > 0
    assert summary.agg({"total_price_records": "sum"}).first()[0] > 0
