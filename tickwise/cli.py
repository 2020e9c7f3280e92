"""Command-line entry points for scheduled runs.

Each sub-command runs one job on the active (or a new) Spark session, so a
scheduler can call ``python -m tickwise <command> ...`` or submit this file
with the package shipped alongside, for example::

    spark-submit --py-files tickwise.zip tickwise/cli.py daily-summary \\
        --history-prices s3a://lake/prices/history/ --stream-prices s3a://lake/prices/live/ \\
        --history-news s3a://lake/headlines/history/ --stream-news s3a://lake/headlines/live/ \\
        --summary s3a://lake/daily_summary/ --search-endpoint http://search:9200 --search-index daily-summary

JDBC credentials are read from a properties file (``--jdbc-properties``),
never from the command line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from tickwise.session import build_session


def _layers(args):
    from tickwise.sources.lake import LakeLayers

    return LakeLayers(
        history_prices=args.history_prices,
        stream_prices=args.stream_prices,
        history_news=args.history_news,
        stream_news=args.stream_news,
    )


def _read_properties(path: str | None) -> dict:
    if not path:
        return {}
    props = {}
    with open(path, encoding="utf-8") as handle:
        for line in handle:
            line = line.strip()
            if line and not line.startswith("#") and "=" in line:
                key, value = line.split("=", 1)
                props[key.strip()] = value.strip()
    return props


def _daily_summary(spark: SparkSession, args) -> int:
    from tickwise.plans.daily_batch import SummarySinks, run_daily_summary

    sinks = SummarySinks(
        parquet_path=args.summary,
        jdbc_url=args.jdbc_url,
        jdbc_table=args.jdbc_table,
        jdbc_properties=_read_properties(args.jdbc_properties),
        search_endpoint=args.search_endpoint,
        search_index=args.search_index,
    )
    published = run_daily_summary(spark, _layers(args), sinks)
    if published is None:
        print("no price rows: nothing written")
    return 0


def _incremental(spark: SparkSession, args) -> int:
    from tickwise.plans.incremental import IncrementalSummary

    IncrementalSummary(spark, _layers(args), args.summary, args.state).run()
    return 0


def _backfill(spark: SparkSession, args) -> int:
    from tickwise.operators.backfill import backfill_news, backfill_prices
    from tickwise.sinks.lake import overwrite_parquet

    bars = spark.read.parquet(args.bars)
    as_of = dt.date.fromisoformat(args.as_of)
    assets = args.assets.split(",") if args.assets else None
    overwrite_parquet(backfill_prices(bars, as_of, args.days, assets), args.prices_out)
    overwrite_parquet(backfill_news(bars, as_of, args.days, assets, seed=args.seed), args.news_out)
    return 0


def _feeds(spark: SparkSession, args) -> int:
    from tickwise.operators.sentiment import Lexicon
    from tickwise.sources.topics import TopicSource
    from tickwise.streaming.ingest import run_feeds

    def topic(name_or_path: str) -> TopicSource:
        if args.bootstrap_servers:
            return TopicSource(
                topic=name_or_path,
                bootstrap_servers=args.bootstrap_servers,
                min_partitions=args.min_partitions,
            )
        return TopicSource(path=name_or_path, min_partitions=args.min_partitions)

    run_feeds(
        spark,
        topic(args.price_topic),
        topic(args.news_topic),
        Lexicon(spark.read.parquet(args.lexicon)),
        args.price_layer,
        args.news_layer,
        args.checkpoints,
        available_now=args.available_now,
        interval=args.interval,
    )
    return 0


def parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="tickwise", description=__doc__.split("\n\n")[0])
    commands = root.add_subparsers(dest="command", required=True)

    def layer_args(p):
        p.add_argument("--history-prices")
        p.add_argument("--stream-prices", nargs="*")
        p.add_argument("--history-news")
        p.add_argument("--stream-news", nargs="*")

    daily = commands.add_parser("daily-summary", help="rebuild and publish the daily summary")
    layer_args(daily)
    daily.add_argument("--summary", required=True, help="Parquet folder replaced by the summary")
    daily.add_argument("--jdbc-url")
    daily.add_argument("--jdbc-table", help="warehouse table that the summary replaces")
    daily.add_argument("--jdbc-properties", help="file of key=value JDBC properties")
    daily.add_argument("--search-endpoint")
    daily.add_argument("--search-index", help="alias of the index that the summary goes to")
    daily.set_defaults(run=_daily_summary)

    inc = commands.add_parser("incremental-summary", help="apply newly landed rows to the summary")
    layer_args(inc)
    inc.add_argument("--summary", required=True, help="day-partitioned summary table")
    inc.add_argument("--state", required=True, help="folder for checkpoints and partials")
    inc.set_defaults(run=_incremental)

    back = commands.add_parser("backfill", help="rebuild both history layers from daily bars")
    back.add_argument("--bars", required=True)
    back.add_argument("--as-of", required=True, help="cut-off date, yyyy-MM-dd (excluded)")
    back.add_argument("--days", type=int, default=90)
    back.add_argument("--assets", help="comma-separated symbols (default: all)")
    back.add_argument("--seed", type=int, default=0)
    back.add_argument("--prices-out", required=True)
    back.add_argument("--news-out", required=True)
    back.set_defaults(run=_backfill)

    feeds = commands.add_parser("feeds", help="land both topics in the stream layers")
    feeds.add_argument("--price-topic", required=True, help="Kafka topic, or archive folder")
    feeds.add_argument("--news-topic", required=True, help="Kafka topic, or archive folder")
    feeds.add_argument("--bootstrap-servers", help="Kafka brokers; omit to read archive folders")
    feeds.add_argument("--min-partitions", type=int)
    feeds.add_argument("--lexicon", required=True)
    feeds.add_argument("--price-layer", required=True)
    feeds.add_argument("--news-layer", required=True)
    feeds.add_argument("--checkpoints", required=True)
    feeds.add_argument("--available-now", action="store_true", help="drain what is there, then stop")
    feeds.add_argument("--interval", default="1 minute")
    feeds.set_defaults(run=_feeds)
    return root


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"tickwise-{args.command}")
    return args.run(spark, args)


if __name__ == "__main__":
    sys.exit(main())
