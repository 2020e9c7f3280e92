"""Ready-made jobs over a folder of tables.

Each function takes a session and a folder holding the pipeline's tables as
``<name>.parquet`` (the landed layers, the topic archives, the vendor polls,
the lexicon) and returns the job's result as a DataFrame.  Jobs that write
(landed layers, checkpoints, the warehouse, the index) write under a fresh
run folder inside the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import analytics, backfill, feeds, impact, monitoring, summary
from tickwise.operators.sentiment import Lexicon, fit_lexicon, score_headlines
from tickwise.plans.daily_batch import SummarySinks, compute_summary, run_daily_summary
from tickwise.schemas import DAILY_SUMMARY, STREAM_NEWS, STREAM_PRICES
from tickwise.session import ensure_utc, new_run_dir, spread
from tickwise.sinks.search import deliver_bulk, search_documents
from tickwise.sinks.topics import publish_messages
from tickwise.sources.lake import LakeLayers, read_layer
from tickwise.sources.topics import TopicSource, read_topic
from tickwise.sources.warehouse import read_warehouse_table
from tickwise.streaming.landing import read_landed

REPORT_ASSET = "QVX-USD"
BACKFILL_AS_OF = dt.date(2024, 4, 1)
SUMMARY_TABLE, SEARCH_INDEX = "daily_summary", "daily-summary"
FORECAST_SPLIT = dt.date(2024, 3, 1)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _messages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spread(read_topic(spark, _topic(folder, name)))


def _topic(folder: str, name: str, spark: SparkSession | None = None) -> TopicSource:
    """The archived topic ``<folder>/<name>.parquet``; with ``spark``, spread over its slots."""
    slots = spark.sparkContext.defaultParallelism if spark is not None else None
    return TopicSource(path=f"{folder.rstrip('/')}/{name}.parquet", min_partitions=slots)


def _local_path(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def _derby(run_dir: str) -> tuple[str, dict]:
    """An embedded Derby database inside the run folder, for a single machine."""
    url = f"jdbc:derby:{_local_path(run_dir)}/warehouse;create=true"
    return url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    result = compute_summary(spark, LakeLayers.in_folder(folder))
    if result is None:
        raise RuntimeError(f"no price layer in {folder}")
    return result


# --- the daily summary and its sinks -----------------------------------------


def daily_summary_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship job: rebuild the summary and publish it to all three sinks."""
    run_dir = new_run_dir(spark, "daily_summary")
    url, props = _derby(run_dir)
    sinks = SummarySinks(
        parquet_path=f"{run_dir}/summary",
        jdbc_url=url,
        jdbc_table=SUMMARY_TABLE,
        jdbc_properties=props,
        search_endpoint=f"file://{_local_path(run_dir)}/search",
        search_index=SEARCH_INDEX,
    )
    published = run_daily_summary(spark, LakeLayers.in_folder(folder), sinks)
    if published is None:
        return spark.createDataFrame([], DAILY_SUMMARY)
    return published


def summary_without_news(spark: SparkSession, folder: str) -> DataFrame:
    """The summary when no news layer exists: sentiment 0.0, news count 0."""
    ensure_utc(spark)
    folder = folder.rstrip("/")
    layers = LakeLayers(
        history_prices=f"{folder}/history_prices.parquet",
        stream_prices=f"{folder}/stream_prices.parquet",
    )
    run_dir = new_run_dir(spark, "summary_without_news")
    url, props = _derby(run_dir)
    sinks = SummarySinks(parquet_path=f"{run_dir}/summary", jdbc_url=url, jdbc_table=SUMMARY_TABLE, jdbc_properties=props)
    published = run_daily_summary(spark, layers, sinks)
    if published is None:
        return spark.createDataFrame([], DAILY_SUMMARY)
    return published


def summary_search_documents(spark: SparkSession, folder: str, index: str = SEARCH_INDEX) -> DataFrame:
    """The bulk action and document lines of every summary row."""
    return search_documents(_summary(spark, folder), index)


def summary_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the summary's documents in bounded batches; one row per request.

    The endpoint here is a folder (``file://``) standing in for the search
    engine; pass an ``http`` endpoint to :func:`deliver_bulk` in production.
    """
    run_dir = new_run_dir(spark, "summary_search_index")
    documents = search_documents(_summary(spark, folder), SEARCH_INDEX)
    delivered = deliver_bulk(documents, f"file://{_local_path(run_dir)}/search", max_documents=500)
    delivered.write.parquet(f"{run_dir}/deliveries")
    return spark.read.parquet(f"{run_dir}/deliveries")


def asset_corr_report(spark: SparkSession, folder: str, asset: str = REPORT_ASSET) -> DataFrame:
    """One asset's daily report, read back from the published warehouse table."""
    run_dir = new_run_dir(spark, "asset_corr_report")
    url, props = _derby(run_dir)
    sinks = SummarySinks(parquet_path=f"{run_dir}/summary", jdbc_url=url, jdbc_table=SUMMARY_TABLE, jdbc_properties=props)
    if run_daily_summary(spark, LakeLayers.in_folder(folder), sinks) is None:
        raise RuntimeError(f"no price rows in {folder}")
    warehouse = read_warehouse_table(spark, url, sinks.jdbc_table, props, split_by="execution_date")
    return analytics.asset_report(warehouse, asset)


# --- analytics on the summary ---------------------------------------------------


def rolling_price_sentiment_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row rolling price/sentiment correlation for every asset."""
    return analytics.rolling_correlation(_summary(spark, folder))


def cross_asset_correlation(
    spark: SparkSession, folder: str, metric: str = "avg_price", assets: Sequence[str] | None = None
) -> DataFrame:
    """Correlation of a daily metric for every pair of ``assets`` (default: of all)."""
    return analytics.cross_asset_correlation(_summary(spark, folder), metric, assets)


def sentiment_by_asset_period(spark: SparkSession, folder: str, period: str = "week") -> DataFrame:
    """Mean daily sentiment and news total per asset and week (or month)."""
    return analytics.sentiment_by_period(_summary(spark, folder), period)


def daily_market_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPI tiles across all assets."""
    return analytics.daily_kpis(_summary(spark, folder))


def price_sentiment_trend(spark: SparkSession, folder: str, asset: str = REPORT_ASSET) -> DataFrame:
    """One asset's daily price and sentiment, newest first."""
    return analytics.price_sentiment_trend(_summary(spark, folder), asset)


def asset_price_pivot(
    spark: SparkSession, folder: str, assets: Sequence[str] = ("AUX=F", "OLX=F", "QVX-USD")
) -> DataFrame:
    """Daily average price with one column for each of ``assets``."""
    return analytics.asset_pivot(_summary(spark, folder), "avg_price", list(assets))


def _warehouse_summary(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The daily summary, published and read back from the warehouse table."""
    run_dir = new_run_dir(spark, job)
    url, props = _derby(run_dir)
    sinks = SummarySinks(parquet_path=f"{run_dir}/summary", jdbc_url=url, jdbc_table=SUMMARY_TABLE, jdbc_properties=props)
    if run_daily_summary(spark, LakeLayers.in_folder(folder), sinks) is None:
        return spark.createDataFrame([], DAILY_SUMMARY)
    return read_warehouse_table(spark, url, sinks.jdbc_table, props, split_by="execution_date")


def sentiment_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether sentiment runs ahead of price changes or follows them, per asset and lag."""
    return analytics.sentiment_lead_lag(_warehouse_summary(spark, folder, "sentiment_lead_lag"))


def sentiment_strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Holding each asset only after good news, against holding it throughout."""
    return analytics.sentiment_backtest(_warehouse_summary(spark, folder, "sentiment_strategy_backtest"))


def price_direction_forecast(spark: SparkSession, folder: str, split: dt.date | str = FORECAST_SPLIT) -> DataFrame:
    """How likely each asset's price was to rise next, on every day from ``split`` on.

    The model learns from earlier days, is saved, and forecasts as loaded.
    """
    from pyspark.ml import PipelineModel

    from tickwise.operators.forecast import direction_signals, fit_direction, forecast_direction

    run_dir = new_run_dir(spark, "price_direction_forecast")
    direction_signals(_summary(spark, folder)).write.parquet(f"{run_dir}/signals")
    signals = spark.read.parquet(f"{run_dir}/signals")
    fit_direction(signals, split).write().save(f"{run_dir}/model")
    return forecast_direction(signals, PipelineModel.load(f"{run_dir}/model"), split)


def headline_price_impact(spark: SparkSession, folder: str, horizon_hours: float = 24) -> DataFrame:
    """How far each asset's price moved in the day after every landed headline."""
    return impact.headline_impact(_table(spark, folder, "stream_news"), _table(spark, folder, "stream_prices"), horizon_hours)


def headline_word_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per headline word, how prices changed in the day after."""
    return impact.word_impact(headline_price_impact(spark, folder))


def price_candles(spark: SparkSession, folder: str, minutes: int = 60) -> DataFrame:
    """Open, high, low and close of every asset per hour."""
    return impact.price_candles(_table(spark, folder, "stream_prices"), minutes)


# --- news quality ----------------------------------------------------------------


def daily_sentiment_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sentiment counting each distinct headline once."""
    news = summary.union_layers(
        read_layer(spark, f"{folder}/history_news.parquet"),
        read_layer(spark, f"{folder}/stream_news.parquet"),
    )
    return summary.daily_sentiment_distinct(news)


def layer_overlap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days and assets priced by both the history and the stream layer."""
    return summary.layer_overlap(
        _table(spark, folder, "history_prices"), _table(spark, folder, "stream_prices")
    )


def approx_daily_distinct_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sightings and estimated distinct headlines per day and asset."""
    return monitoring.approx_distinct_headlines(_table(spark, folder, "stream_news"))


def headline_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed headline rescored with the lexicon, beside its old score."""
    news = spread(_table(spark, folder, "stream_news")).withColumn(
        "landed_polarity", F.col("sentiment_polarity").cast("double")
    )
    lexicon = Lexicon(_table(spark, folder, "sentiment_lexicon"))
    scored = score_headlines(news.drop("sentiment_polarity"), lexicon)
    return scored.select("asset", "title", "timestamp", "sentiment_polarity", "landed_polarity")


def sentiment_lexicon_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-term polarity learned from landed headlines and their old scores."""
    lexicon = Lexicon(_table(spark, folder, "sentiment_lexicon"))
    return fit_lexicon(_table(spark, folder, "stream_news"), lexicon)


# --- topics ---------------------------------------------------------------------


def headline_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct headlines on the topic with sighting counts and arrival span."""
    messages = _messages(spark, folder, "headline_messages")
    return monitoring.headline_sightings(feeds.decode_news(messages, keep=["arrived_at"]))


def late_arrival_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days and assets whose price messages arrived after the day ended."""
    ensure_utc(spark)
    messages = _messages(spark, folder, "quote_messages")
    return monitoring.late_arrivals(feeds.decode_prices(messages, keep=["arrived_at"]))


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Price messages with their validation status; good ones land, bad ones go aside."""
    from tickwise.plans.quarantine import run_quarantine

    ensure_utc(spark)
    run_dir = new_run_dir(spark, "message_quarantine")
    return run_quarantine(
        spark,
        _topic(folder, "quote_messages", spark),
        f"{run_dir}/stream_prices",
        f"{run_dir}/quarantine",
        f"{run_dir}/checkpoint",
    )


def symbol_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols landed in more than one letter case, with rows per spelling and layer."""
    return monitoring.symbol_case_variants(
        _table(spark, folder, "history_prices"), _table(spark, folder, "stream_prices")
    )


def quarantine_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of price messages per validation status and asset."""
    checked = feeds.quarantine_status(_messages(spark, folder, "quote_messages"))
    return monitoring.quarantine_counts(checked)


# --- vendor polls ----------------------------------------------------------------


def quote_price_source(spark: SparkSession, folder: str) -> DataFrame:
    """The price the fallback rule picks for each quote poll, and its source."""
    resolved = feeds.resolve_quote(_table(spark, folder, "quote_snapshots"))
    return resolved.select("snapshot_id", "asset", "chosen_price", "source", "usable")


def quote_poll_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Price ticks from quote polls, published to a price topic."""
    ensure_utc(spark)
    run_dir = new_run_dir(spark, "quote_poll_publish")
    ticks = feeds.quote_ticks(_table(spark, folder, "quote_snapshots"))
    ticks.write.parquet(f"{run_dir}/ticks")
    landed = spark.read.parquet(f"{run_dir}/ticks")
    publish_messages(landed, TopicSource(path=f"{run_dir}/price_topic"))
    return landed


def news_poll_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Headline messages from headline polls, published to a headline topic."""
    ensure_utc(spark)
    run_dir = new_run_dir(spark, "news_poll_publish")
    rows = feeds.normalize_headlines(_table(spark, folder, "feed_responses"))
    rows.write.parquet(f"{run_dir}/headlines")
    landed = spark.read.parquet(f"{run_dir}/headlines")
    publish_messages(landed, TopicSource(path=f"{run_dir}/headline_topic"))
    return landed


# --- backfill --------------------------------------------------------------------


def daily_bar_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return and implied sentiment for every usable daily bar."""
    return backfill.bar_returns(_table(spark, folder, "daily_bars"))


def price_history_backfill(
    spark: SparkSession,
    folder: str,
    as_of: dt.date | str = BACKFILL_AS_OF,
    days: int = backfill.LOOKBACK_DAYS,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild the history price layer from the ``days`` of bars before ``as_of``."""
    run_dir = new_run_dir(spark, "price_history_backfill")
    rows = backfill.backfill_prices(_table(spark, folder, "daily_bars"), as_of, days, assets)
    rows.write.mode("overwrite").parquet(f"{run_dir}/history_prices")
    return spark.read.parquet(f"{run_dir}/history_prices")


def news_history_backfill(
    spark: SparkSession,
    folder: str,
    as_of: dt.date | str = BACKFILL_AS_OF,
    days: int = backfill.LOOKBACK_DAYS,
    assets: Sequence[str] | None = None,
    seed: int = 0,
    template: str = backfill.REPORT_TEMPLATE,
    publisher: str = backfill.REPORT_PUBLISHER,
) -> DataFrame:
    """Rebuild the history news layer from the ``days`` of bars before ``as_of``.

    ``{asset}`` in ``template`` becomes the symbol; ``seed`` fixes the noise of the scores.
    """
    run_dir = new_run_dir(spark, "news_history_backfill")
    bars = _table(spark, folder, "daily_bars")
    rows = backfill.backfill_news(bars, as_of, days, assets, seed, template, publisher)
    rows.write.mode("overwrite").parquet(f"{run_dir}/history_news")
    return spark.read.parquet(f"{run_dir}/history_news")


def price_gap_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor closes for the asset-days that no landed layer prices, appended to the history layer."""
    from tickwise.plans.gaps import fill_price_gaps

    run_dir = new_run_dir(spark, "price_gap_backfill")
    history, stream = f"{folder}/history_prices.parquet", f"{folder}/stream_prices.parquet"
    return fill_price_gaps(spark, _table(spark, folder, "daily_bars"), history, stream, f"{run_dir}/history_prices", "gaps-0")


def stream_layer_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Both stream layers rewritten by event day; rows and files of each day."""
    from tickwise.plans.compaction import compact_layer

    run_dir = new_run_dir(spark, "stream_layer_compaction")
    found = []
    for layer, table in (("prices", "stream_prices"), ("news", "stream_news")):
        days = compact_layer(spark, f"{folder}/{table}.parquet", f"{run_dir}/{table}")
        found.append(days.select(F.lit(layer).alias("layer"), "*"))
    return found[0].union(found[1])


# --- streaming ------------------------------------------------------------------


def _lexicon(spark: SparkSession, folder: str) -> Lexicon:
    return Lexicon(_table(spark, folder, "sentiment_lexicon"))


def live_price_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the price topic in a stream price layer; returns the layer."""
    from tickwise.streaming.ingest import start_price_ingest

    ensure_utc(spark)
    run_dir = new_run_dir(spark, "live_price_ingest")
    query = start_price_ingest(
        spark, _topic(folder, "quote_messages", spark), f"{run_dir}/stream_prices", f"{run_dir}/checkpoint"
    )
    query.awaitTermination()
    return read_landed(spark, f"{run_dir}/stream_prices", STREAM_PRICES)


def live_news_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the headline topic, scored, in a stream news layer; returns the layer."""
    from tickwise.streaming.ingest import start_news_ingest

    ensure_utc(spark)
    run_dir = new_run_dir(spark, "live_news_ingest")
    query = start_news_ingest(
        spark,
        _topic(folder, "headline_messages", spark),
        _lexicon(spark, folder),
        f"{run_dir}/stream_news",
        f"{run_dir}/checkpoint",
    )
    query.awaitTermination()
    return read_landed(spark, f"{run_dir}/stream_news", STREAM_NEWS)


def live_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds side by side, run twice from their checkpoints; landed vs sent.

    The second run finds every message already landed and adds nothing.
    """
    from tickwise.streaming.ingest import run_feeds

    ensure_utc(spark)
    run_dir = new_run_dir(spark, "live_ingest_restart")
    prices, news = _topic(folder, "quote_messages", spark), _topic(folder, "headline_messages", spark)
    lexicon = _lexicon(spark, folder)
    layers = {"prices": f"{run_dir}/stream_prices", "news": f"{run_dir}/stream_news"}
    for _ in range(2):
        run_feeds(spark, prices, news, lexicon, layers["prices"], layers["news"], f"{run_dir}/checkpoints")
    counts = []
    for feed, topic, schema in (("prices", prices, STREAM_PRICES), ("news", news, STREAM_NEWS)):
        sent = read_topic(spark, topic).agg(F.count(F.lit(1)).alias("messages"))
        landed = read_landed(spark, layers[feed], schema).agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count(F.when(F.col("asset").isNull(), 1)).alias("null_asset_rows"),
        )
        counts.append(sent.crossJoin(landed).select(F.lit(feed).alias("feed"), "*"))
    return counts[0].unionByName(counts[1])


def backlog_catch_up(spark: SparkSession, folder: str, max_messages: int = 100_000) -> DataFrame:
    """Both topics worked off in batches of limited size; what the ledger tells per partition."""
    from tickwise.streaming.catch_up import catch_up

    ensure_utc(spark)
    run_dir = new_run_dir(spark, "backlog_catch_up")
    return catch_up(
        spark,
        _topic(folder, "quote_messages", spark),
        _topic(folder, "headline_messages", spark),
        _lexicon(spark, folder),
        f"{run_dir}/stream_prices",
        f"{run_dir}/stream_news",
        f"{run_dir}/ledger",
        f"{run_dir}/checkpoints",
        max_messages,
    )


def live_daily_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day price statistics kept current from the price topic."""
    from tickwise.streaming.ingest import DAY_KEYS, start_daily_price_stats
    from tickwise.streaming.keyed_table import KeyedTable

    ensure_utc(spark)
    run_dir = new_run_dir(spark, "live_daily_price_stats")
    table = KeyedTable(f"{run_dir}/table", DAY_KEYS)
    start_daily_price_stats(spark, _topic(folder, "quote_messages", spark), table, f"{run_dir}/checkpoint").awaitTermination()
    return table.read(spark)


def live_quote_board(spark: SparkSession, folder: str) -> DataFrame:
    """Every asset's latest price from the price topic, and its move since the last vendor close."""
    from tickwise.streaming.keyed_table import KeyedTable
    from tickwise.streaming.quote_board import BOARD_KEYS, start_quote_board, with_previous_close

    ensure_utc(spark)
    run_dir = new_run_dir(spark, "live_quote_board")
    table = KeyedTable(f"{run_dir}/table", BOARD_KEYS)
    start_quote_board(spark, _topic(folder, "quote_messages", spark), table, f"{run_dir}/checkpoint").awaitTermination()
    return with_previous_close(table.read(spark), _table(spark, folder, "daily_bars"))


def live_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day lexicon sentiment kept current from the headline topic."""
    from tickwise.streaming.ingest import DAY_KEYS, start_daily_sentiment
    from tickwise.streaming.keyed_table import KeyedTable

    ensure_utc(spark)
    run_dir = new_run_dir(spark, "live_daily_sentiment")
    table = KeyedTable(f"{run_dir}/table", DAY_KEYS)
    start_daily_sentiment(
        spark, _topic(folder, "headline_messages", spark), _lexicon(spark, folder), table, f"{run_dir}/checkpoint"
    ).awaitTermination()
    return table.read(spark)


def live_headline_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct headline landed once from the headline topic."""
    from tickwise.streaming.ingest import start_headline_dedup

    ensure_utc(spark)
    run_dir = new_run_dir(spark, "live_headline_dedup")
    start_headline_dedup(
        spark,
        _topic(folder, "headline_messages", spark),
        _lexicon(spark, folder),
        f"{run_dir}/stream_news",
        f"{run_dir}/checkpoint",
    ).awaitTermination()
    return read_landed(spark, f"{run_dir}/stream_news", STREAM_NEWS)


def incremental_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary maintained incrementally, after applying all landed rows."""
    from tickwise.plans.incremental import IncrementalSummary

    run_dir = new_run_dir(spark, "incremental_daily_summary")
    job = IncrementalSummary(spark, LakeLayers.in_folder(folder), f"{run_dir}/summary", f"{run_dir}/state")
    return job.run()


def end_to_end_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Land both topics, rebuild and publish the summary, add rolling correlation."""
    from tickwise.plans.refresh import run_daily_refresh

    ensure_utc(spark)
    run_dir = new_run_dir(spark, "end_to_end_daily_refresh")
    url, props = _derby(run_dir)
    sinks = SummarySinks(
        parquet_path=f"{run_dir}/summary",
        jdbc_url=url,
        jdbc_table=SUMMARY_TABLE,
        jdbc_properties=props,
        search_endpoint=f"file://{_local_path(run_dir)}/search",
        search_index=SEARCH_INDEX,
    )
    return run_daily_refresh(
        spark,
        _topic(folder, "quote_messages", spark),
        _topic(folder, "headline_messages", spark),
        _lexicon(spark, folder),
        LakeLayers.in_folder(folder),
        f"{run_dir}/lake",
        f"{run_dir}/checkpoints",
        sinks,
    )
