"""Streaming jobs: exactly-once landing across restarts, and stream == batch."""

import datetime as dt
import os
import shutil
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.feeds import decode_news, decode_prices
from tickwise.operators.monitoring import headline_sightings
from tickwise.operators.sentiment import Lexicon, score_headlines
from tickwise.plans.compaction import compact_layer
from tickwise.plans.quarantine import run_quarantine
from tickwise.sources.lake import read_layer
from tickwise.sources.topics import TopicSource, read_topic, read_topic_stream
from tickwise.streaming.ingest import (
    DAY_KEYS,
    run_feeds,
    start_daily_price_stats,
    start_daily_sentiment,
    start_headline_dedup,
    start_news_ingest,
    start_price_ingest,
)
from tickwise.streaming.keyed_table import KeyedTable
from tickwise.streaming.landing import land_batch, land_by_day, read_days
from tickwise.functions.timefmt import event_date


def _split(source_file, folder, parts):
    """Write the rows of ``source_file`` as ``parts`` files; return their paths in order."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(source_file)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def _deliver(paths, upto):
    for path, rows in paths[:upto]:
        if not os.path.exists(path):
            pq.write_table(rows, path)


@pytest.fixture()
def run_dir(scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(path)
    return path


def _bag(df):
    return sorted((tuple((v is None, str(v)) for v in r) for r in df.collect()))


def test_feeds_land_every_message_once_across_restarts(spark, data_dir, run_dir):
    tables = f"{data_dir}/sf0.001"
    prices = _split(f"{tables}/quote_messages.parquet", f"{run_dir}/prices_topic", 3)
    news = _split(f"{tables}/headline_messages.parquet", f"{run_dir}/news_topic", 3)
    lexicon = Lexicon(spark.read.parquet(f"{tables}/sentiment_lexicon.parquet"))
    price_topic = TopicSource(path=f"{run_dir}/prices_topic")
    news_topic = TopicSource(path=f"{run_dir}/news_topic")
    layers = (f"{run_dir}/stream_prices", f"{run_dir}/stream_news")
    for upto in (1, 2, 3, 3):
        _deliver(prices, upto)
        _deliver(news, upto)
        run_feeds(spark, price_topic, news_topic, lexicon, *layers, f"{run_dir}/checkpoints")

    landed_prices = read_layer(spark, layers[0])
    landed_news = read_layer(spark, layers[1])
    batch_prices = decode_prices(spark.read.parquet(f"{tables}/quote_messages.parquet"))
    batch_news = score_headlines(decode_news(spark.read.parquet(f"{tables}/headline_messages.parquet")), lexicon)
    assert landed_prices.count() == 1600
    assert _bag(landed_prices) == _bag(batch_prices)
    assert _bag(landed_news) == _bag(batch_news)
    bounds = landed_news.agg(F.min("sentiment_polarity"), F.max("sentiment_polarity")).first()
    assert -1.0 <= bounds[0] <= bounds[1] <= 1.0


def test_live_daily_tables_equal_batch_aggregates(spark, data_dir, run_dir):
    tables = f"{data_dir}/odd"
    prices = _split(f"{tables}/quote_messages.parquet", f"{run_dir}/prices_topic", 2)
    news = _split(f"{tables}/headline_messages.parquet", f"{run_dir}/news_topic", 2)
    lexicon = Lexicon(spark.read.parquet(f"{tables}/sentiment_lexicon.parquet"))
    price_table = KeyedTable(f"{run_dir}/price_stats", DAY_KEYS)
    news_table = KeyedTable(f"{run_dir}/sentiment", DAY_KEYS)
    for upto in (1, 2, 2):
        _deliver(prices, upto)
        _deliver(news, upto)
        start_daily_price_stats(
            spark, TopicSource(path=f"{run_dir}/prices_topic"), price_table, f"{run_dir}/ck-prices"
        ).awaitTermination()
        start_daily_sentiment(
            spark, TopicSource(path=f"{run_dir}/news_topic"), lexicon, news_table, f"{run_dir}/ck-news"
        ).awaitTermination()

    decoded = decode_prices(spark.read.parquet(f"{tables}/quote_messages.parquet"))
    expected = decoded.groupBy(event_date("timestamp").alias("execution_date"), "asset").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("price").alias("total_price_records"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    got = price_table.read(spark)
    assert got.count() == expected.count()
    joined = got.join(expected, on=[got[k].eqNullSafe(expected[k]) for k in DAY_KEYS])
    assert joined.count() == expected.count()
    for col in ("messages", "total_price_records", "min_price", "max_price"):
        assert joined.where(~got[col].eqNullSafe(expected[col])).count() == 0
    assert joined.where(F.abs(got["avg_price"] - expected["avg_price"]) > 1e-6).count() == 0

    scored = score_headlines(decode_news(spark.read.parquet(f"{tables}/headline_messages.parquet")), lexicon)
    sentiment = scored.groupBy(event_date("timestamp").alias("execution_date"), "asset").agg(
        F.count(F.lit(1)).alias("total_news_records")
    )
    got_news = news_table.read(spark)
    assert got_news.count() == sentiment.count()
    assert got_news.agg(F.sum("total_news_records")).first()[0] == 6500


def test_headline_dedup_lands_each_headline_once(spark, data_dir, run_dir):
    tables = f"{data_dir}/sf0.001"
    news = _split(f"{tables}/headline_messages.parquet", f"{run_dir}/news_topic", 3)
    lexicon = Lexicon(spark.read.parquet(f"{tables}/sentiment_lexicon.parquet"))
    for upto in (1, 3, 3):
        _deliver(news, upto)
        start_headline_dedup(
            spark, TopicSource(path=f"{run_dir}/news_topic"), lexicon, f"{run_dir}/dedup", f"{run_dir}/ck"
        ).awaitTermination()
    landed = spark.read.parquet(f"{run_dir}/dedup")
    keys = ["asset", "title", "publisher", "timestamp"]
    sightings = headline_sightings(
        decode_news(read_topic(spark, TopicSource(path=f"{tables}", glob="headline_messages.parquet")), keep=["arrived_at"])
    )
    assert landed.count() == landed.select(keys).distinct().count()
    assert _bag(landed.select(keys)) == _bag(sightings.select(keys))


def test_days_of_a_layer_are_found_and_replays_replace_themselves(spark, run_dir):
    schema = "title string, event_day date"
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    layer, kept = f"{run_dir}/by-day", T.StructType([T.StructField("title", T.StringType())])
    assert read_days(spark, layer, kept, [first, None], but="x").count() == 0
    rows = spark.createDataFrame([("a", first), ("b", second), ("c", None)], schema)
    for _ in range(2):
        land_by_day(rows, layer, "one-0")
    land_by_day(spark.createDataFrame([("d", first)], schema), layer, "one-1")
    found = {days: sorted(r.title for r in read_days(spark, layer, kept, days, but="one-2").collect()) for days in ((first,), (None, second), ())}
    assert found == {(first,): ["a", "d"], (None, second): ["b", "c"], (): []}
    assert [r.title for r in read_days(spark, layer, kept, [first], but="one-0").collect()] == ["d"]
    with pytest.raises(ValueError, match="event day"):
        compact_layer(spark, layer)


def test_keyed_table_latest_row_and_compaction(spark, run_dir):
    table = KeyedTable(f"{run_dir}/keyed", ["k"])
    schema = "k string, v long"
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    table.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    before = sorted((r.k or "", r.v) for r in table.read(spark).collect())
    assert before == [("", 1), ("a", 2), ("b", 1)]
    assert table.compact(spark) is True
    assert table.compact(spark) is False
    table.write_batch(spark.createDataFrame([("b", 5)], schema), 2)
    after = sorted((r.k or "", r.v) for r in table.read(spark).collect())
    assert after == [("", 1), ("a", 2), ("b", 5)]


def test_quarantine_routes_each_message_once(spark, data_dir, run_dir):
    tables = f"{data_dir}/odd"
    parts = _split(f"{tables}/quote_messages.parquet", f"{run_dir}/topic", 2)
    topic = TopicSource(path=f"{run_dir}/topic")
    args = (f"{run_dir}/layer", f"{run_dir}/quarantine", f"{run_dir}/ck")
    for upto in (1, 2, 2):
        _deliver(parts, upto)
        checked = run_quarantine(spark, topic, *args)
    assert checked.count() == 16000
    assert checked.select("kafka_partition", "msg_offset").distinct().count() == 16000
    ok = checked.where("status = 'ok'").count()
    assert spark.read.parquet(f"{run_dir}/layer").count() == ok
    assert spark.read.parquet(f"{run_dir}/quarantine").where("status <> 'ok'").count() == 16000 - ok


def test_feeds_stop_together_when_one_fails(spark, data_dir, run_dir):
    tables = f"{data_dir}/sf0.001"
    os.makedirs(f"{run_dir}/prices_topic")
    with open(f"{run_dir}/prices_topic/part-000.parquet", "wb") as out:
        out.write(b"not parquet at all")  # made-up corrupted file for the test
    news = _split(f"{tables}/headline_messages.parquet", f"{run_dir}/news_topic", 1)
    _deliver(news, 1)
    lexicon = Lexicon(spark.read.parquet(f"{tables}/sentiment_lexicon.parquet"))
    with pytest.raises(RuntimeError, match="failed"):
        run_feeds(
            spark,
            TopicSource(path=f"{run_dir}/prices_topic"),
            TopicSource(path=f"{run_dir}/news_topic", max_files_per_trigger=1),
            lexicon,
            f"{run_dir}/stream_prices",
            f"{run_dir}/stream_news",
            f"{run_dir}/checkpoints",
            available_now=False,
            interval="1 second",
        )
    assert not [q for q in spark.streams.active]


def test_growing_lexicon_keeps_scores_and_rows(spark, data_dir, run_dir):
    tables = f"{data_dir}/sf0.001"
    news = _split(f"{tables}/headline_messages.parquet", f"{run_dir}/news_topic", 2)
    terms = spark.read.parquet(f"{tables}/sentiment_lexicon.parquet")
    small = Lexicon(terms)
    more = spark.range(1100).selectExpr("concat('zzunused', id) AS term", "0.5D AS polarity", "false AS is_negator")
    large = Lexicon(terms.unionByName(more))
    for upto, lexicon in ((1, small), (2, large)):
        _deliver(news, upto)
        topic = TopicSource(path=f"{run_dir}/news_topic")
        start_news_ingest(spark, topic, lexicon, f"{run_dir}/layer", f"{run_dir}/ck").awaitTermination()
    expected = score_headlines(decode_news(spark.read.parquet(f"{tables}/headline_messages.parquet")), small)
    landed = read_layer(spark, f"{run_dir}/layer")
    assert landed.columns == expected.columns
    assert landed.count() == 650
    rounded = F.round("sentiment_polarity", 9).alias("score")
    assert _bag(landed.select("asset", "title", "timestamp", rounded)) == _bag(expected.select("asset", "title", "timestamp", rounded))


def test_replayed_batch_lands_once_beside_other_writers(spark, data_dir, run_dir):
    tables = f"{data_dir}/sf0.001"
    topic = TopicSource(path=tables, glob="quote_messages.parquet")
    layer = f"{run_dir}/layer"
    start_price_ingest(spark, topic, layer, f"{run_dir}/ck").awaitTermination()
    # Without its commit, the batch counts as unfinished and is replayed.
    shutil.copytree(f"{run_dir}/ck", f"{run_dir}/ck-replayed", ignore=shutil.ignore_patterns("commits"))
    start_price_ingest(spark, topic, layer, f"{run_dir}/ck-replayed").awaitTermination()
    assert read_layer(spark, layer).count() == 1600
    checked = run_quarantine(spark, topic, layer, f"{run_dir}/quarantine", f"{run_dir}/ck-quarantine")
    assert read_layer(spark, layer).count() == 1600 + checked.where("status = 'ok'").count()


def test_archive_is_spread_only_when_it_has_too_few_parts(spark, data_dir, run_dir):
    _deliver(_split(f"{data_dir}/sf0.001/quote_messages.parquet", f"{run_dir}/topic", 6), 6)
    spark.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))  # a part for each file
    try:
        for wanted, parts in ((3, 6), (8, 8)):
            seen = []
            stream = read_topic_stream(spark, TopicSource(path=f"{run_dir}/topic", min_partitions=wanted))
            query = stream.writeStream.foreachBatch(lambda batch, _: seen.append(batch.rdd.getNumPartitions()))
            query.option("checkpointLocation", f"{run_dir}/ck-{wanted}").trigger(availableNow=True).start().awaitTermination()
            assert seen == [parts]
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_layer_with_a_sink_log_is_refused(spark, run_dir):
    os.makedirs(f"{run_dir}/layer/_spark_metadata")
    with pytest.raises(ValueError, match="new folder"):
        land_batch(spark.range(1), f"{run_dir}/layer", "writer-0")


def test_feeds_run_again_after_a_failure(spark, data_dir, run_dir):
    tables = f"{data_dir}/sf0.001"
    os.makedirs(f"{run_dir}/bad_topic")
    with open(f"{run_dir}/bad_topic/part-000.parquet", "wb") as out:
        out.write(b"not parquet at all")  # made-up corrupted file for the test
    lexicon = Lexicon(spark.read.parquet(f"{tables}/sentiment_lexicon.parquet"))
    good_news = TopicSource(path=tables, glob="headline_messages.parquet")
    with pytest.raises(RuntimeError):
        run_feeds(spark, TopicSource(path=f"{run_dir}/bad_topic"), good_news, lexicon,
                  f"{run_dir}/p1", f"{run_dir}/n1", f"{run_dir}/ck1")
    run_feeds(spark, TopicSource(path=tables, glob="quote_messages.parquet"), good_news, lexicon,
              f"{run_dir}/p2", f"{run_dir}/n2", f"{run_dir}/ck2")
    assert spark.read.parquet(f"{run_dir}/p2").count() == 1600


def test_quarantine_jobs_share_a_table(spark, data_dir, run_dir):
    topic = TopicSource(path=f"{data_dir}/sf0.001", glob="quote_messages.parquet")
    for job in ("one", "two"):
        checked = run_quarantine(spark, topic, f"{run_dir}/layer", f"{run_dir}/quarantine", f"{run_dir}/ck-{job}")
    assert checked.count() == 2 * read_topic(spark, topic).count()


def test_stream_takes_its_own_snapshots(spark, run_dir):
    table = KeyedTable(f"{run_dir}/keyed", ["k"], snapshot_every=3)
    for epoch in range(8):
        table.write_batch(spark.createDataFrame([(epoch % 2, epoch), (10 + epoch, epoch)], "k int, v int"), epoch)
    assert os.path.exists(f"{run_dir}/keyed/epoch=5/kind=snapshot")
    read = table.read(spark, before_epoch=7)
    assert {r.k: r.v for r in read.collect()} == {0: 6, 1: 5, **{10 + k: k for k in range(7)}}
    assert all("epoch=5/kind=snapshot" in x or "epoch=6/kind=batch" in x for x in read.inputFiles())
    assert {r.k: r.v for r in table.read(spark).collect()} == {0: 6, 1: 7, **{10 + k: k for k in range(8)}}
