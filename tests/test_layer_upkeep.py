"""Compacting layers, working off a backlog and filling gaps, with failures in between."""

import datetime as dt
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwise.operators.feeds import decode_prices
from tickwise.plans import compaction
from tickwise.plans.compaction import compact_layer
from tickwise.plans.gaps import fill_price_gaps
from tickwise.schemas import STREAM_PRICES, TOPIC_ENVELOPE
from tickwise.sources.compacted import read_compacted, read_manifest
from tickwise.sources.lake import read_layer
from tickwise.sources.topics import TopicSource
from tickwise.streaming import catch_up as backlog
from tickwise.streaming.catch_up import LEDGER, start_catch_up
from tickwise.streaming.ingest import price_rows, start_price_ingest
from tickwise.streaming.landing import read_landed


@pytest.fixture()
def run_dir(scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(path)
    return path


def bag(rows):
    return sorted(str(tuple(x)) for x in rows.collect())


def deliver(data_dir, folder, number, rows=slice(0, 600)):
    """Put a stretch of the price topic into an archive as one more file."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(f"{data_dir}/sf0.001/quote_messages.parquet")
    pq.write_table(table.slice(rows.start, rows.stop - rows.start), f"{folder}/part-{number}.parquet")


def test_compaction_keeps_every_row_while_a_feed_goes_on(spark, data_dir, run_dir, monkeypatch):
    topic, layer = f"{run_dir}/topic", f"{run_dir}/layer"

    def land():
        start_price_ingest(spark, TopicSource(path=topic), layer, f"{run_dir}/checkpoint").awaitTermination()
        return bag(read_landed(spark, layer, STREAM_PRICES))

    deliver(data_dir, topic, 0)
    first = land()
    days = compact_layer(spark, layer)
    assert days.agg(F.sum("row_count"), F.max("files")).first() == (600, 1)
    assert bag(read_layer(spark, layer).select(*STREAM_PRICES.names)) == first

    deliver(data_dir, topic, 1, slice(600, 700))
    second = land()
    assert bag(read_layer(spark, layer).select(*STREAM_PRICES.names)) == second and len(second) == 700

    # A run that loses a row must not replace anything.
    before = read_manifest(spark, f"{layer}/_days")
    honest = compaction._day_totals
    monkeypatch.setattr(compaction, "_day_totals", lambda rows, columns: {d: (n - ("run=" in rows.inputFiles()[0]), f, h) for d, (n, f, h) in honest(rows, columns).items()})
    with pytest.raises(RuntimeError, match="stays as it was"):
        compact_layer(spark, layer)
    monkeypatch.setattr(compaction, "_day_totals", honest)
    assert read_manifest(spark, f"{layer}/_days") == before
    assert bag(read_layer(spark, layer).select(*STREAM_PRICES.names)) == second

    compact_layer(spark, layer)
    after = read_manifest(spark, f"{layer}/_days")
    assert sum(x.rows for x in after.days) == 700 and after.number == before.number + 1
    assert bag(read_layer(spark, layer).select(*STREAM_PRICES.names)) == second
    compact_layer(spark, layer)
    assert read_manifest(spark, f"{layer}/_days") == after
    day = dt.date(2024, 3, 25)
    one = read_compacted(spark, layer, days=[day])
    assert {r.timestamp[:10] for r in one.collect()} == {"2024-03-25"}


def test_large_days_get_several_files_and_small_ones_are_kept(spark, data_dir, run_dir):
    source = f"{data_dir}/odd/stream_news.parquet"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else such small files are merged again
    days = compact_layer(spark, source, f"{run_dir}/store", target_bytes=2000)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert days.agg(F.max("files")).first()[0] > 1
    whole = spark.read.parquet(source)
    assert days.agg(F.sum("row_count")).first()[0] == whole.count()
    assert bag(read_compacted(spark, source, f"{run_dir}/store")) == bag(whole)
    assert read_compacted(spark, f"{run_dir}/absent") is None


@pytest.mark.parametrize("limit", [7, 250, 100_000])
def test_backlog_lands_alike_for_every_limit(spark, data_dir, run_dir, limit, monkeypatch):
    topic, layer, ledger = f"{run_dir}/topic", f"{run_dir}/layer", f"{run_dir}/ledger"
    deliver(data_dir, topic, 0, slice(0, 60 if limit == 7 else 600))
    source = TopicSource(path=topic)
    land, landed = backlog.land_batch, []

    def fails_midway(rows, folder, name, **options):
        if folder == layer and len(landed) == 2:
            raise OSError("made-up failure")
        landed.append(name)
        land(rows, folder, name, **options)

    monkeypatch.setattr(backlog, "land_batch", fails_midway)
    run = lambda most: start_catch_up(spark, source, price_rows, layer, ledger, f"{run_dir}/checkpoint", most).awaitTermination()
    if limit < 600:
        with pytest.raises(Exception, match="made-up failure"):
            run(limit)
    monkeypatch.setattr(backlog, "land_batch", land)
    run(2 * limit)  # the cut in the ledger holds, whatever the restart asks for
    messages = spark.read.schema(TOPIC_ENVELOPE).parquet(topic)
    assert bag(read_landed(spark, layer, STREAM_PRICES)) == bag(decode_prices(messages))
    cut = spark.read.schema(LEDGER).parquet(ledger)
    assert cut.groupBy("part").agg(F.sum("messages").alias("n")).agg(F.max("n")).first()[0] <= limit
    spans = cut.orderBy("kafka_partition", "part").collect()
    assert sum(x.messages for x in spans) == messages.count()
    assert all(a.last_offset < b.first_offset for a, b in zip(spans, spans[1:]) if a.kafka_partition == b.kafka_partition)


def test_gaps_are_filled_once(spark, run_dir):
    day = dt.date(2024, 1, 2)
    bars = spark.createDataFrame(
        [("A", day, 1.5), ("A", day, 1.5), ("B", day, 2.0), ("C", day, None), ("D", day, float("nan")), ("a", day, 0.0)], "asset string, bar_date date, close double"
    )
    held = spark.createDataFrame([("B", 0.0, "2024-01-02T10:00:00"), ("A", None, "2024-01-02 10:00:00")], "asset string, price double, timestamp string")
    held.write.parquet(f"{run_dir}/stream")
    target = f"{run_dir}/added"
    expected = [("A", 1.5, "2024-01-02 00:00:00")] * 2 + [("a", 0.0, "2024-01-02 00:00:00")]
    for _ in range(2):  # the retry under the same name changes nothing
        rows = fill_price_gaps(spark, bars, None, f"{run_dir}/stream", target, "monday")
        assert sorted(tuple(x) for x in rows.collect()) == expected
    assert fill_price_gaps(spark, bars, target, f"{run_dir}/stream", target, "tuesday").count() == 0
    assert read_layer(spark, target).count() == 3
