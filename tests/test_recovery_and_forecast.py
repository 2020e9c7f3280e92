"""Recovery of feeds without checkpoints, the live quote board, and forecasts of price direction."""

import datetime as dt
import math
import os
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwise.operators.feeds import decode_news, decode_prices
from tickwise.operators.forecast import direction_signals, fit_direction, forecast_direction
from tickwise.operators.monitoring import HEADLINE_KEY
from tickwise.operators.sentiment import Lexicon
from tickwise.plans import catalog
from tickwise.sources.lake import read_layer
from tickwise.sources.topics import TopicSource
from tickwise.streaming.ingest import price_rows, run_feeds
from tickwise.streaming.keyed_table import KeyedTable
from tickwise.streaming.landing import land_batch
from tickwise.streaming.quote_board import BOARD_KEYS, start_quote_board
from tickwise.streaming.recovery import PRICE_KEY, missing_rows, recover_feeds, repeated


@pytest.fixture()
def run_dir(scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(path)
    return path


def _bag(rows, key):
    return Counter(tuple(r) for r in rows.select(*key).collect())


def test_recovery_lands_only_what_the_layers_lack(spark, data_dir, run_dir):
    tables = f"{data_dir}/odd"
    for topic, name in (("prices", "quote_messages"), ("news", "headline_messages")):
        os.makedirs(f"{run_dir}/{topic}")
        whole = pq.read_table(f"{tables}/{name}.parquet")
        pq.write_table(whole.slice(0, len(whole) * 3 // 4), f"{run_dir}/{topic}/part-0.parquet")
    prices, news = TopicSource(path=f"{run_dir}/prices"), TopicSource(path=f"{run_dir}/news")
    lexicon = Lexicon(spark.read.parquet(f"{tables}/sentiment_lexicon.parquet"))
    sent = spark.read.parquet(f"{run_dir}/prices")
    # Some messages landed, one file's rows even twice.
    landed = price_rows(sent.where("msg_offset % 3 = 0"))
    land_batch(landed.union(landed.limit(20)), f"{run_dir}/layer_prices", "before")
    layers = [[f"{run_dir}/layer_prices"], [f"{run_dir}/layer_news"]]
    before = _bag(read_layer(spark, layers[0]), PRICE_KEY)
    topic_rows = _bag(decode_prices(sent), PRICE_KEY)

    first = recover_feeds(spark, prices, news, lexicon, *layers, f"{run_dir}/work", f"{run_dir}/checkpoints").collect()
    after = _bag(read_layer(spark, layers[0]), PRICE_KEY)
    assert after == before | topic_rows  # the greater count of each row
    found = [r for r in first if r.feed == "prices"]
    assert sum(r.messages for r in found) == topic_rows.total()
    assert sum(r.appended for r in found) == (topic_rows - before).total()
    assert all(r.messages == r.found + r.appended for r in first)
    assert _bag(read_layer(spark, layers[1]), HEADLINE_KEY) == _bag(decode_news(spark.read.parquet(f"{run_dir}/news")), HEADLINE_KEY)

    # The same run again, and another loss, add nothing.
    again = recover_feeds(spark, prices, news, lexicon, *layers, f"{run_dir}/work", f"{run_dir}/checkpoints").collect()
    assert sorted(map(str, again)) == sorted(map(str, first))
    anew = recover_feeds(spark, prices, news, lexicon, *layers, f"{run_dir}/work2", f"{run_dir}/checkpoints2")
    assert anew.agg(F.sum("appended")).first()[0] == 0
    assert _bag(read_layer(spark, layers[0]), PRICE_KEY) == after

    # The feeds go on from the new checkpoints.
    whole = pq.read_table(f"{tables}/quote_messages.parquet")
    late = whole.slice(len(whole) * 3 // 4)
    pq.write_table(late, f"{run_dir}/prices/part-1.parquet")
    run_feeds(spark, prices, news, lexicon, layers[0][0], layers[1][0], f"{run_dir}/checkpoints2")
    assert read_layer(spark, layers[0]).count() == after.total() + len(late)


def test_missing_rows_count_copies_and_nulls(spark):
    rows = "asset string, price double, timestamp string"
    sent = spark.createDataFrame([("A", 1.0, "t")] * 3 + [(None, None, None)] * 2 + [("B", 2.0, "t")], rows)
    layer = spark.createDataFrame([("A", 1.0, "t"), (None, None, None), ("B", 2.0, "t"), ("B", 2.0, "t"), ("C", 1.0, "t")], rows)
    found = {r.asset: (r.messages, r.missing) for r in missing_rows(sent, layer, PRICE_KEY).collect()}
    assert found == {"A": (3, 2), None: (2, 1), "B": (1, 0)}
    assert {r.asset: r.missing for r in missing_rows(sent, None, PRICE_KEY).collect()} == {"A": 3, None: 2, "B": 1}


@pytest.mark.parametrize("times", [0, 1, 9_999, 10_000, 10_001, 25_000])
def test_rows_are_repeated_exactly(spark, times):
    rows = spark.range(1).select(F.lit("A").alias("asset"), F.lit(times).cast("long").alias("missing"))
    assert repeated(rows, "missing").groupBy("asset").count().collect() == ([("A", times)] if times else [])


def test_board_keeps_the_newest_price_across_restarts(spark, run_dir):
    def message(offset, value, minute):
        at = dt.datetime(2024, 1, 2, 0, minute, tzinfo=dt.timezone.utc)
        return (0, offset, at, bytearray(value.encode()))

    def price(asset, value, time):
        return f'{{"asset": "{asset}", "price": {value}, "timestamp": "2024-01-01 {time}"}}'

    # Made-up messages, one of them broken on purpose.
    schema = "kafka_partition int, msg_offset long, arrived_at timestamp, value binary"
    batches = [
        [message(0, price("A", 1.0, "10:00:00"), 0), message(1, price("B", -5.0, "10:00:00"), 1)],
        [message(2, price("A", 9.0, "09:00:00"), 2), message(3, price("B", 0, "10:00:00"), 3), message(4, "{broken", 4)],
        [message(0, price("A", 1.0, "10:00:00"), 0)],  # sent again
    ]
    table = KeyedTable(f"{run_dir}/board", BOARD_KEYS)
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{run_dir}/topic")
        start_quote_board(spark, TopicSource(path=f"{run_dir}/topic"), table, f"{run_dir}/checkpoint").awaitTermination()
    assert {r.asset: r.last_price for r in table.read(spark).collect()} == {"A": 1.0, "B": 0.0}


def test_forecast_beats_a_coin_on_days_it_has_not_seen(spark, data_dir):
    rows = catalog.price_direction_forecast(spark, f"{data_dir}/sf0.1").collect()
    assert all(0 <= r.prob_up <= 1 for r in rows)
    known = [r for r in rows if r.went_up is not None]
    loss = -sum(math.log(r.prob_up if r.went_up else 1 - r.prob_up) for r in known) / len(known)
    assert len(known) >= 500 and loss <= 0.67


def _summary(spark, rows):
    days = "asset string, execution_date date, avg_price double, min_price double, max_price double, avg_sentiment double, total_news_records long"
    return spark.createDataFrame([(a, dt.date(2024, 2, 20) + dt.timedelta(d), p, p, p, s, 1) for a, d, p, s in rows], days)


def test_forecast_uses_no_later_rows(spark):
    rows = [("A", d, 100.0 + (d * 7) % 5, 0.1 * (d % 3)) for d in range(20)]
    split = dt.date(2024, 3, 1)

    def forecasts(given):
        signals = direction_signals(_summary(spark, given))
        return {(r.asset, r.execution_date): r.prob_up for r in forecast_direction(signals, fit_direction(signals, split), split).collect()}

    whole, cut = forecasts(rows), forecasts(rows[:15])
    assert len(whole) == 10 and len(cut) == 5
    assert all(math.isclose(whole[k], p, rel_tol=1e-9) for k, p in cut.items())


def test_forecast_without_history_or_with_odd_prices(spark):
    split = dt.date(2024, 3, 1)
    odd = [("A", 10, 0.0, None), ("A", 11, -3.0, float("nan")), ("A", 12, float("inf"), 0.5), ("B", 15, 1.0, 0.0), ("B", 16, float("nan"), 0.0), (None, 12, 1.0, 0.0)]
    signals = direction_signals(_summary(spark, odd))
    rows = forecast_direction(signals, fit_direction(signals, split), split).collect()
    assert len(rows) == 4 and all(0 <= r.prob_up <= 1 for r in rows)
    empty = direction_signals(_summary(spark, odd).limit(0))
    assert forecast_direction(empty, fit_direction(empty, split), split).count() == 0
