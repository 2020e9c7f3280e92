import datetime as dt
import json
import math

from tickwise.session import ensure_utc
from tickwise.operators.feeds import (
    decode_news,
    decode_prices,
    normalize_headlines,
    quarantine_status,
    quote_ticks,
    resolve_quote,
)

NAN = float("nan")


def _messages(spark, values):
    rows = [(0, i, dt.datetime(2024, 1, 3), None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, msg_offset long, arrived_at timestamp, value binary")


def test_decode_prices_keeps_bad_messages_as_nulls(spark):
    # Made-up messages for the test, several deliberately malformed.
    values = [
        '{"asset":"AAA","price":101.5,"timestamp":"2024-01-02 09:30:00"}',
        '{"asset":"AAA","price":1.0,"timestamp":"2024-01-01T23:30:00-05:00"}',
        '{"asset":"AAA","price":3,"extra":1}',
        '{"asset":"AAA","price":"x","timestamp":"junk"}',
        "{bad",
        '{"asset": 12, "price": "1.5", "timestamp": {"a": 1}}',
        '{"asset":"AAA","price":1.0} trailing',
        '[{"asset":"AAA"}]',
        '{"asset":"caf\\u00e9 ","price":null,"timestamp":"2024-01-02T08:00:00Z"}',
    ]
    got = [tuple(r) for r in decode_prices(_messages(spark, values)).collect()]
    assert got == [
        ("AAA", 101.5, "2024-01-02 09:30:00", dt.datetime(2024, 1, 2, 9, 30)),
        ("AAA", 1.0, "2024-01-01T23:30:00-05:00", dt.datetime(2024, 1, 2, 4, 30)),
        ("AAA", 3.0, None, None),
        ("AAA", None, "junk", None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        ("café ", None, "2024-01-02T08:00:00Z", dt.datetime(2024, 1, 2, 8, 0)),
    ]


def test_decode_news_fields(spark):
    # Made-up messages for the test; the second is deliberately truncated.
    values = ['{"asset":"AAA","title":"  Good  ","publisher":"Desk","timestamp":"2024-01-02 09:30:00"}', "{"]
    got = [tuple(r) for r in decode_news(_messages(spark, values)).collect()]
    assert got[0] == ("AAA", "  Good  ", "Desk", "2024-01-02 09:30:00", dt.datetime(2024, 1, 2, 9, 30))
    assert got[1] == (None, None, None, None, None)


def test_quarantine_status_order(spark):
    # Made-up messages for the test, one per validation outcome.
    values = [
        "{bad",
        '{"asset":"","price":1.0,"timestamp":"2024-01-02 09:30:00"}',
        '{"asset":"A","price":"n/a","timestamp":"2024-01-02 09:30:00"}',
        '{"asset":"A","price":1.0,"timestamp":"N/A"}',
        '{"asset":"A","price":-2.0,"timestamp":"2024-01-02 09:30:00"}',
        '{"asset":"A","price":0.0,"timestamp":"2024-01-02 09:30:00"}',
    ]
    got = [(r.status, r.raw) for r in quarantine_status(_messages(spark, values)).orderBy("msg_offset").collect()]
    assert [s for s, _ in got] == ["malformed", "missing_asset", "bad_price", "bad_timestamp", "ok", "ok"]
    assert [raw for _, raw in got] == values


SNAPSHOT_SCHEMA = (
    "snapshot_id long, asset string, polled_at timestamp, last_price double, previous_close double, "
    "bars array<struct<bar_ts: timestamp, close: double>>"
)


def _bars(*closes):
    return [(dt.datetime(2024, 1, 5, 11, 59), c) for c in closes]


def _snapshots(spark):
    polled = dt.datetime(2024, 1, 5, 12, 0, 7)
    rows = [
        (1, "A", polled, 10.126, 9.0, None),
        (2, "A", polled, None, 9.0, None),
        (3, "A", polled, 0.0, 9.0, []),
        (4, "A", polled, NAN, 9.0, _bars(7.0, 8.0)),
        (5, "A", polled, None, None, None),
        (6, "A", polled, None, None, _bars(7.0, NAN)),
        (7, "A", polled, -5.25, 9.0, None),
        (8, "A", polled, 0.004, 9.0, None),
        (9, "A", polled, 0.0, NAN, []),
        (10, "A", polled, None, 0.0, _bars(None)),
    ]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_resolve_quote_fallbacks(spark):
    got = {r.snapshot_id: (r.chosen_price, r.source, r.usable) for r in resolve_quote(_snapshots(spark)).collect()}
    assert got[1] == (10.126, "last", True)
    assert got[2] == (9.0, "previous", True)
    assert got[3] == (9.0, "previous", True)
    assert got[4][0] == 8.0 and got[4][1:] == ("bar", True)
    assert got[5] == (None, "previous", False)
    assert math.isnan(got[6][0]) and got[6][1:] == ("bar", False)
    assert got[7] == (-5.25, "last", True)
    assert got[8] == (0.004, "last", True)
    assert math.isnan(got[9][0]) and got[9][1:] == ("previous", False)
    assert got[10] == (None, "bar", False)


def test_quote_ticks_round_after_the_check(spark):
    ticks = {r.snapshot_id: r for r in quote_ticks(_snapshots(spark)).collect()}
    assert sorted(ticks) == [1, 2, 3, 4, 7, 8]
    assert {k: v.price for k, v in ticks.items()} == {1: 10.13, 2: 9.0, 3: 9.0, 4: 8.0, 7: -5.25, 8: 0.0}
    assert ticks[1].timestamp == "2024-01-05 12:00:07"
    assert json.loads(ticks[1].value) == {"asset": "A", "price": 10.13, "timestamp": "2024-01-05 12:00:07"}


ITEM = (
    "struct<content: struct<title: string, pubDate: string, provider: struct<displayName: string>>, "
    "title: string, publisher: string, providerPublishTime: long>"
)


def test_normalize_headlines_limit_layouts_and_defaults(spark):
    polled = dt.datetime(2024, 1, 5, 12, 0, 0)
    items = [
        (("Up", "2024-01-02T08:00:00Z", ("Wire",)), "Old", None, None),
        (None, "Flat", "Desk", 1704067200),
        (("", None, None), "Spare", None, None),
        (None, None, "Desk", None),
        (None, "Kept", None, 0),
        (None, "Sixth", None, None),
    ]
    other = [None, ((None, "", ("",)), "   ", "", None)]
    df = spark.createDataFrame(
        [(1, "AAA", polled, items), (2, "BBB", polled, other), (3, "CCC", polled, [])],
        f"response_id long, asset string, polled_at timestamp, items array<{ITEM}>",
    )
    got = [tuple(r)[:6] for r in normalize_headlines(df).orderBy("response_id", "position").collect()]
    assert got == [
        (1, 1, "AAA", "Up", "Wire", "2024-01-02T08:00:00Z"),
        (1, 2, "AAA", "Flat", "Desk", "2024-01-01 00:00:00"),
        (1, 3, "AAA", "Spare", "Unknown", "2024-01-05 12:00:00"),
        (1, 5, "AAA", "Kept", "Unknown", "2024-01-05 12:00:00"),
        (2, 2, "BBB", "   ", "", "2024-01-05 12:00:00"),
    ]
    value = normalize_headlines(df).where("response_id = 1 AND position = 1").first().value
    assert json.loads(value) == {
        "asset": "AAA",
        "title": "Up",
        "publisher": "Wire",
        "timestamp": "2024-01-02T08:00:00Z",
    }


def test_text_that_goes_on_after_its_object_is_malformed(spark):
    ensure_utc(spark)
    good = '{"asset": "A", "price": 1, "timestamp": "2024-03-01 10:00:00"}'
    tails = [',"x":1', ',"x":{"asset":"B"}', f",{good}", good, "}", "]", ",", " x"]
    values = [good, f" {good} ", good.replace('"A"', '"Z", "asset": "A"'), *[good + x for x in tails], f"[{good}]", "1", "", "{"]
    got = [r.status for r in quarantine_status(_messages(spark, values)).orderBy("msg_offset").collect()]
    assert got == ["ok"] * 3 + ["malformed"] * (len(values) - 3)
