"""Prices around headlines, and candles, against brute force."""

import datetime as dt
import random

from tickwise.operators.analytics import sentiment_lead_lag
from tickwise.operators.impact import headline_impact, price_candles

START = dt.datetime(2024, 1, 1, 23, 59, 58)


def test_impact_equals_brute_force_with_one_asset_in_most_rows(spark):
    rng = random.Random(3)
    times = [START + dt.timedelta(minutes=rng.randrange(0, 9000, 7)) for _ in range(400)]
    prices = [("HOT" if rng.random() < 0.8 else rng.choice("xyz"), rng.choice([0.0, -1.5, 2.0, 3.25, None, float("nan")]), t) for t in times]
    prices += prices[:50] + [("HOT", 9.0, None), (None, 1.0, START)]
    news = [(rng.choice(["HOT", "x", "none"]), f"title {k % 30}", rng.choice(["p", None]), rng.choice(times), 0.5) for k in range(120)]
    news += news[:20] + [(None, "t", "p", START, 0.1), ("x", None, "p", START, 0.1), ("x", "t", "p", None, 0.1), ("x", "", "p", START, 0.1)]
    got = headline_impact(
        spark.createDataFrame(news, "asset string, title string, publisher string, event_time timestamp, sentiment_polarity float"),
        spark.createDataFrame(prices, "asset string, price double, event_time timestamp"),
        horizon_hours=30,
    ).collect()
    usable = [(a, p, t) for a, p, t in prices if a and t and p is not None and p == p]
    expected = set()
    for asset, title, publisher, when, _ in news:
        if asset is None or title is None or when is None:
            continue
        earlier = [(-(when - t), p) for a, p, t in usable if a == asset and t <= when]
        before = min((p for gap, p in earlier if gap == max(earlier)[0]), default=None)
        later = [(t, p) for a, p, t in usable if a == asset and t >= when + dt.timedelta(hours=30)]
        after = min(later)[1] if later else None
        expected.add((asset, title, publisher, when, before, after, None if not before or after is None else after / before - 1))
    assert len(got) == len(expected)
    assert {(r.asset, r.title, r.publisher, r.event_time, r.price_before, r.price_after, r.price_change) for r in got} == expected


def test_candles_open_low_and_close_high_on_ties(spark):
    at = lambda minute, second=0: dt.datetime(2024, 1, 1, 10, minute, second)
    rows = [("A", 3.0, at(0)), ("A", 2.0, at(0)), ("A", 9.0, at(7)), ("A", -1.0, at(8)), ("A", 4.0, at(14, 59)), ("A", 5.0, at(14, 59)), ("A", 1.0, at(15))]
    rows += [rows[0], ("A", None, at(1)), ("A", float("nan"), at(1)), (None, 1.0, at(1)), ("A", 1.0, None)]
    got = price_candles(spark.createDataFrame(rows, "asset string, price double, event_time timestamp"), minutes=15).collect()
    assert sorted(tuple(r) for r in got) == [("A", at(0), 2.0, 9.0, -1.0, 5.0, 7), ("A", at(15), 1.0, 1.0, 1.0, 1.0, 1)]


def test_a_positive_lag_means_sentiment_came_first(spark):
    moves = [0.1, -0.2, 0.3, 0.05, -0.1, 0.2, -0.05, 0.15]
    price, rows = 100.0, []
    for k, move in enumerate(moves):
        price *= 1 + move
        told = moves[k + 2] if k + 2 < len(moves) else None  # two rows ahead of the price
        rows.append(("A", dt.date(2024, 1, 1 + 3 * k), price, told))
    got = {r.lag: (r.pairs, r["corr"]) for r in sentiment_lead_lag(spark.createDataFrame(rows, "asset string, execution_date date, avg_price double, avg_sentiment double")).collect()}
    assert len(got) == 11 and got[2][0] == 6 and abs(got[2][1] - 1) < 1e-6 and got[-5][0] == 0
