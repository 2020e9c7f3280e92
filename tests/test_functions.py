import datetime as dt
import math

from pyspark.sql import functions as F

from tickwise.functions import (
    event_date,
    event_time,
    keyed_noise,
    pearson,
    round_half_up,
)


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_event_date_reads_the_written_day(spark):
    values = [
        "2024-01-02 09:30:00",
        "2024-01-01T23:30:00-05:00",
        "2024-03-05",
        "2024-13-45 99:00:00",
        "03/02/2024 10:15",
        "2024-03-05x",
        "",
        None,
    ]
    got = _one(spark, values, event_date("s"))
    assert got == [
        dt.date(2024, 1, 2),
        dt.date(2024, 1, 1),
        dt.date(2024, 3, 5),
        None,
        None,
        None,
        None,
        None,
    ]


def test_event_time_accepts_two_shapes_in_utc(spark):
    values = [
        "2024-01-02 09:30:00",
        "2024-01-01T23:30:00-05:00",
        "2024-01-02T08:00:00Z",
        "2024-01-02 09:30:00.250",
        "2024-01-02T08:00:00",
        "2024-01-02",
        "2024-01-02 09:30",
        "2024-01-02 09:30:00Z",
        "2024-13-45 99:00:00",
        "N/A",
        None,
    ]
    got = _one(spark, values, event_time("s"))
    assert got == [
        dt.datetime(2024, 1, 2, 9, 30),
        dt.datetime(2024, 1, 2, 4, 30),
        dt.datetime(2024, 1, 2, 8, 0),
        dt.datetime(2024, 1, 2, 9, 30, 0, 250000),
        dt.datetime(2024, 1, 2, 8, 0),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_round_half_up_rounds_the_written_number(spark):
    got = _one(spark, [2.675, 10.126, 0.004, -1.005, -5.25, None], round_half_up(F.col("x"), 2), "x double")
    assert got == [2.68, 10.13, 0.0, -1.01, -5.25, None]


def test_keyed_noise_is_bounded_and_depends_only_on_keys(spark):
    rows = [(f"A{i % 7}", dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(300)]
    df = spark.createDataFrame(rows, "asset string, d date")
    noise = keyed_noise(42, F.col("asset"), F.col("d"), amplitude=0.1)
    first = {(r.asset, r.d): r.n for r in df.repartition(5).select("asset", "d", noise.alias("n")).collect()}
    second = {(r.asset, r.d): r.n for r in df.repartition(3).select("asset", "d", noise.alias("n")).collect()}
    assert first == second
    assert all(-0.1 <= v <= 0.1 for v in first.values())
    other_seed = df.select(keyed_noise(7, F.col("asset"), F.col("d")).alias("n")).collect()
    assert sorted(r.n for r in other_seed) != sorted(first.values())


def test_pearson_rolling_frame_matches_hand_values(spark):
    prices = [100, 102, 101, 105, 107, 104, 108, 110, 109]
    sentiment = [0.1, 0.1, -0.2, None, 0.5, -0.1, 0.4, 0.6, 0.0]
    expected = [None, None, 0.0, 0.0, 0.839839, 0.664804, 0.754488, 0.910681, 0.744596]
    rows = [(i, float(p), s) for i, (p, s) in enumerate(zip(prices, sentiment))]
    df = spark.createDataFrame(rows, "day int, p double, s double")
    from pyspark.sql import Window

    w = Window.orderBy("day").rowsBetween(-6, 0)
    got = [r.c for r in df.select("day", pearson("p", "s", w).alias("c")).orderBy("day").collect()]
    for g, e in zip(got, expected):
        if e is None:
            assert g is None
        else:
            assert math.isclose(round(g, 6) + 0.0, e, abs_tol=1e-9)


def test_pearson_treats_rounding_noise_as_no_variance(spark):
    rows = [(0.010000000000000002, 0.4), (0.01, -0.3), (0.010000000000000004, 0.1)]
    df = spark.createDataFrame(rows, "x double, y double")
    assert df.select(pearson("x", "y")).first()[0] is None
