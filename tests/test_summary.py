import datetime as dt

import pytest

from tickwise.operators.summary import (
    daily_sentiment_distinct,
    layer_overlap,
    summary_of_layers,
)

RUN = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def layers(spark):
    history_prices = spark.createDataFrame(
        [
            ("AAA", 100.0, "2024-01-01 00:00:00"),
            ("AAA", 102.0, "2024-01-02 00:00:00"),
            ("BBB", 50.0, "2024-01-01 00:00:00"),
        ],
        "asset string, price double, timestamp string",
    )
    stream_prices = spark.createDataFrame(
        [
            ("AAA", 104.0, "2024-01-02 10:00:00", None),
            ("AAA", 109.0, "2024-01-02 10:01:00", None),
            ("AAA", None, "2024-01-02 10:02:00", None),
            (None, None, None, None),
        ],
        "asset string, price double, timestamp string, event_time timestamp",
    )
    history_news = spark.createDataFrame(
        [
            ("AAA", "t", "p", "2024-01-01 00:00:00", 0.25),
            ("AAA", "t", "p", "2024-01-02 00:00:00", 0.5),
        ],
        "asset string, title string, publisher string, timestamp string, sentiment_polarity double",
    )
    stream_news = spark.createDataFrame(
        [
            ("AAA", "u", "p", "2024-01-02T08:00:00Z", None, -0.25),
            ("AAA", "u", "p", "2024-01-02T08:00:00Z", None, -0.25),
            ("AAA", "v", "p", "2024-01-03T08:00:00Z", None, 1.0),
        ],
        "asset string, title string, publisher string, timestamp string, event_time timestamp, "
        "sentiment_polarity float",
    )
    return history_prices, stream_prices, history_news, stream_news


def _rows(df):
    return {
        (r.execution_date, r.asset): tuple(r)[2:8]
        for r in df.collect()
    }


def test_summary_fixture(spark, layers):
    summary = summary_of_layers(*layers, RUN)
    assert summary.columns[-1] == "created_at"
    assert {r.created_at for r in summary.collect()} == {dt.datetime(2024, 2, 1)}
    assert _rows(summary) == {
        (dt.date(2024, 1, 1), "AAA"): (1, 100.0, 100.0, 100.0, 0.25, 1),
        (dt.date(2024, 1, 1), "BBB"): (1, 50.0, 50.0, 50.0, None, None),
        (dt.date(2024, 1, 2), "AAA"): (3, 105.0, 102.0, 109.0, 0.0, 3),
        (None, None): (0, None, None, None, None, None),
    }


def test_summary_without_news_layers(spark, layers):
    hp, sp, _, _ = layers
    rows = _rows(summary_of_layers(hp, sp, None, None, RUN))
    assert rows[(dt.date(2024, 1, 1), "BBB")] == (1, 50.0, 50.0, 50.0, 0.0, 0)
    assert all(v[4:] == (0.0, 0) for v in rows.values())


def test_summary_news_without_score_column(spark, layers):
    hp, sp, hn, sn = layers
    rows = _rows(summary_of_layers(hp, sp, hn.drop("sentiment_polarity"), sn.drop("sentiment_polarity"), RUN))
    assert all(v[4:] == (0.0, 0) for v in rows.values())


def test_summary_with_sentiment_score_column(spark, layers):
    hp, sp, hn, sn = layers
    renamed = summary_of_layers(
        hp,
        sp,
        hn.withColumnRenamed("sentiment_polarity", "sentiment_score"),
        sn.withColumnRenamed("sentiment_polarity", "sentiment_score"),
        RUN,
    )
    assert _rows(renamed) == _rows(summary_of_layers(*layers, RUN))


def test_summary_needs_a_price_layer(spark, layers):
    assert summary_of_layers(None, None, layers[2], layers[3], RUN) is None


def test_summary_ignores_partitioning(spark, layers):
    hp, sp, hn, sn = layers
    spread = summary_of_layers(hp.repartition(3), sp.repartition(2), hn.repartition(2), sn.repartition(3), RUN)
    assert _rows(spread) == _rows(summary_of_layers(*layers, RUN))


def test_distinct_sentiment_counts_repeats_once(spark, layers):
    _, _, hn, sn = layers
    news = hn.unionByName(sn, allowMissingColumns=True)
    rows = {(r.execution_date, r.asset): (r.avg_sentiment, r.total_news_records) for r in daily_sentiment_distinct(news).collect()}
    assert rows[(dt.date(2024, 1, 2), "AAA")] == (0.125, 2)


def test_layer_overlap(spark, layers):
    hp, sp, _, _ = layers
    rows = [tuple(r) for r in layer_overlap(hp, sp).collect()]
    assert rows == [(dt.date(2024, 1, 2), "AAA", 1, 2, 102.0, 106.5, 4.5 / 102.0)]
