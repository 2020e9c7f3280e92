import datetime as dt

from pyspark.sql import functions as F

from tickwise.functions.timefmt import event_date
from tickwise.operators.feeds import decode_news, decode_prices, quarantine_status
from tickwise.operators.monitoring import (
    approx_distinct_headlines,
    headline_sightings,
    late_arrivals,
    quarantine_counts,
    symbol_case_variants,
)
from tickwise.operators.sentiment import Lexicon, fit_lexicon, score_headlines


def _messages(spark, rows):
    data = [(0, i, arrived, value.encode()) for i, (arrived, value) in enumerate(rows)]
    return spark.createDataFrame(data, "kafka_partition int, msg_offset long, arrived_at timestamp, value binary")


def test_late_arrivals(spark):
    # Made-up price messages for the test, including junk timestamps.
    rows = [
        (dt.datetime(2024, 3, 2, 0, 0, 30), '{"asset":"A","price":1,"timestamp":"2024-03-01 23:59:59"}'),
        (dt.datetime(2024, 3, 4, 1, 0, 0), '{"asset":"A","price":1,"timestamp":"2024-03-01 12:00:00.5"}'),
        (dt.datetime(2024, 3, 1, 23, 0, 0), '{"asset":"A","price":1,"timestamp":"2024-03-01 22:00:00"}'),
        (dt.datetime(2024, 3, 2, 3, 0, 0), '{"asset":"B","price":1,"timestamp":"2024-03-01T23:00:00-05:00"}'),
        (dt.datetime(2024, 3, 3, 0, 0, 0), '{"price":1,"timestamp":"2024-03-01 junk"}'),
        (dt.datetime(2024, 3, 3, 0, 0, 0), '{"asset":"C","price":1,"timestamp":"N/A"}'),
        (dt.datetime(2024, 3, 1, 23, 58, 40), '{"asset":"D","price":1,"timestamp":"2024-03-02 00:00:00"}'),
    ]
    decoded = decode_prices(_messages(spark, rows), keep=["arrived_at"])
    got = {(r.execution_date, r.asset): tuple(r)[2:] for r in late_arrivals(decoded).collect()}
    assert got == {
        (dt.date(2024, 3, 1), "A"): (2, 219599, dt.datetime(2024, 3, 4, 1, 0, 0)),
        (dt.date(2024, 3, 1), "B"): (1, -3600, dt.datetime(2024, 3, 2, 3, 0, 0)),
        (dt.date(2024, 3, 1), None): (1, None, dt.datetime(2024, 3, 3, 0, 0, 0)),
    }


def test_headline_sightings(spark):
    # Made-up headline messages for the test; the last is deliberately broken.
    rows = [
        (dt.datetime(2024, 3, 2, 1), '{"asset":"A","title":"Up","publisher":"W","timestamp":"t1"}'),
        (dt.datetime(2024, 3, 2, 3), '{"asset":"A","title":"Up","publisher":"W","timestamp":"t1"}'),
        (dt.datetime(2024, 3, 2, 2), '{"asset":"A","title":"Up ","publisher":"W","timestamp":"t1"}'),
        (dt.datetime(2024, 3, 2, 2), '{"asset":"A","title":"","publisher":null,"timestamp":"t1"}'),
        (dt.datetime(2024, 3, 2, 2), '{"asset":"A","title":null,"publisher":"W","timestamp":"t1"}'),
        (dt.datetime(2024, 3, 2, 2), "{broken"),
    ]
    decoded = decode_news(_messages(spark, rows), keep=["arrived_at"])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in headline_sightings(decoded).collect()}
    assert got == {
        ("A", "Up", "W", "t1"): (2, dt.datetime(2024, 3, 2, 1), dt.datetime(2024, 3, 2, 3)),
        ("A", "Up ", "W", "t1"): (1, dt.datetime(2024, 3, 2, 2), dt.datetime(2024, 3, 2, 2)),
        ("A", "", None, "t1"): (1, dt.datetime(2024, 3, 2, 2), dt.datetime(2024, 3, 2, 2)),
    }


def test_quarantine_counts(spark):
    # Made-up price messages for the test, most of them deliberately broken.
    values = [
        '{"asset":"A","price":1,"timestamp":"2024-03-01 10:00:00"}',
        '{"asset":"A","price":0,"timestamp":"2024-03-01 11:00:00"}',
        '{"asset":"A","price":null,"timestamp":"2024-03-01 12:00:00"}',
        '{"asset":"","price":1,"timestamp":"2024-03-02 12:00:00"}',
        '{"asset":"A","price":1,"timestamp":"soon"}',
        '{"asset":"A"',
        "junk",
    ]
    checked = quarantine_status(_messages(spark, [(dt.datetime(2024, 3, 3), v) for v in values]))
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    assert {tuple(r) for r in quarantine_counts(checked).collect()} == {
        (first, "A", "ok", 2),
        (first, "A", "bad_price", 1),
        (second, "", "missing_asset", 1),
        (None, "A", "bad_timestamp", 1),
        (None, None, "malformed", 2),
    }


def test_symbol_case_variants(spark):
    history = spark.createDataFrame([("AB",), ("AB",), ("ab",), ("CD",), ("ef",), (None,)], "asset string")
    stream = spark.createDataFrame([("Ab",), ("AB",), ("CD",), ("EF",), (None,)], "asset string")
    assert sorted(tuple(r) for r in symbol_case_variants(history, stream).collect()) == [
        ("AB", "AB", "history", 2),
        ("AB", "AB", "stream", 1),
        ("AB", "Ab", "stream", 1),
        ("AB", "ab", "history", 1),
        ("EF", "EF", "stream", 1),
        ("EF", "ef", "history", 1),
    ]


def test_lexicon_fit_by_hand(spark):
    # One step over made-up headlines.  "up" starts at 0.5 and scores 0.5, then
    # -0.25 after the negator, then 0.25 beside "flat" (0.0); the errors divided
    # by each hit's factor are -0.5, 0.5 and 0.25, so it moves by -0.25 / 3.
    lexicon = Lexicon(
        spark.createDataFrame(
            [("up", 0.5, False), ("flat", 0.0, False), ("unseen", 3.0, False), ("not", None, True)],
            "term string, polarity double, is_negator boolean",
        )
    )
    news = spark.createDataFrame(
        [("up", 1.0), ("up", 1.0), ("not up", 0.0), ("flat up", 0.0), (None, 1.0), ("flat", None)],
        "title string, sentiment_polarity double",
    )
    rows = {r.term: r for r in fit_lexicon(news, lexicon, iterations=1, step=1.0).collect()}
    assert set(rows) == {"up", "flat", "unseen", "not"}
    assert abs(rows["up"].polarity - (0.5 - 0.25 / 3)) < 1e-12
    assert abs(rows["flat"].polarity + 0.25) < 1e-12
    assert rows["unseen"].polarity == 3.0 and rows["unseen"].support == 0
    assert rows["not"].is_negator and rows["not"].polarity is None
    assert rows["up"].support == 3


def test_approx_distinct_headlines_within_bounds(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        news = spark.read.parquet(f"{data_dir}/{scale}/stream_news.parquet")
        approx = approx_distinct_headlines(news)
        exact = (
            news.where(F.col("title").isNotNull())
            .select(event_date("timestamp").alias("execution_date"), "asset", "title", "publisher", "timestamp")
            .groupBy("execution_date", "asset")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.count_distinct(F.struct("title", "publisher", "timestamp")).alias("d"),
            )
        )
        keys = [approx["execution_date"].eqNullSafe(exact["execution_date"]), approx["asset"].eqNullSafe(exact["asset"])]
        joined = approx.join(exact, keys).collect()
        assert len(joined) == approx.count() == exact.count()
        for row in joined:
            assert row.sightings == row.n
            assert row.est_distinct_headlines >= 0
            assert abs(row.est_distinct_headlines - row.d) <= max(2, 0.05 * row.d)


def test_lexicon_fit_generalises_to_held_out_headlines(spark, data_dir):
    news = spark.read.parquet(f"{data_dir}/sf0.01/stream_news.parquet").where(F.col("title").isNotNull())
    titles = news.select("title").distinct()
    held_out = titles.where(F.xxhash64("title") % 5 == 0)
    train = news.join(held_out, "title", "left_anti")
    test = news.join(held_out, "title", "left_semi").withColumn("landed", F.col("sentiment_polarity").cast("double"))
    lexicon = Lexicon(spark.read.parquet(f"{data_dir}/sf0.01/sentiment_lexicon.parquet"))
    learned = Lexicon(fit_lexicon(train, lexicon))

    def quality(lex):
        scored = score_headlines(test, lex, out_col="fitted")
        return scored.agg(
            F.corr("fitted", "landed"), F.avg(F.abs(F.col("fitted") - F.col("landed")))
        ).first()

    fitted_corr, fitted_error = quality(learned)
    _, hand_error = quality(lexicon)
    assert fitted_corr > 0.9
    assert fitted_error < hand_error
