import datetime as dt

import pandas as pd

from tickwise.operators.analytics import price_sentiment_trend
from tickwise.operators.feeds import select_assets
from tickwise.operators.sentiment import score_with


def test_select_assets_is_exact(spark):
    df = spark.createDataFrame([("QVX-USD",), ("qvx-usd",), ("AUX=F",), (None,)], "asset string")
    assert sorted(r.asset for r in select_assets(df, ["QVX-USD", "AUX=F"]).collect()) == ["AUX=F", "QVX-USD"]


def test_price_sentiment_trend_order(spark):
    d = dt.date(2024, 1, 1)
    rows = [(d, "A", 1.0, 0.1), (None, "A", 2.0, None), (d + dt.timedelta(days=1), "A", 3.0, 0.2), (d, "B", 9.0, 0.0)]
    df = spark.createDataFrame(rows, "execution_date date, asset string, avg_price double, avg_sentiment double")
    got = [tuple(r) for r in price_sentiment_trend(df, "A").collect()]
    assert got == [(None, 2.0, None), (d + dt.timedelta(days=1), 3.0, 0.2), (d, 1.0, 0.1)]


def test_score_with_a_vectorised_scorer(spark):
    df = spark.createDataFrame([("up up",), ("",), (None,), ("down",), ("way up up up",)], "title string")

    def scorer(titles: pd.Series) -> pd.Series:
        return titles.str.count("up") * 0.4 - titles.str.count("down") * 0.5

    got = [r.sentiment_polarity for r in score_with(df, scorer).collect()]
    assert got == [0.8, 0.0, 0.0, -0.5, 1.0]
