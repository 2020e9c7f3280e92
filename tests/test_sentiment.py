"""The headline scoring rule on hand-computed titles."""

import math

import pytest

from tickwise.operators.sentiment import Lexicon, score_headlines

TITLES = [
    ("Good day", 0.7),
    ("not good", -0.35),
    ("good, bad", 0.0),
    ("gold", 0.0),
    ("", 0.0),
    (None, 0.0),
    ("GOOD!!!", 0.7),
    ("isn’t good", -0.35),
    ("not", 0.0),
    ("bad bad not bad", (-0.7 - 0.7 + 0.35) / 3),
    ("huge", 1.0),
    ("never up", -0.25),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    terms = [
        ("good", 0.7, False),
        ("bad", -0.7, False),
        ("huge", 3.0, False),
        ("not", None, True),
        ("isn't", None, True),
        ("never", None, True),
        ("Never", 0.9, False),  # equal to a negator after lower-casing
        ("up", 0.25, False),
        ("UP", 0.75, None),
        ("gold", None, False),
        (None, 0.4, False),
    ]
    return Lexicon(spark.createDataFrame(terms, "term string, polarity double, is_negator boolean"))


def test_scores_and_repeated_rows(spark, lexicon):
    news = spark.createDataFrame([(i, title) for i, (title, _) in enumerate(TITLES)] * 2, "i int, title string")
    rows = score_headlines(news, lexicon).collect()
    assert len(rows) == 2 * len(TITLES)
    for row in rows:
        assert math.isclose(row.sentiment_polarity, TITLES[row.i][1], abs_tol=1e-12), row.title
