"""What prices did around each headline.

The nearest earlier and later price of a moment is found by time: rows are dealt
by asset and hour, so an asset with most of the rows is shared out over many
tasks.  Where an hour holds no price before (or after) the moment, the nearest
hour that does is looked up in a table with one row for each asset and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.text import tokenize

HEADLINE = ["asset", "title", "publisher", "event_time"]
_HOUR = 3_600_000_000


def usable_ticks(prices: DataFrame) -> DataFrame:
    """Rows with an asset, a time and a number as price; 0 and negative prices count."""
    return prices.where("asset IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)")


def prices_around(moments: DataFrame, prices: DataFrame, horizon_hours: float) -> DataFrame:
    """``asset, event_time, price_before, price_after`` for distinct ``moments`` (``asset, event_time``).

    ``price_before`` is the latest price at or before the moment,
    ``price_after`` the earliest at or after the moment plus the horizon; among
    prices of one time the lowest counts.
    """
    wait = round(horizon_hours * _HOUR)
    ticks = usable_ticks(prices).groupBy("asset", F.unix_micros("event_time").alias("at")).agg(F.min("price").alias("price"))
    # Within one time: what looks forward, the price, what looks back.
    rows = ticks.selectExpr("asset", "at", "1 AS turn", "price", "CAST(NULL AS timestamp) AS event_time").union(
        moments.selectExpr(
            "asset",
            f"explode(array(struct(unix_micros(event_time) AS at, 2 AS turn), struct(unix_micros(event_time) + {wait}L AS at, 0 AS turn))) AS ask",
            "event_time",
        ).selectExpr("asset", "ask.at", "ask.turn", "CAST(NULL AS double) AS price", "event_time")
    ).withColumn("hour", F.expr(f"floor(at / {_HOUR})"))

    hour = Window.partitionBy("asset", "hour")
    back = hour.orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    ahead = hour.orderBy(F.desc("at"), F.desc("turn")).rowsBetween(Window.unboundedPreceding, 0)
    asked = (
        rows.withColumn("before", F.last("price", ignorenulls=True).over(back))
        .withColumn("after", F.last("price", ignorenulls=True).over(ahead))
        .where("turn <> 1")
    )

    priced = F.when(F.col("turn") == 1, F.col("at"))
    hours = rows.groupBy("asset", "hour").agg(F.max_by("price", priced).alias("last"), F.min_by("price", priced).alias("first"))
    earlier = Window.partitionBy("asset").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("asset").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    nearest = hours.select(
        "asset", "hour", F.last("last", ignorenulls=True).over(earlier).alias("earlier"), F.last("first", ignorenulls=True).over(later).alias("later")
    )
    found = asked.join(nearest, ["asset", "hour"])
    return found.groupBy("asset", "event_time").agg(
        F.max(F.when(F.col("turn") == 2, F.coalesce("before", "earlier"))).alias("price_before"),
        F.max(F.when(F.col("turn") == 0, F.coalesce("after", "later"))).alias("price_after"),
    )


def headline_impact(news: DataFrame, prices: DataFrame, horizon_hours: float = 24) -> DataFrame:
    """One row per distinct headline with its mean score and the price change over the horizon.

    Rows without asset, title or time are left out.  ``price_change`` is NULL
    when a price is missing or the earlier one is 0.
    """
    score = F.avg(F.col("sentiment_polarity").cast("double")).alias("sentiment_polarity")
    headlines = news.where("asset IS NOT NULL AND title IS NOT NULL AND event_time IS NOT NULL").groupBy(*HEADLINE).agg(score)
    around = prices_around(headlines.select("asset", "event_time").distinct(), prices, horizon_hours)
    change = F.when(F.col("price_before") != 0, F.col("price_after") / F.col("price_before") - 1)
    return headlines.join(around, ["asset", "event_time"], "left").select(
        *HEADLINE, "sentiment_polarity", "price_before", "price_after", change.alias("price_change")
    )


def price_candles(prices: DataFrame, minutes: int = 60) -> DataFrame:
    """Open, high, low, close and number of ticks per asset and interval of ``minutes``.

    Intervals count from midnight UTC, so ``minutes`` must divide a day.  Of
    prices at the first time the lowest opens, of those at the last time the
    highest closes.  One aggregation with a map-side part: no group is sorted,
    and none is held in one task.
    """
    if minutes < 1 or 1440 % minutes:
        raise ValueError("minutes must divide a day")
    length = minutes * 60_000_000
    start = F.expr(f"timestamp_micros(floor(unix_micros(event_time) / {length}) * {length})")
    return (
        usable_ticks(prices)
        .groupBy("asset", start.alias("candle_start"))
        .agg(
            F.min(F.struct("event_time", "price")).alias("first"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(F.struct("event_time", "price")).alias("last"),
            F.count("*").alias("ticks"),
        )
        .select("asset", "candle_start", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "ticks")
    )


def word_impact(impact: DataFrame) -> DataFrame:
    """Per headline word, how prices changed after the headlines that hold it.

    ``impact`` has the rows of `headline_impact`; those without a finite price
    change, or with an earlier price below 0, are left out.  A word counts once
    for each headline.
    """
    moved = impact.where("price_change IS NOT NULL AND abs(price_change) < double('infinity') AND price_before >= 0")
    words = moved.select(F.explode(F.array_distinct(tokenize("title"))).alias("word"), "price_change", "sentiment_polarity")
    return words.groupBy("word").agg(
        F.count("*").alias("headlines"),
        F.avg("price_change").alias("avg_change"),
        F.avg((F.col("price_change") > 0).cast("double")).alias("up_share"),
        F.avg("sentiment_polarity").alias("avg_sentiment"),
    )
