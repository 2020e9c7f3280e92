"""Analytics on the daily summary: correlations and dashboard tables.

The summary has at most one row per asset and day, so these tables are small
next to the raw feeds; still, every operator partitions its work by asset or
day instead of running in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.numeric import pearson
from tickwise.operators.feeds import select_assets

ROLLING_ROWS = 7


def rolling_correlation(summary: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Pearson correlation of ``avg_price`` and ``avg_sentiment`` over a row frame.

    Per asset (a NULL asset is its own partition), ordered by day with NULL
    days last, over the current row and the ``rows - 1`` rows before it.  The
    frame counts rows, not calendar days.
    """
    window = (
        Window.partitionBy("asset")
        .orderBy(F.col("execution_date").asc_nulls_last())
        .rowsBetween(-(rows - 1), Window.currentRow)
    )
    return summary.select(
        "execution_date",
        "asset",
        "avg_price",
        "avg_sentiment",
        pearson("avg_price", "avg_sentiment", window).alias("rolling_7d_corr"),
    )


def asset_report(summary: DataFrame, asset: str, rows: int = ROLLING_ROWS) -> DataFrame:
    """One asset's daily price, sentiment and rolling correlation, newest day first.

    The NULL day (if any) comes first; the order is part of the result.
    """
    one = summary.where(F.col("asset") == F.lit(asset))
    rolled = rolling_correlation(one, rows)
    return rolled.select(
        "execution_date",
        F.col("avg_price").alias("price"),
        F.col("avg_sentiment").alias("sentiment"),
        "rolling_7d_corr",
    ).orderBy(F.col("execution_date").desc_nulls_first())


def price_sentiment_trend(summary: DataFrame, asset: str) -> DataFrame:
    """One asset's daily price and sentiment, newest day first (NULL day first).

    The data behind a dual-axis price/sentiment chart.
    """
    return (
        summary.where(F.col("asset") == F.lit(asset))
        .select(
            "execution_date",
            F.col("avg_price").alias("price"),
            F.col("avg_sentiment").alias("sentiment"),
        )
        .orderBy(F.col("execution_date").desc_nulls_first())
    )


MAX_BLOCK_ASSETS = 500


def _block_count(n_assets: int, slots: int) -> int:
    """Blocks for the pairs: ~2 pairs of blocks per slot, about MAX_BLOCK_ASSETS per block at most."""
    for_parallelism = math.ceil(math.sqrt(4 * slots))
    for_size = math.ceil(n_assets / MAX_BLOCK_ASSETS)
    return max(1, min(n_assets, max(for_parallelism, for_size)))


def cross_asset_correlation(
    summary: DataFrame,
    metric: str = "avg_price",
    assets: Sequence[str] | None = None,
    block_size: int | None = None,
) -> DataFrame:
    """Pearson correlation of a daily metric for every pair of assets.

    One row per pair ``asset_a <= asset_b`` (code point order) sharing at least
    one day, the pair of an asset with itself included.

    The daily points are checkpointed once, so the summary behind them is
    computed a single time.  Assets are hashed into blocks, and every point is
    sent once to each pair of blocks that its own belongs to.  There the pairs
    of each day are made and reduced in the same task, so no pair of points is
    ever shuffled: the shuffle holds one row per point and block.

    Without ``block_size`` there are about two pairs of blocks per task slot
    (more blocks replicate more rows, so no more than needed), and no block
    holds more than about ``MAX_BLOCK_ASSETS``.
    """
    if metric not in ("avg_price", "avg_sentiment"):
        raise ValueError(f"metric must be avg_price or avg_sentiment, not {metric!r}")
    points = summary.where(
        F.col("execution_date").isNotNull() & F.col("asset").isNotNull() & F.col(metric).isNotNull()
    )
    if assets is not None:
        points = select_assets(points, assets)
    # Both sides of the self-join and the size count read the same points;
    # checkpointing them (to the shared checkpoint folder) computes the
    # summary once instead of three times.  The points hold one row per day
    # and asset, small next to the layers they come from.
    points = points.select("execution_date", "asset", F.col(metric).alias("v")).checkpoint()

    sizes = points.agg(
        F.count_distinct("asset").alias("assets"),
    ).first()
    if block_size is not None:
        blocks = max(1, math.ceil(sizes.assets / block_size))
    else:
        slots = summary.sparkSession.sparkContext.defaultParallelism
        blocks = _block_count(sizes.assets, slots)
    points = points.withColumn("blk", F.pmod(F.xxhash64("asset"), F.lit(blocks)).cast("int"))

    other = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    seated = other.select("*", F.least("blk", "other").alias("i"), F.greatest("blk", "other").alias("j"))
    point = F.struct("asset", "v")
    # Both groupings below keep to this division, as their keys contain (i, j).
    days = seated.repartition(blocks * (blocks + 1) // 2, "i", "j").groupBy("i", "j", "execution_date").agg(
        F.collect_list(F.when(F.col("blk") == F.col("i"), point)).alias("left"),
        F.collect_list(F.when(F.col("blk") == F.col("j"), point)).alias("right"),
    )
    pairs = (
        days.select("i", "j", F.explode("left").alias("l"), "right")
        .select("i", "j", "l", F.explode("right").alias("r"))
        .where("i < j OR l.asset <= r.asset")
        .selectExpr("i", "j", "l.asset AS asset_l", "l.v AS v_l", "r.asset AS asset_r", "r.v AS v_r")
    )
    swap = F.col("asset_l") > F.col("asset_r")
    oriented = pairs.select(
        "i",
        "j",
        F.when(swap, F.col("asset_r")).otherwise(F.col("asset_l")).alias("asset_a"),
        F.when(swap, F.col("asset_l")).otherwise(F.col("asset_r")).alias("asset_b"),
        F.when(swap, F.col("v_r")).otherwise(F.col("v_l")).alias("x"),
        F.when(swap, F.col("v_l")).otherwise(F.col("v_r")).alias("y"),
    )
    found = oriented.groupBy("i", "j", "asset_a", "asset_b").agg(
        F.count(F.lit(1)).alias("n_days"),
        pearson("x", "y").alias("corr"),
    )
    return found.drop("i", "j")


def sentiment_by_period(summary: DataFrame, period: str = "week") -> DataFrame:
    """Mean daily sentiment, news total and day count per asset and week or month.

    Weeks start on Monday.  Rows without a day are ignored; a NULL asset is
    its own group.
    """
    if period not in ("week", "month"):
        raise ValueError(f"period must be week or month, not {period!r}")
    start = F.date_trunc(period, F.col("execution_date")).cast("date")
    return (
        summary.where(F.col("execution_date").isNotNull())
        .select(start.alias("period_start"), "asset", "avg_sentiment", "total_news_records")
        .groupBy("period_start", "asset")
        .agg(
            F.avg("avg_sentiment").alias("avg_sentiment"),
            F.sum(F.coalesce("total_news_records", F.lit(0))).cast("long").alias("news"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def daily_kpis(summary: DataFrame) -> DataFrame:
    """Per day: assets quoted, price records, news records, news-weighted sentiment."""
    both = F.col("avg_sentiment").isNotNull() & F.col("total_news_records").isNotNull()
    weighted = F.when(both, F.col("avg_sentiment") * F.col("total_news_records"))
    weight = F.when(both, F.col("total_news_records"))
    # The summary has one row per day and asset, so counting non-NULL assets
    # per day counts distinct assets without a distinct-aggregate rewrite.
    return summary.groupBy("execution_date").agg(
        F.count("asset").alias("assets_quoted"),
        F.sum("total_price_records").cast("long").alias("price_records"),
        F.sum(F.coalesce("total_news_records", F.lit(0))).cast("long").alias("news_records"),
        F.try_divide(F.sum(weighted), F.sum(weight).cast("double")).alias("weighted_sentiment"),
    )


def asset_pivot(summary: DataFrame, metric: str, assets: Sequence[str]) -> DataFrame:
    """One row per day and one column per listed asset holding ``metric``.

    The asset list is explicit so the width of the table is bounded.
    """
    return (
        summary.where(F.col("execution_date").isNotNull())
        .groupBy("execution_date")
        .pivot("asset", list(assets))
        .agg(F.max(metric))
    )


def sentiment_lead_lag(summary: DataFrame, farthest: int = 5) -> DataFrame:
    """Correlation of daily sentiment with price changes up to ``farthest`` rows away.

    One row per asset and lag; a positive lag pairs sentiment with changes that
    came later.  A change is the price over that of the asset's previous row,
    minus 1.  Lags count rows, not days, and rows without asset or day are
    left out.
    """
    order = Window.partitionBy("asset").orderBy("execution_date")
    previous = F.lag("avg_price").over(order)
    rows = summary.where("asset IS NOT NULL AND execution_date IS NOT NULL").select(
        "asset", "execution_date", F.round("avg_sentiment", 9).alias("sentiment"), F.when(previous != 0, F.round(F.col("avg_price") / previous - 1, 9)).alias("change")
    )
    lags = range(-farthest, farthest + 1)
    pairs = [F.struct(F.lit(lag).alias("lag"), F.lead("change", lag).over(order).alias("change")) for lag in lags]
    return (
        rows.select("asset", "sentiment", F.array(*pairs).alias("pairs"))
        .select("asset", "sentiment", F.inline("pairs"))
        .groupBy("asset", "lag")
        .agg(F.count(F.when(F.col("sentiment").isNotNull() & F.col("change").isNotNull(), 1)).alias("pairs"), pearson("sentiment", "change").alias("corr"))
    )


def sentiment_backtest(summary: DataFrame) -> DataFrame:
    """What holding each asset only after good news would have earned, against holding it throughout.

    A step leads from one row of an asset to its next.  It is held when the
    sentiment of the row before it is above 0.  ``worst_drop`` is the lowest
    value of the strategy against its best one until then.  Rows without
    asset, day or a finite price above 0 are left out.
    """
    order = Window.partitionBy("asset").orderBy("execution_date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    good = F.lag(F.when(~F.isnan("avg_sentiment"), F.round("avg_sentiment", 9))).over(order) > 0
    step = F.when(good, F.col("avg_price") / F.lag("avg_price").over(order))
    usable = summary.where("asset IS NOT NULL AND execution_date IS NOT NULL AND avg_price > 0 AND avg_price < double('infinity')")
    rows = usable.select("asset", "execution_date", "avg_price", step.alias("step"))
    grown = rows.withColumn("growth", F.exp(F.coalesce(F.sum(F.ln("step")).over(so_far), F.lit(0.0))))
    drops = grown.withColumn("drop", F.col("growth") / F.max("growth").over(so_far))
    return drops.groupBy("asset").agg(
        F.count("*").alias("days"),
        F.count("step").alias("days_held"),
        (F.max_by("avg_price", "execution_date") / F.min_by("avg_price", "execution_date")).alias("hold_growth"),
        F.max_by("growth", "execution_date").alias("strategy_growth"),
        F.min("drop").alias("worst_drop"),
    )
