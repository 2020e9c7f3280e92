"""How likely each asset's daily price is to rise next, learnt from past prices and news."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lengths, in rows, of the past stretches whose mean price is compared with the latest.
STRETCHES = (2, 3, 5, 10, 20)
SIGNALS = [f"above_{n}" for n in STRETCHES] + ["last_move", "place_in_day", "sentiment", "sentiment_change", "news"]


def _bounded(value: Column, limit: float) -> Column:
    """``value`` cut to +-``limit``; 0 where there is none."""
    known = value.isNotNull() & ~F.isnan(value)
    return F.when(known, F.greatest(F.lit(-limit), F.least(F.lit(limit), value))).otherwise(0.0)


def direction_signals(summary: DataFrame) -> DataFrame:
    """``asset, execution_date``, the signals of that day, ``next_date`` and ``went_up``.

    Signals look at the asset's own row and earlier ones only.  ``went_up``
    tells whether its next row has a higher price, both rounded to nine
    decimals, and is NULL for the last row.  Rows without asset, day or price
    are ignored.
    """
    rows = summary.where("asset IS NOT NULL AND execution_date IS NOT NULL AND avg_price IS NOT NULL AND NOT isnan(avg_price)")
    days = Window.partitionBy("asset").orderBy("execution_date")
    price, sentiment = F.col("avg_price"), F.nanvl(F.col("avg_sentiment"), F.lit(0.0))

    def relative(other: Column) -> Column:
        return F.try_divide(price - other, F.abs(other))

    signals = {f"above_{n}": _bounded(relative(F.avg(price).over(days.rowsBetween(1 - n, 0))), 0.5) for n in STRETCHES}
    signals |= {
        "last_move": F.signum(_bounded(relative(F.lag(price).over(days)), 0.5)),
        "place_in_day": _bounded(F.try_divide(price - F.col("min_price"), F.col("max_price") - F.col("min_price")) - 0.5, 0.5),
        "sentiment": _bounded(sentiment, 1.0),
        "sentiment_change": _bounded(sentiment - F.lag(sentiment).over(days), 1.0),
        "news": F.log1p(F.coalesce("total_news_records", F.lit(0)).cast("double")),
    }
    return rows.select(
        "asset",
        "execution_date",
        *[value.alias(name) for name, value in signals.items()],
        F.lead("execution_date").over(days).alias("next_date"),
        (F.round(F.lead(price).over(days), 9) > F.round(price, 9)).alias("went_up"),
    )


def fit_direction(signals: DataFrame, split: dt.date | str) -> PipelineModel:
    """Learn from the rows whose next row is dated before ``split``.

    One made-up rise and one fall without any signal are added, so that there
    is a model for any history, even an empty one.  Save it with
    ``model.write().save(path)`` and load it with ``PipelineModel.load``.
    """
    known = signals.where(F.col("next_date") < F.lit(split).cast("date")).select(*SIGNALS, F.col("went_up").cast("double").alias("label"))
    prior = signals.sparkSession.range(2).select(*[F.lit(0.0).alias(x) for x in SIGNALS], F.col("id").cast("double").alias("label"))
    steps = [VectorAssembler(inputCols=SIGNALS, outputCol="signals"), LogisticRegression(featuresCol="signals", regParam=0.01)]
    return Pipeline(stages=steps).fit(known.union(prior))


def forecast_direction(signals: DataFrame, model: PipelineModel, since: dt.date | str) -> DataFrame:
    """``asset, execution_date, prob_up, went_up`` for the rows dated ``since`` or later."""
    asked = model.transform(signals.where(F.col("execution_date") >= F.lit(since).cast("date")))
    return asked.select("asset", "execution_date", vector_to_array("probability")[1].alias("prob_up"), "went_up")
