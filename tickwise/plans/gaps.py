"""Filling gaps in the price lake from vendor daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timefmt import event_date
from tickwise.operators.backfill import midnight_text, usable_bars
from tickwise.sources.lake import LayerPaths, read_layer
from tickwise.streaming.landing import land_batch, read_landed

HISTORY_PRICES = "asset string, price double, timestamp string"


def price_gaps(bars: DataFrame, *layers: DataFrame | None) -> DataFrame:
    """History price rows for the bars of asset-days that no layer prices.

    A single row with a price covers its day; assets compare exactly.  Repeated
    bars are kept.
    """
    usable = usable_bars(bars)
    for rows in layers:
        if rows is not None:
            priced = rows.where("price IS NOT NULL").select("asset", event_date("timestamp").alias("bar_date")).distinct()
            usable = usable.join(priced, ["asset", "bar_date"], "left_anti")
    return usable.select("asset", F.col("close").alias("price"), midnight_text().alias("timestamp"))


def fill_price_gaps(
    spark: SparkSession, bars: DataFrame, history: LayerPaths, stream: LayerPaths, additions: str, run: str
) -> DataFrame:
    """Append the missing asset-days to ``additions``, a folder of the history layer; returns the rows of this run.

    ``run`` names the run.  A retry under the same name leaves rows that have
    landed and replaces what a failed attempt left, so no row is added twice.
    Later runs read ``additions`` as part of the history layer, and find
    nothing to add.  Rows that are already there are never touched.
    """
    schema = spark.createDataFrame([], HISTORY_PRICES).schema
    added = read_landed(spark, additions, schema, but=run)
    land_batch(price_gaps(bars, read_layer(spark, history), read_layer(spark, stream), added), additions, run)
    return read_landed(spark, additions, schema, only=run)
