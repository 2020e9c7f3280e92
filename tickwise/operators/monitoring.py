"""Feed health reports: late arrivals, repeated sightings, distinct headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timefmt import event_date

HEADLINE_KEY = ["asset", "title", "publisher", "timestamp"]


def late_arrivals(decoded_prices: DataFrame) -> DataFrame:
    """Event days and assets with price messages that arrived after the day ended.

    A message is late when the UTC date of ``arrived_at`` is after its written
    event day.  Per day and asset: the number of late messages, the longest
    delay in whole seconds from event time (where known), and the last arrival.

    Lateness is applied inside the aggregates rather than as a filter: a
    filter on decoded fields would be pushed below the decoding and repeat
    the JSON parsing for every reference.
    """
    rows = decoded_prices.select(
        event_date("timestamp").alias("execution_date"), "asset", "arrived_at", "event_time"
    )
    late = F.col("execution_date").isNotNull() & (F.to_date("arrived_at") > F.col("execution_date"))
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    delay = F.floor(delay_micros / F.lit(1_000_000))
    per_day = rows.groupBy("execution_date", "asset").agg(
        F.count(F.when(late, 1)).alias("late_messages"),
        F.max(F.when(late, delay)).cast("long").alias("max_delay_seconds"),
        F.max(F.when(late, F.col("arrived_at"))).alias("last_arrived_at"),
    )
    return per_day.where(F.col("late_messages") > 0)


def headline_sightings(decoded_news: DataFrame) -> DataFrame:
    """One row per distinct headline with its sighting count and arrival span.

    A headline is the exact (asset, title, publisher, timestamp); messages
    without a title are ignored.  The count is a hash aggregate, so a
    headline re-sent by every poll is combined map-side before the shuffle.
    Untitled messages are dropped after grouping (their group counts no
    titles), which keeps the filter from being pushed below the decoding.
    """
    grouped = decoded_news.groupBy(*HEADLINE_KEY).agg(
        F.count("title").alias("sightings"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return grouped.where(F.col("sightings") > 0)


def approx_distinct_headlines(news: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sightings and an HLL estimate of distinct headlines per event day and asset.

    The headline (title, publisher, timestamp) is folded into a 64-bit hash;
    NULL flags take part so that NULLs in different places never collide.
    Each group keeps one HLL sketch of ``2**lg_config_k`` slots (exact for
    small groups, about 0.8% relative error at the default), merged across
    partitions, so the cost is fixed per group whatever the number of rows.
    """
    key = F.xxhash64(
        "title",
        "publisher",
        "timestamp",
        F.col("publisher").isNull(),
        F.col("timestamp").isNull(),
    )
    rows = news.where(F.col("title").isNotNull()).select(
        event_date("timestamp").alias("execution_date"), "asset", key.alias("h")
    )
    return rows.groupBy("execution_date", "asset").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("h", lg_config_k)).alias("est_distinct_headlines"),
    )


def quarantine_counts(checked: DataFrame) -> DataFrame:
    """Daily counts of price messages per validation status and asset.

    ``checked`` is the output of validation (a ``status`` per message).  The
    day is the written event day (NULL when unreadable), so a feed that starts
    sending junk shows up on the day it claims.
    """
    return (
        checked.select(event_date("timestamp").alias("execution_date"), "asset", "status")
        .groupBy("execution_date", "asset", "status")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def symbol_case_variants(history_prices: DataFrame, stream_prices: DataFrame) -> DataFrame:
    """Symbols written in more than one letter case, with price rows per spelling.

    Assets compare exactly, so ``qvx-usd`` and ``QVX-USD`` form separate
    summary groups; this lists every spelling of each symbol that has more
    than one (``canonical`` is the upper-cased symbol), per layer, with its
    number of rows.  The counting is a partial aggregate, and the variants
    are found among its few rows, so a symbol with most of the rows costs no
    more than any other and each layer is read once.
    """
    layers = history_prices.select("asset", F.lit("history").alias("layer")).unionByName(
        stream_prices.select("asset", F.lit("stream").alias("layer"))
    )
    counts = (
        layers.where(F.col("asset").isNotNull())
        .groupBy(F.upper("asset").alias("canonical"), "asset", "layer")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    symbol = Window.partitionBy("canonical")
    several = F.min("asset").over(symbol) != F.max("asset").over(symbol)
    return counts.withColumn("several", several).where("several").drop("several")
