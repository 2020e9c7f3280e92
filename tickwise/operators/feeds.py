"""Feed operators: decoding topic messages and shaping vendor polls.

Vendor polls arrive as tables (one row per quote poll or headline poll); the
rules that turn them into messages are column expressions, so they run over
any number of polls in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.jsontext import json_field, parse_object
from tickwise.functions.numeric import round_half_up
from tickwise.functions.timefmt import event_time, format_timestamp
from tickwise.schemas import NEWS_FIELDS, PRICE_FIELDS

HEADLINE_LIMIT = 5
DEFAULT_PUBLISHER = "Unknown"


def decode_messages(messages: DataFrame, fields: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Decode ``value`` (UTF-8 JSON bytes or text) into ``fields``.

    Adds ``event_time`` parsed from ``timestamp`` and ``_object`` (whether the
    value was one complete JSON object).  Columns in ``keep`` are carried
    along.  Nothing is dropped: a bad message becomes a row of NULLs.
    """
    keep = list(keep or [])
    text = F.col("value").cast("string")
    parsed = messages.select(*keep, text.alias("_raw"), parse_object(text).alias("_obj"))
    decoded = parsed.select(
        *keep,
        "_raw",
        F.col("_obj").isNotNull().alias("_object"),
        *[json_field(F.col("_obj"), name, kind).alias(name) for name, kind in fields.items()],
    )
    return decoded.withColumn("event_time", event_time("timestamp"))


def decode_prices(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Price messages as ``asset, price, timestamp, event_time`` (+ ``keep``)."""
    decoded = decode_messages(messages, PRICE_FIELDS, keep)
    return decoded.select(*(keep or []), "asset", "price", "timestamp", "event_time")


def decode_news(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Headline messages as ``asset, title, publisher, timestamp, event_time``."""
    decoded = decode_messages(messages, NEWS_FIELDS, keep)
    return decoded.select(*(keep or []), "asset", "title", "publisher", "timestamp", "event_time")


def quarantine_status(messages: DataFrame) -> DataFrame:
    """Every price message with a validation status and its raw text.

    ``status`` is the first that applies: ``malformed`` (not one JSON object),
    ``missing_asset`` (NULL or empty), ``bad_price`` (NULL), ``bad_timestamp``
    (no event time), else ``ok``.  Zero and negative prices are ``ok``.
    """
    keep = ["kafka_partition", "msg_offset"]
    decoded = decode_messages(messages, PRICE_FIELDS, keep)
    status = (
        F.when(~F.col("_object"), "malformed")
        .when(F.col("asset").isNull() | (F.col("asset") == ""), "missing_asset")
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("event_time").isNull(), "bad_timestamp")
        .otherwise("ok")
    )
    return decoded.select(
        *keep,
        status.alias("status"),
        "asset",
        "price",
        "timestamp",
        "event_time",
        F.col("_raw").alias("raw"),
    )


def select_assets(df: DataFrame, assets: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows whose ``asset`` is one of ``assets``, compared exactly (case included).

    The list becomes an ``IN`` predicate, which Parquet scans push down.
    """
    return df.where(F.col("asset").isin(list(assets)))


def _unusable(price: Column) -> Column:
    return price.isNull() | F.isnan(price) | (price == 0)


def resolve_quote(snapshots: DataFrame) -> DataFrame:
    """The price the fallback rule picks for each quote poll, and its source.

    Last price unless NULL or 0 (NaN counts as present); else the previous
    close.  If that candidate is NULL, 0 or NaN and the poll fetched at least
    one bar, the close of the last bar, even NaN.  ``usable`` is false for a
    NULL, 0 or NaN result; negative prices are usable.
    """
    last = F.col("last_price")
    take_last = last.isNotNull() & (last != 0)
    candidate = F.when(take_last, last).otherwise(F.col("previous_close"))
    source = F.when(take_last, F.lit("last")).otherwise(F.lit("previous"))
    has_bars = F.coalesce(F.size("bars"), F.lit(0)) > 0
    last_bar_close = F.try_element_at(F.col("bars"), F.lit(-1)).getField("close")
    use_bar = _unusable(candidate) & has_bars
    chosen = F.when(use_bar, last_bar_close).otherwise(candidate)
    return snapshots.select(
        "snapshot_id",
        "asset",
        "polled_at",
        chosen.alias("chosen_price"),
        F.when(use_bar, F.lit("bar")).otherwise(source).alias("source"),
    ).withColumn("usable", ~_unusable(F.col("chosen_price")))


def quote_ticks(snapshots: DataFrame) -> DataFrame:
    """Price tick messages from quote polls.

    Unusable prices are dropped first, then the price is rounded half away
    from zero to two decimals (so 0.004 is sent as 0.0), stamped with the poll
    time and encoded as a JSON ``value``.
    """
    resolved = resolve_quote(snapshots).where(F.col("usable"))
    ticks = resolved.select(
        "snapshot_id",
        "asset",
        round_half_up(F.col("chosen_price"), 2).alias("price"),
        format_timestamp("polled_at").alias("timestamp"),
    )
    value = F.to_json(F.struct("asset", "price", "timestamp"), {"ignoreNullFields": "false"})
    return ticks.withColumn("value", value)


# Epoch seconds of the years 1 to 9999; others are no publish time.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def normalize_headlines(responses: DataFrame, limit: int = HEADLINE_LIMIT) -> DataFrame:
    """Headline messages from headline poll responses.

    Only the first ``limit`` items of each response count, by array position,
    before untitled items are dropped.  The nested layout wins over the flat
    one; the publisher defaults to ``Unknown``; the publish time is the nested
    text as written, else the flat epoch seconds as UTC text if they
    are a date, else the poll time.  A NULL ``content`` or ``provider`` reads as absent, so one bad item
    never affects another.
    """
    items = responses.select(
        "response_id",
        "asset",
        "polled_at",
        F.posexplode(F.slice("items", 1, limit)).alias("pos", "item"),
    )
    content = F.col("item.content")
    epoch = F.col("item.providerPublishTime")
    title = F.coalesce(_non_empty(content.getField("title")), F.col("item.title"))
    publisher = F.coalesce(
        _non_empty(content.getField("provider").getField("displayName")),
        F.col("item.publisher"),
        F.lit(DEFAULT_PUBLISHER),
    )
    published = F.coalesce(
        _non_empty(content.getField("pubDate")),
        F.when((epoch != 0) & epoch.between(*_EPOCH_RANGE), format_timestamp(F.timestamp_seconds(epoch))),
        format_timestamp("polled_at"),
    )
    rows = items.select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "asset",
        title.alias("title"),
        publisher.alias("publisher"),
        published.alias("timestamp"),
    ).where(F.col("title").isNotNull() & (F.col("title") != ""))
    value = F.to_json(
        F.struct("asset", "title", "publisher", "timestamp"), {"ignoreNullFields": "false"}
    )
    return rows.withColumn("value", value)
