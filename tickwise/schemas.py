"""Schemas of the messages, lake layers and published tables."""

from pyspark.sql import types as T

# Fields of a price message and their JSON kinds.
PRICE_FIELDS = {"asset": "string", "price": "number", "timestamp": "string"}

# Fields of a headline message and their JSON kinds.
NEWS_FIELDS = {"asset": "string", "title": "string", "publisher": "string", "timestamp": "string"}

# The envelope of a topic message (Kafka's own column names, plus the broker
# arrival time).
TOPIC_ENVELOPE = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

STREAM_PRICES = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

STREAM_NEWS = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("sentiment_polarity", T.DoubleType()),
    ]
)

DAILY_SUMMARY = T.StructType(
    [
        T.StructField("execution_date", T.DateType()),
        T.StructField("asset", T.StringType()),
        T.StructField("total_price_records", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("avg_sentiment", T.DoubleType()),
        T.StructField("total_news_records", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SUMMARY_COLUMNS = [f.name for f in DAILY_SUMMARY.fields]
