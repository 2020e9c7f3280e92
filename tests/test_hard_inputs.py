"""Inputs that once lost or changed data: odd JSON, trailing newlines, old files, huge epochs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tickwise.functions.jsontext import decode_fields
from tickwise.functions.timefmt import event_date, event_time
from tickwise.operators.feeds import normalize_headlines
from tickwise.plans.catalog import asset_price_pivot
from tickwise.session import ensure_utc
from tickwise.sources.topics import TopicSource, read_topic_stream


def test_only_one_whole_object_is_a_message(spark):
    ensure_utc(spark)
    texts = {
        '{"a":"x"}': "x",
        ' {"a":"x"}\n': "x",
        '{"a":"w","a":"x"}': "x",
        '{"a":"x"}{"b":1}': None,
        '{"a":"x"} }': None,
        '{"a":"x"},{"a":"y"}': None,
        '{"a":"x"': None,
        '["a"]': None,
        "": None,
        None: None,
    }
    rows = spark.createDataFrame([(x,) for x in texts], "t string")
    found = [r.a for r in rows.select(*decode_fields(F.col("t"), {"a": "string"})).collect()]
    assert found == list(texts.values())


def test_trailing_newline_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2024-01-02\n",), ("2024-01-02 10:00:00\n",), ("2024-01-02",)], "t string")
    found = rows.select(event_date("t").alias("d"), event_time("t").alias("e")).collect()
    assert [r.d for r in found] == [None, dt.date(2024, 1, 2), dt.date(2024, 1, 2)]
    assert found[1].e is None


def test_huge_epoch_falls_back_to_the_poll_time(spark):
    item = "struct<content:struct<title:string,pubDate:string,provider:struct<displayName:string>>,title:string,publisher:string,providerPublishTime:long>"
    row = (1, "QVX", dt.datetime(2024, 3, 25), [(None, "one", "p", 10**14), (None, "two", "p", 1711324800)])
    polls = spark.createDataFrame([row], f"response_id long, asset string, polled_at timestamp, items array<{item}>")
    found = {r.title: r.timestamp for r in normalize_headlines(polls).collect()}
    assert set(found) == {"one", "two"}
    assert found["one"].startswith("2024-03-25")


def test_files_with_old_times_are_read(spark, scratch):
    folder, landed = f"{scratch}/old-files", f"{scratch}/old-files-landed"
    message = ("cast(0 AS int) AS kafka_partition", "id AS msg_offset", "current_timestamp() AS arrived_at", "cast('x' AS binary) AS value")
    for part in range(2):
        spark.range(5).selectExpr(*message).coalesce(1).write.mode("append").parquet(folder)
        if part:  # the second delivery kept the times of its source
            new = max((f"{folder}/{x}" for x in os.listdir(folder) if x.endswith(".parquet")), key=os.path.getmtime)
            os.utime(new, (1_600_000_000, 1_600_000_000))
        stream = read_topic_stream(spark, TopicSource(topic="t", path=folder))
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{landed}-state").trigger(availableNow=True).start(landed)
        query.awaitTermination()
    assert spark.read.parquet(landed).count() == 10


def test_pivot_takes_any_symbols(spark, data_dir):
    assert asset_price_pivot(spark, f"{data_dir}/sf0.001", ["QVX-USD"]).columns[1:] == ["QVX-USD"]
