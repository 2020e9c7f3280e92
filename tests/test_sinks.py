import datetime as dt
import io
import json
import os
import urllib.error
import urllib.request

import pytest

from tickwise.sinks.search import _answer, deliver_bulk, search_documents, switch_alias
from tickwise.sinks.warehouse import overwrite_warehouse_table
from tickwise.sources.warehouse import read_warehouse_table

SCHEMA = (
    "execution_date date, asset string, total_price_records long, avg_price double, min_price double, "
    "max_price double, avg_sentiment double, total_news_records long, created_at timestamp"
)
RUN = dt.datetime(2024, 2, 1)


def _summary(spark):
    rows = [
        (dt.date(2024, 1, 1), "BBB", 1, 50.0, 50.0, 50.0, None, None, RUN),
        (None, None, 0, None, None, None, None, None, RUN),
        (dt.date(2024, 1, 2), "AAA", 3, 105.0, 102.0, 109.0, 0.0, 3, RUN),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_search_documents_layout(spark):
    docs = {r.doc_id: r for r in search_documents(_summary(spark), "daily-summary").collect()}
    assert set(docs) == {"2024-01-01:BBB", "null:null", "2024-01-02:AAA"}
    bbb = docs["2024-01-01:BBB"]
    assert json.loads(bbb.action) == {"index": {"_index": "daily-summary", "_id": "2024-01-01:BBB"}}
    assert json.loads(bbb.document) == {
        "execution_date": "2024-01-01",
        "asset": "BBB",
        "total_price_records": 1,
        "avg_price": 50.0,
        "min_price": 50.0,
        "max_price": 50.0,
        "avg_sentiment": 0.0,
        "total_news_records": 0,
        "created_at": "2024-02-01 00:00:00.000000",
    }
    nulls = json.loads(docs["null:null"].document)
    assert nulls["execution_date"] is None and nulls["asset"] is None
    assert bbb.body == bbb.action + "\n" + bbb.document + "\n"


def test_deliver_bulk_in_bounded_batches(spark, scratch):
    folder = os.path.join(scratch, "bulk-ok")
    docs = search_documents(_summary(spark).repartition(2), "idx")
    sent = deliver_bulk(docs, f"file://{folder}", max_documents=1).collect()
    assert sum(r.documents for r in sent) == 3
    assert all(r.documents == 1 for r in sent)
    bodies = [open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder))]
    assert all(b.endswith("\n") and b.count("\n") == 2 for b in bodies)


def test_deliver_bulk_fails_on_item_errors(spark, monkeypatch):
    import tickwise.sinks.search as search

    def failing_post(endpoint, body, task, batch):
        return {"errors": True, "items": [{"index": {"status": 400, "error": {"type": "mapper_parsing_exception"}}}]}

    monkeypatch.setattr(search, "_post", failing_post)
    docs = search_documents(_summary(spark), "idx")
    with pytest.raises(Exception, match="item errors"):
        deliver_bulk(docs, "http://unused.invalid").collect()


def test_warehouse_overwrite_round_trip(spark, scratch):
    url = f"jdbc:derby:{scratch}/derby-roundtrip;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}
    summary = _summary(spark)
    overwrite_warehouse_table(summary, url, "summary_t", props)
    overwrite_warehouse_table(summary, url, "summary_t", props)
    back = read_warehouse_table(spark, url, "summary_t", props)
    assert back.count() == 3
    assert back.where("asset = 'AAA'").first().total_news_records == 3


def test_rows_inserted_twice_by_a_retried_task_never_reach_the_table(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    url = f"jdbc:derby:{scratch}/derby-retry;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}
    summary, write, filled = _summary(spark), DataFrameWriter.jdbc, []

    def retried_once(writer, url, table, mode=None, properties=None):
        write(writer, url, table, mode, properties)
        if mode == "overwrite":
            filled.append(table)
            if len(filled) == 1:  # as if the task had committed and then run again
                write(summary.limit(1).write, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", retried_once)
    overwrite_warehouse_table(summary, url, "summary_r", props)
    assert len(filled) == 2
    back = read_warehouse_table(spark, url, "summary_r", props)
    assert sorted(map(str, back.collect())) == sorted(map(str, summary.collect()))
    overwrite_warehouse_table(summary.where("asset = 'AAA'"), url, "summary_r", props)
    assert [r.asset for r in back.collect()] == ["AAA"]
    tables = read_warehouse_table(spark, url, "SYS.SYSTABLES", props).where("TABLETYPE = 'T'")
    assert [r.TABLENAME for r in tables.collect()] == ["SUMMARY_R"]  # no staging table stays


def test_warehouse_read_in_parts(spark, scratch):
    url = f"jdbc:derby:{scratch}/derby-parts;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}
    days = spark.range(40).selectExpr("date_add(date'2024-01-01', int(id)) AS execution_date", "id")
    days = days.union(spark.sql("SELECT CAST(NULL AS date), -1L"))
    overwrite_warehouse_table(days, url, "days", props)
    back = read_warehouse_table(spark, url, "days", props, split_by="execution_date", partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in back.collect()) == list(range(-1, 40))
    overwrite_warehouse_table(days.limit(0), url, "days", props)
    assert read_warehouse_table(spark, url, "days", props, split_by="execution_date").count() == 0


def test_publish_to_archive_keeps_message_identity(spark, scratch):
    import uuid

    from tickwise.sinks.topics import publish_messages
    from tickwise.sources.topics import TopicSource, read_topic

    topic = TopicSource(path=os.path.join(scratch, uuid.uuid4().hex))
    values = spark.createDataFrame([(f'{{"n": {i}}}',) for i in range(50)], "value string").repartition(3)
    publish_messages(values, topic)
    publish_messages(values, topic)
    archived = read_topic(spark, topic)
    assert archived.count() == 100
    assert archived.select("kafka_partition", "msg_offset").distinct().count() == 100
    assert sorted(r.value.decode() for r in archived.collect()) == sorted([f'{{"n": {i}}}' for i in range(50)] * 2)


def test_warehouse_sql_runs_on_spark(spark, scratch):
    from tickwise.sources.warehouse import query_warehouse_table

    url = f"jdbc:derby:{scratch}/derby-sql;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}
    overwrite_warehouse_table(_summary(spark), url, "daily_summary", props)
    rows = query_warehouse_table(
        spark,
        url,
        "daily_summary",
        """
        SELECT asset, COUNT(*) AS days, MAX(avg_price) AS highest
        FROM daily_summary GROUP BY asset HAVING MAX(avg_price) > 0 ORDER BY asset
        """,
        props,
    ).collect()
    expected = _summary(spark).where("avg_price > 0").groupBy("asset").agg({"avg_price": "max"}).orderBy("asset").collect()
    assert [(r.asset, r.highest) for r in rows] == [tuple(r) for r in expected]
    assert all(r.days >= 1 for r in rows)


def test_alias_moves_to_the_new_index_without_deleting():
    sent = []
    switch_alias("http://search:9200/", "daily", "daily-2", send=lambda request: sent.append(request) or {})
    (request,) = sent
    assert request.full_url == "http://search:9200/_aliases"
    actions = json.loads(request.data)["actions"]
    assert [next(iter(a)) for a in actions] == ["remove", "add"]  # "remove" takes the name away, not the index
    assert actions[1]["add"] == {"index": "daily-2", "alias": "daily"}


def test_busy_search_engine_is_asked_again():
    replies, pauses = [429, 503, 200], []

    def open_url(request, timeout):
        code = replies.pop(0)
        if code != 200:
            raise urllib.error.HTTPError(request.full_url, code, "busy", {}, None)
        return io.BytesIO(b'{"errors": false}')

    request = urllib.request.Request("http://search:9200/_bulk")
    assert _answer(request, open_url, pauses.append) == {"errors": False}
    assert len(pauses) == 2
    replies[:] = [400]
    with pytest.raises(urllib.error.HTTPError):
        _answer(request, open_url, pauses.append)
    assert len(pauses) == 2
