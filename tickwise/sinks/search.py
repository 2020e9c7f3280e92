"""Search-index documents and their delivery to a bulk endpoint.

Each summary row becomes an ``index`` action line and a flat document line.
The document id is built from the day and the asset, so re-indexing replaces
documents instead of adding copies.

Delivery runs on the executors: every task sends its own rows in batches of
bounded size, so nothing passes through the driver.  A response that reports
item errors fails the task, and so the job.
"""

from __future__ import annotations

import json
import os
import random
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.timefmt import format_timestamp_micros

#: How often a busy search engine is asked again.
RETRIES = 6

DELIVERY_SCHEMA = "task int, batch int, documents long, bytes long, took_ms long"


def _or_null_text(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def search_documents(summary: DataFrame, index: str) -> DataFrame:
    """``doc_id``, ``action``, ``document`` and ``body`` for every summary row.

    Counts default to 0 and measures to 0.0 in the document; the day is
    ``yyyy-MM-dd`` text or JSON null; ``created_at`` is microsecond text.
    """
    day_text = F.date_format("execution_date", "yyyy-MM-dd")
    doc_id = F.concat_ws(":", _or_null_text(day_text), _or_null_text(F.col("asset")))
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index"))
    )
    document = F.to_json(
        F.struct(
            day_text.alias("execution_date"),
            F.col("asset"),
            F.coalesce("total_price_records", F.lit(0)).cast("long").alias("total_price_records"),
            F.coalesce("avg_price", F.lit(0.0)).cast("double").alias("avg_price"),
            F.coalesce("min_price", F.lit(0.0)).cast("double").alias("min_price"),
            F.coalesce("max_price", F.lit(0.0)).cast("double").alias("max_price"),
            F.coalesce("avg_sentiment", F.lit(0.0)).cast("double").alias("avg_sentiment"),
            F.coalesce("total_news_records", F.lit(0)).cast("long").alias("total_news_records"),
            format_timestamp_micros("created_at").alias("created_at"),
        ),
        {"ignoreNullFields": "false"},
    )
    return (
        summary.withColumn("doc_id", doc_id)
        .select("doc_id", action.alias("action"), document.alias("document"))
        .withColumn("body", F.concat(F.col("action"), F.lit("\n"), F.col("document"), F.lit("\n")))
    )


def _post(endpoint: str, body: bytes, task: int, batch: int) -> dict:
    """Send one bulk body; ``file://`` endpoints write it to a folder instead.

    A file endpoint names the file after the task and batch, so a retried task
    replaces its own files.
    """
    if endpoint.startswith("file://"):
        folder = endpoint[len("file://"):]
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"bulk-{task:05d}-{batch:05d}.ndjson"), "wb") as out:
            out.write(body)
        lines = body.count(b"\n") // 2
        return {"took": 0, "errors": False, "items": [{"index": {"status": 201}}] * lines}
    request = urllib.request.Request(
        endpoint.rstrip("/") + "/_bulk",
        data=body,
        headers={"Content-Type": "application/x-ndjson"},
        method="POST",
    )
    return _answer(request)


def _answer(request: urllib.request.Request, open_url: Callable = urllib.request.urlopen, wait: Callable = time.sleep) -> dict:
    """The JSON reply; a busy engine (429 or 503) is asked again after growing pauses."""
    for attempt in range(RETRIES + 1):
        try:
            with open_url(request, timeout=120) as response:
                return json.loads(response.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            if err.code not in (429, 503) or attempt == RETRIES:
                raise
            wait(2**attempt * random.uniform(0.5, 1.5))  # tasks should not return all at once


def switch_alias(endpoint: str, alias: str, index: str, send: Callable[[urllib.request.Request], dict] = _answer) -> None:
    """Let ``alias`` name ``index`` alone, in one step; earlier indexes keep their documents.

    Call it after delivery.  A ``file://`` endpoint only collects bulk bodies
    and has no aliases.
    """
    if endpoint.startswith("file://"):
        return
    actions = [
        {"remove": {"index": f"{alias}-*", "alias": alias, "must_exist": False}},
        {"add": {"index": index, "alias": alias}},
    ]
    send(
        urllib.request.Request(
            endpoint.rstrip("/") + "/_aliases",
            data=json.dumps({"actions": actions}).encode("utf-8"),
            headers={"Content-Type": "application/json"},
            method="POST",
        )
    )


def _check(response: dict) -> None:
    if not response.get("errors"):
        return
    failed = [
        item
        for item in response.get("items", [])
        for result in item.values()
        if isinstance(result, dict) and result.get("error")
    ]
    raise RuntimeError(f"bulk request reported {len(failed)} item errors, first: {failed[:1]}")


def deliver_bulk(
    documents: DataFrame,
    endpoint: str,
    max_documents: int = 1000,
    max_bytes: int = 5 * 1024 * 1024,
) -> DataFrame:
    """Send ``body`` lines to ``endpoint`` in bounded batches from every task.

    Returns one row per request sent (task, batch, documents, bytes, took_ms).
    The DataFrame is lazy: delivery happens when it is evaluated.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        pending: list[bytes] = []
        size = 0
        batch_no = 0
        sent = []

        def flush() -> None:
            nonlocal pending, size, batch_no
            if not pending:
                return
            body = b"".join(pending)
            response = _post(endpoint, body, task, batch_no)
            _check(response)
            sent.append((task, batch_no, len(pending), len(body), int(response.get("took", 0))))
            batch_no += 1
            pending, size = [], 0

        for record_batch in batches:
            for body in record_batch.column("body").to_pylist():
                data = body.encode("utf-8")
                if pending and (len(pending) >= max_documents or size + len(data) > max_bytes):
                    flush()
                pending.append(data)
                size += len(data)
        flush()
        if sent:
            columns = list(zip(*sent))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], pa.int32()),
                    pa.array(columns[1], pa.int32()),
                    pa.array(columns[2], pa.int64()),
                    pa.array(columns[3], pa.int64()),
                    pa.array(columns[4], pa.int64()),
                ],
                names=["task", "batch", "documents", "bytes", "took_ms"],
            )

    # Ship this module's helpers with the function, so executors need only
    # pyarrow and the standard library.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return documents.select("body").mapInArrow(send, DELIVERY_SCHEMA)
