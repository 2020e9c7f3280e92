"""The daily summary job and its three sinks.

The summary is computed once: it is written to the lake first, and the
warehouse table and the search index are fed from that written copy, so all
three carry the same rows and the same ``created_at``.  Every sink replaces
its previous content, so a rerun or a retry never adds rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.summary import summary_of_layers, union_layers
from tickwise.session import ensure_utc
from tickwise.sinks.lake import overwrite_parquet
from tickwise.sinks.search import deliver_bulk, search_documents, switch_alias
from tickwise.sinks.warehouse import overwrite_warehouse_table
from tickwise.sources.lake import LakeLayers, read_layers


@dataclass(frozen=True)
class SummarySinks:
    """Where the summary is published.

    Only ``parquet_path`` is required; a warehouse also needs the name of its
    table, and a search endpoint that of its index.
    """

    parquet_path: str
    jdbc_url: str | None = None
    jdbc_table: str | None = None
    jdbc_properties: dict = field(default_factory=dict)
    search_endpoint: str | None = None
    search_index: str | None = None
    search_batch_documents: int = 1000

    def __post_init__(self) -> None:
        if self.jdbc_url and not self.jdbc_table:
            raise ValueError("jdbc_table is missing: name the warehouse table that the summary replaces")
        if self.search_endpoint and not self.search_index:
            raise ValueError("search_index is missing: name the index that the summary goes to")


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def compute_summary(
    spark: SparkSession, layers: LakeLayers, run_ts: dt.datetime | None = None
) -> DataFrame | None:
    """The stamped summary over the four layers (lazy), or None without prices."""
    ensure_utc(spark)
    return _summary_of(read_layers(spark, layers), run_ts)


def _summary_of(parts: dict, run_ts: dt.datetime | None) -> DataFrame | None:
    return summary_of_layers(
        parts["history_prices"],
        parts["stream_prices"],
        parts["history_news"],
        parts["stream_news"],
        run_ts or now_utc(),
    )


def publish_summary(spark: SparkSession, summary: DataFrame, sinks: SummarySinks) -> DataFrame:
    """Write ``summary`` to the lake, then the warehouse and index from that copy.

    The warehouse write and the index delivery read the same written copy and
    do not depend on each other, so they run as two concurrent Spark jobs; if
    either fails, the job fails.
    """
    overwrite_parquet(summary, sinks.parquet_path)
    published = spark.read.parquet(sinks.parquet_path)

    def to_warehouse() -> None:
        overwrite_warehouse_table(published, sinks.jdbc_url, sinks.jdbc_table, sinks.jdbc_properties)

    def to_index() -> None:
        # An index of its own for each run: rows that are gone leave no documents.
        run_index = f"{sinks.search_index}-{uuid.uuid4().hex}"
        documents = search_documents(published, run_index)
        delivered = deliver_bulk(documents, sinks.search_endpoint, sinks.search_batch_documents)
        total = delivered.agg(F.sum("documents")).first()[0] or 0
        expected = published.count()
        if total != expected:
            raise RuntimeError(f"indexed {total} documents, expected {expected}")
        switch_alias(sinks.search_endpoint, sinks.search_index, run_index)

    steps = [step for step, wanted in ((to_warehouse, sinks.jdbc_url), (to_index, sinks.search_endpoint)) if wanted]
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()
    return published


def run_daily_summary(
    spark: SparkSession,
    layers: LakeLayers,
    sinks: SummarySinks,
    run_ts: dt.datetime | None = None,
) -> DataFrame | None:
    """Rebuild and publish the daily summary; None (nothing written) without prices.

    An absent layer is skipped; a layer that exists but cannot be read fails
    the job before anything is written.  Each layer is listed once.
    """
    ensure_utc(spark)
    parts = read_layers(spark, layers)
    prices = union_layers(parts["history_prices"], parts["stream_prices"])
    if prices is None or prices.isEmpty():
        return None
    return publish_summary(spark, _summary_of(parts, run_ts), sinks)
