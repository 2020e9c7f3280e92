"""Keeping the daily summary current without rebuilding it.

The stream layers only grow, and every summary column is a count, a sum, a
minimum or a maximum (a mean is a sum over a count), so a day's figures can
be merged from per-batch partial aggregates.  Each run:

1. reads only the stream-layer files it has not seen (a file-stream query per
   layer with ``availableNow``; its checkpoint remembers the files) and
   stores their partial aggregates per day, asset and batch;
2. re-aggregates the history layers when they were replaced (they are
   rewritten wholesale by the backfill) and compares each day's rows with those
   of before; only when another score column applies, for example once a first
   news layer arrives, does every day count as touched;
3. recomputes the summary rows of the touched days from the stored partials
   and overwrites only those day partitions of the summary table.

A rerun with no new rows changes nothing; late rows update their own day; the
result equals a full rebuild apart from ``created_at`` (and the last bits of
floating-point means, whose sums are added in a different order).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.topics import KEEP_ALL_FILES
from tickwise.functions.timefmt import event_date
from tickwise.operators.summary import KEYS, SCORE_COLUMNS, stamp, union_layers, without_news
from tickwise.plans.daily_batch import now_utc
from tickwise.schemas import DAILY_SUMMARY, SUMMARY_COLUMNS
from tickwise.session import ensure_utc
from tickwise.sources.lake import LakeLayers, as_paths, is_absent, path_exists, read_layer

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if is_absent(err):
            return None
        raise


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def price_partials(rows: DataFrame) -> DataFrame:
    """Count, sum, minimum and maximum of non-NULL prices per day and asset."""
    return (
        rows.select(event_date("timestamp").alias("execution_date"), "asset", "price")
        .groupBy(*KEYS)
        .agg(
            F.count("price").alias("n"),
            F.sum("price").alias("s"),
            F.min("price").alias("lo"),
            F.max("price").alias("hi"),
        )
    )


def news_partials(rows: DataFrame) -> DataFrame:
    """Count and sum of non-NULL scores per day and asset, for every score column.

    Which of them the summary uses can change when another layer arrives, so
    all are kept; a column that the rows lack counts 0.
    """
    scores = [
        (F.col(name) if name in rows.columns else F.lit(None)).cast("double").alias(name) for name in SCORE_COLUMNS
    ]
    sums = [agg for name in SCORE_COLUMNS for agg in (F.count(name).alias(f"n_{name}"), F.sum(name).alias(f"s_{name}"))]
    return rows.select(event_date("timestamp").alias("execution_date"), "asset", *scores).groupBy(*KEYS).agg(*sums)


class IncrementalSummary:
    """The daily summary kept in ``table_path``, partitioned by day.

    ``state_dir`` holds the stream checkpoints, the stored partials and the
    record of what has been applied; keep it with the table.
    """

    def __init__(self, spark: SparkSession, layers: LakeLayers, table_path: str, state_dir: str):
        self.spark = spark
        self.layers = layers
        self.table_path = table_path.rstrip("/")
        self.state = state_dir.rstrip("/")
        self.history: str | None = None

    # -- inputs ----------------------------------------------------------------

    def _score_column(self) -> str | None:
        news = union_layers(
            read_layer(self.spark, self.layers.history_news),
            read_layer(self.spark, self.layers.stream_news),
        )
        if news is None or "asset" not in news.columns:
            return None
        return next((c for c in SCORE_COLUMNS if c in news.columns), None)

    def _consume_stream(self, kind: str, index: int, path: str) -> None:
        """Store partials of the files of one stream-layer path not seen before."""
        if _read_or_none(self.spark, path) is None:
            return
        schema = self.spark.read.parquet(path).schema
        reader = self.spark.readStream.schema(schema).option("maxFileAge", KEEP_ALL_FILES)
        if _is_file(self.spark, path):
            reader = reader.option("pathGlobFilter", os.path.basename(path))
            path = os.path.dirname(path)
        rows = reader.parquet(path)
        target = f"{self.state}/partials/kind={kind}/src={index}"

        def store(batch: DataFrame, epoch_id: int) -> None:
            parts = price_partials(batch) if kind == "price" else news_partials(batch)
            parts.write.mode("overwrite").parquet(f"{target}/batch={epoch_id:012d}")

        query = (
            rows.writeStream.foreachBatch(store)
            .option("checkpointLocation", f"{self.state}/checkpoints/{kind}-{index}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _history_files(self) -> str:
        """What the history files are, found without reading them.

        A backfill that rewrites a file under the same name still changes its
        size or time, so a replaced layer is always noticed.
        """
        parts = []
        for path in as_paths(self.layers.history_prices) + as_paths(self.layers.history_news):
            if not path_exists(self.spark, path):
                parts.append(f"absent:{path}")
                continue
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
            parts.append("|".join(map(str, [path, *files.agg(F.count("path"), digest).first()])))
        return hashlib.sha256("\n".join(parts).encode()).hexdigest()

    def _applied_history(self) -> dict:
        """The history and score column that the summary was last made from."""
        try:
            row = self.spark.read.text(f"{self.state}/history_applied").first()
        except AnalysisException as err:
            if not is_absent(err):
                raise
            return {}
        return json.loads(row.value) if row else {}

    def _store_history(self, folder: str) -> None:
        """Partials of the history layers, and a digest of each day's rows that no order changes."""
        empty = {"price": "asset string, price double, timestamp string", "news": "asset string, timestamp string, sentiment_polarity double"}
        layers = {"price": self.layers.history_prices, "news": self.layers.history_news}
        for kind, partials in (("price", price_partials), ("news", news_partials)):
            rows = read_layer(self.spark, layers[kind])
            rows = self.spark.createDataFrame([], empty[kind]) if rows is None else rows
            # In day order, so that recomputing a few days skips the files of the others.
            partials(rows).sort("execution_date").write.mode("overwrite").parquet(f"{folder}/kind={kind}")
            values = [c for c in ("price", *SCORE_COLUMNS) if c in rows.columns]
            digest = F.sum(F.xxhash64("asset", *values).cast("decimal(38, 0)"))
            days = rows.groupBy(event_date("timestamp").alias("execution_date")).agg(F.count("*").alias("n"), digest.alias("digest"))
            days.coalesce(1).write.mode("overwrite").parquet(f"{folder}/days={kind}")

    def _changed_days(self, old: str | None, new: str) -> list:
        """Days whose history rows differ between two stored histories."""
        found = set()
        for kind in ("price", "news"):
            before, after = (
                {tuple(x) for x in self.spark.read.parquet(f"{folder}/days={kind}").collect()} if folder else set() for folder in (old, new)
            )
            found |= {day for day, *_ in before ^ after}
        return list(found)

    # -- applying ----------------------------------------------------------------

    def _partials(self, kind: str, columns: list[str]) -> DataFrame:
        columns = [*KEYS, *columns]
        history = self.spark.read.parquet(f"{self.history}/kind={kind}").select(*columns)
        stream = _read_or_none(self.spark, f"{self.state}/partials/kind={kind}")
        if stream is None:
            return history
        return history.unionByName(stream.select(*columns))

    def _pending(self) -> DataFrame | None:
        """(kind, src, batch, execution_date) of stored batches not yet applied."""
        stored = _read_or_none(self.spark, f"{self.state}/partials")
        if stored is None:
            return None
        batches = stored.select("kind", "src", "batch", "execution_date")
        applied = _read_or_none(self.spark, f"{self.state}/applied")
        if applied is not None:
            batches = batches.join(applied, on=["kind", "src", "batch"], how="left_anti")
        return batches

    def _summary_rows(self, score: str | None, run_ts: dt.datetime) -> DataFrame:
        prices = (
            self._partials("price", ["n", "s", "lo", "hi"])
            .groupBy(*KEYS)
            .agg(
                F.sum("n").alias("total_price_records"),
                F.sum("s").alias("_s"),
                F.min("lo").alias("min_price"),
                F.max("hi").alias("max_price"),
            )
            .withColumn("avg_price", F.try_divide(F.col("_s"), F.col("total_price_records").cast("double")))
            .drop("_s")
        )
        if score is None:
            return stamp(without_news(prices), run_ts)
        news = (
            self._partials("news", [f"n_{score}", f"s_{score}"])
            .groupBy(*KEYS)
            .agg(F.sum(f"n_{score}").alias("total_news_records"), F.sum(f"s_{score}").alias("_s"))
            .withColumn("avg_sentiment", F.try_divide(F.col("_s"), F.col("total_news_records").cast("double")))
            .drop("_s")
        )
        return stamp(prices.join(news, on=KEYS, how="left"), run_ts)

    def run(self, run_ts: dt.datetime | None = None) -> DataFrame:
        """Apply new layer rows; return the current summary table."""
        ensure_utc(self.spark)
        run_ts = run_ts or now_utc()
        score = self._score_column()
        for kind, paths in (("price", self.layers.stream_prices), ("news", self.layers.stream_news)):
            for index, path in enumerate(as_paths(paths)):
                self._consume_stream(kind, index, path)

        applied, files = self._applied_history(), self._history_files()
        full = applied.get("score") != score or _read_or_none(self.spark, self.table_path) is None
        replaced = full or applied.get("files") != files
        self.history = applied.get("folder")
        touched = []
        if replaced:
            self.history = f"{self.state}/history-{uuid.uuid4().hex}"
            self._store_history(self.history)
            touched = self._changed_days(applied.get("folder"), self.history)

        pending = self._pending()
        rows = self._summary_rows(score, run_ts)
        # One task per day writes that day's partition: one file per day
        # instead of one per task and day.
        if full:
            rows.repartition("execution_date").write.mode("overwrite").partitionBy("execution_date").parquet(self.table_path)
        else:
            if pending is not None:
                touched += [r.execution_date for r in pending.select("execution_date").distinct().collect()]
            self._replace_days(rows, list(set(touched)))
        if pending is not None:
            pending.select("kind", "src", "batch").distinct().write.mode("append").parquet(f"{self.state}/applied")
        if replaced:
            record = json.dumps({"score": score, "files": files, "folder": self.history})
            self.spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("overwrite").text(f"{self.state}/history_applied")
        return self.read()

    def _replace_days(self, rows: DataFrame, days: list) -> None:
        """Write the summary rows of ``days`` anew; a day that has none left keeps an empty folder."""
        if not days:
            return
        selector = F.col("execution_date").isin([d for d in days if d]) | (F.col("execution_date").isNull() & F.lit(None in days))
        fresh = rows.where(selector).persist()
        (
            fresh.repartition("execution_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("execution_date")
            .parquet(self.table_path)
        )
        left = {r.execution_date for r in fresh.select("execution_date").distinct().collect()}
        for day in set(days) - left:
            folder = f"{self.table_path}/execution_date={day or '__HIVE_DEFAULT_PARTITION__'}"
            if path_exists(self.spark, folder):
                fresh.limit(0).drop("execution_date").write.mode("overwrite").parquet(folder)
        fresh.unpersist()

    def read(self) -> DataFrame:
        """The summary table, with the day partition read as a date column."""
        stored = self.spark.read.schema(DAILY_SUMMARY).parquet(self.table_path)
        return stored.select(*SUMMARY_COLUMNS)
