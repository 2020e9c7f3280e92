"""Rewriting a live layer's many small files into few files per event day.

Only days with newly landed rows are written again.  Before the new files
count, each day's number of rows and the sum of their hashes are compared with
what went in; a run that fails, or finds a difference, leaves the layer as it
was.  Live feeds may go on meanwhile: batches that land during a run are left
for the next one, and readers find them beside the days.  Run one compaction
of a layer at a time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.timefmt import event_date
from tickwise.sources.compacted import Day, Manifest, landed_batch, publish_manifest, read_manifest, uncovered
from tickwise.sources.lake import EVENT_DAY, STORE, path_exists

TARGET_BYTES = 128 << 20
DAY = "execution_date"


def _day_totals(rows: DataFrame, columns: list[str]) -> dict:
    """Rows, files and sum of row hashes for each day."""
    digest = F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))
    by_file = rows.select(DAY, F.input_file_name().alias("file"), *[c for c in columns if c != DAY])
    found = by_file.groupBy(DAY, "file").agg(F.count("*").alias("n"), digest.alias("d")).groupBy(DAY)
    totals = found.agg(F.sum("n").alias("n"), F.count("*").alias("files"), F.sum("d").alias("d")).collect()
    return {x[DAY]: (x.n, x.files, int(x.d)) for x in totals}


def _size(spark: SparkSession, paths: list[str]) -> int:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.agg(F.sum("length")).first()[0] or 0


def compact_layer(spark: SparkSession, layer: str, store: str | None = None, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Bring a layer's store up to date; ``execution_date, row_count, files`` of all its days.

    ``store`` is a folder that only compaction writes, by default one inside
    the layer that other readers of the layer skip.  A day gets one file for
    about every ``target_bytes``.
    """
    layer = layer.rstrip("/")
    if any(x.rpartition("/")[2].startswith(f"{EVENT_DAY}=") for x in uncovered(spark, layer, Manifest())):
        raise ValueError(f"{layer} is divided by event day already; its folders go on growing, so a store cannot tell what it holds")
    store = (store or f"{layer}/{STORE}").rstrip("/")
    before = read_manifest(spark, store)
    # A batch that is still being written, or whose writer failed, waits for a later run.
    paths = [x for x in uncovered(spark, layer, before) if not landed_batch(x.rpartition("/")[2]) or path_exists(spark, f"{x}/_SUCCESS")]
    manifest = _rewritten(spark, before, paths, store, target_bytes) if paths else before
    days = [(x.day, x.rows, x.files) for x in manifest.days]
    return spark.createDataFrame(days, f"{DAY} date, row_count long, files long")


def _rewritten(spark: SparkSession, before: Manifest, paths: list[str], store: str, target_bytes: int) -> Manifest:
    fresh = spark.read.parquet(*paths)
    columns = fresh.columns
    fresh = fresh.withColumn(DAY, event_date("timestamp"))
    arrived = _day_totals(fresh, columns)
    per_row = _size(spark, paths) / max(1, sum(n for n, _, _ in arrived.values()))

    kept = [x for x in before.days if x.day not in arrived]
    expected = {day: [n, digest] for day, (n, _, digest) in arrived.items()}
    for old in before.days:
        if old.day in arrived:
            expected[old.day][0] += old.rows
            expected[old.day][1] += old.digest
    if again := before.paths(list(arrived)):
        fresh = fresh.unionByName(spark.read.parquet(*again).withColumn(DAY, event_date("timestamp")))

    # A day larger than one file is dealt over as many tasks as it gets files.
    shares = [(day, max(1, int(n * per_row // target_bytes))) for day, (n, _) in expected.items()]
    files = F.broadcast(spark.createDataFrame(shares, "day date, wanted int"))
    target = f"{store}/run={uuid.uuid4().hex}"
    dealt = fresh.join(files, F.col(DAY).eqNullSafe(F.col("day"))).withColumn("file", F.pmod(F.xxhash64(*columns), F.col("wanted")))
    dealt.repartition(DAY, "file").select(*columns, DAY).write.partitionBy(DAY).parquet(target)

    written = _day_totals(spark.read.schema(fresh.select(*columns, DAY).schema).parquet(target), columns)
    if {day: [n, digest] for day, (n, _, digest) in written.items()} != expected:
        raise RuntimeError(f"rows in {target} differ from those of the layer: the layer stays as it was")

    days = [Day(day, f"{target}/{DAY}={day or '__HIVE_DEFAULT_PARTITION__'}", *found) for day, found in written.items()]
    writers, others = defaultdict(lambda: [-1], before.writers), list(before.others)
    for name in (x.rpartition("/")[2] for x in paths):
        if landed := landed_batch(name):
            writers[landed[0]] = max(writers[landed[0]], landed[1])
        else:
            others.append(name)
    manifest = Manifest(before.number + 1, sorted(kept + days, key=lambda x: str(x.day)), dict(writers), others)
    publish_manifest(spark, store, manifest)
    return manifest
