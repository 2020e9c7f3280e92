"""Landing micro-batches in a Parquet layer, each exactly once.

Every writer of a layer uses one layout: a folder ``landed=<writer>-<batch>``
for each micro-batch, where the writer is the id that Spark keeps in the
query's checkpoint.  So several jobs can feed one layer, and a batch replayed
after a failure either finds its folder complete and leaves it, or replaces
what the failed attempt left.

A layer that is looked up by event day has such folders inside one folder for
each day, so that a job finds the rows of a few days however much has landed.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sources.lake import EVENT_DAY, LANDED, is_absent, path_exists


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Name of a micro-batch among all writers of a layer."""
    stored = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first().value
    return f"{json.loads(stored)['id']}-{batch_id}"


def land_batch(rows: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch's rows to ``layer`` unless it already holds them."""
    spark, layer = rows.sparkSession, layer.rstrip("/")
    if path_exists(spark, f"{layer}/_spark_metadata"):
        raise ValueError(f"{layer} has a streaming sink's log, which hides other files; land in a new folder and read both")
    folder = f"{layer}/{LANDED}={name}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)


def land_by_day(rows: DataFrame, layer: str, name: str) -> None:
    """Write a micro-batch's rows to the folders of their ``event_day``; a replay replaces them."""
    landed = rows.withColumn(LANDED, F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    landed.partitionBy(EVENT_DAY, LANDED).parquet(layer.rstrip("/"))


def read_days(spark: SparkSession, layer: str, schema: T.StructType, days: Iterable[dt.date | None], but: str) -> DataFrame:
    """Rows of some event days of a layer written by `land_by_day`, without those of the micro-batch ``but``.

    Only the folders of these days are listed.
    """
    layer = layer.rstrip("/")
    folders = [f"{layer}/{EVENT_DAY}={day or '__HIVE_DEFAULT_PARTITION__'}" for day in days]
    folders = [x for x in folders if path_exists(spark, x)]
    if not folders:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField(EVENT_DAY, T.DateType()), T.StructField(LANDED, T.StringType())])
    rows = spark.read.schema(stored).option("basePath", layer).parquet(*folders)
    return rows.where(F.col(LANDED) != but).select(*schema.names)


def read_landed(
    spark: SparkSession, layer: str, schema: T.StructType, but: str | None = None, only: str | None = None
) -> DataFrame:
    """The layer's rows with the columns of ``schema``; no rows when nothing has landed.

    ``but`` names a micro-batch to leave out, ``only`` the single one to read.
    """
    stored = T.StructType([*schema.fields, T.StructField(LANDED, T.StringType())])
    try:
        rows = spark.read.schema(stored).parquet(layer)
    except Exception as err:
        if not is_absent(err):
            raise
        return spark.createDataFrame([], schema)
    if but is not None:
        rows = rows.where(F.col(LANDED) != but)
    if only is not None:
        rows = rows.where(F.col(LANDED) == only)
    return rows.select(*schema.names)
