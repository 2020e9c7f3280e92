"""Reading the Parquet lake.

A layer is one or more Parquet paths (a folder, or files).  A layer that does
not exist yet is skipped; a layer that exists but cannot be read fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Error conditions that mean "nothing has been landed here yet".
_ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# Partition column of layers that live feeds write: which micro-batch landed a row.
LANDED = "landed"

# First partition column of layers that are looked up by event day.
EVENT_DAY = "event_day"

# Folder inside a layer that holds its rows by event day once it was compacted.
STORE = "_days"

LayerPaths = str | Sequence[str] | None


def is_absent(err: Exception) -> bool:
    """Whether a failed read means that nothing has been landed there yet."""
    return isinstance(err, AnalysisException) and err.getCondition() in _ABSENT


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can reach."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a single file, not a folder, stands at ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def _is_compacted(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory() and path_exists(spark, f"{path.rstrip('/')}/{STORE}")


def as_paths(paths: LayerPaths) -> list[str]:
    """A layer's paths as a list (empty for an absent layer)."""
    if paths is None:
        return []
    if isinstance(paths, str):
        return [paths]
    return list(paths)


def read_layer(spark: SparkSession, paths: LayerPaths) -> DataFrame | None:
    """Union of the readable parts of a layer, or None when none exists.

    Each path is read on its own and the parts are unioned by column name, so
    a streaming sink folder is read through its own commit log.  The column
    that names the micro-batch of landed rows is left out.  A layer that was
    compacted is read from its days and the batches that landed since.
    """
    from tickwise.sources.compacted import read_compacted

    parts = []
    for path in as_paths(paths):
        try:
            rows = read_compacted(spark, path) if _is_compacted(spark, path) else spark.read.parquet(path).drop(LANDED)
        except AnalysisException as err:
            if is_absent(err):
                continue
            raise
        if rows is not None:
            parts.append(rows)
    if not parts:
        return None
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part, allowMissingColumns=True)
    return result


@dataclass(frozen=True)
class LakeLayers:
    """Locations of the four layers the daily summary reads.

    Each layer may be a single path or several (for example, an older landed
    folder plus the folder a live feed appends to).
    """

    history_prices: LayerPaths = None
    stream_prices: LayerPaths = None
    history_news: LayerPaths = None
    stream_news: LayerPaths = None

    @classmethod
    def in_folder(cls, folder: str, suffix: str = ".parquet") -> "LakeLayers":
        """The four layers stored side by side as ``<folder>/<layer><suffix>``."""
        folder = folder.rstrip("/")
        return cls(
            history_prices=f"{folder}/history_prices{suffix}",
            stream_prices=f"{folder}/stream_prices{suffix}",
            history_news=f"{folder}/history_news{suffix}",
            stream_news=f"{folder}/stream_news{suffix}",
        )


def read_layers(spark: SparkSession, layers: LakeLayers) -> dict[str, DataFrame | None]:
    """Each of the four layers, None where absent."""
    return {
        "history_prices": read_layer(spark, layers.history_prices),
        "stream_prices": read_layer(spark, layers.stream_prices),
        "history_news": read_layer(spark, layers.history_news),
        "stream_news": read_layer(spark, layers.stream_news),
    }
