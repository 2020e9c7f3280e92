"""Layers that are kept by event day beside the batches that live feeds land.

Live feeds leave a folder for each micro-batch.  Compaction rewrites them into
a store: one folder for each event day, and a numbered manifest that tells for
every day which folder is current and which landed batches are in it.  Readers
take the newest manifest, its days, and the batches that landed since.  So a
new manifest switches all days at once, and folders without one do not count.
Nothing is deleted: storage rules may expire batches that a manifest covers and
day folders that it no longer names.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.lake import LANDED, STORE

_MANIFESTS = "_manifests"
_BATCH = re.compile(rf"{LANDED}=([0-9a-f]{{8}}(?:-[0-9a-f]+){{4}})-([0-9.]+)")


@dataclass(frozen=True)
class Day:
    """One event day (None for rows without one) in the store."""

    day: dt.date | None
    folder: str
    rows: int
    files: int
    digest: int


@dataclass(frozen=True)
class Manifest:
    """What a store holds: its days and what they were made of.

    A feed lands its batches in order, so the last one of each writer tells
    all of them; other files and folders of the layer are listed by name.
    """

    number: int = 0
    days: list[Day] = field(default_factory=list)
    writers: dict[str, list[int]] = field(default_factory=dict)
    others: list[str] = field(default_factory=list)

    def covers(self, name: str) -> bool:
        if (landed := landed_batch(name)) is None:
            return name in self.others
        writer, batch = landed
        return batch <= self.writers.get(writer, [-1])

    def paths(self, days: Sequence[dt.date | None] | None = None) -> list[str]:
        return [x.folder for x in self.days if days is None or x.day in days]


def landed_batch(name: str) -> tuple[str, list[int]] | None:
    """Writer and number (with its part, if any) of a streaming query's micro-batch."""
    found = _BATCH.fullmatch(name)
    return (found[1], [int(x) for x in found[2].split(".")]) if found else None


def _hadoop(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist, and the path's own name if it is a file."""
    fs, folder = _hadoop(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(folder)) if fs.exists(folder) else []


def read_manifest(spark: SparkSession, store: str) -> Manifest:
    """The newest manifest of a store; an empty one if there is none."""
    names = [x for x in _names(spark, f"{store}/{_MANIFESTS}") if x.endswith(".json")]
    if not names:
        return Manifest()
    stored = json.loads(spark.read.text(f"{store}/{_MANIFESTS}/{names[-1]}", wholetext=True).first().value)
    days = [Day(dt.date.fromisoformat(day) if day else None, *rest) for day, *rest in stored["days"]]
    return Manifest(stored["number"], days, stored["writers"], stored["others"])


def publish_manifest(spark: SparkSession, store: str, manifest: Manifest) -> None:
    """Make ``manifest`` the newest one; fails if another run has published that number."""
    text = json.dumps(
        {
            "number": manifest.number,
            "days": [[x.day.isoformat() if x.day else None, x.folder, x.rows, x.files, x.digest] for x in manifest.days],
            "writers": manifest.writers,
            "others": manifest.others,
        }
    )
    name = f"{store}/{_MANIFESTS}/{manifest.number:012d}"
    fs, draft = _hadoop(spark, f"{name}.draft")
    _, final = _hadoop(spark, f"{name}.json")
    if fs.exists(final):
        raise RuntimeError(f"{name}.json exists: another run has rewritten this layer meanwhile")
    out = fs.create(draft, True)
    out.write(text.encode())
    out.close()
    if not fs.rename(draft, final):
        raise RuntimeError(f"cannot publish {name}.json")


def uncovered(spark: SparkSession, layer: str, manifest: Manifest) -> list[str]:
    """Files and folders of the layer that are not in the store yet."""
    fs, path = _hadoop(spark, layer)
    if not fs.exists(path):
        return []
    names = [x for x in _names(spark, layer) if not x.startswith(("_", "."))]
    folder = layer.rstrip("/") if fs.getFileStatus(path).isDirectory() else layer.rstrip("/").rpartition("/")[0]
    return [f"{folder}/{x}" for x in names if not manifest.covers(x)]


def read_compacted(spark: SparkSession, layer: str, store: str | None = None, days: Sequence[dt.date | None] | None = None) -> DataFrame | None:
    """All rows of a layer: its days in the store and what has landed since; None if there are none.

    With ``days``, rows of other event days are left out as far as they are in
    the store, without opening their files; what has landed since comes whole.
    """
    layer = layer.rstrip("/")
    manifest = read_manifest(spark, store or f"{layer}/{STORE}")
    parts = [paths for paths in (manifest.paths(days), uncovered(spark, layer, manifest)) if paths]
    found = None
    for paths in parts:
        rows = spark.read.parquet(*paths)
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    return found
