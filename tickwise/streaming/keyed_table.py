"""A result table keyed by some columns, updated from a streaming aggregate.

A streaming aggregation in ``update`` mode emits, per micro-batch, the full
current value of every key it changed.  Each batch is written to its own
``epoch=<id>/kind=batch`` folder (a replayed batch overwrites its own
folder, so replays are harmless), and the table is the newest row of each
key across epochs.  Only the keys a batch touched are written, whatever the
size of the table.

Every ``snapshot_every`` epochs the stream also writes the whole table as it
then stands to a ``kind=snapshot`` folder.  A micro-batch that needs the table
reads the last such snapshot and the few batches after it, by name, however
long the stream has run.  :meth:`KeyedTable.compact` writes a snapshot at
any other time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.lake import is_absent, path_exists

class KeyedTable:
    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` sink: store this batch's rows under its epoch."""
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}/kind=batch")
        if (epoch_id + 1) % self.snapshot_every == 0:
            current = self.read(batch.sparkSession, before_epoch=epoch_id + 1)
            current.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}/kind=snapshot")

    def _stored(self, spark: SparkSession, before_epoch: int | None = None) -> DataFrame | None:
        """All stored rows; those that make up the table before an epoch, from the last snapshot on."""
        paths = [self.path]
        if before_epoch is not None:
            start = before_epoch - before_epoch % self.snapshot_every
            names = [f"epoch={start - 1}/kind=snapshot"] + [f"epoch={k}/kind=batch" for k in range(start, before_epoch)]
            if start and not path_exists(spark, f"{self.path}/{names[0]}"):  # written by a table without snapshots
                names = [f"epoch={k}/kind=batch" for k in range(before_epoch)]
            paths = [x for x in (f"{self.path}/{name}" for name in names) if path_exists(spark, x)]
            if not paths:
                return None
        try:
            return spark.read.option("basePath", self.path).parquet(*paths)
        except AnalysisException as err:
            if is_absent(err):
                return None
            raise

    @staticmethod
    def _epochs(stored: DataFrame) -> tuple[int | None, int | None]:
        """(newest snapshot epoch, newest epoch), from partition values only."""
        row = stored.select("epoch", "kind").distinct().agg(
            F.max(F.when(F.col("kind") == "snapshot", F.col("epoch"))).alias("snap"),
            F.max("epoch").alias("last"),
        ).first()
        return row.snap, row.last

    def read(self, spark: SparkSession, before_epoch: int | None = None) -> DataFrame | None:
        """The current table: for every key, the row of the latest epoch.

        With ``before_epoch``, the table as it stood before that epoch (a
        replayed micro-batch merges with this, so it never counts itself).
        """
        stored = self._stored(spark, before_epoch)
        if stored is None:
            return None
        snapshot, _ = self._epochs(stored)
        if snapshot is not None:
            stored = stored.where(
                ((F.col("kind") == "snapshot") & (F.col("epoch") == snapshot))
                | ((F.col("kind") == "batch") & (F.col("epoch") > snapshot))
            )
        values = [c for c in stored.columns if c not in self.keys and c not in ("epoch", "kind")]
        latest = stored.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("epoch")).alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> bool:
        """Fold all epochs into a snapshot at the newest epoch; False if nothing to do.

        Run it between micro-batches (for example from the same scheduler
        that runs the query); the snapshot is written next to the batches, and
        nothing is deleted.
        """
        stored = self._stored(spark)
        if stored is None:
            return False
        snapshot, last = self._epochs(stored)
        if snapshot is not None and snapshot >= last:
            return False
        current = self.read(spark)
        current.write.mode("overwrite").parquet(f"{self.path}/epoch={last}/kind=snapshot")
        return True
