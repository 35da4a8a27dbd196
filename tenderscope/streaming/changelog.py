"""A keyed table kept as its changes, for streams that touch few of its rows at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tenderscope.sources.tables import written_once
from tenderscope.streaming.feeds import batch_ids, read_batches, write_batch

REMOVED = "removed"
# The snapshot of the table as it was before the first micro-batch.
START = -1


class ChangeLog:
    """The table under ``path`` as snapshots plus the rows that each later micro-batch changed or removed.

    A batch writes only what it changed. Every ``compact_every`` batches the
    changes are folded into a new snapshot, so reading the table never takes
    more than one snapshot and that many small partitions. Both are written
    per batch id: a batch that runs again replaces what it wrote, and reads
    the table as the batches before it left it. ``key`` is unique.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, compact_every: int = 48) -> None:
        self.spark, self.schema, self.key, self.compact_every = spark, schema, key, compact_every
        self.snapshots, self.changes = f"{path}/snapshots", f"{path}/changes"

    def start(self, table: DataFrame) -> None:
        """Copy ``table`` as the first snapshot, unless an earlier run has done so."""
        written_once(self.spark, f"{self.snapshots}/batch_id={START}", lambda: table)

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The table as the batches before ``batch_id`` left it; after all of them if None."""
        end = max(batch_ids(self.spark, self.changes), default=START) + 1 if batch_id is None else batch_id
        return self._folded(end, end)

    def _folded(self, snapshot_before: int, changes_before: int) -> DataFrame:
        """The latest snapshot before one batch with the changes since, up to those of another."""
        snapshot = max(n for n in batch_ids(self.spark, self.snapshots) if n < snapshot_before)
        stored = self.spark.read.schema(self.schema).parquet(f"{self.snapshots}/batch_id={snapshot}")
        later = [n for n in batch_ids(self.spark, self.changes) if snapshot < n < changes_before]
        if not later:
            return stored
        columns = StructType([*self.schema.fields, StructField(REMOVED, BooleanType())])
        changes = read_batches(self.spark, self.changes, columns, later)
        last = changes.groupBy(self.key).agg(F.max_by(F.struct(*columns.names), "batch_id").alias("last")).select("last.*")
        kept = stored.join(last.select(self.key), self.key, "left_anti").select(*self.schema.names)
        return kept.unionByName(last.where(~F.col(REMOVED)).drop(REMOVED))

    def write(self, changed: DataFrame, removed: DataFrame, batch_id: int) -> None:
        """Store the new form of the rows that a batch changed or added, and the rows that it removed.

        A row in both was removed and added again, and stays.
        """
        gone = removed.join(changed.select(self.key), self.key, "left_anti")
        rows = changed.withColumn(REMOVED, F.lit(False)).unionByName(gone.withColumn(REMOVED, F.lit(True)))
        write_batch(rows, self.changes, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            write_batch(self._folded(batch_id, batch_id + 1), self.snapshots, batch_id)
