"""Tables kept up to date by micro-batches, stored as a change log.

Each micro-batch writes the rows it changed under its own ``batch=`` partition
(plus optional data partitions such as ``year``). Writing replaces only the
partitions the batch produces, so when Structured Streaming replays a batch
after a failure, the same rows are written again rather than added twice.
The table's current state is the newest row per key, taken at read time.

Every ``snapshot_every`` batches the current state of the partitions that
changed since the last snapshot is also written to
``<path>_snapshots/batch=<id>``; the others keep their older one. Reads start
from the newest snapshot of each partition and add only the batches after the
last one, so the cost of a read stays bounded however long the stream runs. A
snapshot is built without reading itself, so a replayed batch rewrites it with
the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from daybook.operators.latest import latest_per_key
from daybook.sources.tables import stored


class ChangeLog:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
                 partitions: Sequence[str] = (), sort_by: Sequence[str] = (),
                 derived: dict[str, Column] | None = None, snapshot_every: int | None = None):
        """``derived`` gives partition columns that are computed from table columns."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.partitions = list(partitions)
        self.sort_by = list(sort_by)
        self.derived = dict(derived or {})
        self.snapshot_every = snapshot_every

    @property
    def snapshot_path(self) -> str:
        return f"{self.path}_snapshots"

    def _prepare(self, rows: DataFrame) -> DataFrame:
        missing = {p: self.derived[p] for p in self.partitions
                   if p not in rows.columns and p in self.derived}
        rows = rows.withColumns(missing) if missing else rows
        out = rows.select(*self.schema.fieldNames(), *[p for p in self.partitions
                                                       if p not in self.schema.fieldNames()])
        if self.sort_by:
            # Clustered files let pushed filters skip row groups by min/max statistics.
            out = out.sortWithinPartitions(*self.partitions, *self.sort_by)
        return out

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Log the rows ``batch_id`` changed, and take a snapshot when one is due."""
        (self._prepare(rows).withColumn("batch", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partitions, "batch")
         .parquet(self.path))
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            self._snapshot(batch_id)

    def _snapshot(self, batch_id: int) -> None:
        changed = None
        if self.partitions:
            last = max((row.batch for row in self._newest_snapshots(batch_id)), default=-1)
            recent = stored(self.spark, self.path).where((F.col("batch") > last) & (F.col("batch") <= batch_id))
            changed = self._any_of(recent.select(*self.partitions).distinct().collect())
        state = self._prepare(self.current(before=batch_id + 1, snapshots_before=batch_id, where=changed))
        state.write.mode("overwrite").partitionBy(*self.partitions).parquet(f"{self.snapshot_path}/batch={int(batch_id)}")

    @staticmethod
    def _any_of(partitions: Sequence[Row]) -> Column:
        """Whether a row lies in one of the partitions: a filter on folder names, which Spark prunes by."""
        inside = F.lit(False)
        for row in partitions:
            inside |= reduce(and_, [F.col(name).eqNullSafe(value) for name, value in row.asDict().items()])
        return inside

    def _newest_snapshots(self, before: int | None = None) -> list[Row]:
        """The partition columns and batch of each partition's newest snapshot before batch ``before``: a short list."""
        found = stored(self.spark, self.snapshot_path)
        if found is None:
            return []
        found = found if before is None else found.where(F.col("batch") < before)
        return found.groupBy(*self.partitions).agg(F.max("batch").alias("batch")).where("batch IS NOT NULL").collect()

    def _empty(self) -> DataFrame:
        empty = StructType(list(self.schema.fields))
        for p in self.partitions + ["batch"]:
            if p not in empty.fieldNames():
                empty = empty.add(p, LongType() if p == "batch" else IntegerType())
        return self.spark.createDataFrame([], empty)

    def rows(self, before: int | None = None, snapshots_before: int | None = None) -> DataFrame:
        """Rows of batches before ``before`` (all when None), starting from the newest usable snapshot.

        Empty before the first batch.
        """
        log = stored(self.spark, self.path)
        if log is None:
            return self._empty()
        if before is not None:
            log = log.where(F.col("batch") < before)
        newest = self._newest_snapshots(before if snapshots_before is None else snapshots_before)
        if not newest:
            return log
        base = stored(self.spark, self.snapshot_path).where(self._any_of(newest)).select(*log.columns)
        return base.unionByName(log.where(F.col("batch") > max(row.batch for row in newest)))

    def batch_rows(self, batch_id: int) -> DataFrame:
        log = stored(self.spark, self.path)
        return self._empty() if log is None else log.where(F.col("batch") == int(batch_id))

    def current(self, before: int | None = None, snapshots_before: int | None = None,
                where: Column | None = None) -> DataFrame:
        """Newest row per key (by batch), in the table's own columns.

        ``where`` narrows the rows that are read; a key's rows must all pass it or all fail it.
        """
        rows = self.rows(before, snapshots_before)
        latest = latest_per_key(rows if where is None else rows.where(where), self.keys, ["batch"],
                                columns=self.schema.fieldNames())
        return latest.select(*self.schema.fieldNames())
