"""A current table keyed by (station_id, Date) where the latest arrival wins.

Stored merge-on-read, in two parts under one root folder:

* ``changes/batch=<id>/``: the rows each applied batch brought.  A batch is
  written with dynamic partition overwrite, so writing the same batch again
  replaces exactly its own partition.
* ``log/``: one JSON row per applied batch with its inserted and replaced key
  counts.  A batch counts as applied only once its log row exists.

Reading the current table takes, per key, the row with the latest arrival
over the logged batches.  ``compact`` folds them into a snapshot, which is kept in
parts (months of ``Date`` by default).  Only parts that the batches touch are written
anew, as ``snapshots/number=<n>/part=<part>``; one log row names the parts and the
batches of each compaction.  Whole rows are dealt out once for a load and once for a
compaction: by ranges of batch or part and key, so that one key's versions meet and each
task writes few files.  A part's newest copy counts, and reads merge the
snapshot with all batches that it does not hold, whatever their names.

``load`` compares a feed with the table by key and arrival time, not by batch
name: every row that is newer than the table's is merged under a batch name of
its own load, and the rest changes nothing.  The result is therefore the same
wherever a load stops and restarts.  ``apply_once`` is for streams, whose engine
replays a batch with the same name and rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pluvial import spec
from pluvial.operators.current import latest_per_key

LOG_SCHEMA = "batch string, inserted long, replaced long, rows long"
SNAPSHOT_SCHEMA = "number long, parts array<string>, batches array<string>"


class LatestArrivalTable:
    """Persistent latest-arrival-wins table with a batch log (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = spec.DAY_KEY,
                 order: str = "received_at", part: str = "date_format(Date, 'yyyy-MM')"):
        """``part`` is an SQL expression over the keys that splits the snapshot."""
        self.spark = spark
        self.part = F.coalesce(F.expr(part), F.lit("none"))
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = order

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def log(self) -> DataFrame:
        """Applied batches with their counts (empty before the first batch)."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    @property
    def snapshot_log_path(self) -> str:
        return f"{self.root}/snapshot_log"

    def _snapshots(self) -> DataFrame:
        """One row per compaction: its number, the parts it wrote and the batches it folded in."""
        try:
            return self.spark.read.schema(SNAPSHOT_SCHEMA).json(self.snapshot_log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)

    def _snapshot_rows(self, parts: Collection[str] | None = None) -> DataFrame | None:
        """The snapshot's rows, of all parts or the given ones; other parts' files are not opened."""
        newest = self._snapshots().select("number", F.explode("parts").alias("part")) \
            .groupBy("part").agg(F.max("number").alias("number")).collect()
        paths = [f"{self.root}/snapshots/number={r.number}/part={r.part}" for r in newest
                 if parts is None or r.part in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def _open_batches(self) -> list[str]:
        """Logged batches that no snapshot holds yet."""
        held = self._snapshots().select(F.explode("batches").alias("batch"))
        return [r.batch for r in self.log().select("batch").distinct().join(held, "batch", "left_anti").collect()]

    def _changes(self, batches: list[str]) -> DataFrame | None:
        """The rows of the given batches; other batches' files are not opened."""
        if not batches:
            return None
        return self.spark.read.parquet(*[f"{self.changes_path}/batch={b}" for b in batches])

    def _applied(self, parts: Collection[str] | None = None) -> DataFrame | None:
        """The snapshot's rows and those of the batches applied since, of all parts or the given ones."""
        snapshot, changes = self._snapshot_rows(parts), self._changes(self._open_batches())
        if changes is not None and parts is not None:
            changes = changes.where(self.part.isin(*parts))
        if snapshot is None or changes is None:
            return changes if snapshot is None else snapshot
        return snapshot.unionByName(changes)

    def _parts(self, rows: DataFrame) -> list[str]:
        return sorted(r.part for r in rows.select(self.part.alias("part")).distinct().collect())

    def compact(self) -> None:
        """Fold every logged batch into the snapshot parts that it touches.

        They count once their log row exists; a stop before that leaves an
        unlogged folder that the next compaction overwrites.
        """
        batches = self._open_batches()
        if not batches:
            return
        number = (self._snapshots().agg(F.max("number")).first()[0] or 0) + 1
        parts = self._parts(self._changes(batches))
        self._latest_by("part", self._applied(parts).withColumn("part", self.part)) \
            .write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/snapshots/number={number}")
        self.spark.createDataFrame([(number, parts, batches)], SNAPSHOT_SCHEMA).coalesce(1) \
            .write.mode("append").json(self.snapshot_log_path)

    def load(self, feed: DataFrame, batch: Column) -> DataFrame:
        """Merge every row of ``feed`` that is newer than the table's; return the per-batch report.

        ``batch`` splits the load, for example by arrival month; its values must
        sort in arrival order.  Each gets the load's number appended, so no
        logged batch is ever written again.
        """
        loads = self.log().agg(F.max(F.substring_index("batch", "+", -1).try_cast("long"))).first()[0] or 0
        named = feed.withColumn("batch", F.concat(batch.cast("string"), F.lit(f"+{loads + 1}")))
        prior = self._applied(self._parts(feed))
        held = None if prior is None else prior.groupBy(*self.keys).agg(F.max(self.order).alias("_prior"))

        def newer(rows: DataFrame) -> DataFrame:
            if held is None:
                return rows.withColumn("_prior", F.lit(None).cast(rows.schema[self.order].dataType))
            return rows.join(held, self.keys, "left").where(F.col("_prior").isNull() | (F.col(self.order) > F.col("_prior")))

        # The report needs keys and arrival times only.
        versions = newer(named.groupBy(*self.keys, "batch").agg(F.max(self.order).alias(self.order)))
        w = Window.partitionBy(*self.keys).orderBy(self.order).rowsBetween(Window.unboundedPreceding, -1)
        known = F.col("_prior").isNotNull() | (F.count(F.lit(1)).over(w) > 0)
        report = versions.withColumn("_replaces", known).groupBy("batch").agg(
            F.sum((~F.col("_replaces")).cast("long")).alias("inserted"), F.sum(F.col("_replaces").cast("long")).alias("replaced"),
            F.count(F.lit(1)).alias("rows")).collect()
        if report:
            self._write(self._latest_by("batch", newer(named).drop("_prior")))
        return self._record(report)

    def apply_once(self, rows: DataFrame, batch: str) -> DataFrame:
        """Merge a named batch unless it is logged already, at a cost proportional to the batch alone.

        Its rows are stored as they arrive, and its inserted and replaced keys are not counted.
        """
        if not self.log().where(F.col("batch") == batch).isEmpty():
            return self.spark.createDataFrame([], LOG_SCHEMA)
        self._write(rows.withColumn("batch", F.lit(batch)))
        try:
            stored = self._changes([batch]).count()
        except AnalysisException:  # a batch without rows leaves no folder
            stored = 0
        return self._record([(batch, None, None, stored)] if stored else [])

    def _latest_by(self, folder: str, rows: DataFrame) -> DataFrame:
        """The latest row per key within each value of the column ``folder``, dealt out for writing by it."""
        by = [folder, *self.keys]
        return latest_per_key(rows.repartitionByRange(*by), by, self.order)

    def _write(self, rows: DataFrame) -> None:
        """Write rows into the partitions of their batches."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.changes_path)

    def _record(self, report: list) -> DataFrame:
        """Log batches, which count from then on."""
        out = self.spark.createDataFrame(report, LOG_SCHEMA)
        if report:
            out.coalesce(1).write.mode("append").json(self.log_path)
        return out

    def current(self) -> DataFrame:
        """The current table: the latest arrival per key over all logged batches."""
        applied = self._applied()
        if applied is None:
            raise ValueError(f"no batch has been applied under {self.root}")
        # A snapshot alone has one row per key already.
        return latest_per_key(applied, self.keys, self.order) if self._open_batches() else applied
