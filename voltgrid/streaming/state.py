"""Batch folders with commit records: the durable state of incremental jobs.

A job that runs again and again keeps these folders under its state
folder, each batch in a new sub-folder named by a batch id that sorts in
time order:

* ``partials/batch=<id>``: per-source partial sums and counts written by a batch;
* ``commits/batch=<id>``: the sources the batch covered, written *after* the
  partials (a batch counts only once this folder holds ``_SUCCESS``);
* ``snapshot/batch=<id>/month=<yyyy-MM>``: the months of the output table that
  the batch changed;
* ``touched/batch=<id>``: the groups of the table that the batch replaced, for jobs
  that build on the table;
* ``manifest/batch=<id>``: which batch holds each month of the table.  Writing
  it makes a new version of the table current; unchanged months stay where they are.

Nothing is ever rewritten or deleted, so a run stopped at any point leaves
either a committed batch or an ignored one, and the next run finishes what
is missing.  Readers see only committed batches, and each source counts in
the earliest committed batch that covers it, so a repeated run never counts
a source twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchFolders:
    """Committed-batch bookkeeping under one state folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @staticmethod
    def new_batch_id() -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def folder(self, kind: str, batch: str) -> str:
        return f"{self.root}/{kind}/batch={batch}"

    def batches(self, kind: str) -> list[str]:
        """Ids of the complete batches of one kind (those holding ``_SUCCESS``), in order."""
        base = self._path(f"{self.root}/{kind}")
        if not self._fs.exists(base):
            return []
        out = []
        for st in self._fs.listStatus(base):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("batch="):
                if self._fs.exists(self._path(st.getPath(), "_SUCCESS")):
                    out.append(name[len("batch="):])
        return sorted(out)

    def committed(self) -> list[str]:
        return self.batches("commits")

    def read(self, kind: str, batches: list[str], schema=None) -> DataFrame | None:
        """Union of the given batches of one kind, with a ``batch`` column."""
        if not batches:
            return None
        paths = [self.folder(kind, b) for b in batches]
        reader = self.spark.read.option("basePath", f"{self.root}/{kind}")
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths)
        return df.withColumn("batch", F.col("batch").cast("string"))

    def write(self, df: DataFrame, kind: str, batch: str, partition_by: list[str] | None = None) -> str:
        path = self.folder(kind, batch)
        df.write.parquet(path, partitionBy=partition_by)
        return path

    def processed_sources(self, source_col: str, pick: str = "earliest") -> DataFrame | None:
        """Sources covered by committed batches, each with the one batch that owns it.

        ``earliest``: a source counts where it was first processed (files read
        once); ``latest``: where it was last re-processed (files whose lines
        keep arriving, re-parsed whole each time).
        """
        commits = self.read("commits", self.committed())
        if commits is None:
            return None
        chosen = F.min("batch") if pick == "earliest" else F.max("batch")
        return commits.groupBy(source_col).agg(chosen.alias("batch"))

    def committed_partials(self, source_col: str, pick: str = "earliest") -> DataFrame | None:
        """Partial rows of committed batches, each source counted in one batch only."""
        committed = self.committed()
        partials = self.read("partials", [b for b in self.batches("partials") if b in set(committed)])
        owners = self.processed_sources(source_col, pick)
        if partials is None or owners is None:
            return None
        return partials.join(owners, [source_col, "batch"], "left_semi")

    def _months(self) -> dict[str, str]:
        """The batch that holds each month of the current table."""
        versions = self.batches("manifest")
        if not versions:
            return {}
        return dict(self.spark.read.parquet(self.folder("manifest", versions[-1])).collect())

    def _table(self, months: dict[str, str]) -> DataFrame | None:
        if not months:
            return None
        paths = [f"{self.folder('snapshot', batch)}/month={month}" for month, batch in months.items()]
        return self.spark.read.option("basePath", f"{self.root}/snapshot").parquet(*paths).drop("batch", "month")

    def latest_snapshot(self) -> tuple[str | None, DataFrame | None]:
        """Id of the current version of the table, and its rows (None if it has none)."""
        versions = self.batches("manifest")
        return (versions[-1] if versions else None), self._table(self._months())

    def upsert(self, rows: DataFrame, touched: DataFrame, batch: str) -> None:
        """Make a version of the table in which ``rows`` replace the ``touched`` groups.

        The first column of ``touched`` is the day; only months with a touched
        day are read and written.
        """
        month = F.date_format(touched.columns[0], "yyyy-MM")
        held = self._months()
        changed = {row[0] for row in touched.select(month).distinct().collect()}
        old = self._table({m: b for m, b in held.items() if m in changed})
        fresh = rows if old is None else old.join(touched, touched.columns, "left_anti").unionByName(rows)
        self.write(touched, "touched", batch)
        path = self.write(fresh.withColumn("month", month).repartition("month"), "snapshot", batch, ["month"])
        names = [status.getPath().getName() for status in self._fs.listStatus(self._path(path))]
        written = {name.removeprefix("month="): batch for name in names if name.startswith("month=")}
        months = {m: b for m, b in held.items() if m not in changed} | written
        self.write(self.spark.createDataFrame(list(months.items()), "month string, batch string").coalesce(1), "manifest", batch)

    def touched_after(self, moment: str | None) -> DataFrame | None:
        """Groups replaced by the versions made after the batch id ``moment`` (None: by all versions)."""
        later = [b for b in self.batches("manifest") if moment is None or b.split("~")[-1] > moment]
        groups = self.read("touched", later)
        return None if groups is None else groups.drop("batch").distinct()
