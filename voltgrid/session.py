"""Spark session defaults and shared output locations.

Every job writes its tables under one output root.  On a cluster that root
is taken from ``spark.voltgrid.outputDir`` or, failing that, from the shared
folder named by ``spark.checkpoint.dir``; both are read from the session.
Only a local session that names neither gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import time
import uuid
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.voltgrid.outputDir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings a job relies on.  They are safe on any cluster: ANSI stays on,
# time zone handling is pinned so timestamp_ntz values never shift, and AQE
# is allowed to coalesce and split partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "voltgrid",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh folder of its own; a cluster
    session must name a shared folder in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="voltgrid-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = checkpoint_dir(spark)
    return base.rstrip("/") + "/voltgrid-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, so no write ever replaces old output."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like ``--py-files``).

    Jobs that run Python on executors call this once per Spark context; the
    package is zipped on the driver and distributed with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="voltgrid-pkg-")
    archive = os.path.join(folder, "voltgrid.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


_WRITTEN: WeakKeyDictionary = WeakKeyDictionary()
_CLEANUP_LOCK = threading.Lock()
_CLEANUP_USERS: list = []


@contextmanager
def _shuffle_cleanup(spark: SparkSession):
    """Spark removes shuffle files after each write; the last of several threads restores the setting."""
    with _CLEANUP_LOCK:
        _CLEANUP_USERS.append(_CLEANUP_USERS[0] if _CLEANUP_USERS else spark.conf.get(SHUFFLE_CLEANUP_CONF))
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            before = _CLEANUP_USERS.pop()
            if not _CLEANUP_USERS:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def materialize(df, spark: SparkSession | None = None):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only
    once (a reliable checkpoint of an uncached plan computes it twice), and
    the files live where every executor can reach them.  The shuffle files of
    the plan are of no further use, so Spark removes them at once.
    """
    spark = spark or df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/voltgrid-materialized/{uuid.uuid4().hex}"
    with _shuffle_cleanup(spark):
        df.write.parquet(path)
    table = spark.read.parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``materialize`` returned in this run, once nothing reads them any more."""
    for table in tables:
        sc = table.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
