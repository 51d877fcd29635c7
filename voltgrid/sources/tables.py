"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.session import table_path

# A stream works off the files that wait for it in this many batches at most.
BACKLOG_BATCHES = 4
INPUT_TABLES = ("report_lines", "outage_detail", "weather_daily", "substation_gazetteer")


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """One input table (Parquet) of ``data_dir``.

    With ``spread``, a table whose rows come in fewer scan partitions than the
    cluster has cores is spread round-robin, so per-row parsing runs on every
    core.  That holds for small tables and for large ones in few row groups: one
    task reads a whole row group, and the other splits of its file are empty.
    Tables in many row groups are left as scanned, without a shuffle.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores or df.select(F.spark_partition_id()).distinct().count() < cores:
            df = df.repartition(cores)
    return df


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One input table read as a stream of its Parquet files.

    A table stored as a folder streams its files as they appear; a table
    stored as a single file streams from its folder, filtered to that name.
    A batch takes ``max_files_per_trigger`` files, by default a fixed share of those
    there now: every batch also reads the state of those before it, so with a
    fixed number of files a backlog would take time with the square of its size.
    """
    path = table_path(data_dir, name)
    schema = read_table(spark, data_dir, name, spread=False).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = fs.getFileStatus(hpath).isDirectory()
    waiting = len(fs.listStatus(hpath)) if folder else 1
    files = max_files_per_trigger or max(1, -(-waiting // BACKLOG_BATCHES))
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files)
    if folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
