"""Writing job tables under a run folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltgrid.session import checkpoint_dir, new_run_dir


class RunOutput:
    """The folder of one job run; every table goes to a new sub-folder.

    Writing a table and reading it back cuts the lineage, so later steps and
    the returned DataFrame start from durable files rather than recomputing
    the whole job, and an executor lost later costs only a re-read.
    """

    def __init__(self, spark: SparkSession, job: str):
        checkpoint_dir(spark)
        self.spark = spark
        self.path = new_run_dir(spark, job)

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list | None = None,
              fmt: str = "parquet") -> DataFrame:
        """Write ``df`` as ``name`` and return the written table."""
        writer = df.write.format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.table(name))
        reader = self.spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true").schema(df.schema)
        return reader.load(self.table(name))
