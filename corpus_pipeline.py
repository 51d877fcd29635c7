"""From raw documents to packed training sequences, one stage after the other.

Each stage is written as Parquet in the shared checkpoint folder and read
again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltgrid.llm import stages
from voltgrid.session import materialize, table_path

STAGES = [
    ("quality classifier", stages.keep_good_text),
    ("language ID", stages.keep_known_languages),
    ("near duplicates", stages.keep_one_of_each_group),
    ("repeated passages", stages.cut_repeated_passages),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to all documents of a data folder; the result is the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark)
    return docs
