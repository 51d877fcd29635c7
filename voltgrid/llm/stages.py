"""The stages of the corpus pipeline: each takes (spark, docs, sf_dir) and returns the documents it keeps.

All but the last return the columns of ``docs``.  Rows without an id pass
every stage that tells documents apart by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.llm import language_id, near_duplicates, packing, quality, repeated_passages
from voltgrid.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER, tokenizer_file
from voltgrid.session import table_path

LEAST_LANGUAGE_SCORE = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike the ones labelled good."""
    trusted = spark.read.parquet(table_path(sf_dir, "labels")).filter("quality = 1")
    bad = quality.judge(docs, trusted).filter("not good").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains well."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language_id.predict(rows, language_id.train(docs), "row")
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.filter(known).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of copies and near copies, keep the document with the smallest id."""
    others = near_duplicates.near_duplicates(docs).filter("doc_id != class_id").select("doc_id")
    named = docs.filter("doc_id is not null").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; ``n_chars`` follows the text."""
    cut = repeated_passages.cut_repeated_passages(docs.filter("doc_id is not null"), whole_characters=True)
    texts = cut.select("doc_id", F.col("kept").cast("string").alias("text"))
    rest = docs.filter("doc_id is not null").drop("text", "n_chars").join(texts, "doc_id")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns).unionByName(docs.filter("doc_id is null"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)
