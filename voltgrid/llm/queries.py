"""The corpus queries: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.llm import html_text, language_id, near_duplicates, packing, piece_sampling, quality, repeated_passages, sharding, suffix_tree_lm, vector_search, whitening
from voltgrid.session import materialize, table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
SHARDS = 40
NEIGHBOURS = 5


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str, parts: int) -> Column:
    """Whether a document's id hashes to the part kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == 2


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's tokens."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    packed = packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = language_id.train(docs.filter(~held_out("doc_id", 4)))
    return language_id.predict(docs, model).withColumn("held_out", held_out("doc_id", 4)).select(
        "doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in shards of equal row counts, equal texts together as far as they fit."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    facts = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("same_text")), spark)
    placed = sharding.assign_shards(facts, SHARDS, "doc_id", "same_text")
    return facts.join(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return vector_search.top_inner_products(vectors, F.col("id") % 50 == 0, NEIGHBOURS)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates.near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether it passes."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality.judge(spark.read.parquet(table_path(sf_dir, "documents")), labels.filter("quality = 1"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes seen earlier are gone."""
    cut = repeated_passages.cut_repeated_passages(spark.read.parquet(table_path(sf_dir, "documents")))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document by a suffix tree that never saw a seventh of them."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    tree = suffix_tree_lm.train(docs.filter(~held_out("doc_id", 7)))
    scored = suffix_tree_lm.score(docs, tree)
    return scored.select("doc_id", held_out("doc_id", 7).alias("held_out"), "n_tokens", "n_known",
                         F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and a checksum of the text that its pieces decode to."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = tokenizer_file(PIECE_TOKENIZER)
    encoded = materialize(piece_sampling.sample_pieces(docs, model), spark)
    decoded = piece_sampling.decode_pieces(encoded, model)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.main_texts(spark.read.parquet(table_path(sf_dir, "pages")))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest components of their covariance, one row per component."""
    found = whitening.whiten(spark.read.parquet(table_path(sf_dir, "embeddings")), offset=1_000_000)
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"), "identity_error")
