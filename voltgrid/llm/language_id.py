"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams in every partition and adds the counts up by language
and bucket.  The log probabilities form a matrix of languages x ``BUCKETS``
floats, which is broadcast.  Whole texts are scored in numpy, batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltgrid.llm.hashtables import collected
from voltgrid.session import ship_package

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
_CHUNK_CHARS = 1 << 18
_SMOOTHING = 0.5


@dataclass
class LanguageModel:
    """``weights[bucket, language]`` are log probabilities, ``priors`` those of the languages."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def _letters(text_col: str):
    """Lower-case text with each run of other characters than letters made one blank; empty if it has no letter."""
    return F.when(F.rlike(text_col, F.lit(r"\p{L}")), F.regexp_replace(F.lower(text_col), r"[^\p{L}\p{M}]+", " ")).otherwise("")


def _chunks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash buckets of the n-grams of some texts at a time.

    Yields (row of each text or part of one, first n-gram of each, buckets).
    Long texts come in parts that overlap so far that no n-gram is lost.
    """
    widest = max(ORDERS)
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(1, len(text)), _CHUNK_CHARS):
            part = text[start:start + _CHUNK_CHARS + widest - 1] + "\0" * (widest - 1)
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size > _CHUNK_CHARS:
                yield _buckets(rows, parts)
                rows, parts, size = [], [], 0
    if parts:
        yield _buckets(rows, parts)


def _buckets(rows: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
    firsts = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])
    grams = np.empty((len(codes), len(ORDERS)), np.int32)
    for n, order in enumerate(ORDERS):
        key = np.full(len(codes), order, np.uint32)
        for shift in range(order):
            key[:len(codes) - shift] = (key[:len(codes) - shift] ^ codes[shift:]) * np.uint32(0x9E3779B1)
            key ^= key >> np.uint32(15)
        grams[:, n] = key % np.uint32(BUCKETS - 1) + 1
        ends = codes == 0
        for shift in range(order):
            grams[:len(codes) - shift, n][ends[shift:]] = 0  # past the end of a text: a bucket without weight
    return np.array(rows), firsts * len(ORDERS), grams.ravel()


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on every row with a text and a language; an empty table gives a model without languages.

    Memory: languages x ``BUCKETS`` counts in each task and on the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                grams = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, _, buckets in _chunks([t for t, x in zip(texts, langs) if x == lang]):
                    grams += np.bincount(buckets, minlength=BUCKETS)
        for lang, grams in totals.items():
            seen = np.flatnonzero(grams)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(grams[seen])],
                names=["lang", "bucket", "n"])

    labelled = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    labelled = labelled.select(_letters(text_col).alias("letters"), F.col(lang_col).alias("label"))
    counts = (labelled.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    langs, buckets, times = collected(counts)
    languages, column = np.unique(langs.astype(str), return_inverse=True)
    table = np.zeros((BUCKETS, len(languages)))
    table[buckets, column] = times
    table[0] = 0
    totals = table.sum(axis=0)
    weights = np.log((table + _SMOOTHING) / (totals + _SMOOTHING * BUCKETS))
    weights[0] = 0
    return LanguageModel(languages.tolist(), weights.astype(np.float32), np.log((totals + 1) / (totals + 1).sum()))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (the language's probability) of every row's whole text.

    ``lang_pred`` is "und" with score 0 where the text is null or has no
    letter, or where the model has no language.  Ties go to the first language
    by name.  Repeated rows are predicted each; other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, priors = shared.value.languages, shared.value.weights, shared.value.priors
        for batch in batches:
            texts = batch.column(1).to_pylist()
            logs = np.tile(priors, (len(texts), 1))
            for rows, firsts, buckets in _chunks(texts):
                np.add.at(logs, rows, np.add.reduceat(weights[buckets], firsts, axis=0, dtype=np.float64))
            blank = np.array([not t.strip() for t in texts], bool)
            if languages:
                best = logs.argmax(axis=1)
                score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            else:
                blank[:], best, score = True, np.zeros(len(texts), int), np.zeros(len(texts))
            names = [UNDETERMINED if b else languages[i] for b, i in zip(blank, best)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.where(blank, 0.0, score))], names=schema.names)

    return docs.select(id_col, _letters(text_col).alias("letters")).mapInArrow(classify, schema)
