"""Text quality by the perplexity of a modified Kneser-Ney n-gram model of trusted text.

The model grows with the trusted text, so it is counted, kept and looked up in
Spark tables.  The log probability of a text is a sum of one term for each of
its runs of 1, 2 up to n words:

* a run that the trusted text has adds by how much it makes its last word more
  likely than the shorter run does;
* a run that another word follows adds the weight that it leaves to shorter
  contexts.

So scoring is a join of runs with their terms and a sum per text.  Runs above a
share ``BROADCAST_SHARE`` of all words, which could be hot keys, are looked up in
a broadcast table instead: there are at most 1 / ``BROADCAST_SHARE`` of each length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltgrid.llm.hashtables import HashTable, KeyFilter, collected
from voltgrid.llm.textbatches import text_slices, word_hashes
from voltgrid.operators.broadcast import checked_broadcast
from voltgrid.session import discard, materialize, ship_package

ORDER = 3
QUANTILE = 0.995
PRIOR_DOCUMENTS = 5
WORD_SPREAD = 9.0
WORDS_BEYOND = 1 << 20
BROADCAST_SHARE = 1e-6
_START = np.uint64(0x5851F42D4C957F2D)


@dataclass
class NgramModel:
    """``terms[n - 1]`` holds the runs of n words: ``run`` (hash), ``seen`` (times), ``own`` and ``left`` (natural logs).

    ``own`` counts for the run's last word and ``left`` for a word after it.
    ``unseen`` is the probability of a word that the trusted text lacks, and
    ``start`` the log weight that the start of a text leaves to shorter contexts.
    """

    terms: list[DataFrame]
    tokens: int
    unseen: float
    start: float


def _earlier_words(words: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """For each word the one ``order`` - 1 places before it, up to itself; rows begin with start signs."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    return [np.where(place >= back, np.roll(words, back), _START) for back in range(order - 1, 0, -1)] + [words]


def _run_hashes(words: list[np.ndarray]) -> np.ndarray:
    """Hash of each run of words: every word's hash is rotated by its distance from the last, so their order counts."""
    run = words[-1]
    for back, word in enumerate(words[-2::-1], 1):
        run = run ^ (word << np.uint64(back) | word >> np.uint64(64 - back))
    return run.view(np.int64)


def _run_hash(words: list[str]) -> Column:
    """``_run_hashes`` of columns."""
    run = F.col(words[-1])
    for back, word in enumerate(words[-2::-1], 1):
        run = run.bitwiseXOR(F.shiftleft(word, back).bitwiseOR(F.shiftrightunsigned(word, 64 - back)))
    return run


def _counted_runs(docs: DataFrame, text_col: str, columns: list[str]) -> DataFrame:
    """The different runs of as many words as there are ``columns``, with their number as ``times`` and ``seen``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words = _earlier_words(*word_hashes(data, offsets), len(columns))
                yield pa.RecordBatch.from_arrays([pa.array(w.view(np.int64)) for w in words], names=columns)

    found = docs.select(text_col).mapInArrow(rows, ", ".join(f"{c} long" for c in columns))
    return found.groupBy(*columns).agg(F.count("*").alias("times")).withColumn("seen", F.col("times"))


def _discount(level: DataFrame) -> Column:
    """What the runs of one length give up, by how often they count."""
    of = {r["times"]: r["n"] for r in level.filter("times <= 4").groupBy("times").agg(F.count("*").alias("n")).collect()}
    n1, n2, n3, n4 = (of.get(i, 0) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    cut = [i - (i + 1) * y * after / now if now and after else i * 0.5
           for i, now, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    cut = [min(max(c, 0.1), i - 0.05) for i, c in enumerate(cut, 1)]
    return F.when(F.col("times") == 1, cut[0]).when(F.col("times") == 2, cut[1]).otherwise(cut[2])


def train(trusted: DataFrame, text_col: str = "text", order: int = ORDER) -> NgramModel:
    """Interpolated modified Kneser-Ney over the words (case kept) of all of ``trusted``.

    Below the highest order an n-gram counts once for each different word
    before it.  Null texts and an empty table add nothing; without any word,
    every word is unseen with the same probability.
    """
    spark = trusted.sparkSession
    ship_package(spark)
    words = [f"word{back}" for back in range(order - 1, -1, -1)]
    levels = [materialize(_counted_runs(trusted, text_col, words), spark)]
    while len(levels) < order:
        levels.insert(0, materialize(levels[0].groupBy(*words[len(levels):]).agg(
            F.count("*").alias("times"), F.sum("seen").alias("seen")), spark))
    no_left = F.lit(0.0).cast("float").alias("left")
    discount = _discount(levels[0])
    tokens, total, freed = levels[0].agg(F.sum("seen"), F.sum("times"), F.sum(discount)).first()
    unseen = (freed / total if total else 1) / WORDS_BEYOND
    log = F.log((F.col("times") - discount) / (total or 1) + unseen)
    known = materialize(levels[0].select(F.col(words[-1]).alias("run"), "seen", log.cast("float").alias("log"),
                                         (log - math.log(unseen)).cast("float").alias("own"), no_left), spark)
    discard(levels[0])
    terms, start = [], 0.0
    for n, level in enumerate(levels[1:], 2):
        columns, discount = words[-n:], _discount(level)
        context = _run_hash(columns[:-1]).alias("context")
        contexts = materialize(level.groupBy(context).agg(F.sum("times").alias("total"), F.sum(discount).alias("freed"))
                               .select("context", "total", F.log(F.col("freed") / F.col("total")).cast("float").alias("left")), spark)
        shares = level.select(_run_hash(columns).alias("run"), _run_hash(columns[1:]).alias("shorter"), context, "seen",
                              (F.col("times") - discount).cast("float").alias("kept"))
        shares = shares.join(contexts, "context").select("run", "shorter", "seen", "left", (F.col("kept") / F.col("total")).cast("float").alias("share"))
        log = F.log(F.col("share") + F.exp(F.col("left") + F.col("shorter_log")))
        longer = materialize(shares.join(known.select(F.col("run").alias("shorter"), F.col("log").alias("shorter_log")), "shorter").select(
            "run", "seen", log.cast("float").alias("log"), (log - F.col("shorter_log") - F.col("left")).cast("float").alias("own"), no_left), spark)
        discard(level)
        left = contexts.select(F.col("context").alias("run"), F.lit(0).alias("seen"), F.lit(0.0).alias("own"), "left")
        terms.append(materialize(known.select("run", "seen", "own", "left").union(left).groupBy("run").agg(
            F.sum("seen").alias("seen"), *(F.sum(c).cast("float").alias(c) for c in ("own", "left"))), spark))
        start += contexts.filter(F.col("context") == int(_run_hashes([np.array([_START])] * (n - 1))[0])).agg(F.sum("left")).first()[0] or 0.0
        discard(contexts, known)
        known = longer
    return NgramModel([*terms, known], tokens or 0, unseen, start)


def _summed(texts: DataFrame, model: NgramModel, length: int) -> DataFrame:
    """What the runs of ``length`` words add to each ``text_id``, with the number of its rows and their words."""
    often = F.col("seen") >= max(1.0, BROADCAST_SHARE * model.tokens)
    terms = model.terms[length - 1]
    rare = terms.filter(~often).select("run", "own", "left")
    runs, own, left = collected(terms.filter(often).select("run", "own", "left"))
    shared = texts.sparkSession.sparkContext.broadcast((HashTable(runs, own), HashTable(runs, left), KeyFilter(rare, "run")))
    each, once = (math.log(model.unseen), model.start) if length == 1 else (0.0, 0.0)
    sums_type = pa.struct([("n_rows", pa.int64()), ("n_words", pa.int64()), ("log", pa.float64())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, left, others = shared.value
        names = ["text_id", "run", "followed", "sums"]
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column(1)):
                ids = batch.column(0).slice(start, stop - start)
                words, first = word_hashes(data, offsets)
                n = np.diff(first)
                run = _run_hashes(_earlier_words(words, first, length))
                followed = np.ones(len(run), bool)
                followed[first[1:][n > 0] - 1] = False
                known = own.get(run, np.nan)
                log = np.where(np.isnan(known), 0, known + followed * left.get(run, 0).astype(float))
                log = np.concatenate([[0], np.cumsum(log)])
                log = log[first[1:]] - log[first[:-1]] + each * n + once * (n > 0)
                sums = pa.StructArray.from_arrays([pa.array(np.ones(len(n), np.int64)), pa.array(n), pa.array(log)], fields=list(sums_type))
                # A text's own id matches no run, and spreads these rows.
                yield pa.RecordBatch.from_arrays([ids, ids, pa.array(np.zeros(len(n), bool)), sums], names=names)
                at = np.flatnonzero(np.isnan(known))
                at = at[others.may_hold(run[at])]
                row = np.repeat(np.arange(stop - start), n)[at]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(run[at]), pa.array(followed[at]), pa.nulls(len(at), sums_type)], names=names)

    rows = texts.mapInArrow(rate, "text_id long, run long, followed boolean, sums struct<n_rows: long, n_words: long, log: double>")
    term = F.col("own") + F.when(F.col("followed"), F.col("left")).otherwise(0.0)
    return rows.join(rare, "run", "left").groupBy("text_id").agg(
        F.sum("sums.n_rows").alias("n_rows"), F.sum("sums.n_words").alias("n_words"), F.sum(F.coalesce("sums.log", term)).alias("log"))


def perplexity(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words`` and ``perplexity`` of every row's whole text; null for a text without words."""
    ship_package(docs.sparkSession)
    text_id = F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_id")
    every = None
    for length in range(1, len(model.terms) + 1):
        part = materialize(_summed(docs.select(text_id, text_col), model, length))
        every = part if every is None else every.union(part)
    # Rows with equal texts add up alike, in every sum.
    sums = every.groupBy("text_id").agg(*(F.sum(c).alias(c) for c in ("n_rows", "n_words", "log")))
    mean = F.try_divide("log", F.col("n_words") / len(model.terms))
    return docs.select(id_col, text_id).join(sums, "text_id").select(
        id_col, F.expr("n_words div n_rows").alias("n_words"), F.exp(-mean).alias("perplexity"))


def judge(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          quantile: float = QUANTILE) -> DataFrame:
    """Which documents read like trusted text: ``id_col``, ``perplexity``, ``threshold`` and ``good``.

    All documents that ``trusted_ids`` names are learned from and set the
    thresholds.  So that none is judged by a model that has seen it, a hash of
    the text deals all documents into two halves, and the trusted ones of each
    half make the model for the other.  A document's log perplexity is lowered by
    ``WORD_SPREAD`` / sqrt(words), since a few words tell little.  Its threshold
    is the ``quantile`` of that figure among the trusted documents of its
    language, or among all of them where the language is null.  A few documents
    show little of a language's range, so the threshold is drawn towards the
    figure of a text of unseen words alone, which counts as ``PRIOR_DOCUMENTS``
    documents.  A language without trusted documents thus loses hardly any text
    with words.  A text without words is never good.  Rows that repeat an id are
    judged each, an empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    trusted = checked_broadcast(materialize(trusted_ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct(), spark))
    adjusted = F.log("perplexity") - WORD_SPREAD / F.sqrt("n_words")
    rows = docs.select(F.struct(id_col, F.col(lang_col).alias("lang")).alias("row"), text_col)
    second = F.xxhash64(text_col) % 2 != 0
    halves, unseen = [], 0.0
    for learned, judged in ((second, ~second), (~second, second)):
        model = train(docs.filter(learned).join(trusted, id_col, "left_semi"), text_col)
        halves.append(materialize(perplexity(rows.filter(judged), model, "row", text_col).select(
            F.col(f"row.{id_col}").alias(id_col), "row.lang", "perplexity", adjusted.alias("adjusted")), spark))
        unseen -= math.log(model.unseen) / 2
        discard(*model.terms)
    scored = halves[0].union(halves[1])
    known = scored.join(trusted, id_col, "left_semi").filter("adjusted is not null")
    n, highest = F.count("*"), F.coalesce(F.percentile_approx("adjusted", quantile, 10_000), F.lit(0.0))
    limit = (n * highest + PRIOR_DOCUMENTS * unseen) / (n + PRIOR_DOCUMENTS)
    by_language = known.filter("lang is not null").groupBy("lang").agg(limit.alias("own_limit"))
    overall = known.agg(limit.alias("overall")).first()["overall"]
    threshold = F.when(F.col("lang").isNull(), overall).otherwise(F.coalesce("own_limit", F.lit(unseen)))
    # One row per language of a trusted document.
    return (scored.join(F.broadcast(by_language), "lang", "left").withColumn("threshold", threshold)
            .select(id_col, "perplexity", "threshold", F.coalesce(F.col("adjusted") <= F.col("threshold"), F.lit(False)).alias("good")))
