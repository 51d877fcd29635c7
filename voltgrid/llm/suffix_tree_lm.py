"""A probabilistic suffix tree over words: contexts of variable length predict the next word.

A context stays in the tree where its next words diverge enough from those that
the next shorter context predicts.  A next word that a context lacks falls to
the shorter one, with the weight left for that, and in the end to single words.

Every run of words that occurs ``LEAST_COUNT`` times takes part, so the tree
grows with the corpus, and it stays in Spark tables.  The log probability of a
text is a sum of one term for each of its runs of words:

* a single word adds its own log probability;
* a run whose last word its context predicts adds by how much that is better
  than what the shorter context gives;
* a run that is a context itself adds the weight it leaves to shorter ones,
  since exactly one word follows it.

So scoring is a join of runs with their terms and a sum per text.  Runs above a
share ``BROADCAST_SHARE`` of all words, which could be hot keys, are looked up in
a broadcast table instead: there are at most 1 / ``BROADCAST_SHARE`` of each length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.llm.hashtables import HashTable, KeyFilter, collected
from voltgrid.llm.textbatches import mix, text_slices, word_hashes
from voltgrid.session import discard, materialize, ship_package

LEAST_COUNT = 2
LONGEST_CONTEXT = 2
LEAST_GAIN = 10.0
BROADCAST_SHARE = 5e-7
_DISCOUNT = 0.5
_END = np.uint64(0x2545F4914F6CDD1D)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_GATHER_TOKENS = 1_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class SuffixTree:
    """``terms[d]`` holds the runs of d + 1 words: ``run`` (hash), ``n`` (times seen) and ``term`` (natural log).

    The terms of single words are relative to ``unseen``, the log probability
    that all words unknown to training share.
    """

    tokens: int
    kinds: int
    unseen: float
    terms: list[DataFrame]


def run_hashes(data: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the runs of 1, 2 up to ``longest`` words that end at each token, and each row's first token.

    The tokens of a text are its words (A to Z in lower case) and one end.  A
    run that would begin before the text is 0.
    """
    words, first = word_hashes(_LOWER[data], offsets)
    seq = np.insert(words, first[1:], _END)
    first = first + np.arange(len(first))
    place = np.arange(len(seq)) - np.repeat(first[:-1], np.diff(first))
    runs = [mix(seq * _STEP)]
    for back in range(1, longest):
        runs.append(np.where(place >= back, mix(runs[-1] * _STEP + np.roll(seq, back)), np.uint64(0)))
    return [run.view(np.int64) for run in runs], first


def _gathered(docs: DataFrame, text_col: str, length: int, wanted: KeyFilter | None, shapes: bool) -> DataFrame:
    """The different runs of ``length`` words of each task, with their number or with their parts.

    The parts are the hashes of the run without its last word (``context``) and
    without its first (``shorter``).  ``wanted`` filters the runs themselves
    where parts are asked for, and otherwise both parts of each, if it is given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    names = ["run", "context", "shorter"] if shapes else ["run", "n"]

    def merged(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(p) for p in zip(*parts)]
        if shapes:
            runs, at = np.unique(columns[0], return_index=True)
            columns = [runs, *(c[at] for c in columns[1:])]
        else:
            columns = np.unique(columns[0], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                runs = run_hashes(data, offsets, length)[0]
                found = [runs[-1]]
                if length > 1:
                    context, shorter = np.roll(runs[-2], 1), runs[-2]
                    use = np.flatnonzero(runs[-1])
                    for asked in [runs[-1]] if shapes else [context, shorter] if shared.value else []:
                        use = use[shared.value.may_hold(asked[use])]
                    found = [c[use] for c in ([runs[-1], context, shorter] if shapes else [runs[-1]])]
                parts.append(found)
                size += len(found[0])
                if size > _GATHER_TOKENS:
                    yield merged(parts)
                    parts, size = [], 0
        if parts:
            yield merged(parts)

    return docs.select(text_col).mapInArrow(gather, ", ".join(f"{name} long" for name in names))


def _kept_contexts(runs: DataFrame, known: DataFrame, least_gain: float) -> DataFrame:
    """The contexts that pass the divergence test: context, total (times seen) and left, the log weight for the shorter one."""
    n = F.col("n")
    sums = runs.groupBy("context").agg(
        F.sum("n").alias("found"), F.sum(n - _DISCOUNT).alias("own"), F.sum(F.exp("shorter_log")).alias("shorter"),
        F.sum(n * (F.log(n - _DISCOUNT) - F.col("shorter_log"))).alias("gain"))
    rest = lambda x: F.greatest(1 - x, F.lit(1e-9))
    total, found = F.col("total"), F.col("found")
    sums = sums.join(known.select(F.col("run").alias("context"), F.col("n").alias("total")), "context").withColumn(
        "left", F.log(rest(F.col("own") / total) / rest(F.col("shorter"))))
    return sums.filter(F.col("gain") - found * F.log(total) + (total - found) * F.col("left") >= least_gain).select("context", "total", "left")


def train(docs: DataFrame, text_col: str = "text", longest: int = LONGEST_CONTEXT, least_gain: float = LEAST_GAIN) -> SuffixTree:
    """The tree of all whole texts of ``docs``; null texts are empty, and an empty table knows no word.

    Other columns play no part, and repeated rows count each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    words = materialize(_gathered(docs, text_col, 1, None, False).groupBy("run").agg(F.sum("n").alias("n")), spark)
    sums = words.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens, kinds, once, twice = (x or 0 for x in sums)
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
    unseen = float(np.log(discount * kinds / tokens)) if tokens else 0.0
    log = F.log((F.col("n") - discount) / max(tokens, 1))
    own, known = words.select("run", "n", (log - unseen).alias("term")), words.filter(F.col("n") >= LEAST_COUNT).withColumn("log", log)
    terms, stored, repeated = [], words, None
    for length in range(2, longest + 2):
        # Runs seen often enough, then their parts and what the tree so far predicts for their last word.
        counts = materialize(_gathered(docs, text_col, length, repeated, False)
                             .groupBy("run").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT), spark)
        repeated = KeyFilter(counts, "run")
        parts = (_gathered(docs, text_col, length, repeated, True)
                 .groupBy("run").agg(F.first("context").alias("context"), F.first("shorter").alias("shorter")))
        runs = materialize(counts.join(parts, "run").join(known.select(F.col("run").alias("shorter"), F.col("log").alias("shorter_log")), "shorter")
                           .select("run", "n", "context", F.col("shorter_log").cast("float").alias("shorter_log")), spark)
        discard(counts)
        contexts = materialize(_kept_contexts(runs, known, least_gain), spark)
        left = contexts.select(F.col("context").alias("run"), F.lit(0).alias("n"), F.col("left").alias("term"))
        terms.append(materialize(own.union(left).groupBy("run").agg(
            F.sum("n").alias("n"), F.sum("term").cast("float").alias("term")), spark))
        log = F.log((F.col("n") - _DISCOUNT) / F.col("total"))
        following = materialize(runs.join(contexts, "context", "left").select(
            "run", "n", F.coalesce(log, "shorter_log").cast("float").alias("log"),
            F.coalesce(log - F.col("shorter_log") - F.col("left"), F.lit(0.0)).cast("float").alias("term")), spark)
        discard(runs, contexts, stored)
        stored = known = following
        own = following.select("run", "n", "term")
    terms.append(own)
    return SuffixTree(tokens, kinds, unseen, [terms[0], *(t.filter("term != 0") for t in terms[1:])])


def _summed(docs: DataFrame, tree: SuffixTree, length: int, id_col: str, text_col: str) -> DataFrame:
    """What the runs of ``length`` words add to each id; single words also give the token counts and the base score."""
    often = F.col("n") >= max(1.0, BROADCAST_SHARE * tree.tokens)
    terms = tree.terms[length - 1]
    runs, times, term = collected(terms.filter(often))
    shared = docs.sparkSession.sparkContext.broadcast((HashTable(runs, times), HashTable(runs, term), KeyFilter(terms.filter(~often), "run")))
    size, unseen = tree.tokens + tree.kinds + 1, tree.unseen if length == 1 else 0.0

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known, others = shared.value
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column(1)):
                ids = batch.column(0).slice(start, stop - start)
                runs, first = run_hashes(data, offsets, length)
                run, lengths = runs[-1], np.diff(first)
                add = lambda x: pa.array(np.add.reduceat(x, first[:-1]))
                n = counts.get(run, 0).astype(float)
                sums = [pa.array(lengths), add((n > 0).astype(np.int64)), add(np.log10((n + 1) / size)), add(known.get(run, 0).astype(float) + unseen)]
                # Each id's sums travel under a key of their own, since they match no run.
                key = mix(ids.fill_null(0).to_numpy().view(np.uint64) + _END).view(np.int64)
                yield pa.RecordBatch.from_arrays([ids, pa.array(key), pa.StructArray.from_arrays(sums, names=["n_tokens", "n_known", "base", "log"])],
                                                 names=["id", "run", "sums"])
                rare = np.flatnonzero((n == 0) & (run != 0))
                rare = rare[others.may_hold(run[rare])]
                row = np.repeat(np.arange(stop - start), lengths)[rare]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(run[rare]), pa.nulls(len(rare), sums_type)], names=["id", "run", "sums"])

    sums_type = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("log", pa.float64())])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        rate, "id long, run long, sums struct<n_tokens: long, n_known: long, base: double, log: double>")
    joined = rows.join(terms.filter(~often), "run", "left")
    found = [F.sum(F.coalesce("sums.log", "term")).alias("log")]
    if length == 1:
        found += [F.sum("sums.n_tokens").alias("n_tokens"),
                  F.sum(F.coalesce("sums.n_known", F.when(F.col("n") > 0, 1).otherwise(0))).alias("n_known"),
                  F.sum(F.coalesce("sums.base", F.log10(F.col("n") + 1))).alias("base_score")]
    return joined.groupBy("id").agg(*found)


def score(docs: DataFrame, tree: SuffixTree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text: ``id_col``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    A text is its words and one end.  ``base_score`` is that of single words
    with one added to each count.  In both, all words that training lacks are
    one symbol.  A null text is its end alone.  Ids are integers; rows that
    repeat one add up, and those without one form one row.  Other columns are
    left out, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    parts = [materialize(_summed(docs, tree, length, id_col, text_col)) for length in range(1, len(tree.terms) + 1)]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    return every.groupBy("id").agg(
        *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score")), (F.sum("log") / float(np.log(10))).alias("score")).withColumnRenamed("id", id_col)
