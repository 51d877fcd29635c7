"""Best-match similarity join of free-text ids against a list of named candidates.

The score of two normalised strings of lengths m <= n, with L their longest
common subsequence:

* R = 100 * 2L / (m + n)  (indel similarity ratio)
* P = 100 * (largest LCS of the shorter string with any length-m substring
  of the longer) / m  (best partial ratio)
* score = R when n < 1.5 m, else max(R, s * P) with s = 0.9, or 0.6 when n > 8 m

R, P and the score are rounded to integers, halves to even; an empty string
scores 0.  Each id takes its highest-scoring candidate, ties going to the
smallest candidate key.

Ids and candidates are dealt into blocks of bounded size, and each pair of
blocks is one group of a Spark cogroup.  A group scores only the candidates whose
letters could beat the best one found so far, with a bit-parallel LCS in numpy
(one machine word per string, Hyyrö's recurrence), and returns the best candidate
of each id.  So memory is bounded for lists of any length and no (id, candidate)
pair that loses ever becomes a row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltgrid.session import ship_package

# Ids and candidates of one group.
ID_BLOCK = 1024
CANDIDATE_BLOCK = 2048
# Pairs whose shorter string exceeds one machine word are scored by the plain dynamic program.
WORD_BITS = 64
_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"
_CODES = np.zeros(256, np.int64)
_CODES[list(_ALPHABET.encode())] = np.arange(len(_ALPHABET)) + 1
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
# Pairs, and windows of them, that are scored at once.
_PAIRS = 1 << 16
_WINDOWS = 1 << 20


def _round_div(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    """num / den rounded to the nearest integer, halves to even (den > 0)."""
    num = num.astype(np.int64)
    den = den.astype(np.int64)
    q = num // den
    r = num - q * den
    up = (2 * r > den) | ((2 * r == den) & (q % 2 == 1))
    return q + up.astype(np.int64)


class _Names:
    """Normalised strings as letter codes, with a bit set of each letter's positions."""

    def __init__(self, strings: list[str]):
        self.strings = strings
        self.length = np.fromiter(map(len, strings), np.int64, len(strings))
        width = max(1, int(self.length.max(initial=1)))
        raw = np.array([s.encode("ascii", "replace") for s in strings], dtype=f"S{width}")
        self.codes = _CODES[raw.view(np.uint8).reshape(len(strings), width)]
        self.masks = np.zeros((len(strings), len(_ALPHABET) + 1), np.uint64)
        self.counts = np.zeros(self.masks.shape, np.int16)
        rows = np.arange(len(strings))
        for j in range(width):
            self.counts[rows, self.codes[:, j]] += 1
            if j < WORD_BITS:
                self.masks[rows, self.codes[:, j]] |= np.uint64(1 << j)
        self.masks[:, 0] = self.counts[:, 0] = 0
        self.bits = np.array([(1 << min(n, WORD_BITS)) - 1 for n in self.length.tolist()], np.uint64)

    def common(self, pattern: np.ndarray, text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """LCS of each string ``pattern[p]`` with the ``length[p]`` letters of string ``text[p]`` from ``start[p]`` on."""
        v = np.full(len(pattern), _ONES)
        for j in range(int(length.max(initial=0))):
            letter = np.where(j < length, self.codes[text, np.minimum(start + j, self.codes.shape[1] - 1)], 0)
            u = v & self.masks[pattern, letter]
            v = (v + u) | (v - u)
        return np.bitwise_count(~v & self.bits[pattern]).astype(np.int64)


def _lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def _score_slow(a: str, b: str) -> int:
    if not a or not b:
        return 0
    s, t = (a, b) if len(a) <= len(b) else (b, a)
    m, n = len(s), len(t)
    ratio = _round_div(np.array([200 * _lcs_dp(s, t)]), np.array([m + n]))[0]
    if n < 1.5 * m:
        return int(ratio)
    best = max(_lcs_dp(s, t[k:k + m]) for k in range(n - m + 1))
    partial = _round_div(np.array([100 * best]), np.array([m]))[0]
    scale = 6 if n > 8 * m else 9
    return int(max(ratio, _round_div(np.array([scale * partial]), np.array([10]))[0]))


def _combined(lcs: np.ndarray, window_lcs: np.ndarray, m: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The score from the common letters of whole strings and of the best window; it never falls when either grows."""
    ratio = _round_div(200 * lcs, np.maximum(m + n, 1))
    partial = _round_div(100 * window_lcs, np.maximum(m, 1))
    scaled = _round_div(np.where(n > 8 * m, 6, 9) * partial, np.full(1, 10))
    return np.where(m == 0, 0, np.where(2 * n >= 3 * m, np.maximum(ratio, scaled), ratio))


def _pair_scores(names: _Names, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Scores of the pairs of strings ``a[p]`` and ``b[p]`` of ``names``."""
    swap = names.length[a] > names.length[b]
    short, long = np.where(swap, b, a), np.where(swap, a, b)
    m, n = names.length[short], names.length[long]
    lcs = names.common(short, long, np.zeros_like(n), n)
    window_lcs = np.zeros_like(lcs)
    uneven = np.flatnonzero((2 * n >= 3 * m) & (m > 0))
    windows = n - m + 1
    for part in np.array_split(uneven, 1 + int(windows[uneven].sum()) // _WINDOWS):
        if len(part):
            first = np.cumsum(windows[part]) - windows[part]
            of = np.repeat(part, windows[part])
            start = np.arange(len(of)) - np.repeat(first, windows[part])
            window_lcs[part] = np.maximum.reduceat(names.common(short[of], long[of], start, m[of]), first)
    score = _combined(lcs, window_lcs, m, n)
    for p in np.flatnonzero(m > WORD_BITS):
        score[p] = _score_slow(names.strings[short[p]], names.strings[long[p]])
    return score


def similarity_scores(queries: list[str], cands: list[str]) -> np.ndarray:
    """Score matrix (len(queries) x len(cands)) of normalised strings."""
    a, b = np.divmod(np.arange(len(queries) * len(cands)), max(1, len(cands)))
    return _pair_scores(_Names([*queries, *cands]), a, b + len(queries)).reshape(len(queries), len(cands))


def pair_scores(queries: list[str], cands: list[str]) -> np.ndarray:
    """Score of each (queries[i], cands[i]) pair."""
    at = np.arange(len(queries))
    return _pair_scores(_Names([*queries, *cands]), at, at + len(queries))


def best_candidates(queries: list[str], cands: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """For each query the first candidate with the highest score, that score, and how many pairs were scored in all.

    No common subsequence is longer than the letters that two strings share in
    any order, which bounds their score.  Candidates are scored in falling
    order of that bound until the next one can't beat the best so far.
    """
    names, nq, nc = _Names([*queries, *cands]), len(queries), len(cands)
    shared = np.zeros((nq, nc), np.int64)
    for letter in range(1, len(_ALPHABET) + 1):
        count = names.counts[:, letter]
        asked = np.flatnonzero(count[:nq])
        shared[asked] += np.minimum(count[asked, None], count[None, nq:])
    m, n = (f(names.length[:nq, None], names.length[None, nq:]) for f in (np.minimum, np.maximum))
    # Score and place in one number: of equal scores, the first candidate's is the largest.
    rank = lambda score, at: score * nc + nc - 1 - at
    bound = rank(_combined(shared, shared, m, n), np.arange(nc))
    order = np.argsort(-bound, axis=1)
    best, open_, start, scored = np.full(nq, -1), np.arange(nq), 0, 0
    while start < nc and len(open_):
        stop = start + max(1, min(max(start, 4), _PAIRS // len(open_)))
        at = order[open_, start:stop]
        row, column = np.nonzero(bound[open_[:, None], at] > best[open_, None])
        a, b = open_[row], at[row, column]
        np.maximum.at(best, a, rank(_pair_scores(names, a, b + nq), b))
        scored, start = scored + len(a), stop
        if start < nc:
            open_ = open_[bound[open_, order[open_, start]] > best[open_]]
    return nc - 1 - best % nc, best // nc, scored


@F.pandas_udf(T.IntegerType())
def similarity(q: pd.Series, c: pd.Series) -> pd.Series:
    """Similarity score of normalised string pairs (Arrow-batched)."""
    qs = q.fillna("").astype(str).tolist()
    cs = c.fillna("").astype(str).tolist()
    return pd.Series(pair_scores(qs, cs).astype("int32"))


def best_match(ids: DataFrame, query_col: str, candidates: DataFrame, cand_text: str,
               cand_key: str, cand_payload: list[str], score_col: str = "score",
               id_block: int = ID_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """For each row of ``ids``, the best candidate by the similarity score.

    ``ids`` rows pass through with the winning candidate's ``cand_payload``
    columns and ``score_col`` added.  Every id gets a candidate (no cut-off)
    when the candidate list is non-empty, and NULLs otherwise.  The result does
    not depend on the block sizes.
    """
    ship_package(ids.sparkSession)
    queries = ids.select(F.coalesce(query_col, F.lit("")).alias("query")).distinct()
    options = candidates.select(F.col(cand_key).alias("key"), F.coalesce(cand_text, F.lit("")).alias("text"))
    blocks = lambda df, size: max(1, -(-df.count() // size))
    id_blocks, candidate_blocks = blocks(queries, id_block), blocks(options, candidate_block)
    dealt = lambda df, text, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64(text), F.lit(n)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    queries = dealt(queries, "query", "id_block", id_blocks, "candidate_block", candidate_blocks)
    options = dealt(options, "key", "candidate_block", candidate_blocks, "id_block", id_blocks)

    key_type = candidates.schema[cand_key].dataType

    def score(asked: pa.Table, there: pa.Table) -> pa.Table:
        there = there.sort_by("key")
        wanted, texts = asked["query"].to_pylist(), there["text"].to_pylist()
        if not texts:
            wanted = []
        # The first of equal candidates has the smallest key.
        best, found, _ = best_candidates(wanted, texts) if wanted else (np.zeros(0, int), np.zeros(0, int), 0)
        return pa.table({"query": pa.array(wanted, pa.string()), "key": there["key"].take(pa.array(best)),
                         "found": pa.array(found.astype(np.int32))})

    keys = ["id_block", "candidate_block"]
    scored = queries.groupBy(*keys).cogroup(options.groupBy(*keys)).applyInArrow(score, f"query string, key {key_type.simpleString()}, found int")
    first = Window.partitionBy("query").orderBy(F.desc("found"), "key")
    best = scored.withColumn("place", F.row_number().over(first)).filter("place = 1").drop("place")
    payload = candidates.select(F.col(cand_key).alias("key"), *[F.col(c).alias(f"_{c}") for c in cand_payload])
    best = best.join(payload, "key")
    joined = ids.join(best, F.coalesce(ids[query_col], F.lit("")) == best["query"], "left")
    return joined.select(*[ids[c] for c in ids.columns], *[F.col(f"_{c}").alias(c) for c in cand_payload], F.col("found").alias(score_col))


def ngrams(col, n: int = 3):
    """Distinct character n-grams of a normalised string; a shorter string has none."""
    c = F.col(col) if isinstance(col, str) else col
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(c) - n + 1, F.lit(1))),
        lambda i: F.substring(c, i, n),
    )
    return F.array_distinct(F.filter(grams, lambda g: F.length(g) == n))


def blocked_best_match(ids: DataFrame, query_col: str, candidates: DataFrame, cand_text: str,
                       cand_key: str, cand_payload: list[str], n: int = 3,
                       score_col: str = "score") -> DataFrame:
    """Best candidate per id among candidates sharing at least one character n-gram.

    For candidate lists too large to ship whole: ids and candidates are
    exploded into their distinct n-grams and equi-joined on them (a shuffle
    join, AQE splitting hot n-grams), the distinct (id, candidate) pairs are
    scored in Arrow batches, and the best pair per id wins (ties to the
    smallest key).  Ids sharing no n-gram with any candidate get NULLs.
    """
    ship_package(ids.sparkSession)
    q = ids.select(query_col).distinct().select(query_col, F.explode(ngrams(query_col, n)).alias("_g"))
    c = candidates.select(cand_key, cand_text, *cand_payload).withColumn("_g", F.explode(ngrams(cand_text, n)))
    pairs = q.join(c, "_g").drop("_g").dropDuplicates([query_col, cand_key])
    scored = pairs.withColumn(score_col, similarity(F.col(query_col), F.col(cand_text)))
    best = scored.groupBy(query_col).agg(
        F.max_by(F.struct(cand_key, *cand_payload, score_col),
                 F.struct(F.col(score_col), -F.col(cand_key))).alias("_b")
    )
    best = best.select(query_col, *[F.col(f"_b.{x}").alias(x) for x in cand_payload + [score_col]])
    return ids.join(best, query_col, "left")
