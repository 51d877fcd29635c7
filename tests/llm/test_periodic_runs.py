"""Runs of repeated words against a search that tries every period at every place."""

from __future__ import annotations

import random
import re

from voltgrid.llm.periodic_runs import collapse_runs


def brute_force(words):
    """All runs as (start, length, period), and the words left once they are collapsed."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period):
                found.setdefault((start, stop - start), period)
            start = stop - period + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), [w for i, w in enumerate(words) if i not in gone]


def made_texts():
    """Texts made for the test: plain ones, and ones with repeated blocks of all sizes, nested blocks included."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "b a\ta\na a a a  b", "über über über über über über ende"]
    for n in range(60):
        words = []
        while len(words) < 20 + n * 12:
            block = [rng.choice("abcde" if n % 3 else "ab") * rng.randint(1, 2) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 31, 33, 70]))]
            if n % 4 == 0:
                block = ["z"] * 9 + block
            repeated = block * rng.choice([1, 1, 2, 3, 4, 5, 9])
            words += repeated + block[:rng.randint(0, len(block))]
        texts.append(" ".join(words))
    return texts


def test_runs_match_brute_force(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    total = 0
    for i, text in enumerate(texts):
        words = re.findall("[^\\x20\\x09-\\x0D]+", text or "")
        runs, kept = brute_force(words)
        assert rows[i]["n_words"] == len(words)
        assert [tuple(r) for r in rows[i]["runs"]] == runs, i
        assert rows[i]["collapsed"] == " ".join(kept)
        total += len(runs)
    assert total > 100


def test_very_long_and_missing_rows(spark):
    block = [f"w{i}" for i in range(30_000)]
    docs = spark.createDataFrame([(None, " ".join(block * 5)), (1, "x " * 400_000), (1, "x " * 400_000)], "doc_id long, text string")
    found = sorted((len(r["collapsed"].split()), [tuple(run) for run in r["runs"]]) for r in collapse_runs(docs).collect())
    assert found == [(1, [(0, 400_000, 1)])] * 2 + [(30_000, [(0, 150_000, 30_000)])]
    assert collapse_runs(docs.limit(0)).count() == 0
