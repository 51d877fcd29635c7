"""Corpus operators on small made-up rows, odd ones included, against brute force or an exact round trip."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltgrid.llm import (language_id, near_duplicates, packing, piece_sampling, quality, repeated_passages, sharding,
                          sketches, suffix_tree_lm, vector_search)
from voltgrid.llm.queries import PIECE_TOKENIZER, WORD_TOKENIZER, tokenizer_file

DOCS = "doc_id long, text string, lang string, offset int"
ODD = [None, "", " \n ", "a", "Déjà-vu!! ▁ 名前 😀 İstanbul don't…", "x" * 5000, "same text here", "same text here"]


def docs_of(spark, texts, lang="en"):
    """Documents with a column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, lang, 1) for i, t in enumerate(texts)], DOCS)


def words(seed, n, syllables=("ka", "lo", "mi", "ter", "und", "sa", "ro")):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [*ODD, *(words(i, 30 + 170 * i) for i in range(12))]
    rows = packing.pack_documents(docs_of(spark, texts), tokenizer_file(WORD_TOKENIZER), 2, window=256, open_windows=4).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n == 256 or n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack_documents(docs_of(spark, []), tokenizer_file(WORD_TOKENIZER), 2).count() == 0


def test_plain_words_are_tokenised_once_whatever_their_case():
    with open(tokenizer_file(WORD_TOKENIZER), encoding="utf-8") as f:
        tokenizer = packing.CachedTokenizer(f.read())
    texts = ["Storm storm STORM", "storm storm storm"]
    ids = tokenizer.encode(texts)
    assert ids[0] == ids[1] == np.array(tokenizer.tokenizer.encode(texts[0], add_special_tokens=False).ids, "<u4").tobytes()
    assert len(tokenizer.known) == 1


def test_languages_are_told_apart(spark):
    north, south = ("skja", "vird", "hø"), ("cione", "lla", "que")
    learned = docs_of(spark, [words(i, 40, north) for i in range(20)], "no").union(docs_of(spark, [words(i, 40, south) for i in range(20)], "it"))
    model = language_id.train(learned.union(docs_of(spark, [None, "zz"], None)))
    asked = [words(99, 20, north), words(98, 20, south), None, "", "12 !!", words(97, 60_000, south), "❤️ 12"]
    found = [r["lang_pred"] for r in language_id.predict(docs_of(spark, asked), model).orderBy("doc_id").collect()]
    assert found == ["no", "it", "und", "und", "und", "it", "und"]
    nothing = language_id.train(learned.limit(0))
    assert [r["lang_pred"] for r in language_id.predict(docs_of(spark, ["abc"]), nothing).collect()] == ["und"]


def test_repeated_passages_match_brute_force(spark):
    shared = words(1, 40)
    texts = [*ODD, shared, "before " + shared + " behind " + shared, words(2, 50) + shared[:150], "über" * 60, shared[5:130], "la " * 100]
    length, seen, want = 100, set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - length + 1):
            part = raw[s:s + length]
            gone[s:s + length] |= part in seen
            seen.add(part)
        want[i] = bytes(b for b, g in zip(raw, gone) if not g)
    cut = repeated_passages.cut_repeated_passages(docs_of(spark, texts)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in cut} == want
    whole = repeated_passages.cut_repeated_passages(docs_of(spark, texts), whole_characters=True)
    assert whole.select(F.col("kept").cast("string").alias("t")).filter("not is_valid_utf8(t)").count() == 0


def test_finished_tables_of_the_passages_are_removed(spark):
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path) / "voltgrid-materialized"
    before = set(folder.glob("*"))
    repeated_passages.cut_repeated_passages(docs_of(spark, ["made up for this test " * 9] * 2)).collect()
    assert len(set(folder.glob("*")) - before) == 2


def test_sampled_pieces_decode_to_the_text(spark):
    model = tokenizer_file(PIECE_TOKENIZER)
    texts = [*ODD, words(3, 200), " two  blanks "]
    first = piece_sampling.sample_pieces(docs_of(spark, texts), model)
    assert [r["text"] for r in piece_sampling.decode_pieces(first, model).orderBy("doc_id").collect()] == [t or "" for t in texts]
    again = piece_sampling.sample_pieces(docs_of(spark, texts).repartition(3), model)
    assert sorted(first.collect()) == sorted(again.collect())
    other = piece_sampling.sample_pieces(docs_of(spark, texts), model, seed=1)
    assert sorted(first.collect()) != sorted(other.collect())


def test_sampling_follows_the_lattice_probabilities():
    with open(tokenizer_file(PIECE_TOKENIZER), "rb") as f:
        lattices = piece_sampling.Lattices(piece_sampling.PieceModel(f.read()))
    pieces, counts = lattices.sample(["the"] * 20_000, np.arange(20_000, dtype=np.uint64))
    drawn = Counter(tuple(p) for p in np.split(pieces, np.cumsum(counts)[:-1]))
    known, word = lattices.model.pieces, "▁the"
    ways = {}
    for cuts in range(8):
        parts, start = [], 0
        for i in range(1, 5):
            if i == 4 or cuts >> (i - 1) & 1:
                parts.append(word[start:i])
                start = i
        if all(p in known for p in parts):
            ways[tuple(known[p][0] for p in parts)] = np.exp(sum(known[p][1] for p in parts))
    total = sum(ways.values())
    assert set(drawn) <= set(ways)
    assert all(abs(drawn[w] / 20_000 - p / total) < 0.02 for w, p in ways.items())


def test_fingerprints_estimate_what_texts_share(spark):
    a, b = words(5, 60), words(6, 60)
    rows = [(a, a), (a, a + " " + b), (a, b), ("", None), ("one two", "one two")]
    t = spark.createDataFrame(rows, "a string, b string").select(sketches.text_sketch(F.col("a")).alias("a"), sketches.text_sketch(F.col("b")).alias("b"))
    near = [r[0] for r in t.select(sketches.resemblance(F.col("a"), F.col("b"))).collect()]
    assert near == [1.0, pytest.approx(56 / 116), 0.0, 1.0, 1.0]
    held = t.select(sketches.containment(F.col("a"), F.col("b")), sketches.distinct_shingles(F.col("b"))).collect()
    assert [tuple(r) for r in held[:2]] == [(1.0, 56.0), (pytest.approx(1.0), 116.0)]
    long = [words(7, 4000), words(8, 4000)]
    parts = spark.createDataFrame([tuple(long)], "a string, b string").select(
        sketches.merge_sketches(F.array(sketches.text_sketch(F.col("a")), sketches.text_sketch(F.col("b")))).alias("s"))
    assert parts.select(sketches.distinct_shingles(F.col("s"))).first()[0] == pytest.approx(7992, rel=0.3)


def plain_suffix_tree(learned, longest, least_gain):
    """P(word | history) of the suffix tree with dictionaries; None is an unseen word."""
    texts = [[*(t or "").lower().split(), "</s>"] for t in learned]
    times = [Counter(tuple(t[i:i + d]) for t in texts for i in range(len(t) - d + 1)) for d in range(1, longest + 2)]
    total, kinds = sum(times[0].values()), len(times[0])
    once, twice = (sum(n == k for n in times[0].values()) for k in (1, 2))
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
    tree = {}

    def probability(history, word):
        if not history:
            n = times[0][(word,)]
            return (n - discount if n else discount * kinds) / total
        if history not in tree:
            return probability(history[1:], word)
        own, left = tree[history]
        return own[word] if word in own else left * probability(history[1:], word)

    for depth in range(1, longest + 1):
        following = {}
        for run, n in times[depth].items():
            if n >= 2:
                following.setdefault(run[:-1], {})[run[-1]] = n
        found = {}
        for history, nexts in following.items():
            n_all = times[depth - 1][history]
            own = {w: (n - 0.5) / n_all for w, n in nexts.items()}
            shorter = {w: probability(history[1:], w) for w in nexts}
            left = max(1 - sum(own.values()), 1e-9) / max(1 - sum(shorter.values()), 1e-9)
            gain = sum(n * math.log(own[w] / shorter[w]) for w, n in nexts.items()) + (n_all - sum(nexts.values())) * math.log(left)
            if gain >= least_gain:
                found[history] = own, left
        tree |= found
    return probability, times[0], tree


@pytest.mark.parametrize("share", [5e-7, 0.05])
def test_suffix_tree_matches_dictionaries(spark, monkeypatch, share):
    """Once with every run broadcast, once with most of them joined."""
    monkeypatch.setattr(suffix_tree_lm, "BROADCAST_SHARE", share)
    learned = ["A b c a b c a b d", "a b c", "c c a b", None, "", "rare", words(1, 60), words(1, 60), words(2, 200, ("ka", "lo"))] * 3 + [words(3, 80)]
    probability, single, tree = plain_suffix_tree(learned, 2, 5.0)
    assert {len(history) for history in tree} == {1, 2}
    asked = [*ODD, *learned[:9], "a b never seen c", words(3, 90), words(4, 3000, ("ka", "lo", "mi"))]
    model = suffix_tree_lm.train(docs_of(spark, learned), least_gain=5.0)
    found = {r["doc_id"]: r for r in suffix_tree_lm.score(docs_of(spark, asked), model).collect()}
    assert len(found) == len(asked)
    total = sum(single.values())
    assert model.tokens == total
    for i, text in enumerate(asked):
        tokens = [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")), "</s>"]
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(tokens), sum(single[(t,)] > 0 for t in tokens))
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((single[(t,)] + 1) / (total + len(single) + 1)) for t in tokens), rel=1e-6)
        expected = sum(math.log10(probability(tuple(tokens[max(0, k - 2):k]), t)) for k, t in enumerate(tokens))
        assert found[i]["score"] == pytest.approx(expected, rel=1e-5, abs=1e-5)


def test_suffix_tree_of_nothing(spark):
    nothing = docs_of(spark, ["a"]).limit(0)
    model = suffix_tree_lm.train(nothing)
    assert suffix_tree_lm.score(nothing, model).count() == 0
    assert [tuple(r) for r in suffix_tree_lm.score(docs_of(spark, ["a b"]), model).collect()] == [(0, 3, 0, 0.0, 0.0)]


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"pair{i // 2 % 40}" if i % 3 == 1 and i < 300 else None, i) for i in range(1001)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "id long, link string, slot int"), 8, "id", "link").collect()
    by = {}
    for r in placed:
        by.setdefault(r["shard"], []).append(r["slot"])
    assert len(placed) == 1001 and sorted(len(s) for s in by.values()) == [125] * 7 + [126]
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    link = {i: x for i, x, _ in rows}
    spread = {}
    for r in placed:
        spread.setdefault(link[r["id"]], set()).add(r["shard"])
    assert len(spread["hot"]) <= 6
    assert sum(len(s) == 1 for x, s in spread.items() if x and x != "hot") > 0.7 * (len(spread) - 2)
    assert sharding.assign_shards(spark.createDataFrame([], "id long, link string"), 8, "id", "link").count() == 0


def test_a_group_larger_than_a_shard_fills_as_few_as_hold_it(spark):
    rows = spark.range(40_000).selectExpr("id", "if(id % 3 = 0, 'hot', null) link")
    placed = sharding.assign_shards(rows, 40, "id", "link")
    assert placed.filter("id % 3 = 0").select("shard").distinct().count() == 14
    assert {r["count"] for r in placed.groupBy("shard").count().collect()} == {1000}


def test_near_duplicates_match_brute_force(spark):
    base = [words(i, 80).split() for i in range(6)]
    texts = [*ODD]
    for i, text in enumerate(base):
        texts.append(" ".join(text))
        for copy in range(i):
            edited = list(text)
            edited[copy * 9] = f"new{copy}"
            texts.append(" ".join(edited))
    shingles = lambda t: {tuple(w[i:i + 5]) for w in [t.split()] for i in range(max(1, len(w) - 4))} if t and t.split() else set()
    sets = {t: shingles(t) for t in {t or "" for t in texts}}
    linked = lambda a, b: bool(sets[a] and sets[b]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert found[i]["n_links"] == sum(linked(text or "", t) for t in sets if t != (text or ""))
        assert found[i]["n_copies"] == sum((t or "") == (text or "") for t in texts) - 1
        for j in range(i):
            if linked(text or "", texts[j] or "") or (text or "") == (texts[j] or ""):
                assert found[i]["class_id"] == found[j]["class_id"]
    assert len({r["class_id"] for r in found.values()}) == 12


def test_near_copies_meet_behind_an_unlike_text(spark):
    """Texts 1 and 2 are alike but share only one prefix, and text 0 comes first there."""
    trees, deepest = near_duplicates.TREES, near_duplicates.DEEPEST
    one = np.arange(trees * deepest)
    two, unlike = one.copy(), one + 1000
    two[deepest::deepest] += 5000
    unlike[:deepest] = one[:deepest]
    texts = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate([unlike, one, two])], "id long, signature array<int>")
    assert [tuple(r) for r in near_duplicates._candidates(texts, 0.8).collect()] == [(1, 2)]


def plain_perplexity(trusted, text):
    """Interpolated modified Kneser-Ney over word triples, with dictionaries alone."""
    grams = lambda t: [tuple((["<s>"] * 2 + t.split())[i:i + 3]) for i in range(len(t.split()))]
    times = {3: Counter(g for t in trusted for g in grams(t))}
    for n in (2, 1):
        times[n] = Counter(g[1:] for g in times[n + 1])
    cuts, weight = {}, {}
    for n, counted in times.items():
        of = Counter(counted.values())
        y = of[1] / (of[1] + 2 * of[2]) if of[1] else 0.5
        cuts[n] = [min(max(i - (i + 1) * y * of[i + 1] / of[i] if of[i] and of[i + 1] else i * 0.5, 0.1), i - 0.05) for i in (1, 2, 3)]
        totals, freed = Counter(), Counter()
        for g, c in counted.items():
            totals[g[:-1]] += c
            freed[g[:-1]] += cuts[n][min(c, 3) - 1]
        weight[n] = {c: (totals[c], freed[c] / totals[c]) for c in totals}
    logs = []
    for g in grams(text):
        p = weight[1][()][1] / quality.WORDS_BEYOND
        for n in (1, 2, 3):
            gram = g[3 - n:]
            total, left = weight[n].get(gram[:-1], (1, 1.0))
            own = times[n][gram]
            p = (p * left if n > 1 else p) + (own - cuts[n][min(own, 3) - 1] if own else 0) / total
        logs.append(np.log(p))
    return np.exp(-np.mean(logs))


def test_perplexity_matches_dictionaries(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefgh", k=30)) for _ in range(20)]
    asked = [texts[0], "a b a b a b", "never seen", "h g f unknown e d", "a"]
    found = quality.perplexity(docs_of(spark, [*asked, None, ""]), quality.train(docs_of(spark, [*texts, None]))).orderBy("doc_id").collect()
    assert np.allclose([r["perplexity"] for r in found[:5]], [plain_perplexity(texts, t) for t in asked], rtol=1e-5)
    assert [r["perplexity"] for r in found[5:]] == [None, None]


def test_quality_learns_from_every_trusted_document(spark, monkeypatch):
    docs = docs_of(spark, [words(i, 20) for i in range(60)])
    learned, train = [], quality.train
    monkeypatch.setattr(quality, "train", lambda rows, *more: learned.append([r["doc_id"] for r in rows.collect()]) or train(rows, *more))
    assert quality.judge(docs, docs.filter("doc_id < 50").select("doc_id")).count() == 60
    assert sorted(sum(learned, [])) == list(range(50)) and all(learned)


def test_quality_tells_junk_from_trusted_text(spark):
    rng = random.Random(1)
    plain = [" ".join(rng.choice(["the", "of", "and", "to", words(rng.random(), 1)]) for _ in range(60)) for _ in range(200)]
    junk = [("BUY " + words(i, 1).upper() + "!! ") * 30 for i in range(5)]
    docs = docs_of(spark, [*plain, *junk, None, ""])
    trusted = docs.filter("doc_id < 180").select("doc_id")
    good = {r["doc_id"]: r["good"] for r in quality.judge(docs, trusted).collect()}
    assert sum(good[i] for i in range(180, 200)) >= 18
    assert not any(good[i] for i in range(200, 207))


def test_quality_keeps_clean_text_of_rare_languages(spark):
    many = docs_of(spark, [words(i, 60) for i in range(100)])
    few = docs_of(spark, [words(i, 60, ("skja", "vird", "hø")) for i in range(60)], "no").withColumn("doc_id", F.col("doc_id") + 1000)
    none = docs_of(spark, [words(i, 60, ("cione", "lla", "que")) for i in range(10)], "it").withColumn("doc_id", F.col("doc_id") + 2000)
    docs = many.union(few).union(none)
    judged = quality.judge(docs, docs.filter("doc_id < 100 or doc_id between 1000 and 1014").select("doc_id"))
    assert judged.filter("doc_id >= 1000 and not good").count() == 0


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(700)]
    vectors[7] = (7, vectors[6][1])
    odd = [(900, None), (901, [None] + [1.0] * 7), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    points = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    found = {}
    for r in vector_search.top_inner_products(df, F.col("id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert found == {q: sorted((-int(s), i) for i, s in enumerate(points @ points[q]) if i != q)[:5] for q in range(0, 700, 50)}
