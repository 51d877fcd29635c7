"""Near-duplicate documents: an n-gram Jaccard join through a MinHash LSH forest.

1. Every text gets a MinHash signature of its word shingles.  Equal texts are
   merged first and rejoin at the end.
2. The signature is cut into trees.  Texts that share a tree's first values
   share a prefix of its trie.  Prefixes are as long as a pair at the threshold
   can bear to be found with the target probability.  All texts under a prefix
   are compared by signature, block by block, since a text can be unlike the
   first ones under its prefix and still have a near copy there.
3. Matches whose signatures agree well enough form candidate groups, in which
   every pair is verified exactly, block by block.  Only the number of links
   of each text and enough links to connect it leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.operators.components import connected_components
from voltgrid.llm.textbatches import mix, prefix_sums, span_hashes, text_slices, word_hashes
from voltgrid.session import materialize, ship_package

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 16
DEEPEST = 8
TARGET_RECALL = 0.99
BLOCK_TEXTS = 512
_DEVIATIONS = 4


def prefix_length(threshold: float, recall: float, trees: int = TREES, deepest: int = DEEPEST) -> int:
    """The longest trie prefix that pairs at ``threshold`` share in some tree with probability ``recall``, or 1."""
    return next((n for n in range(deepest, 1, -1) if 1 - (1 - threshold ** n) ** trees >= recall), 1)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and each row's first; a shorter text is one run, a blank one none."""
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(shingles)])
    start = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], shingles)
    stop = np.minimum(start + width, np.repeat(first[1:], shingles))
    return span_hashes(prefix_sums(words), start, stop), begins


def signatures(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values of each row (zeros for a blank text)."""
    hashes, begins = shingle_hashes(data, offsets)
    found = np.zeros((len(offsets) - 1, size), np.uint32)
    filled = np.flatnonzero(np.diff(begins))
    if len(filled):
        factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
        for n, factor in enumerate(factors):
            found[filled, n] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), begins[filled])
    return found


def linked(texts: list[str], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which texts (rows ``left`` by rows ``right``) have shingle sets with at least ``threshold`` in common."""
    _, _, data, offsets = next(text_slices(pa.array(texts), 1 << 62))
    hashes, begins = shingle_hashes(data, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(begins))
    order = np.lexsort((row, hashes))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[new], row[new]
    column = np.cumsum(np.concatenate([[0], hashes[1:] != hashes[:-1]])) if len(row) else row
    sizes = np.bincount(row, minlength=len(texts))
    common = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(row) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(texts), width), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has[left] @ has[right].T
    return common >= threshold * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-6


def _connect(links: np.ndarray) -> np.ndarray:
    """The smallest row in each row's connected part of a symmetric link matrix."""
    label = np.arange(len(links))
    while True:
        near = np.where(links, label[None, :], len(links)).min(axis=1, initial=len(links))
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _alike(signature: np.ndarray, group: np.ndarray, apart: np.ndarray | None, least: float) -> np.ndarray:
    """The first row of each row's connected part, where rows of one ``group`` with ``least`` equal values are linked.

    Groups are runs of rows.  With ``apart``, only rows that differ in it are compared.
    """
    label = np.arange(len(group))
    left, right = [], []
    for shift in range(1, len(group)):
        at = np.flatnonzero(group[shift:] == group[:-shift])
        if not len(at):
            break
        if apart is not None:
            at = at[apart[at] != apart[at + shift]]
        at = at[np.count_nonzero(signature[at] == signature[at + shift], axis=1) >= least]
        left.append(at)
        right.append(at + shift)
    if not left:
        return label
    left, right = np.concatenate(left), np.concatenate(right)
    while True:
        new, low = label.copy(), np.minimum(label[left], label[right])
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _text_signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    size = TREES * DEEPEST

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in text_slices(batch.column(2)):
                values = signatures(data, offsets, size).view(np.int32)
                ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, stop - first), batch.column(1).slice(first, stop - first),
                     pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], names=["id", "same_text", "signature"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.md5(text.cast("binary")).alias("same_text"), text.alias("text"))
    return rows.filter("id is not null").mapInArrow(sign, "id long, same_text string, signature array<int>")


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` (group_id, id, ...) dealt to tasks (bundle, low, high) that together see every pair of a group.

    A group is cut into blocks of about ``BLOCK_TEXTS`` texts and each pair of
    blocks is one task's work; small groups share a task.
    """
    sizes = members.groupBy("group_id").agg(F.count("*").alias("n")).withColumn("blocks", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int"))
    bundles = max(1, members.count() // BLOCK_TEXTS)
    return (members.join(sizes, "group_id")
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("bundle", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group_id"), F.lit(bundles))).otherwise(F.bitwise_not("group_id")))
            .withColumn("low", F.least("own", "with")).withColumn("high", F.greatest("own", "with"))
            .drop("n", "blocks", "with"))


def _candidates(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that connect all texts with a common prefix and similar signatures."""
    length, size = prefix_length(threshold, TARGET_RECALL), TREES * DEEPEST
    least = (threshold - _DEVIATIONS * (threshold * (1 - threshold) / size) ** 0.5) * size
    keys = [F.xxhash64(F.lit(tree), F.slice("signature", tree * DEEPEST + 1, length)) for tree in range(TREES)]
    prefixes = texts.select("id", F.explode(F.array(*keys)).alias("group_id"))
    shared = prefixes.groupBy("group_id").agg(F.count("*").alias("n")).filter("n > 1").select("group_id")
    members = materialize(prefixes.join(shared, "group_id"), texts.sparkSession)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("group_id", "ascending"), ("id", "ascending")]).combine_chunks()
        group_ids, ids, own, low, high = (rows[c].to_numpy() for c in ("group_id", "id", "own", "low", "high"))
        signature = pa.concat_arrays(rows["signature"].chunks).flatten().to_numpy().reshape(-1, size)
        first = ids[_alike(signature, group_ids, own if low[0] != high[0] else None, least)]
        found = first != ids
        return pa.table({"a": first[found], "b": ids[found]})

    return (_dealt(members).join(texts.select("id", "signature"), "id")
            .select("group_id", "id", "signature", "own", "low", "high", "bundle")
            .groupBy("bundle", "low", "high").applyInArrow(compare, "a long, b long").distinct())


def _verified(members: DataFrame, threshold: float) -> DataFrame:
    """Exact links within each group of (group_id, id, text): (id, links, other), one row or more per text.

    ``other`` connects the text with its part of the block.
    """

    def verify(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("group_id", "ascending"), ("id", "ascending")])
        group_ids, ids, own, low, high = (rows[c].to_numpy() for c in ("group_id", "id", "own", "low", "high"))
        counts, others = np.zeros(len(rows), np.int64), ids.copy()
        edges = np.flatnonzero(np.diff(group_ids, prepend=np.nan, append=np.nan))
        for start, stop in zip(edges[:-1], edges[1:]):
            part, everyone = slice(start, stop), np.arange(stop - start)
            links = linked(rows["text"].slice(start, stop - start).to_pylist(), everyone, everyone, threshold)
            np.fill_diagonal(links, False)
            if low[start] != high[start]:
                links &= own[part][:, None] != own[part][None, :]
            counts[part], others[part] = links.sum(axis=1), ids[part][_connect(links)]
        return pa.table({"id": ids, "links": counts, "other": others})

    return (_dealt(members).select("group_id", "id", "text", "own", "low", "high", "bundle")
            .groupBy("bundle", "low", "high").applyInArrow(verify, "id long, links long, other long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``id_col``, ``class_id``, ``n_links`` and ``n_copies``.

    Two texts are linked where their sets of five-word shingles have a Jaccard
    similarity of ``threshold`` or more.  Documents connected by links or equal
    texts share ``class_id``, the smallest document id among them.  ``n_links``
    counts the different texts linked with the document's, ``n_copies`` the
    other documents with the very same text.  Null texts are empty; empty texts
    are copies of one another and link to nothing else.  A text of fewer than
    five words is one shingle.  Ids are integers; rows without one are left
    out, and rows that repeat an id and text count as copies.
    """
    spark = docs.sparkSession
    ship_package(spark)
    signed = materialize(_text_signatures(docs, id_col, text_col), spark)
    texts = signed.groupBy("same_text").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("signature").alias("signature"))
    texts = materialize(texts, spark)
    blank = F.md5(F.lit("").cast("binary"))
    groups = connected_components(_candidates(texts.filter(F.col("same_text") != blank), threshold))
    by_id = docs.select(F.col(id_col).cast("long").alias("node"), F.coalesce(text_col, F.lit("")).alias("text"))
    members = materialize(groups.join(by_id, "node").dropDuplicates(["node"])
                          .select(F.col("component").alias("group_id"), F.col("node").alias("id"), "text"), spark)
    verified = materialize(_verified(members, threshold), spark)
    links = verified.groupBy("id").agg(F.sum("links").alias("n_links"))
    classes = connected_components(verified.select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = (texts.select("same_text", "id", "n").join(links, "id", "left")
             .join(classes.withColumnRenamed("node", "id"), "id", "left")
             .select("same_text", F.coalesce("component", "id").alias("class_id"),
                     F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("n") - 1).alias("n_copies")))
    return signed.select(F.col("id").alias(id_col), "same_text").join(known, "same_text").drop("same_text")
