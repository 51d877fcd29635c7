"""Exact removal of repeated passages, by prefix-free parsing of the corpus.

Every window of ``length`` bytes chooses a trigger, the short byte string in it
with the smallest rolling hash.  Neighbouring windows with one trigger form a
phrase, so each window lies in exactly one phrase and equal windows choose
equal triggers.  The distinct phrases are the dictionary, and their places in
the documents the parse:

* A trigger that occurs once rules its whole phrase out.
* A phrase of the dictionary that occurred earlier in the parse is repeated
  from end to end.
* Different phrases with one trigger can still share windows.  Only for their
  first occurrences are the suffixes compared, to a depth of ``length`` bytes.
  Eight neighbouring suffixes are compared at once: by the bytes that all of
  them hold, which rules most out, and by all their bytes, which settles whole
  copies.  What is left is compared one by one.

The order of suffixes matters only as far as it tells equal ones from others,
so Spark groups them by hash (trigger and suffix, 128 bits) instead of sorting
them in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltgrid.llm.textbatches import mix, prefix_sums, span_hashes, text_slices
from voltgrid.session import discard, materialize, ship_package

LENGTH = 100
TRIGGER_BYTES = 40
_BLOCK = 8


def parse(data: np.ndarray, offsets: np.ndarray, length: int, trigger_bytes: int) -> dict[str, np.ndarray]:
    """The phrases of some texts: row, start in the row, number of windows, bytes ahead of the trigger, both hashes."""
    sums = prefix_sums(data)
    inside = np.zeros(len(data) + 1, np.int32)
    last = offsets[1:] - length + 1
    long_enough = last > offsets[:-1]
    np.add.at(inside, offsets[:-1][long_enough], 1)
    np.add.at(inside, last[long_enough], -1)
    window = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    if not len(window):
        return {name: np.zeros(0, np.int64) for name in ("row", "start", "windows", "ahead", "trigger", "phrase")}
    at = np.arange(len(data) - trigger_bytes + 1)
    grams = span_hashes(sums, at, at + trigger_bytes)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    least = (grams & ~low) | at.astype(np.uint64)
    reach, width = length - trigger_bytes + 1, 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    chosen = (np.minimum(least[window], least[window + reach - width]) & low).astype(np.int64)
    new = np.ones(len(window), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (window[1:] != window[:-1] + 1)
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(window)))
    start, trigger = window[first], chosen[first]
    row = np.searchsorted(offsets, start, side="right") - 1
    shape = mix(((trigger - start) * length + windows).astype(np.uint64))
    return {"row": row, "start": start - offsets[row], "windows": windows, "ahead": trigger - start, "trigger": grams[trigger].view(np.int64),
            "phrase": (span_hashes(sums, start, start + windows - 1 + length) ^ shape).view(np.int64)}


def _phrases(texts: DataFrame, length: int, trigger_bytes: int) -> DataFrame:
    """Every phrase of the texts; ``place`` holds start, ahead and windows in one number, since all phrases are shuffled."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, offsets in text_slices(batch.column(1)):
                found = parse(data, offsets, length, trigger_bytes)
                place = (found["start"].astype(np.int64) * length + found["ahead"]) * length + found["windows"] - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["trigger"]), pa.array(found["phrase"]), pa.array(ids[row + found["row"]]), pa.array(place)],
                    names=["trigger", "phrase", "id", "place"])

    return texts.mapInArrow(find, "trigger long, phrase long, id long, place long")


def _blocks(texts: DataFrame, wanted: DataFrame, length: int, trigger_bytes: int) -> DataFrame:
    """The windows of the ``wanted`` phrases, up to ``_BLOCK`` neighbours in a row.

    ``core`` is the hash of the bytes that every window of such a block holds,
    ``block`` that of all its bytes, ``suffixes`` those of its windows in order.
    Blocks are cut by distance from the trigger, so equal windows lie in blocks of equal core.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [batch.column(n) for n in range(2, 6)]
            ids, ends = batch.column(0).to_numpy(), np.append(0, np.cumsum(pa.compute.list_value_length(lists[0]).to_numpy()))
            phrases = [x.flatten().to_numpy() for x in lists]
            for row, stop, data, offsets in text_slices(batch.column(1)):
                start, windows, ahead, trigger = (x[ends[row]:ends[stop]] for x in phrases)
                own = np.repeat(np.arange(stop - row), np.diff(ends[row:stop + 1]))
                nearest = ahead - windows + 1
                phrase, step = _spread(ahead // _BLOCK - nearest // _BLOCK + 1)
                low = (nearest[phrase] // _BLOCK + step) * _BLOCK
                high = np.minimum(low + _BLOCK - 1, length - trigger_bytes)
                farthest = np.minimum(high, ahead[phrase])
                size = farthest - np.maximum(low, nearest[phrase]) + 1
                at_trigger = offsets[own[phrase]] + start[phrase] + ahead[phrase]
                first = at_trigger - farthest
                fits = first + size - 1 + length <= offsets[own[phrase] + 1]
                phrase, low, high, size, at_trigger, first = (x[fits] for x in (phrase, low, high, size, at_trigger, first))
                sums = prefix_sums(data)
                block, step = _spread(size)
                windows_at = first[block] + step
                suffixes = pa.array(span_hashes(sums, windows_at, windows_at + length).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trigger[phrase]),
                     pa.array(span_hashes(sums, at_trigger - low, at_trigger - high + length).view(np.int64)),
                     pa.array(span_hashes(sums, first, first + size - 1 + length).view(np.int64)),
                     pa.array(ids[row:stop][own[phrase]]), pa.array((first - offsets[own[phrase]]).astype(np.int32)),
                     pa.array(size.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), suffixes)],
                    names=["trigger", "core", "block", "id", "start", "windows", "suffixes"])

    columns = ["start", "windows", "ahead", "trigger"]
    lists = wanted.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias("wanted"))
    return (texts.join(lists, "id").select("id", "text", *(f"wanted.{c}" for c in columns))
            .mapInArrow(hashes, "trigger long, core long, block long, id long, start int, windows int, suffixes array<long>"))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index repeated ``counts`` times, and the number of each repetition from 0."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def _firsts(places: DataFrame, keys: list[str]) -> DataFrame:
    """The earliest (id, start) of every distinct ``keys``."""
    return places.groupBy(*keys).agg(F.min(F.struct("id", "start")).alias("earliest"))


def _judge(places: DataFrame, group: list[str], item: str) -> DataFrame:
    """Places that can hold repeats, with ``first``: whether a place is the earliest of its item.

    The earliest place of the only item in a group is left out: nothing else shares its windows.
    """
    firsts = _firsts(places, [*group, item])
    varied = firsts.groupBy(*group).agg((F.count("*") > 1).alias("varied"))
    return (places.join(firsts.join(varied, group), [*group, item])
            .withColumn("first", F.struct("id", "start") == F.col("earliest"))
            .filter("varied or not first").drop("varied", "earliest"))


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                          trigger_bytes: int = TRIGGER_BYTES, whole_characters: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier is a smaller id, or a smaller place in the same text; matches never
    cross documents and are judged on the texts as they came.  Returns
    ``id_col``, ``n_bytes``, ``removed`` (the maximal removed runs, as start and
    stop) and ``kept`` (the remaining bytes).  A run can begin or end within a
    character; with ``whole_characters`` such a character stays.  Ids are integers.  Null texts are empty; texts under
    ``length`` bytes stay whole.  Rows without an id stay whole and are no
    one's earlier copy.  Rows that repeat an id count as one document: equal
    texts both stay, different ones lose each other's runs too.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    named = texts.filter("id is not null")
    phrases = _phrases(named, length, trigger_bytes)
    shared = materialize(phrases.groupBy("trigger").count().filter("count > 1").select("trigger"), spark)
    repeated = materialize(phrases.join(shared, "trigger").select(
        "trigger", "phrase", "id", F.expr(f"int(place div {length * length})").alias("start"),
        F.expr(f"int(place % {length} + 1)").alias("windows"), F.expr(f"int(place div {length} % {length})").alias("ahead")), spark)
    judged = materialize(_judge(repeated, ["trigger"], "phrase"), spark)
    discard(shared, repeated)
    blocks = materialize(_blocks(named, judged.filter("first"), length, trigger_bytes), spark)
    compared = materialize(_judge(blocks, ["trigger", "core"], "block"), spark)
    discard(blocks)
    suffixes = compared.filter("first").select("trigger", "id", "start", F.posexplode("suffixes").alias("n", "suffix")).select(
        "trigger", "suffix", "id", (F.col("start") + F.col("n")).alias("start"))
    later = suffixes.join(_firsts(suffixes, ["trigger", "suffix"]), ["trigger", "suffix"]).filter(F.struct("id", "start") != F.col("earliest"))
    stop = F.col("start") + F.col("windows") - 1 + length
    runs = (judged.filter("not first").select("id", "start", stop.alias("stop"))
            .union(compared.filter("not first").select("id", "start", stop))
            .union(later.select("id", "start", F.col("start") + length)))
    by_text = runs.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts, stops in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                raw = text.encode()
                change = np.zeros(len(raw) + 1, np.int64)
                if starts.is_valid:
                    np.add.at(change, np.minimum(starts.values.to_numpy(), len(raw)), 1)
                    np.add.at(change, np.minimum(stops.values.to_numpy(), len(raw)), -1)
                gone = np.cumsum(change[:-1]) > 0
                if whole_characters and len(raw):
                    begins = (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80
                    gone = np.logical_and.reduceat(gone, np.flatnonzero(begins))[np.cumsum(begins) - 1]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                sizes.append(len(raw))
                removed.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                names=[id_col, "n_bytes", "removed", "kept"])

    run = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("removed", run), T.StructField("kept", T.BinaryType())])
    return texts.join(by_text, "id", "left").select("id", "text", "starts", "stops").mapInArrow(cut, schema)
