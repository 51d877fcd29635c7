"""Finding and collapsing passages that repeat themselves, such as a phrase said over and over.

A run is a longest stretch of words in which words ``period`` apart are equal
and which holds at least ``REPEATS`` periods.  Its period is the smallest one.

Short periods show by comparing each word with the one a few places on.  For
longer ones there is a synchronising set of positions at each scale 8, 16,
32, ...: a position is chosen by the hashes of the windows next to it alone,
so equal passages choose the same positions.  Two neighbouring positions of a
set with equal contexts propose their distance as a period, and the text on
both sides decides how far the run goes.  Windows that lie inside a run of a
much shorter period are left out of the sets, which keeps these small; the
short periods are known by then.  Each scale costs a fixed number of passes
over the words, whatever they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from voltgrid.llm.textbatches import mix, prefix_sums, span_hashes, text_slices, word_spans
from voltgrid.session import ship_package

REPEATS = 4
LEAST_WORDS = 6
_FIRST_SCALE = 8
_NEVER = np.uint64(2**64 - 1)
_RUNS = "array<struct<start: long, length: long, period: long>>"


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def _covered(n: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the spans ``starts[i]:stops[i]``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def _short_periods(words: np.ndarray) -> Iterator[np.ndarray]:
    """Runs (start, stop, period) with a period below the first scale."""
    for period in range(1, min(_FIRST_SCALE, len(words) // REPEATS + 1)):
        starts, stops = _stretches(words[:-period] == words[period:])
        stops = stops + period
        long = stops - starts >= max(LEAST_WORDS, REPEATS * period)
        yield np.stack([starts[long], stops[long], np.full(long.sum(), period)], axis=1)


def _synchronising_set(sums: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """Positions that hold the least window hash between themselves and ``scale`` places on, at either end."""
    n = len(sums) - 1
    at = np.arange(n - scale + 1)
    ids = np.minimum(span_hashes(sums, at, at + scale), _NEVER - np.uint64(1))
    inner = known[(known[:, 2] * REPEATS <= scale) & (known[:, 1] - known[:, 0] >= scale)]
    if len(inner):
        ids[_covered(len(ids), inner[:, 0], inner[:, 1] - scale + 1)] = _NEVER
    least, width = ids, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != _NEVER) & ((least == ids[:len(least)]) | (least == ids[scale:])))


def _same_from(sums: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``left`` and ``right`` on (``step`` 1) or before them (-1), by bisection."""
    low, high = np.zeros_like(most), most.copy()
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        a, b = (left, right) if step > 0 else (left - middle, right - middle)
        same = span_hashes(sums, a, a + middle) == span_hashes(sums, b, b + middle)
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    return low


def _long_periods(sums: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """Runs (start, stop, period) with a period from ``scale`` to just below twice that."""
    n = len(sums) - 1
    chosen = _synchronising_set(sums, scale, known)
    contexts = span_hashes(sums, chosen, chosen + 2 * scale)
    order = np.argsort(contexts, kind="stable")
    pairs = np.flatnonzero(contexts[order[:-1]] == contexts[order[1:]])
    first = chosen[order[pairs]]
    period = chosen[order[pairs + 1]] - first
    # A run has a chosen position in its first period, and three more periods follow that.
    fits = (period >= scale) & (period < 2 * scale) & (first + 3 * period <= n)
    first, period = first[fits], period[fits]
    fits = span_hashes(sums, first, first + 2 * period) == span_hashes(sums, first + period, first + 3 * period)
    first, period = first[fits], period[fits]
    # Positions of one run follow each other closely; one of them is enough.
    order = np.lexsort([first, period])
    first, period = first[order], period[order]
    new = np.ones(len(first), bool)
    new[1:] = (np.diff(period) != 0) | (np.diff(first) > 2 * period[1:])
    first, period = first[new], period[new]
    stops = first + period + _same_from(sums, first, first + period, n - first - period, 1)
    starts = first - _same_from(sums, first, first + period, first, -1)
    long = stops - starts >= REPEATS * period
    return np.stack([starts[long], stops[long], period[long]], axis=1)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Runs (start, stop, period) of a word-hash array, by start and then period.

    ``longest`` is the length of the longest text in it; texts are kept apart
    by values that occur once.
    """
    runs = np.concatenate([np.zeros((0, 3), np.int64), *_short_periods(words)])
    if longest >= REPEATS * _FIRST_SCALE:
        sums, scale = prefix_sums(words), _FIRST_SCALE
        while REPEATS * scale <= longest:
            runs = np.concatenate([runs, _long_periods(sums, scale, runs)])
            scale *= 2
    # The same stretch under a multiple of its period is the same run.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    first = np.ones(len(runs), bool)
    first[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _joined(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    """The words of each row joined by one space."""
    sizes = stops - starts + 1
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes - starts, sizes)
    text = np.append(data, np.uint8(0x20))[source]
    text[ends - 1] = 0x20
    last = np.ones(len(rows), bool)
    last[:-1] = np.diff(rows) != 0
    text = np.delete(text, ends[last] - 1)
    size_of = np.bincount(rows, weights=sizes, minlength=n_rows).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(size_of - 1, 0))])
    return pa.LargeStringArray.from_buffers(n_rows, pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _collapse_slice(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word counts, runs and collapsed texts of the rows of a slice."""
    starts, stops, first = word_spans(data, offsets)
    n_rows, counts = len(first) - 1, np.diff(first)
    row_of = np.repeat(np.arange(n_rows), counts)
    # One value that occurs nowhere else ends each row, so no run crosses rows.
    place = np.arange(len(starts)) + row_of
    words = mix(np.arange(len(starts) + n_rows, dtype=np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    words[place] = span_hashes(prefix_sums(data), starts, stops)
    runs = find_runs(words, int(counts.max(initial=0)))
    gone = _covered(len(words), runs[:, 0] + runs[:, 2], runs[:, 1])[place]
    text = _joined(data, starts[~gone], stops[~gone], row_of[~gone], n_rows)
    row_starts = first[:-1] + np.arange(n_rows)
    run_row = np.searchsorted(row_starts, runs[:, 0], side="right") - 1
    fields = [runs[:, 0] - row_starts[run_row], runs[:, 1] - runs[:, 0], runs[:, 2]]
    run_offsets = np.searchsorted(run_row, np.arange(n_rows + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
    return pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(run_offsets), found), text


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of each text and keep only its first period.

    Words are stretches without ASCII white space.  One row per document: its
    id, ``n_words``, ``runs`` (``start`` as a word number from 0, ``length``
    and ``period`` in words; by start, then period) and ``collapsed``, the
    words that no run holds after its first period, joined by one space.

    A null, empty or blank text has no words, no runs and an empty collapsed
    text.  Repeated rows and null ids are documents like any other, texts can
    be of any length, an empty table gives no rows, and other columns are
    ignored.  Nothing is shuffled, so a lost executor costs only its own partitions.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.DataType.fromDDL(_RUNS)), T.StructField("collapsed", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_slices(batch.column(1)):
                ids = batch.column(0).slice(row, stop - row)
                yield pa.RecordBatch.from_arrays([ids, *_collapse_slice(data, offsets)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(collapse, schema)
