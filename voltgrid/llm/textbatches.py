"""Texts of an Arrow batch as numpy bytes, and rolling hashes over them.

All hashes are polynomials over 64-bit unsigned integers with an odd base, so
the hash of any span follows from two prefix sums in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base ("up") or of its inverse ("down")."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` derives the hash of any span of ``values``."""
    codes = _BYTE_CODES[values] if values.dtype == np.uint8 else values
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(codes * _power("up", len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of each span ``starts[i]:stops[i]``; equal contents hash alike wherever they stand."""
    return mix((sums[stops] - sums[starts]) * _power("down", len(sums))[starts])


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes`` bytes.

    Yields (first row, row after the last, UTF-8 bytes, byte offsets of the
    rows).  Null texts are empty.  A longer text makes a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1)
        stop = min(stop, len(column))
        yield row, stop, raw[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of the words (runs without ASCII white space), and each row's first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, stops, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each row (plus one) the index of its first word."""
    starts, stops, first = word_spans(data, offsets)
    return span_hashes(prefix_sums(data), starts, stops), first
