"""Read-only numpy tables over 64-bit hashes, for what is broadcast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.session import discard, materialize


def collected(df: DataFrame) -> list[np.ndarray]:
    """The columns of a table of proven size, brought to the driver as numpy arrays."""
    return [column.to_numpy() for column in df.toArrow().columns]


class HashTable:
    """Values by 64-bit hash, with a small bitmap that turns most unknown hashes away before the search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order].astype(np.int64), values[order].astype(np.float32)
        self.mask = (1 << max(10, int(len(keys) * 8).bit_length())) - 1
        self.present = np.zeros(self.mask + 1, bool)
        self.present[self.keys & self.mask] = True

    def get(self, wanted: np.ndarray, missing: float) -> np.ndarray:
        found = np.full(len(wanted), missing, np.float32)
        maybe = np.flatnonzero(self.present[wanted & self.mask])
        if len(maybe):
            some = wanted[maybe]
            at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
            hit = self.keys[at] == some
            found[maybe[hit]] = self.values[at[hit]]
        return found


class KeyFilter:
    """A bitmap of fixed size over a table's 64-bit hashes: a hash that it lacks is surely not in the table.

    It only saves work.  The fuller it gets, the more hashes pass, and whoever
    asks must still join with the table.
    """

    BITS = 26

    def __init__(self, hashes: DataFrame, column: str):
        place = F.col(column).bitwiseAND((1 << self.BITS) - 1)
        words = materialize(hashes.select(place.alias("place")).groupBy(F.expr("shiftright(place, 6)").alias("at"))
                            .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")))
        at, bits = collected(words)
        discard(words)
        self.words = np.zeros(1 << (self.BITS - 6), np.uint64)
        self.words[at] = bits.view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.view(np.uint64) & np.uint64((1 << self.BITS) - 1)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
