"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the ``size`` smallest distinct 64-bit hashes, in ascending
order, of all runs of ``shingle`` words.  Fingerprints of parts merge into the
fingerprint of the whole.  Two of them estimate how much their texts share.
All expressions run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_SPAN = 2.0 ** 64


def text_sketch(text: Column, shingle: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """Fingerprint of a text: an ascending array of at most ``size`` hashes.

    Words are runs without white space.  A text of fewer than ``shingle``
    words has one shingle, all its words.  A null, empty or blank text has an
    empty fingerprint.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = lambda h: F.transform(F.sequence(F.lit(1), F.greatest(F.size(h) - (shingle - 1), F.lit(1))),
                                 lambda i: F.xxhash64(F.slice(h, i, shingle)))
    return _bound(hashes, lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(_smallest(runs(h), size)))


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.array_distinct(F.sort_array(hashes)), 1, size)


def merge_sketches(sketches: Column, size: int = SKETCH_SIZE) -> Column:
    """Fingerprint of the union, from an array of fingerprints of its parts."""
    return _smallest(F.flatten(sketches), size)


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(sketch, -1).cast("double") + F.lit(_SPAN / 2)) / F.lit(_SPAN)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1.

    Exact when both have fewer than ``size`` shingles together.  Two empty
    fingerprints resemble each other fully.
    """
    union = _smallest(F.concat(a, b), size)
    return _bound(union, lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too, 0 to 1."""
    union = distinct_shingles(merge_sketches(F.array(a, b), size), size)
    shared = resemblance(a, b, size) * union
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def sketch_text(sketch: Column) -> Column:
    """The fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
