"""Packing tokenised documents into training sequences of a fixed window.

Each partition keeps a fixed number of open windows.  A document goes, whole
if it can, into the open window that it fills best.  Where none has room, the
fullest is topped up with the document's first tokens and emitted.  What is
left open at the end of the partition is merged.  A partition is read once and
nothing is shuffled, so a lost executor costs only its own partitions.
"""

from __future__ import annotations

import bisect
import functools
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from voltgrid.llm.textbatches import text_slices
from voltgrid.session import ship_package

WINDOW = 4096
OPEN_WINDOWS = 64
CACHED_WORDS = 200_000
_ID_BYTES = 4
_SIGNS = ".,;:!?*#%&$|"
_EMIT_BYTES = 8 << 20
_WORDS_A_CALL = 64


class CachedTokenizer:
    """Token ids as little-endian 32-bit integers, tokenising each distinct word once.

    Only for tokenizers that ignore case, drop white space, keep letters apart
    from signs and mark the last token of a word with a suffix; then a text's
    ids are those of its words in a row, and the ids of a word with signs
    behind it are those of the two parts.  The cache holds about
    ``CACHED_WORDS`` words (some 40 MB) and starts anew when full.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer does not mark where words end")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [(text.lower() if text.isascii() else text).replace("\n", " ").split(" ") for text in texts]
        words = set().union(*split)
        if len(self.known) > CACHED_WORDS:
            self.forget()
        self._learn(words.difference(self.known))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]

    def forget(self) -> None:
        """Give the cache's memory back."""
        self.known = {}

    def _learn(self, words: set[str]) -> None:
        plain, other, compound = set(), set(), []
        for word in words:
            core, signs, letters = self._parts(word)
            (plain if letters else other).add(core)
            if signs or core != word:
                other.add(signs)
                compound.append((word, core, signs))
        self._learn_letters(list(plain.difference(self.known)))
        other = list(other.difference(self.known))
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[word] = array("I", found.ids).tobytes()
        for word, core, signs in compound:
            self.known[word] = self.known[core] + self.known[signs]

    @staticmethod
    def _parts(word: str) -> tuple[str, str, bool]:
        """Letters, the signs behind them, and True; or the word as it is, nothing, and False."""
        core = word.rstrip(_SIGNS)
        if core.isascii():
            return (core.lower(), word[len(core):], True) if core.isalpha() else (word, "", False)
        lower = core.lower()
        if not lower.isalpha() or not unicodedata.is_normalized("NFC", lower):
            return word, "", False
        return core, word[len(core):], True

    def _learn_letters(self, words: list[str]) -> None:
        """Tokenise words of letters, many in a call; each is one unit to the tokenizer."""
        groups = [" ".join(words[n:n + _WORDS_A_CALL]) for n in range(0, len(words), _WORDS_A_CALL)]
        found = self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *(np.array(group.ids, "<u4") for group in found)])
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * _ID_BYTES
        ids, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self.known[word] = ids[start:end]
            start = end


@functools.lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> CachedTokenizer:
    """The tokenizer of this Python worker; each task empties its cache at the end."""
    return CachedTokenizer(definition)


class OpenWindows:
    """The open windows of one partition; full ones are handed out in ``closed``.

    A piece is (document, start, ids) with ``document`` = (doc_id, doc_tokens).
    """

    def __init__(self, window: int, count: int):
        self.window = window
        self.free = [(window, n) for n in range(count)]  # ascending, so the fullest comes first
        self.pieces: dict[int, list] = {n: [] for n in range(count)}
        self.closed: list[list] = []

    def add(self, document: tuple, ids: bytes) -> None:
        start, total = 0, len(ids) // _ID_BYTES
        cut = lambda size: (document, start, ids[start * _ID_BYTES:(start + size) * _ID_BYTES])
        while total - start > self.window:
            self.closed.append([cut(self.window)])
            start += self.window
        while start < total:
            at = bisect.bisect_left(self.free, (total - start, -1))
            room, n = self.free.pop(at if at < len(self.free) else 0)
            taken = min(total - start, room)
            self.pieces[n].append(cut(taken))
            start, room = start + taken, room - taken
            if not room:
                self.closed.append(self.pieces[n])
                self.pieces[n], room = [], self.window
            bisect.insort(self.free, (room, n))

    def merge(self) -> None:
        """Close what is still open: full windows, then lengths that are powers of two."""
        rest = [piece for _, n in self.free for piece in self.pieces[n]]
        left = sum(len(ids) for _, _, ids in rest) // _ID_BYTES
        sequence, room = [], 0
        for document, start, ids in rest:
            while ids:
                if not room:
                    room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
                    sequence = []
                    self.closed.append(sequence)
                taken = min(len(ids) // _ID_BYTES, room)
                sequence.append((document, start, ids[:taken * _ID_BYTES]))
                start, ids = start + taken, ids[taken * _ID_BYTES:]
                room, left = room - taken, left - taken


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``window`` tokens.

    One row per piece: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens`` (all its tokens, ``end_id`` included), ``sequence_id`` and
    ``offset`` within the sequence.  Sequences are full windows, except that
    each partition ends with a few whose lengths are powers of two; none needs
    padding if a batch takes lengths that are powers of two.

    A null or empty text is a document of ``end_id`` alone.  Repeated rows and
    null ids are documents like any other.  An empty table gives no rows.
    Other columns are ignored.  ``tokenizer_file`` is a JSON definition whose
    tokens never span white space.  Rows of a partition must come in the same
    order when it is read again, as they do from files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(_ID_BYTES, "little")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition.value)
        windows = OpenWindows(window, open_windows)
        next_id = TaskContext.get().partitionId() << 36
        id_arrow = None

        def emit() -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            for sequence in windows.closed:
                offset = 0
                for (doc_id, total), start, ids in sequence:
                    size = len(ids) // _ID_BYTES
                    rows.append((doc_id, start, size, ids, total, next_id, offset))
                    offset += size
                next_id += 1
            windows.closed.clear()
            kinds = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names=schema.names)

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for first, stop, _, _ in text_slices(batch.column(1)):
                part = batch.slice(first, stop - first)
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(texts)):
                    windows.add((doc_id, len(ids) // _ID_BYTES + 1), ids + end)
                    if len(windows.closed) * window * _ID_BYTES > _EMIT_BYTES:
                        yield emit()
        tokenizer.forget()
        windows.merge()
        if windows.closed:
            yield emit()

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
