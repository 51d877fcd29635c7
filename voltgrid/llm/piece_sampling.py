"""Sampled segmentation into SentencePiece pieces, and lossless decoding.

Every way to cut a word into pieces is a path through its lattice.  Forward
filtering sums the probabilities of all paths to each place in the word;
backward sampling then draws one path from the end, piece by piece, in
proportion to its probability.  The draws of a row depend on its key alone, so
a row is cut alike whenever and wherever it is read.
"""

from __future__ import annotations

import functools
import math
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltgrid.llm.hashtables import HashTable
from voltgrid.llm.textbatches import mix, prefix_sums, span_hashes, text_slices
from voltgrid.session import ship_package

BLANK = "▁"
_REAL_BLANK_SIGN = "\udfff"  # stands for a U+2581 of the text itself; no valid text holds it
_LARGEST_TABLE = 4_000_000
_GROUP_SIGNS = 1 << 16
_SLICE_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)


class PieceModel:
    """Pieces with log probabilities, from a SentencePiece model with byte fallback.

    Scores of a BPE model are merge ranks (whole numbers from 0 down); a piece
    of rank r then gets a probability in proportion to 1 / (r + 2).
    """

    def __init__(self, definition: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(s <= 0 and s == int(s) for s in scores.values()):
            total = math.log(sum(1 / (2 - s) for s in scores.values()))
            scores = {i: -math.log(2 - s) - total for i, s in scores.items()}
        self.pieces = {model.id_to_piece(i): (i, scores[i]) for i in plain if BLANK not in model.id_to_piece(i)[1:]}
        self.longest = max(map(len, self.pieces))
        self.size = len(ids)
        self.byte_score = min(scores.values()) - 1
        self.score = np.zeros(self.size, np.float32)
        self.score[plain] = [scores[i] for i in plain]
        signs, ends = _signs(list(self.pieces))
        hashes = span_hashes(prefix_sums(signs), np.concatenate([[0], ends[:-1]]), ends)
        self.id_by_hash = HashTable(hashes.view(np.int64), np.array([i for i, _ in self.pieces.values()]))
        self.raw = [b""] * len(ids)
        for i in plain:
            self.raw[i] = model.id_to_piece(i).replace(BLANK, " ").encode()
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])

    def spell(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``pieces`` with each character that has no piece (``size`` + its code point) as bytes, and the ids each entry became."""
        odd = np.flatnonzero(pieces >= self.size)
        width = np.ones(len(pieces), np.int64)
        if not len(odd):
            return pieces, width
        kinds, which = np.unique(pieces[odd], return_inverse=True)
        raw = [(BLANK if c == _REAL_BLANK_SIGN else " " if c == BLANK else c).encode() for c in map(chr, kinds - self.size)]
        width[odd] = np.array([len(r) for r in raw])[which]
        starts = np.cumsum(width) - width
        spelled = np.repeat(pieces, width)
        table = np.array([[self.bytes[v] for v in r.ljust(4, b"\0")] for r in raw])
        for place in range(4):
            long = width[odd] > place
            spelled[starts[odd[long]] + place] = table[which[long], place]
        return spelled, width


def _signs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and where each word ends."""
    signs = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return signs, np.cumsum([len(w) for w in words])


class Lattices:
    """The lattices of all words seen, as flat arrays over places and over the pieces that end there.

    Every character of a word is a place.  Its pieces stand in a row, the
    longest first, with the cumulated probability of each.  Place ``end[word]``
    is the end of a word; the place before its first character is -1.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.end: dict[str, int] = {}
        self.first, self.piece, self.upto, self.back = array("i"), array("i"), array("f"), array("i")

    def learn(self, words: list[str]) -> None:
        """Add the lattices of new words, in groups of similar length and bounded size."""
        words = sorted(words, key=len, reverse=True)
        start = size = 0
        for i, word in enumerate(words):
            size += len(word)
            if size >= _GROUP_SIGNS or i == len(words) - 1:
                self._add(words[start:i + 1])
                start, size = i + 1, 0

    def _add(self, words: list[str]) -> None:
        """Forward filtering of words sorted by falling length, all of them one character at a time.

        Places are numbered by character position first, so those that the
        words have at one position stand in a row, in the order of the words.
        """
        model, longest = self.model, self.model.longest
        signs, ends = _signs(words)
        lengths = np.diff(ends, prepend=0)
        alive = len(words) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        column = np.cumsum(alive) - alive
        position = np.repeat(np.arange(lengths[0]), alive)
        word = np.arange(len(signs)) - column[position]
        stops = (ends - lengths)[word] + position + 1

        # Row r is for the pieces with longest - r characters.
        sums = prefix_sums(signs)
        found = np.full((longest, len(signs)), -1, np.int32)
        for size in range(1, min(longest, len(column)) + 1):
            inside = stops[column[size - 1]:]
            found[longest - size, column[size - 1]:] = model.id_by_hash.get(span_hashes(sums, inside - size, inside).view(np.int64), -1)
        upto = np.where(found >= 0, model.score[found], np.float32(-np.inf))
        unknown = np.flatnonzero(found[-1] < 0)
        codes = signs[stops[unknown] - 1].astype(np.int32)
        found[-1, unknown] = model.size + codes
        upto[-1, unknown] = model.byte_score * (1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))

        # The first entries of "reached" are for the places before the words.
        reached = np.zeros(len(words) + len(signs))
        starts = np.concatenate([[0], column + len(words)])
        for at, (begin, n) in enumerate(zip(column.tolist(), alive.tolist())):
            top_row = max(0, longest - at - 1)
            before = starts[max(0, at + 1 - longest):at + 1]
            ways = upto[top_row:, begin:begin + n] + reached[before[:, None] + np.arange(n)]
            best = ways.max(axis=0)
            shares = np.cumsum(np.exp(ways - best), axis=0)
            reached[starts[at + 1]:starts[at + 1] + n] = best + np.log(shares[-1])
            upto[top_row:, begin:begin + n] = shares / shares[-1]
        upto[-1] = 2.0

        offset = len(self.first)
        place, row = np.nonzero(found.T >= 0)
        target = position[place] - (longest - row)
        back = np.where(target < 0, -1, offset + column[target] + word[place])
        first = len(self.piece) + np.searchsorted(place, np.arange(len(signs)))
        for kept, values in ((self.first, first), (self.piece, found[row, place]), (self.upto, upto[row, place]), (self.back, back)):
            kept.frombytes(values.astype(kept.typecode).tobytes())
        self.end.update(zip(words, (offset + column[lengths - 1] + np.arange(len(words))).tolist()))

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and how many each text has."""
        if len(self.piece) > _LARGEST_TABLE:
            self.clear()
        parts = [(BLANK + text.replace(BLANK, _REAL_BLANK_SIGN).replace(" ", " " + BLANK)).split(" ") if text else [] for text in texts]
        counts = [len(p) for p in parts]
        spoken = list(chain.from_iterable(parts))
        self.learn(list(set(spoken).difference(self.end)))
        ends = [self.end[w] for w in spoken]
        first, piece, upto, back = (np.frombuffer(x, x.typecode) if x else np.zeros(0, np.int64)
                                    for x in (self.first, self.piece, self.upto, self.back))
        owner = np.repeat(np.arange(len(texts)), counts)
        number = np.arange(len(ends)) - np.repeat(np.cumsum(counts) - counts, counts)
        draw = mix(seeds[owner] + (number.astype(np.uint64) + np.uint64(1)) * _STEP)
        place, word = np.array(ends, np.int64), np.arange(len(ends))
        words, steps, found, step = [], [], [], 0
        while len(place):
            draw = mix(draw + _STEP)
            chance = (draw >> np.uint64(11)).astype(float) * 2.0 ** -53
            at = first[place]
            late = np.flatnonzero(chance >= upto[at])
            while len(late):
                at[late] += 1
                late = late[chance[late] >= upto[at[late]]]
            words.append(word)
            steps.append(np.full(len(word), -step))
            found.append(piece[at])
            place = back[at]
            go = place >= 0
            place, word, draw, step = place[go], word[go], draw[go], step + 1
        if not words:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        words = np.concatenate(words)
        order = np.lexsort((np.concatenate(steps), words))
        pieces, width = self.model.spell(np.concatenate(found)[order])
        return pieces, np.bincount(owner[words[order]], width, minlength=len(texts)).astype(np.int64)


@functools.lru_cache(maxsize=1)
def _worker_lattices(definition: bytes) -> Lattices:
    """The lattices of this Python worker, kept from task to task."""
    return Lattices(PieceModel(definition))


def _definition(docs: DataFrame, model_file: str):
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def sample_pieces(docs: DataFrame, model_file: str, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``pieces``, one sampled segmentation of each row's whole text.

    Pieces never span a blank; characters without a piece become bytes.  Null
    and empty texts have no pieces.  Rows with the same id and text are cut
    alike; a null id is a key like any other.  Other columns are ignored.
    """
    definition = _definition(docs, model_file)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("pieces", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _worker_lattices(definition.value)
        for batch in batches:
            for start, stop, _, _ in text_slices(batch.column(1), _SLICE_BYTES):
                part = batch.slice(start, stop - start)
                ids, counts = lattices.sample([t or "" for t in part.column(1).to_pylist()], part.column(2).to_numpy().view(np.uint64))
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))], names=schema.names)

    return docs.select(id_col, text_col, F.xxhash64(id_col, F.lit(seed)).alias("seed")).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """``encoded`` with its pieces turned back into the text they came from; null pieces give a null text."""
    definition = _definition(encoded, model_file)
    rest = [c for c in encoded.columns if c != text_col]
    schema = T.StructType([*(encoded.schema[c] for c in rest), T.StructField(text_col, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = _worker_lattices(definition.value).model.raw
        for batch in batches:
            pieces = batch.column(rest.index(pieces_col))
            ends, ids = pieces.offsets.to_pylist(), pieces.values.to_numpy()
            texts = [b"".join(map(raw.__getitem__, ids[start:stop].tolist()))[1:].decode() if known else None
                     for start, stop, known in zip(ends, ends[1:], pieces.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(*rest).mapInArrow(decode, schema)
