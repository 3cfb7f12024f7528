"""Harmonic packing of tokenised documents into fixed-length training sequences.

Lengths are put into classes of reciprocal capacity: the class of a length l
is k = capacity // l, and a bin of class k takes exactly k pieces, whatever their lengths. A document
is cut into pieces of full capacity, then half, quarter and so on down to
``MIN_CUT`` tokens, which fill their classes' bins without a gap; what is left
is shorter than ``MIN_CUT`` and stays whole, where k pieces waste next to
nothing. Every partition fills bins of its own, and packs the pieces of its
unfinished bins together at the end, longest first, so no worker waits for
another.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import partial
from itertools import chain
from operator import itemgetter

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
WIDE_SPACE = re.compile(r"^\s|\s$|\s\s")
#: Stands in a text for itself: the id after the last merge.
END_OF_TEXT = "<|endoftext|>"
CACHE_WORDS = 250_000
MIN_CUT = 32
END = b"\0\0\0\0"


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    No token reaches over a single space between two other characters, so texts
    are cut there and the ids of each part are remembered.
    """

    def __init__(self, ranks: bytes):
        merges = {b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})
        self.encode, self.encode_all = encoding.encode_ordinary, partial(encoding.encode, allowed_special="all")
        self.known: dict[str, bytes] = {}

    def part(self, word: str) -> bytes:
        if len(self.known) >= CACHE_WORDS:
            self.known.clear()
        ids = self.known[word] = array("I", self.encode(" " + word)).tobytes()
        return ids

    def __call__(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", self.encode_all(text)).tobytes()
        first, *rest = LONE_SPACE.split(text) if WIDE_SPACE.search(text) else text.split(" ")
        known = self.known.get
        return b"".join([array("I", self.encode(first)).tobytes(), *[known(w) or self.part(w) for w in rest]])


def cut(length: int, capacity: int, min_cut: int = MIN_CUT) -> list[int]:
    """Piece lengths of a document of ``length`` tokens, longest first."""
    out, size = [capacity] * (length // capacity), capacity
    length %= capacity
    while size > min_cut and length >= min_cut:
        size //= 2
        if length >= size:
            out.append(size)
            length -= size
    return out + [length] * (length > 0)


def pack(pieces: Iterator[tuple], capacity: int) -> Iterator[tuple]:
    """Place pieces, whose length comes first, in bins: ``(*piece, bin, offset)`` once a bin is closed."""
    bins, unfinished = 0, {}
    for piece in pieces:
        fit = capacity // piece[0]
        mates = unfinished.setdefault(fit, [])
        mates.append(piece)
        if len(mates) == fit:
            offset = 0
            for mate in mates:
                yield *mate, bins, offset
                offset += mate[0]
            bins += 1
            mates.clear()
    room = 0
    for piece in sorted(chain.from_iterable(unfinished.values()), key=itemgetter(0), reverse=True):
        if piece[0] > room:
            bins, room = bins + 1, capacity
        yield *piece, bins - 1, capacity - room
        room -= piece[0]


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    Each document is its token ids and an end token 0; a null or empty text is
    the end token alone. ``vocabulary`` is the path of a byte-pair rank file,
    read here and sent to the tasks. ``capacity`` is a power of two. Repeated
    rows are packed as often as they stand there, and null ids stay null.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, base = Encoder(ranks.value), TaskContext.get().partitionId() << 36

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc, text in zip(*batch.columns):
                    ids, start = encode(text.as_py() or "") + END, 0
                    for n in cut(len(ids) // 4, capacity):
                        crc = zlib.crc32(ids[4 * start : 4 * (start + n)])
                        yield n, doc.as_py(), start, crc, len(ids) // 4
                        start += n

        rows: list[tuple] = []
        for row in pack(pieces(), capacity):
            rows.append(row)
            if len(rows) == 20_000:
                yield table(rows, base)
                rows = []
        yield table(rows, base)

    names = ["length", "doc_id", "start", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def table(rows: list[tuple], base: int) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(names)
        columns[5] = pa.array([r[5] + base for r in rows], pa.int64())
        return pa.RecordBatch.from_arrays(columns, names)

    packed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(place, ", ".join(f"{n} bigint" for n in names))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
