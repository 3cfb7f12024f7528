"""Documents that contain a benchmark item, allowing for a few edits.

An item of m characters may differ from the place where it stands in a
document in up to k = m x ``edits`` characters. Cut into k + 1 pieces, at least
one piece must then stand there unchanged (the pigeonhole principle). One
automaton finds the pieces of all items in a single pass over a text; each
find is verified with Myers' bit-parallel edit distance on the few hundred
characters around it.

Texts are compared in lower case with every run of white space as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 0.05
#: Shorter items must stand in a text exactly, as whole words.
MIN_CHARS = 30
#: Short items of fewer words are everyday phrases and count only where they are a whole document.
MIN_WORDS = 3
BLOCK_CHARS = 20_000_000


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``item`` cut into ``edits`` + 1 pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any substring of ``text``, by Myers' bit vectors."""
    m = len(item)
    if not m:
        return 0
    peq: dict[str, int] = {}
    for i, c in enumerate(item):
        peq[c] = peq.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best = full, 0, m, m
    for c in text:
        eq = peq.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
            best = min(best, score)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        # A match may start anywhere in the text, so the top row stays zero.
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across ``start`` or ``end``."""
    return not (text[start - 1 : start + 1].isalnum() and start) and not (text[end - 1 : end + 1].isalnum() and end < len(text))


class Items:
    """Benchmark items with the automaton of their pieces."""

    def __init__(self, items: list[tuple[int, str]], edits: float):
        self.items = [(i, t, int(len(t) * edits) if len(t) >= MIN_CHARS else 0) for i, t in items if len(t) >= MIN_CHARS or t.count(" ") + 1 >= MIN_WORDS]
        self.short = {}
        for i, t in items:
            if 0 < len(t) < MIN_CHARS and t.count(" ") + 1 < MIN_WORDS:
                self.short.setdefault(t, []).append(i)
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, k) in enumerate(self.items):
            for at, piece in pieces(text, k):
                places.setdefault(piece, []).append((n, at))
        self.finder = ahocorasick.Automaton()
        for piece, where in places.items():
            self.finder.add_word(piece, (len(piece), where))
        self.finder.make_automaton()

    def within(self, text: str | None) -> list[tuple[int, int]]:
        """Each item found in ``text`` with its smallest distance there."""
        text = normalise(text)
        found = dict.fromkeys(self.short.get(text, ()), 0)
        starts: dict[int, set[int]] = {}
        for end, (length, where) in self.finder.iter(text) if self.items else ():
            for n, at in where:
                starts.setdefault(n, set()).add(end + 1 - length - at)
        for n, near in starts.items():
            i, item, k = self.items[n]
            if len(item) < MIN_CHARS:
                if any(whole_words(text, start, start + len(item)) for start in near):
                    found[i] = 0
                continue
            if item in text:
                found[i] = 0
                continue
            best, done = k + 1, -1
            for start in sorted(near):
                if start > done:  # one window serves all starts that edits may have shifted
                    done = start + k
                    best = min(best, best_match(item, text[max(0, start - k) : done + len(item) + k]))
            if best <= k:
                found[i] = min(best, found.get(i, best))
        return sorted(found.items())


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items, in blocks whose texts stay within ``block_chars`` characters."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null and item_id is not null").toLocalIterator():
        text = normalise(row.text)
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text)
    if block:
        yield block


def leaks_of(items: list[tuple[int, str]], text: Column, edits: float = EDITS) -> Column:
    """Array of ``item_id, distance`` of the items that stand in each text."""

    @F.arrow_udf("array<struct<item_id: bigint, distance: int>>")
    def of_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Items(items, edits)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
        for texts in batches:
            yield pa.array([[{"item_id": i, "distance": d} for i, d in known.within(t.as_py())] for t in texts], kind)

    return of_batch.asNondeterministic()(text)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """``doc_id, item_id, distance`` for every item that stands in a document.

    The benchmark is the query set: its items are held against all documents,
    block by block, each block small enough to be sent to every task. Items
    shorter than ``MIN_CHARS`` must stand there exactly, as whole words, and
    those of fewer than ``MIN_WORDS`` words as the whole document. Null and
    empty texts, on either side, match nothing; repeated rows give repeated
    results.
    """
    found = None
    for block in item_blocks(benchmark):
        part = docs.select("doc_id", F.explode(leaks_of(block, F.col("text"), edits)).alias("leak")).select("doc_id", "leak.*")
        found = part if found is None else found.unionByName(part)
    return docs.select("doc_id", F.lit(0).cast("bigint").alias("item_id"), F.lit(0).alias("distance")).where("false") if found is None else found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """``docs`` without the documents in which a benchmark item stands."""
    for block in item_blocks(benchmark):
        docs = docs.where(F.size(leaks_of(block, F.col("text"), edits)) == 0)
    return docs
