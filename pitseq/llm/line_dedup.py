"""Lines that repeat an earlier line of the corpus, exactly or within a few edits.

Exact repeats share a hash. For near repeats, lines are joined by segments: a
line within t edits of another has one of the other's t + 1 segments unchanged,
shifted by no more characters than segments stand before it. Every line puts
its own segments into an index by segment number, threshold and segment length,
and probes it with the few substrings that could match a segment of a line as
long as itself or up to t characters shorter. Lines that meet there are
verified by their edit distance, many pairs at a time.

A segment is known by one part of it, the one with the smallest hash. Substrings
that start side by side mostly share that part, so a line has about as many
probes as segments, although each may be shifted.

The threshold grows with the length of the shorter line, see ``allowed_edits``.
Lines come in the order of document id, row and line number; a line goes if an
earlier one equals it or lies within the threshold. Blank lines always stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitseq.llm.storage import written

#: Shorter lines differ in all they say where one character differs; they go only as exact repeats.
MIN_CHARS = 15
#: From 144 characters on, one edit is allowed for so many characters: a changed word in a line of 300.
CHARS_PER_EDIT = 48
#: Longer lines than ``MAX_EDITS`` x ``CHARS_PER_EDIT`` characters are allowed no more edits than those.
MAX_EDITS = 16
#: Seed with which Spark's ``xxhash64`` hashes a string.
HASH_SEED = 42
#: Characters whose hashes are taken, or cells of matrices that are compared, at a time.
CELLS = 1_000_000
#: Pairs of lines that are collected to be compared together; those with a line of over ``LONG_LINE`` characters go one by one.
PAIRS, LONG_LINE = 4000, 4000
#: Indexed lines that one task holds of one key; more are split, and the probes sent to each part.
BLOCK = 256
#: Most line hashes that are sent to every task to fetch their texts; more are joined by a shuffle.
BROADCAST_LINES = 2_000_000


def allowed_edits(length: int) -> int:
    """Edits within which another line of ``length`` characters or more repeats one of ``length``."""
    if length < 30:
        return int(length >= MIN_CHARS)
    return min(max(2, length // CHARS_PER_EDIT), MAX_EDITS)


def segment_length(length: int) -> int:
    """Length of the segments of a line; from 144 characters on the same for all lines with one threshold."""
    edits = allowed_edits(length)
    return (length if edits < 3 else edits * CHARS_PER_EDIT) // (edits + 1)


@cache
def shapes() -> list[tuple[int, int, int, int]]:
    """``edits, size, shortest, longest``: thresholds and segment lengths with the lengths of the lines that have them."""
    found: dict[tuple[int, int], list[int]] = {}
    for n in range(MIN_CHARS, MAX_EDITS * CHARS_PER_EDIT + 1):
        found.setdefault((allowed_edits(n), segment_length(n)), []).append(n)
    return [(*shape, n[0], n[-1] if shape[0] < MAX_EDITS else 1 << 62) for shape, n in found.items()]


def shared_start(a: str, b: str) -> int:
    """Length of the longest common beginning of two strings, by halves."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


@lru_cache(maxsize=10_000)
def letter_counts(line: str) -> np.ndarray:
    """How often characters of each of 32 classes stand in a line; one edit changes two counts by one at most."""
    return np.bincount(np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32) & 31, minlength=32)


def distance_within(a: str, b: str, limit: int) -> int | None:
    """Edit distance of two strings if it is at most ``limit``, else None.

    The vertical differences of the matrix are kept in two bit vectors for the
    2 x limit + 1 diagonals around the main one only.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return None
    start = shared_start(a, b)
    a, b = a[start:], b[start:]
    end = shared_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not b:
        return len(a)
    limit = min(limit, len(a))
    top = 2 * limit + 1  # the band's lowest diagonal, whose cell the score follows
    full, places = (2 << top) - 1, {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + top - limit)
    up, down, score, last = full & ~((1 << (top - limit)) - 1), 0, limit, 1 << (top - 1)
    for j, c in enumerate(b):
        match = places.get(c, 0) >> j & full
        diagonal = ((((match & up) + up) ^ up) | match | down) & full
        rises, falls = (down | ~(diagonal | up)) & full, diagonal & up
        if j < len(a) - limit:
            score += not diagonal >> top
            if score > 3 * limit:  # no cell of the band can lead back within the limit
                return None
        else:  # the lowest diagonal has left the matrix: follow its last row
            score += bool(rises & last) - bool(falls & last)
            last >>= 1
        up, down = (falls | ~((diagonal >> 1) | rises)) & full, (diagonal >> 1) & rises
    return score if score <= limit else None


def _codes(lines: list[str], before: int, width: int, filler: int) -> np.ndarray:
    """Characters of each line as a row of ``width`` numbers, with ``before`` fillers ahead and others behind."""
    out = np.full((len(lines), width), filler, np.uint32)
    for row, line in zip(out, lines):
        row[before : before + len(line)] = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32)
    return out


def within_limits(pairs: list[tuple[str, str, int]]) -> np.ndarray:
    """For each ``longer line, shorter line, limit``, whether their edit distance is at most ``limit``.

    On every diagonal of a pair's matrix, ``reach`` is how many characters of the
    shorter line can be matched so far. Each further edit extends it on its own
    and the neighbouring diagonals, then equal characters are followed for free.
    """
    near = np.zeros(len(pairs), bool)
    order, at = sorted(range(len(pairs)), key=lambda i: -len(pairs[i][0])), 0
    band = 2 * max((limit for _, _, limit in pairs), default=0) + 1
    while at < len(order):
        longest = len(pairs[order[at]][0])
        some = order[at : at + max(1, CELLS // (band * (longest + 1)))]
        at += len(some)
        longer, shorter, limits = zip(*(pairs[i] for i in some))
        if longest > LONG_LINE:
            near[some] = [distance_within(*pairs[i]) is not None for i in some]
            continue
        most = max(limits)
        a, b = _codes(longer, most, longest + 1 + 2 * most, 1 << 30), _codes(shorter, 0, longest + 1, 1 << 31)
        same = np.lib.stride_tricks.sliding_window_view(a, longest + 1, axis=1) == b[:, None]
        # Where the equal characters from each place on end; fillers equal nothing.
        ends = np.where(same, np.int16(longest), np.arange(longest + 1, dtype=np.int16))
        ends = np.minimum.accumulate(ends[..., ::-1], axis=2)[..., ::-1]
        sizes, allowed = np.array([[len(x), len(y)] for x, y in zip(longer, shorter)]), np.array(limits)
        last = np.minimum(sizes[:, 1:], sizes[:, :1] - np.arange(-most, most + 1))
        pair, goal = np.arange(len(some)), most + sizes[:, 0] - sizes[:, 1]
        reach = np.full((len(some), 2 * most + 3), -most - 2)  # one more diagonal on either side; below zero: not reached
        reach[:, most + 1] = 0
        found = np.zeros(len(some), bool)
        for edits in range(most + 1):
            if edits:
                reach[:, 1:-1] = np.minimum(np.maximum(np.maximum(reach[:, 1:-1], reach[:, 2:]) + 1, reach[:, :-2]), last)
            inner = reach[:, 1:-1]
            followed = np.take_along_axis(ends, np.maximum(inner, 0)[..., None], axis=2)[..., 0]
            reach[:, 1:-1] = np.where(inner < 0, inner, followed)
            done = reach[pair, np.minimum(goal, 2 * most) + 1] == sizes[:, 1]
            found |= done & (goal <= 2 * most) & (edits <= allowed)
        near[some] = found
    return near


def _smallest(codes: np.ndarray, size: int) -> np.ndarray:
    """For every start in the rows of ``codes``, the smallest hash of the parts of the ``size`` characters from there."""
    part = size if size < 20 else size - size // 3
    width = codes.shape[1]
    powers = np.cumprod(np.full(width, 0x9E3779B97F4A7C15, np.uint64))
    back = np.cumprod(np.full(width, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    sums = np.zeros((len(codes), width + 1), np.uint64)
    np.cumsum(mixed * powers, axis=1, out=sums[:, 1:])
    hashes = (sums[:, part:] - sums[:, :-part]) * back[: width + 1 - part]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    reach, parts = 1, size - part + 1
    while reach < parts:  # each step doubles how many parts the minimum covers
        step = min(reach, parts - reach)
        hashes = np.minimum(hashes[:, :-step], hashes[:, step:])
        reach += step
    return hashes


def line_keys(lines: list[str], edits: int, size: int, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``key, number of the line, indexed`` by which ``lines`` meet lines of one shape."""
    width = (edits + 1) * size + edits
    codes = np.frombuffer("".join(line[:width].ljust(width, "\0") for line in lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = _smallest(codes.reshape(-1, width), size)
    # Some unchanged segment has exactly as many edits before it as segments; the rest of the threshold bounds shifts to the left.
    places = [(i, shift) for i in range(edits + 1) for shift in range(-min(i, edits - i), i + 1)]
    number, shift = np.array(places).T
    start = number * size + shift
    lengths = np.array([len(line) for line in lines])
    found = hashes[:, start]
    new = np.ones(found.shape, bool)
    new[:, 1:] = (found[:, 1:] != found[:, :-1]) | (number[1:] != number[:-1])
    new &= start + size <= lengths[:, None]
    indexed = (found == hashes[:, number * size]) & ((lengths >= shortest) & (lengths <= longest))[:, None]
    keys = (found ^ (number + 64 * edits + 4096 * size).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return keys[new], np.nonzero(new)[0], indexed[new]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and probe keys of every distinct long line of a batch: ``key, line, indexed``."""
    for batch in batches:
        lines = sorted({line for text in batch.column(0) for line in (text.as_py() or "").split("\n") if len(line) >= MIN_CHARS}, key=len)
        lengths = np.array([len(line) for line in lines])
        names = np.array([xxhash.xxh64_intdigest(line, HASH_SEED) for line in lines], np.uint64)
        for edits, size, shortest, longest in shapes():
            first, end = np.searchsorted(lengths, shortest), np.searchsorted(lengths, longest + edits, "right")
            step = CELLS // ((edits + 1) * size + edits)
            for at in range(first, end, step):
                key, line, indexed = line_keys(lines[at : min(end, at + step)], edits, size, shortest, longest)
                columns = [pa.array(c.view(np.int64)) for c in (key, names[at + line])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(indexed)], ["key", "line", "indexed"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key has an index entry and another line."""
    held: list[pa.RecordBatch] = []

    def kept(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, line, indexed = (table.column(i).to_numpy() for i in range(3))
        if len(key):
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            several = np.minimum.reduceat(line, starts) != np.maximum.reduceat(line, starts)
            good = several & np.logical_or.reduceat(indexed, starts)
            yield from table.filter(pa.array(np.repeat(good, np.diff(np.r_[starts, len(key)])))).to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0)
        cut = int(np.searchsorted(key.to_numpy(), key[-1].as_py()))  # the last key may go on in the next batch
        if cut:
            yield from kept(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from kept(pa.Table.from_batches(held))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line near others of its block: how many, and the place of the first of them.

    Rows come by key and part, indexed lines first. A pair that meets under
    several keys counts at the smallest of them.
    """
    now, index, found, pairs = None, [], {}, []

    def note(line: int, other: tuple[int, int, int]) -> None:
        n, first = found.get(line, (0, other))
        found[line] = n + 1, min(first, other)

    def compare() -> None:
        for (line, place, other, other_place, *_), near in zip(pairs, within_limits([p[4:] for p in pairs])):
            if near:
                note(line, other_place)
                note(other, place)
        pairs.clear()

    def flush() -> pa.RecordBatch:
        rows = [(line, n, *first) for line, (n, first) in found.items()]
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], ["line", "links", "doc_id", "row", "at"])

    for batch in batches:
        for key, part, indexed, line, text, doc, row, at, keys, own in zip(*(c.to_pylist() for c in batch.columns)):
            if (key, part) != now:
                now, index = (key, part), []
            place = (-(1 << 63) if doc is None else doc, row, at)
            this = (len(text), line, text, place, set(keys), set(own))
            for other in index:
                short, long = (this, other) if this[:2] < other[:2] else (other, this)
                limit = allowed_edits(short[0])
                if short is this and not indexed or long[0] - short[0] > limit or min(short[5] & long[4]) != key:
                    continue  # too long, or found where the shorter line is indexed under the first shared key
                if np.abs(letter_counts(long[2]) - letter_counts(short[2])).sum() > 2 * limit:
                    continue  # too many other letters for so few edits
                pairs.append((line, place, other[1], other[3], long[2], short[2], limit))
            if indexed:
                index.append(this)
            if len(pairs) >= PAIRS:
                compare()
        if len(found) > 10_000:
            yield flush()
    compare()
    yield flush()


def line_hashes(text: Column) -> Column:
    """Hash of each line of a text, null for blank lines; null for null texts."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.rlike(line, F.lit(r"\S")), F.xxhash64(line)))


def near_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``line, links, near``: for each line that nearly equals others, how many and where the first of them stands.

    ``firsts`` has the place ``first`` (``doc_id, row, at``) of each distinct ``line``.
    """
    keys = docs.select("text").mapInArrow(_keys, "key bigint, line bigint, indexed boolean")
    met = keys.repartition("key").sortWithinPartitions("key").mapInArrow(_shared, "key bigint, line bigint, indexed boolean")
    met = written(met.groupBy("key", "line").agg(F.max("indexed").alias("indexed")), "line-keys")
    lines = met.groupBy("line").agg(F.collect_list("key").alias("keys"), F.collect_list(F.when(F.col("indexed"), F.col("key"))).alias("own"))
    wanted = met.select("line").distinct()
    send = F.broadcast if wanted.count() <= BROADCAST_LINES else lambda df: df
    texts = docs.select(F.explode(F.split("text", "\n")).alias("text")).withColumn("line", F.xxhash64("text"))
    texts = texts.join(send(wanted), "line", "left_semi").groupBy("line").agg(F.first("text").alias("text"))
    texts = texts.join(firsts, "line").join(lines, "line").select("line", "text", "first.*", "keys", "own")
    parts = met.groupBy("key").agg(F.ceil(F.count_if("indexed") / BLOCK).cast("int").alias("parts"))
    rows = met.join(parts, "key").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("indexed", F.col("indexed") & (F.pmod("line", F.col("parts")) == F.col("part"))).join(texts, "line")
    rows = rows.select("key", "part", "indexed", "line", "text", "doc_id", "row", "at", "keys", "own").repartition("key", "part").sortWithinPartitions("key", "part", F.desc("indexed"))
    found = rows.mapInArrow(_verified, "line bigint, links bigint, doc_id bigint, row bigint, at bigint")
    return found.groupBy("line").agg(F.sum("links").alias("links"), F.min(F.struct("doc_id", "row", "at")).alias("near"))


def repeats_by_row(rows: DataFrame) -> DataFrame:
    """``doc_id, row, n_lines, repeats, links`` of every row of ``doc_id, text, row``."""
    hashes = written(rows.select(F.col("doc_id").cast("bigint").alias("doc_id"), "row", line_hashes(F.col("text")).alias("lines")), "line-hashes")
    places = hashes.select("doc_id", "row", F.posexplode("lines").alias("at", "line")).where("line is not null")
    # Null ids come first, also where Python compares places.
    here = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "row", F.col("at").cast("bigint").alias("at"))
    firsts = written(places.groupBy("line").agg(F.min(here).alias("first"), F.count("*").alias("n")), "line-firsts")
    known = firsts.join(near_lines(rows, firsts.drop("n")), "line", "left").where("n > 1 or links is not null")
    known = written(known, "repeated-lines")  # a join of two stored tables can split a line that very many documents have
    gone = (here > F.col("first")) | F.coalesce(F.col("near") < F.col("first"), F.lit(False))
    judged = places.join(known, "line").select("row", F.when(gone, F.col("at").cast("bigint")).alias("gone"), F.coalesce("links", F.lit(0)).alias("links"))
    judged = judged.groupBy("row").agg(F.sort_array(F.collect_set("gone")).alias("repeats"), F.sum("links").alias("links"))
    n_lines = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_lines")
    none = F.array().cast("array<bigint>")
    return hashes.select("doc_id", "row", n_lines).join(judged, "row", "left").select("doc_id", "row", "n_lines", F.coalesce("repeats", none).alias("repeats"), F.coalesce("links", F.lit(0)).alias("links"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, repeats, links`` of every document.

    ``repeats`` are the numbers (from 0) of the lines that repeat an earlier one,
    ``links`` is how many other distinct lines nearly equal its lines. Null texts
    have no lines. Rows that share a ``doc_id`` are documents of their own, and
    null ids come first.
    """
    return repeats_by_row(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))).drop("row")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; every document stays, if need be with an empty text.

    Rows are told apart by a number of their own, which is stored before use
    since computing it again could change it.
    """
    rows = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-lines")
    found = repeats_by_row(rows.select("doc.doc_id", "doc.text", "row")).where(F.size("repeats") > 0).select("row", "repeats")
    rest = F.filter(F.split("doc.text", "\n"), lambda line, at: ~F.array_contains("repeats", at.cast("bigint")))
    text = F.when(F.col("repeats").isNull(), F.col("doc.text")).otherwise(F.array_join(rest, "\n"))
    return rows.join(found, "row", "left").select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
