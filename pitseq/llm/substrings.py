"""Long substrings that occur more than once in a corpus, by refining buckets of suffixes.

Two suffixes share a match of length L if they are in the same bucket when
suffixes are sorted to depth L. Buckets are refined as in bucket-pointer
suffix sorting: all suffixes start in the bucket of their first few bytes, and
the bucket at twice the depth follows from a suffix's own bucket and that of
the suffix as many bytes later. Identifiers are hashes of what a bucket's
members share, so every document refines its own suffixes, each round reusing
the identifiers of the last, and equal identifiers meet across the corpus.

Suffixes are not all compared with each other. The ``ANCHOR``-byte bucket with
the smallest identifier in a window of L bytes is the same wherever the window
occurs, so successive windows with the same smallest one form a run, and only
runs that share it can hold equal windows. A run that is equal as a whole to
another is repeated. Where it is only similar to others, at the edges of a
repeated passage, its windows are taken in steps of ``STEP`` by their distance
from that bucket. What all windows of a step share is the key by which steps are
compared in the same way, and only where they differ again are single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitseq.llm.storage import written

ANCHOR, STEP = 128, 16
#: Most ranges of windows whose places are sent to every task; more are joined by a shuffle.
BROADCAST_RANGES = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
FIRST = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def refine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifiers of the deeper buckets from those of each suffix and of the later one."""
    out = a * MIX
    out ^= out >> np.uint64(29)
    out += b
    out *= MIX
    out ^= out >> np.uint64(32)
    return out


def buckets(data: bytes, length: int, anchor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers of all suffixes at depths ``anchor`` and ``length``, where the text is long enough."""
    at_depth = {1: FIRST[np.frombuffer(data, np.uint8)]}

    def to(depth: int) -> np.ndarray:
        if depth not in at_depth:
            half = 1 << (depth - 1).bit_length() - 1
            ids = to(half)
            at_depth[depth] = refine(ids[: len(data) - depth + 1], ids[depth - half :])
        return at_depth[depth]

    return to(anchor) if anchor else at_depth[1], to(length)


def whole(windows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Identifiers of all that the windows from ``starts`` to ``ends`` cover."""
    return refine(refine(windows[starts], windows[ends]), (ends - starts).astype(np.uint64)).view(np.int64)


def anchor_of(length: int) -> int:
    return min(ANCHOR, max(1, length // 3))


def runs_of(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``key, id, start, end`` of the runs of a text's windows, then ``start, end`` of its windows that it repeats itself."""
    anchor = anchor_of(length)
    keys, windows = buckets(data, length, anchor)
    span, least = length - anchor + 1, keys
    size = 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    n = len(windows)
    least = np.minimum(least[:n], least[span - size :][:n])
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    ends = np.r_[starts[1:], n] - 1
    if (ends - starts >= length).any():  # only text that repeats itself: cut so that a run's ends still cover it
        starts = np.unique(np.r_[starts, np.concatenate([np.arange(s, e + 1, length) for s, e in zip(starts, ends)])])
        ends = np.r_[starts[1:], n] - 1
    ordered = np.sort(windows)
    own = np.isin(windows, ordered[1:][ordered[1:] == ordered[:-1]]) if (ordered[1:] == ordered[:-1]).any() else np.zeros(1, bool)
    edges = np.flatnonzero(np.diff(np.r_[0, own, 0]))
    return least[starts].view(np.int64), whole(windows, starts, ends), starts, ends, edges[::2], edges[1::2] - 1


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of every text; windows that a text repeats itself come as runs without a key."""
    for batch in batches:
        parts = []
        for doc, data in zip(batch.column(0).to_numpy(), batch.column(1)):
            data = data.as_py()
            if len(data) >= length:
                key, run, start, end, own_start, own_end = runs_of(data, length)
                none = np.zeros(len(own_start), np.int64)
                parts.append((np.full(len(key) + len(none), doc), np.r_[key, none], np.r_[run, none], np.r_[start, own_start], np.r_[end, own_end], np.r_[key != key, none == none]))
        if parts:
            columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "key", "id", "start", "end", "own"])


def steps_of(data: bytes, runs: list[dict], length: int) -> tuple[np.ndarray, ...]:
    """``key, id, start, end`` of the steps that the windows of ``runs`` form; the key is the bucket of what a step's windows share."""
    step, anchor = min(STEP, max(1, length // 4)), anchor_of(length)
    keys, shared = buckets(data, length - step + 1, anchor)
    span, latest, starts = length - anchor + 1, [], []
    for run in runs:
        inside = keys[run["start"] : run["end"] + span]
        at = np.flatnonzero(inside == inside[:span].min())
        start = np.arange(run["end"] - run["start"] + 1)
        first = at[np.searchsorted(at, start)]  # the leftmost in each window, so equal windows agree on it
        latest.append(run["start"] + first - (first - start) // step * step)
        starts.append(run["start"] + start)
    latest, starts = np.concatenate(latest), np.concatenate(starts)
    new = np.flatnonzero(np.r_[True, (latest[1:] != latest[:-1]) | (starts[1:] != starts[:-1] + 1)])
    start, end = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
    return shared[latest[new]].view(np.int64), whole(buckets(data, length)[1], start, end), start, end


def _steps(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, data, runs in zip(*batch.columns):
            steps = steps_of(data.as_py(), runs.as_py(), length)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(steps[0]), doc.as_py())), *map(pa.array, steps)], ["doc", "key", "id", "start", "end"])


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Identifier and place of every window in the open steps of each text, with the identifier of its step."""
    for batch in batches:
        for doc, data, steps in zip(*batch.columns):
            _, windows = buckets(data.as_py(), length)
            key, start, end = (np.array([s[c] for s in steps.as_py()], np.int64) for c in ("key", "start", "end"))
            sizes = end - start + 1
            at = np.arange(sizes.sum()) + np.repeat(start - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
            columns = [pa.array(np.repeat(key, sizes)), pa.array(windows[at].view(np.int64)), pa.array(np.full(len(at), doc.as_py())), pa.array(at.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "window", "doc", "at"])


def with_ranges(docs: DataFrame, ranges: DataFrame, columns: list[str]) -> DataFrame:
    """The texts that have any of ``ranges`` (doc and ``columns``), with all of theirs."""
    held = written(ranges.groupBy("doc").agg(F.collect_list(F.struct(*columns)).alias("ranges")), "ranges")
    small = (held.agg(F.sum(F.size("ranges"))).first()[0] or 0) <= BROADCAST_RANGES
    return docs.join(F.broadcast(held) if small else held, "doc").select("doc", "data", "ranges")


def cut_repeats(data: bytes, spans: list[tuple[int, int]], places: np.ndarray, length: int) -> tuple[int, int, bytes]:
    """How many bytes, in how many stretches, the windows starting in ``spans`` and at ``places`` cover, and the rest."""
    edge = np.zeros(len(data) + 1, np.int64)
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    np.add.at(edge, np.r_[starts, places], 1)
    np.add.at(edge, np.r_[ends, places] + length, -1)
    gone = np.cumsum(edge)[:-1] > 0
    return int(gone.sum()), int((np.diff(np.r_[0, gone]) > 0).sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()


def settle(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of ranges (doc, key, id, start, end): those that occur elsewhere as a whole, and one of each kind whose parts still may.

    Equal windows have equal keys. So parts are only open where a key has
    several kinds of ranges and one of these stands alone.
    """
    alike = written(ranges.groupBy("key", "id").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start", "end")).alias("place")), "equal-ranges")
    several = alike.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1").select("key")
    repeated = ranges.join(alike.where("n > 1").select("key", "id"), ["key", "id"]).select("doc", "start", "end")
    return repeated, alike.join(several, "key").select("key", "place.*")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc, spans, places``: starts of the ``length``-byte windows that occur elsewhere too, as ranges and singly.

    ``docs`` has an integer ``doc`` that tells rows apart, and ``data``.
    """
    ranges = "doc bigint, key bigint, id bigint, start bigint, end bigint"
    runs = written(docs.mapInArrow(lambda b: _runs(b, length), f"{ranges}, own boolean"), "window-runs")
    repeated_runs, open_runs = settle(runs.where("not own"))
    steps = written(with_ranges(docs, open_runs, ["start", "end"]).mapInArrow(lambda b: _steps(b, length), ranges), "window-steps")
    repeated_steps, open_steps = settle(steps)
    windows = with_ranges(docs, open_steps, ["key", "start", "end"]).mapInArrow(lambda b: _windows(b, length), "key bigint, window bigint, doc bigint, at int")
    met = windows.withColumn("n", F.count("*").over(Window.partitionBy("key", "window"))).where("n > 1")
    places = met.groupBy("doc").agg(F.collect_list("at").alias("places"))
    spans = repeated_runs.unionByName(repeated_steps).unionByName(runs.where("own").select("doc", "start", "end"))
    return spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans")).join(places, "doc", "full")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document.

    ``kept`` is what is left of the UTF-8 text without every byte that a
    ``length``-byte string covers which also starts anywhere else, in the same
    document or another. Null texts are empty. A repeated row repeats all of
    its text, so both lose it; so do two ids with one text.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), data.alias("data"))
    found = written(repeated_windows(docs.select("doc", "data"), length), "repeated-windows")

    @F.arrow_udf("struct<n_removed: bigint, n_spans: bigint, kept: binary>")
    def cut(data: pa.Array, spans: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, ranges, single in zip(data, spans, places):
            ranges = [(r["start"], r["end"]) for r in ranges.as_py() or ()]
            rows.append(cut_repeats(text.as_py(), ranges, np.array(single.as_py() or (), np.int64), length))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))], ["n_removed", "n_spans", "kept"])

    joined = docs.join(found, "doc", "left").withColumn("cut", cut.asNondeterministic()("data", "spans", "places"))
    return joined.select("doc_id", F.length("data").cast("bigint").alias("n_bytes"), "cut.n_removed", "cut.n_spans", "cut.kept")
