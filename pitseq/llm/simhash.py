"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A document's fingerprint holds, for each of 64 bits, whether more than half of
its word shingles' hashes have that bit set. Documents whose fingerprints
differ in few bits are linked, and every document gets the smallest id that
its links lead to.

Finding the links exactly: two fingerprints that differ in at most r bits
agree on one of r + 1 blocks of bits. Distinct fingerprints are dealt into
shards by block and value, and each shard gets a BK-tree: a child hangs under
its parent by their integer Hamming distance, and a search follows only the
edges within the radius. The trees of all shards together grow with the
corpus, so each is built and searched in the task that holds its shard rather
than sent to every executor. A shard above ``SHARD_LIMIT`` is split again by
blocks of the bits that its members may still differ in, until what is left
to differ in bounds its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitseq.llm.components import connected_components
from pitseq.llm.storage import written

SHARD_LIMIT = 4096
HASH_SEED = 42


def fingerprint(text: bytes | None, size: int) -> int:
    """Signed 64-bit SimHash of the ``size``-word shingles of UTF-8 ``text``; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    n = max(1, len(words) - size + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 60_000):  # bounds the memory that a very long text takes
        block = hashes[at : at + 60_000].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, size: int) -> Column:
    """Fingerprint column of a text column."""

    @F.arrow_udf("bigint")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), size) for t in texts], pa.int64())

    return of_batch.asNondeterministic()(text.cast("binary"))


def distance(a: int, b: int) -> int:
    """Differing bits of two signed 64-bit integers."""
    return ((a ^ b) & (1 << 64) - 1).bit_count()


def search(tree: list, value: int, radius: int) -> list[int]:
    """Values in a BK-tree within ``radius`` bits of ``value``. A node is ``[value, {distance: child}]``."""
    found, open_nodes = [], [tree]
    while open_nodes:
        node, children = open_nodes.pop()
        d = distance(node, value)
        if d <= radius:
            found.append(node)
        open_nodes += [child for e, child in children.items() if d - radius <= e <= d + radius]
    return found


def insert(tree: list, value: int) -> None:
    while d := distance(tree[0], value):
        if d not in tree[1]:
            tree[1][d] = [value, {}]
            return
        tree = tree[1][d]


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """For each value of a shard linked to others there, itself and the root of its group in the shard."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    tree = None
    for value in values:
        root[value] = value
        if tree is None:
            tree = [value, {}]
            continue
        for near in search(tree, value, radius):
            x, y = top(near), top(value)
            root[max(x, y)] = min(x, y)
        insert(tree, value)
    return ((v, top(v)) for v in values if top(v) != v)


def _blocks(bits: list[int], n: int) -> list[list[int]]:
    return [bits[len(bits) * i // n : len(bits) * (i + 1) // n] for i in range(n)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _children(radius: int, free: list[int], depth: int) -> list[tuple[int, list[int]]]:
    """Masks of the bits fixed after ``depth`` splits of ``free``, with the bits left to differ in."""
    if not depth:
        return [(0, free)]
    out = []
    for block in _blocks(free, radius + 1):
        fixed = sum(1 << b for b in block)
        rest = [b for b in free if b not in block]
        out += [(fixed | m, left) for m, left in _children(radius, rest, depth - 1)]
    return out


def fingerprint_links(values: DataFrame, radius: int, limit: int = SHARD_LIMIT) -> DataFrame:
    """Edges ``a, b`` that connect all of the distinct ``fp`` values within ``radius`` bits of each other."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, members, out = None, [], []
        for batch in batches:
            for path, key, fp in zip(*(c.to_pylist() for c in batch.columns)):
                if (path, key) != now:
                    out += shard_links(members, radius)
                    now, members = (path, key), []
                members.append(fp)
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in out], pa.int64()) for i in (0, 1)], ["a", "b"])
            out = []
        out += shard_links(members, radius)
        yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in out], pa.int64()) for i in (0, 1)], ["a", "b"])

    links, shards, depth = None, values.select(F.lit(0).alias("path"), "fp"), 0
    while True:
        depth += 1
        masks = [_signed(m) for m, _ in _children(radius, list(range(64)), depth)]
        last = (1 << len(_children(radius, list(range(64)), depth)[0][1])) <= 4 * limit
        table = F.array(*map(F.lit, masks))
        child = F.explode(F.array(*(F.col("path") * (radius + 1) + i for i in range(radius + 1)))).alias("path")
        shards = shards.select(child, "fp").select("path", F.col("fp").bitwiseAND(table[F.col("path")]).alias("key"), "fp")
        sizes = shards.groupBy("path", "key").agg(F.count("*").alias("n")).where("n > 1")
        shards = written(shards.join(sizes, ["path", "key"]), "fingerprint-shards")
        fit = shards if last else shards.where(F.col("n") <= limit)
        found = fit.select("path", "key", "fp").repartition("path", "key").sortWithinPartitions("path", "key")
        found = found.mapInArrow(solve, "a bigint, b bigint")
        links = found if links is None else links.unionByName(found)
        shards = shards.where(F.col("n") > limit).select("path", "fp")
        if last or shards.isEmpty():
            return links


def near_duplicates(docs: DataFrame, size: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp, component_id`` of every document.

    Null and wordless texts have fingerprint zero and link like any other;
    texts with fewer than ``size`` words are one shingle. Repeated rows stay
    repeated. Ids are integers; null ids never become a component's id.
    """
    marked = written(docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), size).alias("fp")), "fingerprints")
    first = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(first.select("fp"), radius))
    rooted = first.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(groups, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def keep_one_each(docs: DataFrame, size: int, radius: int) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id, a null id only if the group has no other.

    Ids may repeat or be null, so rows are told apart by a number of their own,
    which is stored before use since computing it again could change it.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row"))
    rows = written(rows, "numbered-documents")
    found = near_duplicates(rows, size, radius, "row", "doc.text").select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "hash", "row")
    kept = rows.select("row", order.alias("order")).join(found, "row").groupBy("component_id").agg(F.min_by("row", "order").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")
