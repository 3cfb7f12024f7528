"""Best-fit packing of whole documents, planned on a histogram of their lengths.

There are at most as many lengths as a sequence has tokens, however large the
corpus is. So the plan places *counts*: longest first, every length goes to the
sequences with the least room that still holds it, in runs of equal sequences.
Documents are numbered within their length, and each takes the slot of its
number. Nothing but the histogram and the plan passes through the driver.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitseq.llm.storage import written
from pitseq.llm.word_tokens import WordTokens

END = (1).to_bytes(4, "little")


class Run(NamedTuple):
    """Pieces ``first`` .. ``first + count - 1`` of a length: ``each`` to a sequence, from ``offset`` on."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best fit, longest first, of ``counts[length]`` pieces of each length.

    A sequence that has taken a piece has less room than before, so it remains
    the best fit until the length no longer fits. Each length splits at most two
    runs of sequences, and a sequence holds fewer than sqrt(2 * capacity)
    different lengths: the plan's size depends on ``capacity`` alone.
    """
    runs: list[Run] = []
    with_room: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, how many)
    rooms: list[int] = []
    opened = 0

    def add(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in with_room:
                with_room[room] = []
                insort(rooms, room)
            with_room[room].append((first, number))

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                number = -(-(total - placed) // (capacity // length))
                add(capacity, opened, number)
                opened += number
                continue
            room = rooms[at]
            first, number = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[at]
            each = min(room // length, total - placed)
            used = min(number, (total - placed) // each)
            runs.append(Run(length, placed, used * each, each, first, capacity - room))
            placed += used * each
            add(room - each * length, first, used)
            add(room, first + used, number - used)
    return runs


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, numbered within their task and length (``task``, ``place``)."""
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, places = WordTokens(content.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc, text in zip(*batch.columns):
                ids = tokens.text(text.as_py()) + END
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    length = len(part) // 4
                    rows.append((doc.as_py(), piece, start, length, zlib.crc32(part), task, places[length]))
                    places[length] += 1
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(cut, ", ".join(f"{n} bigint" for n in names))


def pack_whole_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096) -> DataFrame:
    """One row per piece of a document with its place in a training sequence of at most ``capacity`` tokens.

    Each document is its token ids and an end token 1; a null or empty text is
    the end token alone. Only documents longer than a sequence are cut, into
    full sequences and a rest. ``vocabulary`` is the path of a ``tokenizers``
    file, read here. Repeated rows are packed as often as they stand there,
    and null ids stay null.
    """
    pieces = written(tokenised_pieces(docs, vocabulary, capacity), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = np.array(plan(counts, capacity), dtype=np.int64).reshape(-1, len(Run._fields))
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def slot(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        planned, taken = shared.value, np.empty(len(length), dtype=np.int64)
        for n in np.unique(length):
            first, last = np.searchsorted(planned[:, 0], [n, n + 1])
            of_length = np.flatnonzero(length == n)
            taken[of_length] = first - 1 + np.searchsorted(planned[first:last, 1], number.to_numpy()[of_length], side="right")
        run = Run(*planned[taken].T)
        later, within = np.divmod(number.to_numpy() - run.first, run.each)
        return pd.DataFrame({"sequence_id": run.sequence + later, "offset": run.offset + within * run.length})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = pieces.join(starts, ["length", "task"]).withColumn("_slot", slot("length", F.col("_before") + F.col("place")))
    return numbered.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "_slot.*")
