"""Repair of damaged conversations: missing, blank, repeated, cut-off and wrongly attributed turns.

Turns are sorted by conversation over all tasks, so a task holds whole
conversations but for the one at either end of its range. The whole ones are
repaired on the spot. The parts at the ends are stored; what an earlier part
holds already, and the edits of all parts together, are then found from digests
and from one character per turn, so a conversation of any length is never in
one task with its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitseq.llm import turns as T
from pitseq.llm.storage import written

WHITE = " \t\n\v\f\r"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string"
PART = f"conv_id bigint, part int, {REPORT}, repaired string, turns array<bigint>, roles array<string>, texts array<string>"
NO_FAULTS = [0] * len(COUNTS) + [""]


def digest(role: str, text: str) -> bytes:
    return hashlib.md5(f"{role}\0{text}".encode()).digest()


def symbols(roles: Iterable[str], texts: Iterable[str], earlier: Iterable[bytes] | None = None) -> str:
    """A symbol for every turn; ``earlier`` are digests of turns that came before these."""
    seen, out, known = set(), [], set(map(bytes, earlier or ()))
    for turn in zip(roles, texts):
        end = turn[1].rstrip(WHITE)[-1:]
        if not end:
            fault = T.BLANK
        elif turn in seen or (known and digest(*turn) in known):
            fault = T.DUPLICATE
        else:
            fault = T.FINE if end in ".!?" else T.TRUNCATED
        seen.add(turn)
        out.append(T.symbol(turn[0], fault))
    return "".join(out)


def missing_turns(parts: Iterable[list[int | None]]) -> int:
    """Turn numbers missing between the first and last; ``parts`` are sorted, and so are their numbers."""
    first = last = None
    different = 0
    for number in chain.from_iterable(parts):
        if number is not None and number != last:
            first, last, different = number if first is None else first, number, different + 1
    return 0 if first is None else last - first + 1 - different


@lru_cache(1 << 14)
def repair_short(turns: str) -> tuple:
    return repair(turns)


def repair(turns: str) -> tuple:
    cost, [(_, edits)] = T.cheapest_edits([turns])
    return [*T.faults(turns), cost, edits], edits


def repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs of the conversations that lie inside a task's sorted turns; those at the ends as they are."""
    task, schema = TaskContext.get().partitionId(), arrow_schema()
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    whole = False  # the first conversation may have begun in the task before
    held, out, size = None, [], 0
    for conv_id, group in groupby(rows, itemgetter(0)):
        if held:
            out.append(repaired_row(task, *held) if whole else stored_row(task, *held))
            whole = True
        _, numbers, roles, texts = zip(*group)
        held, size = (conv_id, numbers, roles, texts), size + sum(map(len, texts))
        if size > 16_000_000 or len(out) >= 10_000:
            yield record_batch(out, schema)
            out, size = [], 0
    if held:
        out.append(stored_row(task, *held))
    yield record_batch(out, schema)


def repaired_row(task: int, conv_id: int, numbers: tuple, roles: tuple, texts: tuple) -> tuple:
    turns = symbols(roles, texts)
    report, edits = (repair_short if len(turns) <= 64 else repair)(turns)
    return conv_id, task, missing_turns([numbers]), *report, "\n".join(T.apply_edits(T.START, edits, roles, texts)), None, None, None


def stored_row(task: int, conv_id: int, *columns: tuple) -> tuple:
    return conv_id, task, *[None] * (len(COUNTS) + 2), *columns


def arrow_schema() -> pa.Schema:
    long, text = pa.int64(), pa.string()
    return pa.schema(
        [("conv_id", long), ("part", pa.int32()), *[(c, long) for c in COUNTS], ("audit", text), ("repaired", text)]
        + [("turns", pa.list_(long)), ("roles", pa.list_(text)), ("texts", pa.list_(text))]
    )


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _repair_parts(parts: DataFrame) -> DataFrame:
    """Repairs of conversations of which each row holds a part: one row per part, with the report on the first."""
    parts = parts.withColumn("conv_id", F.struct("conv_id"))  # null ids are equal inside a struct
    alike = F.transform(F.arrays_zip("roles", "texts"), lambda t: F.unhex(F.md5(F.concat(t["roles"], F.lit("\0"), t["texts"]))))
    held_by = parts.select("conv_id", "part", F.explode(F.array_distinct(alike)).alias("_d")).groupBy("conv_id", "_d").agg(F.sort_array(F.collect_set("part")).alias("_in"))
    later = held_by.where(F.size("_in") > 1).select("conv_id", "_d", F.explode(F.slice("_in", 2, 1 << 30)).alias("part"))
    earlier = later.groupBy("conv_id", "part").agg(F.collect_list("_d").alias("_earlier"))
    coded = parts.join(earlier, ["conv_id", "part"], "left").select(
        "conv_id", "part", F.udf(lambda *turns: symbols(*turns), "string")("roles", "texts", "_earlier").alias("_symbols"), F.array_distinct("turns").alias("_turns")
    )

    def together(rows):
        turns = [r["_symbols"] for r in rows]
        cost, edits = T.cheapest_edits(turns)
        counts = [missing_turns(r["_turns"] for r in rows), *T.faults("".join(turns)), cost, "".join(e for _, e in edits)]
        return *counts, [(r["part"], i, len(rows), *e) for i, (r, e) in enumerate(zip(rows, edits))]

    edited = F.udf(together, f"{REPORT}, _parts array<struct<part int, block int, blocks int, place int, edits string>>")
    ordered = F.sort_array(F.collect_list(F.struct("part", "_symbols", "_turns")))
    report = coded.groupBy("conv_id").agg(ordered.alias("_rows")).select("conv_id", edited("_rows").alias("_r")).select("conv_id", "_r.*")
    first = F.col("block") == 0
    each = report.select("conv_id", *COUNTS, "audit", F.inline("_parts")).select(
        "conv_id", "part", "block", "blocks", "place", "edits", *[F.when(first, F.col(c)).alias(c) for c in [*COUNTS, "audit"]]
    )
    text = F.udf(lambda *block: "\n".join(T.apply_edits(*block)), "string")("place", "edits", "roles", "texts")
    return parts.select("conv_id", "part", "roles", "texts").join(each, ["conv_id", "part"]).select(
        "conv_id", "block", "blocks", *COUNTS, "audit", text.alias("repaired"), (F.regexp_count("edits", F.lit("[IKR]")) > 0).alias("filled")
    ).withColumn("conv_id", F.col("conv_id.conv_id"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation (conv_id, turn, role, text), as ``role:text`` lines.

    One row per conversation, or several for one that lies in several tasks:
    ``block`` of ``blocks``, whose ``repaired`` texts follow each other; blocks
    that are not ``filled`` have no turn left. The first has the report: missing
    turn numbers (``gaps``), ``blank``, ``duplicate`` and ``truncated`` turns by
    their first fault, ``illegal`` neighbours, the ``cost`` and the ``audit``:
    D(elete), I(nsert), K(eep) or R(erole) in order.

    Turns without a number come first; turns of one number stay in the order in
    which they are stored. Null roles and texts count as a space.
    """
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), space("role"), space("text"), F.monotonically_increasing_id().alias("_row"))
    keys = ["conv_id", F.asc_nulls_first("turn"), "_row"]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row")
    stored = written(ordered.mapInArrow(repair_sorted, PART), "conversations")
    whole = stored.where(F.col("roles").isNull()).select(
        "conv_id", F.lit(0).alias("block"), F.lit(1).alias("blocks"), *COUNTS, "audit", "repaired", (F.col("repaired") != "").alias("filled")
    )
    parts = stored.where(F.col("roles").isNotNull()).select("conv_id", "part", "turns", "roles", "texts")
    return whole.unionByName(_repair_parts(parts))


def conversation_reports(conversations: DataFrame, expected: DataFrame) -> DataFrame:
    """One row per conv_id of ``expected``: the report of its repair and the SHA-256 of the repaired text.

    A conversation without any turn left has zeros and an empty text. Blocks of
    a long conversation are hashed one after the other, as the digest demands.
    """
    repaired = repair_conversations(conversations)
    columns = ["conv_id", *COUNTS, "audit"]
    single = repaired.where("blocks = 1").select(*columns, F.sha2("repaired", 256).alias("repaired_sha256"))
    blocks = repaired.where("blocks > 1").repartition("conv_id").sortWithinPartitions("conv_id", "block")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, group in groupby(rows, itemgetter("conv_id")):
            report, sha, begun = None, hashlib.sha256(), False
            for row in group:
                report = report or row
                if row["filled"]:
                    sha.update((b"\n" if begun else b"") + row["repaired"].encode())
                    begun = True
            yield pa.RecordBatch.from_pylist([{c: report[c] for c in columns} | {"repaired_sha256": sha.hexdigest()}])

    found = single.unionByName(blocks.mapInArrow(hashed, f"conv_id bigint, {REPORT}, repaired_sha256 string"))
    ids = expected.select(F.col("conv_id").cast("bigint")).distinct()
    named = found.withColumnRenamed("conv_id", "_id")
    none = dict(zip(columns[1:], NO_FAULTS)) | {"repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(named, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select("conv_id", *[F.coalesce(c, F.lit(v)).cast(found.schema[c].dataType).alias(c) for c, v in none.items()])
