"""Joining candidates to histories, and key restriction with checked broadcasts.

A side is only broadcast after its size has been measured against a limit;
beyond the limit the same join runs as a shuffle join. Null customers never
match a history, so their candidates bypass the join entirely instead of
piling up in the one reducer that hashes null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitseq.operators.history import pad_sequences

# Largest key set (rows) that may be broadcast to filter a big side.
DEFAULT_MAX_BROADCAST_ROWS = 500_000
# Largest history side (estimated bytes) that the broadcast strategy may ship.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024

STRATEGIES = ("default", "co-partitioned", "broadcast", "ordered")
# Over so many tasks are the candidates of one hot or unknown customer spread in an ordered join.
ORDERED_COPIES = 64


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows (counted, bounded)."""
    rows = df.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(df), True
    return df, False


def restrict_to_keys(
    df: DataFrame,
    keys: DataFrame,
    on: list[str] | str = "customer_id",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi join; nulls never match).

    A small key set is broadcast, so the filter runs on the map side before
    any shuffle of ``df``.
    """
    cols = [on] if isinstance(on, str) else list(on)
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    key_set = keys.select(*cols).where(known).distinct()
    key_set, _ = broadcast_if_small(key_set, max_broadcast_rows)
    return df.join(key_set, cols, "left_semi")


def attach_history(
    candidates: DataFrame,
    history: DataFrame,
    n: int,
    keys: list[str] | None = None,
    strategy: str = "default",
    partitions: int | None = None,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    hot_customers: Sequence[int] = (),
    place: Callable[[DataFrame], DataFrame] | None = None,
    padded: bool = True,
) -> DataFrame:
    """Left-join histories onto candidates; unmatched candidates get n zeros.

    ``strategy``: ``default`` leaves the choice to the optimizer (the history
    side is already hash-partitioned by customer, so only candidates move);
    ``co-partitioned`` repartitions both sides on the keys into the same
    number of partitions; ``broadcast`` ships the history side if its
    estimated size fits ``max_broadcast_bytes`` and otherwise falls back to
    co-partitioning; ``ordered`` merges both sides, so that the examples come out
    sorted by the keys, last key first, and need no sort of their own. Every
    strategy returns the same rows, one per candidate.

    The candidates of ``hot_customers`` (a short list) stay where they are and
    get their histories by broadcast, so that no task has to write out all of
    one customer's wide rows. Further columns of ``history`` are attached too,
    null where there is no history.

    Histories may come without padding and are padded last. ``place`` may move or
    sort the examples before that, while they are still small.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, got {strategy!r}")
    keys = keys or ["customer_id"]
    cand_cols = candidates.columns
    known = candidates.where(F.col("customer_id").isNotNull())
    unknown = candidates.where(F.col("customer_id").isNull())
    sequences = ["actions", "action_types"]
    attached = sequences + [c for c in history.columns if c not in keys + sequences]
    hist = history.select(*keys, *attached)
    parts = []
    if hot_customers and strategy != "ordered":
        is_hot = F.col("customer_id").isin(list(hot_customers))
        parts = [known.where(is_hot).join(F.broadcast(hist.where(is_hot)), keys, "left")]
        known, hist = known.where(~is_hot), hist.where(~is_hot)

    if strategy == "broadcast":
        # Two arrays of n entries: 8 + 4 bytes per position plus the keys.
        per_row = 12 * n + 16 * len(keys)
        limit_rows = max(0, max_broadcast_bytes // per_row)
        hist, shipped = broadcast_if_small(hist, limit_rows)
        if not shipped:
            strategy = "co-partitioned"
    if strategy == "co-partitioned":
        p = partitions or int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        known = known.repartition(p, *keys)
        hist = hist.repartition(p, *keys)

    if strategy == "ordered":
        parts = [_join_in_order(candidates, hist, keys, hot_customers)]
    else:
        parts += [
            known.join(hist, keys, "left"),
            unknown.select(*cand_cols, *[F.lit(None).cast(history.schema[c].dataType).alias(c) for c in attached]),
        ]
    joined = reduce(DataFrame.unionByName, [p.select(*cand_cols, *attached) for p in parts])
    base = ["customer_id", "item_id", "is_order"]
    extra = [c for c in cand_cols if c not in base] + attached[2:]
    placed = joined if place is None else place(joined)
    short = [F.coalesce(c, F.array().cast(history.schema[c].dataType)).alias(c) for c in sequences]
    examples = placed.select(*base, *short, *[c for c in extra if c in placed.columns])
    return pad_sequences(examples, n) if padded else examples


def _join_in_order(candidates: DataFrame, history: DataFrame, keys: list[str], hot_customers: Sequence[int]) -> DataFrame:
    """Left-join histories by merging; the rows of hot and unknown customers are spread over several tasks."""
    hot = F.col("customer_id").isin(list(hot_customers)) if hot_customers else F.lit(False)
    spread = F.pmod(F.xxhash64(*candidates.columns), F.lit(ORDERED_COPIES)).cast("int")
    left = candidates.withColumn("_copy", F.when(F.col("customer_id").isNull() | hot, spread).otherwise(0))
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(ORDERED_COPIES - 1))).otherwise(F.array(F.lit(0)))
    right = history.withColumn("_copy", F.explode(copies) if hot_customers else F.lit(0))
    return left.join(right.hint("merge"), [*reversed(keys), "_copy"], "left").drop("_copy")


def join_spread(df: DataFrame, table: DataFrame, keys: list[str], copies: int = 16) -> DataFrame:
    """Left-join a narrow ``table`` (one row per key) to rows of which very many may share a key.

    The rows of one key are spread over ``copies`` by their other values, and a
    row of the table is copied only as often as there are rows that ask for it.
    ``df`` is read twice, so join it while it is cheap to make. Both joins merge:
    a table may have grown since its size was last known, too much for a broadcast.
    """
    spread = df.withColumn("_copy", F.pmod(F.xxhash64(*df.columns), F.lit(copies).cast("long")))
    asked_for = spread.select(*keys, "_copy").distinct().join(table.hint("merge"), keys)
    return spread.join(asked_for.hint("merge"), [*keys, "_copy"], "left").drop("_copy")
