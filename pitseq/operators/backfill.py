"""Histories for a run of days, each with its own point-in-time cutoff.

Recomputing one history per day rereads all history once per day; joining
all actions to every day multiplies the data by the number of days. Instead
the actions are cut into *segments* whose set of target days is known:

* every day d inside the range (and, with a lookback L, every day that only
  some target days can see) is its own segment, serving days
  ``max(d + 1, first) .. min(d + L, last)``;
* all older days that every target day sees form one *base* segment.

Each segment is reduced to its newest N actions per customer first (a
window with a map-side partial limit), so at most N rows per customer and
segment are fanned out, and only to days on which the customer was shown something. A final
top-N per (customer, day) over that bounded input gives exactly the history
of each day. Nothing is joined to all history and no per-day loop is needed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitseq.functions.days import day_range, positive
from pitseq.operators.history import pad_sequences, salted_top_n, top_n
from pitseq.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from pitseq.operators.shown import Shown, shown_customers


def segment_days(
    df: DataFrame, first: _dt.date, last: _dt.date, lookback_days: int | None, day_col: str = "day"
) -> DataFrame:
    """Keep rows that some target day can see and add ``_seg``, ``_lo`` and ``_hi`` target bounds."""
    day = F.col(day_col)
    cond = F.col("customer_id").isNotNull() & day.isNotNull() & (day < F.lit(last))
    if lookback_days is not None:
        positive(lookback_days, "lookback_days")
        cond = cond & (day >= F.lit(first - _dt.timedelta(days=lookback_days)))
        base = (day < F.lit(first)) & (day >= F.lit(last - _dt.timedelta(days=lookback_days)))
    else:
        base = day < F.lit(first)
    seg = F.when(base, F.lit(first - _dt.timedelta(days=1))).otherwise(day)
    out = df.where(cond).withColumn("_seg", seg)
    lo = F.greatest(F.date_add(F.col("_seg"), 1), F.lit(first))
    hi = F.lit(last) if lookback_days is None else F.least(F.date_add(F.col("_seg"), lookback_days), F.lit(last))
    return out.withColumn("_lo", lo).withColumn("_hi", hi)


def fan_out(df: DataFrame) -> DataFrame:
    """One copy of each segment row per target day, as ``dt``."""
    return df.withColumn("dt", F.explode(F.sequence(F.col("_lo"), F.col("_hi")))).drop("_seg", "_lo", "_hi")


def _newest_per_segment(
    actions: DataFrame, days: list[_dt.date], n: int, lookback_days: int | None, shown: Shown | None, salt_buckets: int | None, keep_day: bool
) -> DataFrame:
    """The newest n actions of each customer and segment."""
    seg = segment_days(actions, days[0], days[-1], lookback_days)
    if not keep_day:
        seg = seg.drop("day")
    if shown is not None:
        seg = shown.before_limit(seg)
    keys = ["customer_id", "_seg"]
    return (salted_top_n(seg, keys, n, salt_buckets) if salt_buckets else top_n(seg, keys, n)).drop("rank")


def backfill_ranked(
    actions: DataFrame,
    first: str | _dt.date,
    last: str | _dt.date,
    n: int = 1000,
    lookback_days: int | None = None,
    shown: Shown | None = None,
    salt_buckets: int | None = None,
    keep_day: bool = False,
) -> DataFrame:
    """Long form: the newest n actions per (customer_id, dt) for every dt in the range, with rank.

    ``shown`` limits the output to its customers and days. The filing day of
    the actions is only kept, and then breaks the last ties, with ``keep_day``.
    """
    positive(n, "n")
    days = day_range(first, last)
    per_segment = _newest_per_segment(actions, days, n, lookback_days, shown, salt_buckets, keep_day)
    fanned = (fan_out if shown is None else shown.fan_out)(per_segment)
    return top_n(fanned, ["customer_id", "dt"], n)


def backfill_sequences(
    actions: DataFrame,
    first: str | _dt.date,
    last: str | _dt.date,
    n: int = 1000,
    lookback_days: int | None = None,
    shown: Shown | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """customer_id, dt, actions and action_types (newest first, not padded) for every day with an earlier action.

    A customer's segments meet in one row, from which each day takes the newest n
    actions that it sees, so no action is shuffled once per day.
    """
    positive(n, "n")
    days = day_range(first, last)
    newest = _newest_per_segment(actions, days, n, lookback_days, shown, salt_buckets, keep_day=False)
    segments = newest.groupBy("customer_id", "_seg", "_lo", "_hi").agg(
        F.collect_list(F.struct("action_time", "item_id", "action_type")).alias("_newest")
    )
    customers = segments.groupBy("customer_id").agg(F.collect_list(F.struct("_lo", "_hi", "_newest")).alias("_segments"))
    if shown is None:
        dated = customers.withColumn("dt", F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1]))))
    else:
        dated = customers.join(shown.days, "customer_id").withColumn("dt", F.explode("_days"))
    sees = lambda segment: F.col("dt").between(segment["_lo"], segment["_hi"])
    seen = F.flatten(F.transform(F.filter("_segments", sees), lambda segment: segment["_newest"]))
    # Descending order of the structs is that of histories, nulls last.
    history = dated.where(F.exists("_segments", sees)).select("customer_id", "dt", F.slice(F.sort_array(seen, asc=False), 1, n).alias("_h"))
    return history.select("customer_id", "dt", F.col("_h.item_id").alias("actions"), F.col("_h.action_type").alias("action_types"))


def backfill_histories(
    actions: DataFrame,
    first: str | _dt.date,
    last: str | _dt.date,
    n: int = 1000,
    lookback_days: int | None = None,
    pairs: DataFrame | None = None,
    salt_buckets: int | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """customer_id, dt, actions, action_types for every customer and day with an earlier action.

    ``pairs`` (customer_id, dt), when given, limits the output to those pairs.
    """
    shown = None if pairs is None else shown_customers(pairs, max_broadcast_rows)
    return pad_sequences(backfill_sequences(actions, first, last, n, lookback_days, shown, salt_buckets), n)
