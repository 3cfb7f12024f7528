"""Point-in-time customer histories: each customer's latest N actions before a day.

The order of a history is total: time descending (null times last), then
item descending (nulls last), then type descending, then filing day
descending. Fully identical actions are interchangeable, so ties never make
a result depend on the run.

Plan shape. ``row_number() <= N`` over a window partitioned by customer is
planned by Spark with a partial ``WindowGroupLimit`` on the map side, so each
map task ships at most N rows per customer, then one exchange on
``customer_id`` that the following ``groupBy`` reuses. The optional salted
form spreads a customer over S buckets first (by map task, so that the
reducer of one bucket receives the output of only 1/S of the map tasks),
keeps N per bucket and merges; it gives the same rows for every S.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitseq.functions.days import as_day, positive
from pitseq.functions.sequences import history_length, newest_first, pad_to

# Spark limits each group before the shuffle only up to this rank.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

HISTORY_COLUMNS = ["customer_id", "actions", "action_types"]


def before_day(actions: DataFrame, day: str | _dt.date, lookback_days: int | None = None) -> DataFrame:
    """Point-in-time cutoff: actions of known customers whose day is before ``day``.

    With ``lookback_days`` L only days d with ``day - L <= d < day`` are kept.
    A null day never qualifies.
    """
    d = as_day(day)
    cond = F.col("customer_id").isNotNull() & (F.col("day") < F.lit(d))
    if lookback_days is not None:
        positive(lookback_days, "lookback_days")
        cond = cond & (F.col("day") >= F.lit(d - _dt.timedelta(days=lookback_days)))
    return actions.where(cond)


def top_n(actions: DataFrame, keys: list[str], n: int, rank: str = "rank") -> DataFrame:
    """Keep the newest ``n`` actions per ``keys`` group, numbered from 1 newest first.

    Rows without a ``day`` column (history states) are ordered by time, item
    and type only; their remaining ties are identical actions. For an ``n``
    above the session's threshold of the map-side limit the threshold is
    raised, since without that limit a hot key would be shuffled whole.
    """
    conf = actions.sparkSession.conf
    if n > int(conf.get(GROUP_LIMIT_SETTING)):
        conf.set(GROUP_LIMIT_SETTING, n)
    order = newest_first() if "day" in actions.columns else newest_first()[:3]
    w = Window.partitionBy(*keys).orderBy(*order)
    return actions.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(n))


def salted_top_n(actions: DataFrame, keys: list[str], n: int, buckets: int, rank: str = "rank") -> DataFrame:
    """Two-level top-N for hot keys: N per (key, bucket), then N per key.

    The bucket is the map task modulo S. Exactness does not depend on how rows
    are spread; task buckets make the first level shrink a hot key's data by
    S per reducer, which row-hash buckets cannot do once the map side already
    limits each task to N rows per bucket.
    """
    positive(buckets, "salt_buckets")
    if buckets == 1:
        return top_n(actions, keys, n, rank)
    salted = actions.withColumn("_bucket", F.pmod(F.spark_partition_id(), F.lit(buckets)))
    partial = top_n(salted, keys + ["_bucket"], n, "_bucket_rank").drop("_bucket", "_bucket_rank")
    return top_n(partial, keys, n, rank)


def rank_recent_actions(
    actions: DataFrame,
    day: str | _dt.date,
    n: int = 1000,
    lookback_days: int | None = None,
    salt_buckets: int | None = None,
    keep_day: bool = True,
) -> DataFrame:
    """Long form of histories: the action columns plus ``rank`` (1 = newest), rank <= n.

    Without ``keep_day`` the filing day is dropped after the cutoff, so it is
    neither shuffled nor used to break ties (which only matters when the day
    is part of the output).
    """
    positive(n, "n")
    eligible = before_day(actions, day, lookback_days)
    if not keep_day:
        eligible = eligible.drop("day")
    if salt_buckets is not None:
        return salted_top_n(eligible, ["customer_id"], n, salt_buckets)
    return top_n(eligible, ["customer_id"], n)


def pack_sequences(ranked: DataFrame, keys: list[str], n: int | None, rank: str = "rank", also: tuple[Column, ...] = ()) -> DataFrame:
    """Collect ranked rows (at most n per group) into two aligned arrays, with the aggregates ``also``.

    The arrays are zero-padded to n; without n they stay as short as they are.
    """
    packed = ranked.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank), F.col("item_id"), F.col("action_type")))).alias("_h"),
        *also,
    )
    short = packed.select(
        *keys, F.col("_h.item_id").alias("actions"), F.col("_h.action_type").alias("action_types"), *packed.columns[len(keys) + 1 :]
    )
    return short if n is None else pad_sequences(short, n)


def pad_sequences(histories: DataFrame, n: int) -> DataFrame:
    """Pad ``actions`` and ``action_types`` with zeros to n entries; do so last, since most histories are short."""
    return histories.withColumns({"actions": pad_to(F.col("actions"), n, "long"), "action_types": pad_to(F.col("action_types"), n, "int")})


def without_padding(histories: DataFrame) -> DataFrame:
    """``actions`` and ``action_types`` cut to their real entries, so that they are small when they move."""
    length = history_length("action_types")
    return histories.withColumns({c: F.slice(c, F.lit(1), length) for c in ("actions", "action_types")})


def customer_history(
    actions: DataFrame,
    day: str | _dt.date,
    n: int = 1000,
    lookback_days: int | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """One row per customer with an action before ``day``: customer_id, actions, action_types."""
    ranked = rank_recent_actions(actions, day, n, lookback_days, salt_buckets, keep_day=False)
    return pack_sequences(ranked, ["customer_id"], n)


def history_without_repeats(actions: DataFrame, day: str | _dt.date, n: int = 1000) -> DataFrame:
    """Histories in which actions equal in item, type and time count once, next to what the repeats take up.

    Columns: customer_id, actions, action_types, history_length (entries of
    the plain history) and repeated_actions (those of them that repeat another).
    """
    positive(n, "n")
    action = ["customer_id", "item_id", "action_type", "action_time"]
    distinct = before_day(actions, day).groupBy(*action).agg(F.count(F.lit(1)).alias("copies"))
    ranked = top_n(distinct, ["customer_id"], n)
    newer = Window.partitionBy("customer_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.withColumn("_newer", F.coalesce(F.sum("copies").over(newer), F.lit(0)))
    length = F.least(F.sum("copies"), F.lit(n)).cast("int")
    different = F.count_if(F.col("_newer") < n).cast("int")
    return pack_sequences(
        placed, ["customer_id"], n, also=(length.alias("history_length"), (length - different).alias("repeated_actions"))
    )


def history_state(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Keep ranked rows with their times, as one sorted struct array per group.

    This is the form carried between days by incremental updates: merging a
    state with new actions needs the times, which the padded arrays drop.
    """
    return ranked.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("rank"), F.col("action_time"), F.col("item_id"), F.col("action_type")))
        ).alias("state")
    )


def merge_states(older: str, newer: str, n: int) -> Column:
    """The newest ``n`` actions of two state arrays, of which the older may be null, as one state array."""
    actions = lambda state: F.transform(state, lambda a: F.struct(a["action_time"], a["item_id"], a["action_type"]))
    both = F.concat(F.coalesce(actions(older), F.array().cast("array<struct<action_time:timestamp,item_id:bigint,action_type:int>>")), actions(newer))
    # Descending order of the structs is that of histories, nulls last.
    newest = F.slice(F.sort_array(both, asc=False), 1, n)
    return F.transform(newest, lambda a, i: F.struct((i + 1).alias("rank"), a["action_time"], a["item_id"], a["action_type"]))


def state_to_sequences(state: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """The two arrays of a state table, padded to n if it is given."""
    short = state.select(*keys, F.col("state.item_id").alias("actions"), F.col("state.action_type").alias("action_types"))
    return short if n is None else pad_sequences(short, n)
