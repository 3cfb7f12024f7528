"""Training sets: one labelled example per item shown, with the customer's history.

These composites are lazy ``DataFrame`` plans over a ``Sources`` bundle.
Only customers who were shown something on the day(s) being built get a
history (see ``pitseq.operators.shown``). Features are joined to narrow rows;
the wide histories are attached last and never shuffled again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitseq.functions.days import as_day, day_range, positive
from pitseq.operators.actions import ACTION_SOURCES, actions_from
from pitseq.operators.backfill import backfill_ranked, backfill_sequences
from pitseq.operators.features import COUNTED, counted_before, counts_by_day, since_click_backfill, window_counts
from pitseq.operators.history import pack_sequences, rank_recent_actions
from pitseq.operators.impressions import impressions_for_date, impressions_for_days
from pitseq.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, attach_history, join_spread
from pitseq.operators.shown import HOT_ROWS, shown_customers
from pitseq.sources.tables import Sources

EXAMPLE_COLUMNS = ["customer_id", "item_id", "is_order", "actions", "action_types"]


def _since(day: _dt.date, lookback_days: int | None) -> _dt.date | None:
    """The earliest day that a history of ``day`` reaches back to."""
    return None if lookback_days is None else day - _dt.timedelta(days=positive(lookback_days, "lookback_days"))


def training_set(
    sources: Sources,
    day: str | _dt.date,
    n: int = 1000,
    lookback_days: int | None = None,
    salt_buckets: int | None = None,
    keyed: bool = False,
    strategy: str = "default",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Examples of one day: customer_id, item_id, is_order, actions, action_types.

    ``keyed`` adds ranking_id and position; ``lookback_days`` bounds the
    history to [D - L, D); ``salt_buckets`` uses the salted history (same
    rows); ``strategy`` picks the join (same rows).
    """
    d = as_day(day)
    positive(n, "n")
    candidates = impressions_for_date(sources.impressions, d, keyed=keyed)
    shown = shown_customers(candidates.withColumn("dt", F.lit(d)), max_broadcast_rows, hot_rows)
    actions = shown.before_limit(actions_from(sources, _since(d, lookback_days), d))
    ranked = rank_recent_actions(actions, d, n, lookback_days, salt_buckets, keep_day=False)
    history = pack_sequences(shown.after_limit(ranked), ["customer_id"], None)
    return attach_history(candidates, history, n, strategy=strategy, hot_customers=shown.hot)


def training_set_backfill(
    sources: Sources,
    first: str | _dt.date,
    last: str | _dt.date,
    n: int = 1000,
    lookback_days: int | None = None,
    keyed: bool = False,
    salt_buckets: int | None = None,
    strategy: str = "default",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    hot_rows: int = HOT_ROWS,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
    features: Callable[[DataFrame], list[DataFrame]] | None = None,
    place: Callable[[DataFrame], DataFrame] | None = None,
    padded: bool = True,
) -> DataFrame:
    """The union over days D in [first, last] of ``training_set`` for D, with ``dt`` = D.

    ``arrange`` may add columns to the candidates, one row per row, before the
    wide histories are attached. ``features`` gets the actions and returns
    tables with one row per (customer_id, dt); their other columns are added
    to the examples, null for customers without earlier actions. ``place`` may
    move or sort the examples before their histories are padded, as for writing.
    Without ``padded`` the histories keep their own lengths.
    """
    days = day_range(first, last)
    positive(n, "n")
    candidates = impressions_for_days(sources.impressions, days, keyed=keyed)
    shown = shown_customers(candidates, max_broadcast_rows, hot_rows)
    actions = actions_from(sources, _since(days[0], lookback_days), days[-1])
    keys = ["customer_id", "dt"]
    history = backfill_sequences(actions, days[0], days[-1], n, lookback_days, shown, salt_buckets)
    for table in features(shown.before_limit(actions)) if features else []:
        history = history.join(table.hint("merge"), keys, "left")
    arranged = candidates if arrange is None else arrange(candidates)
    out = attach_history(arranged, history, n, keys=keys, strategy=strategy, hot_customers=shown.hot, place=place, padded=padded)
    named = EXAMPLE_COLUMNS + (["ranking_id", "position"] if keyed else []) + ["dt"]
    return out.select(*named, *[c for c in out.columns if c not in named])


def _zero_if_null(df: DataFrame, counts: list[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in counts})


def training_set_backfill_with_features(
    sources: Sources,
    first: str | _dt.date,
    last: str | _dt.date,
    n: int = 1000,
    window_days: int = 30,
    padded: bool = True,
) -> DataFrame:
    """``training_set_backfill`` plus since_click_us and order_count, each as of its own dt."""

    def features(actions: DataFrame) -> list[DataFrame]:
        orders = window_counts(actions, ["customer_id"], first, last, [window_days])
        counts = orders.select("customer_id", "dt", F.col(f"orders_{window_days}").alias("order_count"))
        return [since_click_backfill(actions, first, last), counts]

    out = _zero_if_null(training_set_backfill(sources, first, last, n, features=features, padded=padded), ["order_count"])
    return out.select(*EXAMPLE_COLUMNS, "since_click_us", "order_count", "dt")


def training_set_with_features(
    sources: Sources, day: str | _dt.date, n: int = 1000, window_days: int = 30
) -> DataFrame:
    """``training_set`` plus since_click_us and order_count, both as of day D."""
    return training_set_backfill_with_features(sources, day, day, n, window_days).drop("dt")


def training_set_multi_window_features(
    sources: Sources, first: str | _dt.date, last: str | _dt.date, n: int = 1000, windows: tuple[int, ...] = (7, 30, 90)
) -> DataFrame:
    """``training_set_backfill`` plus the customer's clicks, carts and orders in the W days before dt, for each W."""
    counts = [f"{name}_{w}" for w in windows for name in COUNTED]
    per_customer = lambda actions: [window_counts(actions, ["customer_id"], first, last, list(windows))]
    out = _zero_if_null(training_set_backfill(sources, first, last, n, features=per_customer), counts)
    return out.select(*EXAMPLE_COLUMNS, *counts, "dt")


def training_set_item_features(
    sources: Sources, first: str | _dt.date, last: str | _dt.date, n: int = 1000, window_days: int = 30
) -> DataFrame:
    """``training_set_backfill`` plus how often the shown item was clicked, carted and ordered in the W days before dt.

    ``own_*`` counts the row's customer, ``all_*`` everybody, unknown customers included.
    """
    days = day_range(first, last)
    actions = actions_from(sources, _since(days[0], window_days), days[-1])
    own, everyone = [f"own_{name}" for name in COUNTED], [f"all_{name}" for name in COUNTED]

    def arrange(candidates: DataFrame) -> DataFrame:
        by_item = window_counts(actions, ["item_id"], first, last, [window_days]).withColumnsRenamed(
            {f"{name}_{window_days}": f"all_{name}" for name in COUNTED}
        )
        by_customer = counts_by_day(actions, ["customer_id", "item_id"], days[0], days[-1], window_days)
        with_all = _zero_if_null(join_spread(candidates, by_item, ["item_id", "dt"]), everyone)
        with_own = with_all.join(by_customer, ["customer_id", "item_id"], "left")
        return with_own.withColumns({f"own_{name}": count for name, count in counted_before(window_days).items()}).drop("counted")

    out = training_set_backfill(sources, first, last, n, arrange=arrange)
    return out.select(*EXAMPLE_COLUMNS, *own, *everyone, "dt")


def training_day_lineage(sources: Sources, first: str | _dt.date, last: str | _dt.date, n: int = 1000) -> DataFrame:
    """Which source days the histories of each training day are made of.

    One row per dt, source and source_day, with the customers whose history
    has such an action and the number of those actions.
    """
    days = day_range(first, last)
    shown = shown_customers(impressions_for_days(sources.impressions, days))
    ranked = backfill_ranked(actions_from(sources, before=days[-1]), first, last, n, shown=shown, keep_day=True)
    per_customer = ranked.groupBy("customer_id", "dt", "action_type", "day").agg(F.count(F.lit(1)).alias("actions"))
    source = F.element_at(F.array(*[F.lit(s.table) for s in ACTION_SOURCES]), F.col("action_type"))
    return (
        per_customer.groupBy("dt", source.alias("source"), F.col("day").alias("source_day"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("actions").alias("actions"))
    )
