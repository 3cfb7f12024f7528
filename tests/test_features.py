"""Counts, instants and repeats as of a training day, on small rows with worked-out results."""

from __future__ import annotations

import datetime as dt

from pitseq import schemas
from pitseq.operators.actions import actions_from
from pitseq.operators.history import history_without_repeats
from pitseq.plans.shown_time import training_set_at_shown_time
from pitseq.plans.training import training_day_lineage, training_set_item_features, training_set_multi_window_features
from scenario import make_sources, rows, ts

DAY = "2025-06-24"


def _day(back: int) -> str:
    return (dt.date(2025, 6, 24) - dt.timedelta(days=back)).isoformat()


def test_window_counts_include_the_first_day_and_leave_out_the_training_day(spark):
    clicks = [(_day(b), 1, 5, None) for b in (0, 1, 7, 8, 30, 31, 90, 91)]
    orders = [(dt.date.fromisoformat(_day(7)), 1, None)] * 2
    shown = [(DAY, None, c, [(5, False)]) for c in (1, 2, None)]
    src = make_sources(spark, clicks=clicks, orders=orders, impressions=shown)
    out = training_set_multi_window_features(src, DAY, DAY, 2).collect()
    got = {r.customer_id: tuple(r)[5:14] for r in out}
    none = (0,) * 9
    assert got == {1: (2, 0, 2, 4, 0, 2, 6, 0, 2), 2: none, None: none}


def test_item_counts_of_the_customer_and_of_everybody(spark):
    clicks = [(_day(1), 1, 0, None), (_day(30), 2, 0, None), (_day(31), 1, 0, None), (_day(2), None, 0, None), (_day(1), 1, None, None)]
    carts = [(_day(3), 2, 0, None, None)]
    shown = [(DAY, None, 1, [(0, True), None]), (DAY, None, None, [(0, False)])]
    src = make_sources(spark, clicks=clicks, carts=carts, impressions=shown)
    got = {(r.customer_id, r.item_id): tuple(r)[5:11] for r in training_set_item_features(src, DAY, DAY, 2).collect()}
    assert got == {(1, 0): (1, 0, 0, 3, 1, 0), (1, None): (0,) * 6, (None, 0): (0, 0, 0, 3, 1, 0)}


def test_history_ends_at_the_instant_the_ranking_was_shown(spark):
    clicks = [("bad day", 1, h, ts(DAY, h)) for h in range(1, 8)] + [(_day(1), 1, 90, ts(_day(1), 9))]
    orders = [(dt.date(2025, 6, 24), 1, 70), (dt.date(2025, 6, 23), 1, 71)]
    src = make_sources(spark, clicks=clicks, orders=orders)
    shown = [(ts(DAY, h), 1, [(h, None)]) for h in (0, 1, 2, 5, 9)] + [(ts(DAY, 3), None, [(3, None)]), (None, 1, [(4, None)])]
    rankings = spark.createDataFrame(shown, schemas.TIMED_IMPRESSIONS)
    got = {r.item_id: r.actions for r in training_set_at_shown_time(rankings, actions_from(src), DAY, DAY, 3).collect()}
    assert got == {0: [90, 71, 0], 1: [90, 71, 0], 2: [1, 90, 71], 5: [4, 3, 2], 9: [7, 6, 5], 3: [0, 0, 0]}


def test_repeated_actions_count_once(spark):
    clicks = [(_day(1), 1, 5, ts(_day(1), 9))] * 3 + [(_day(2), 1, 5, ts(_day(1), 9)), (_day(1), 1, 6, ts(_day(1), 8)), (_day(1), 1, None, None), (_day(1), 1, None, None)]
    src = make_sources(spark, clicks=clicks)
    assert rows(history_without_repeats(actions_from(src), DAY, 5)) == [(1, [5, 6, None, 0, 0], [1, 1, 1, 0, 0], 5, 3)]
    assert rows(history_without_repeats(actions_from(src), DAY, 9)) == [(1, [5, 6, None] + [0] * 6, [1, 1, 1] + [0] * 6, 7, 4)]


def test_lineage_names_only_days_that_reach_a_history(spark):
    clicks = [(_day(b), c, 5, ts(_day(b), 9)) for b in (1, 2, 3) for c in (1, 2)] + [(_day(1), 3, 5, ts(_day(1), 9))]
    src = make_sources(spark, clicks=clicks, orders=[(dt.date(2025, 6, 20), 2, 1)], impressions=[(DAY, None, 1, [(5, None)] * 3), (DAY, None, 2, [(5, None)])])
    day = dt.date(2025, 6, 24)
    got = rows(training_day_lineage(src, DAY, DAY, 2))
    assert got == [(day, "item_clicks", dt.date(2025, 6, d), 2, 2) for d in (22, 23)]
