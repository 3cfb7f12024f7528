from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitseq.operators.actions import actions_from
from pitseq.operators.history import customer_history, rank_recent_actions
from pitseq.operators.impressions import impressions_for_date
from pitseq.plans.training import training_set, training_set_backfill
from scenario import D, N, make_sources, rows, scenario_expected, scenario_sources, ts


def test_scenario_exact_result(spark):
    out = training_set(scenario_sources(spark), D, N)
    assert out.columns == ["customer_id", "item_id", "is_order", "actions", "action_types"]
    assert rows(out) == scenario_expected()


@pytest.mark.parametrize("salt", [1, 2, 10])
def test_salting_never_changes_the_result(spark, salt):
    out = training_set(scenario_sources(spark), D, N, salt_buckets=salt)
    assert rows(out) == scenario_expected()


@pytest.mark.parametrize("strategy", ["default", "co-partitioned", "broadcast"])
def test_join_strategy_never_changes_the_result(spark, strategy):
    out = training_set(scenario_sources(spark), D, N, strategy=strategy)
    assert rows(out) == scenario_expected()


def test_unified_log_counts(spark):
    log = actions_from(scenario_sources(spark))
    by_type = {r["action_type"]: r["count"] for r in log.groupBy("action_type").count().collect()}
    assert log.count() == 53 and by_type == {1: 48, 2: 4, 3: 1}


def test_candidates_of_the_day(spark):
    cands = impressions_for_date(scenario_sources(spark).impressions, D)
    assert cands.count() == 6
    assert 75 not in {r["customer_id"] for r in cands.collect()}


def test_history_has_no_row_for_same_day_only_customer(spark):
    hist = {r["customer_id"]: r for r in customer_history(actions_from(scenario_sources(spark)), D, N).collect()}
    assert set(hist) == {71, 72, 75}
    assert hist[72]["action_types"][:4] == [1, 3, 2, 0]


def test_ranks_are_dense_per_customer(spark):
    ranked = rank_recent_actions(actions_from(scenario_sources(spark)), D, N)
    grouped = ranked.groupBy("customer_id").agg(F.collect_list("rank").alias("ranks")).collect()
    per = {r["customer_id"]: sorted(r["ranks"]) for r in grouped}
    assert per[71] == list(range(1, N + 1)) and per[72] == [1, 2, 3]


def test_prefixed_and_bare_days_and_late_filing(spark):
    clicks = [
        ("2025-06-22", 7, 11, ts("2025-06-22", 9)),  # bare day
        ("dt=2025-06-23", 7, 12, ts("2025-06-24", 1)),  # filed the day before its event: kept
        ("DT=2025-06-23", 7, 13, ts("2025-06-23", 9)),  # malformed: dropped
        (" dt=2025-06-23", 7, 14, ts("2025-06-23", 9)),  # malformed: dropped
        ("dt=2025-06-24", 7, 15, ts("2025-06-23", 9)),  # dated D: never counts
    ]
    imps = [("2025-06-24", None, 7, [(1, None)]), ("dt=2025-06-24", None, 7, [(2, False)])]
    out = rows(training_set(make_sources(spark, clicks=clicks, impressions=imps), D, 3))
    assert out == [(7, 1, None, [12, 11, 0], [1, 1, 0]), (7, 2, False, [12, 11, 0], [1, 1, 0])]


def test_nulls_repeats_and_item_zero(spark):
    clicks = [
        ("dt=2025-06-23", 8, 21, None),  # null time sorts last
        ("dt=2025-06-23", 8, 0, ts("2025-06-23", 8)),  # real item 0
        ("dt=2025-06-23", 8, 22, ts("2025-06-23", 9)),
        ("dt=2025-06-23", 8, 22, ts("2025-06-23", 9)),  # exact repeat kept
        ("dt=2025-06-23", None, 23, ts("2025-06-23", 9)),  # null customer never has a history
    ]
    orders = [(None, 8, 24), (dt.date(2025, 6, 23), 8, None)]  # null order date dropped; null item kept
    imps = [
        ("dt=2025-06-24", "a", 8, [(30, False), None]),  # null element gives a row with nulls
        ("dt=2025-06-24", "b", None, [(31, True)]),  # null customer gets zeros
        ("dt=2025-06-24", "c", 8, []),  # empty list gives nothing
        ("dt=2025-06-24", "d", 8, None),  # null list gives nothing
    ]
    out = training_set(make_sources(spark, clicks=clicks, orders=orders, impressions=imps), D, 6).collect()
    hist = ([22, 22, 0, None, 21, 0], [1, 1, 1, 3, 1, 0])
    want = [(8, 30, False, *hist), (8, None, None, *hist), (None, 31, True, [0] * 6, [0] * 6)]
    assert sorted(map(tuple, out), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("count", [2, 3, 4])
def test_length_is_always_n(spark, count):
    clicks = [("dt=2025-06-23", 9, 100 + i, ts("2025-06-23", 1 + i)) for i in range(count)]
    imps = [("dt=2025-06-24", None, 9, [(1, False)])]
    (row,) = training_set(make_sources(spark, clicks=clicks, impressions=imps), D, 3).collect()
    assert len(row["actions"]) == len(row["action_types"]) == 3
    assert row["actions"] == [100 + i for i in range(count - 1, max(count - 4, -1), -1)] + [0] * max(0, 3 - count)


def test_empty_sources_give_zero_histories(spark):
    imps = [("dt=2025-06-24", None, 9, [(1, False)])]
    (row,) = training_set(make_sources(spark, impressions=imps), D, 4).collect()
    assert row["actions"] == [0] * 4 and row["action_types"] == [0] * 4


@pytest.mark.parametrize("bad", ["2025-6-24", "2025-06-31", "dt=2025-06-24", ""])
def test_invalid_day_raises(spark, bad):
    with pytest.raises(ValueError):
        training_set(scenario_sources(spark), bad, 10)


@pytest.mark.parametrize("n", [0, -1])
def test_invalid_length_raises(spark, n):
    with pytest.raises(ValueError):
        training_set(scenario_sources(spark), D, n)


def test_backfill_equals_union_of_daily_runs(spark):
    src = scenario_sources(spark)
    days = ["2025-06-22", "2025-06-23", "2025-06-24"]
    daily = None
    for d in days:
        part = training_set(src, d, 50).withColumn("dt", F.lit(d).cast("date"))
        daily = part if daily is None else daily.unionByName(part)
    back = training_set_backfill(src, days[0], days[-1], 50)
    assert rows(back) == rows(daily)


@pytest.mark.parametrize("lookback", [1, 2, 400])
def test_backfill_with_lookback_equals_daily_runs(spark, lookback):
    src = scenario_sources(spark)
    days = ["2025-06-23", "2025-06-24"]
    daily = None
    for d in days:
        part = training_set(src, d, 5, lookback_days=lookback).withColumn("dt", F.lit(d).cast("date"))
        daily = part if daily is None else daily.unionByName(part)
    assert rows(training_set_backfill(src, days[0], days[-1], 5, lookback_days=lookback)) == rows(daily)
