"""Labels from later actions, sampled negatives and reports on training days; all rows are made up or from the small tables."""

from __future__ import annotations

import collections
import contextlib
import datetime as dt
import io
import math

import pytest

from pitseq import schemas
from pitseq.operators.quality import shown_order_quality
from pitseq.plans import duckdb_sql as sql
from pitseq.plans import on_tables
from pitseq.plans.labels import labels_from_logs, negative_sampled_training_days, sampled_negatives
from pitseq.plans.training import training_set_backfill
from pitseq.sources.tables import read_sources
from scenario import make_sources, rows, ts
from support import assert_same_rows, data_dir, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, statement", [
    (on_tables.training_labels_from_logs, sql.TRAINING_LABELS_FROM_LOGS_SQL),
    (on_tables.shown_order_quality, sql.SHOWN_ORDER_QUALITY_SQL),
    (on_tables.training_day_drift_alerts, sql.TRAINING_DAY_DRIFT_SQL),
    (on_tables.partition_readiness, sql.PARTITION_READINESS_SQL),
])
def test_jobs_equal_their_statements(spark, job, statement, scale):
    assert_same_rows(job(spark, data_dir(scale)), statement, data_dir(scale))


def test_only_actions_inside_the_window_label_an_item(spark):
    at = ts("2025-06-24", 12)
    clicks = [("bad", 1, 5, at), ("bad", 1, 6, ts("2025-06-24", 11)), ("bad", 1, 7, ts("2025-06-26", 12)), ("bad", 2, 8, at), ("bad", 1, None, at)]
    carts = [("x", 1, 6, None, ts("2025-06-26", 11))]
    orders = [(dt.date(2025, 6, 24), 1, 7), (dt.date(2025, 6, 26), 1, 5), (dt.date(2025, 6, 23), 1, 6)]
    rankings = spark.createDataFrame([(at, 1, [(5, True), (6, None), (7, False), (8, False), None]), (at, None, [(5, True)]), (at, 1, [])], schemas.TIMED_IMPRESSIONS)
    found = labels_from_logs(rankings, make_sources(spark, clicks, carts, orders), "2025-06-24", "2025-06-24", 2)
    no = (False, False, False)
    expected = [(1, 0, 5, True, True, False, False), (1, 1, 6, None, False, True, False), (1, 2, 7, False, False, False, True), (1, 3, 8, False, *no), (1, 4, None, None, *no), (None, 0, 5, True, *no)]
    assert rows(found.drop("shown_at")) == sorted(expected, key=repr)


def test_sampled_negatives_keep_every_order_and_the_days_weights(spark):
    src = read_sources(spark, data_dir("sf0.01"))
    full = training_set_backfill(src, "2025-08-18", "2025-08-19", 3)
    everything = spark_rows(full)
    sample = lambda seed, k: negative_sampled_training_days(src, "2025-08-18", "2025-08-19", 3, seed, k)
    found = sample(1, 7)
    assert not spark_rows(found.drop("weight")) - everything
    labels = collections.Counter((r.dt, r.is_order) for r in full.select("dt", "is_order").collect())
    kept = collections.defaultdict(list)
    for r in found.select("dt", "is_order", "weight").collect():
        kept[r.dt, r.is_order].append(r.weight)
    for (day, label), n in labels.items():
        m = {True: n, False: math.ceil(n / 7), None: 0}[label]
        assert len(kept[day, label]) == m and (not m or math.isclose(sum(kept[day, label]), n))
    assert spark_rows(sample(1, 7)) == spark_rows(found) != spark_rows(sample(2, 7))
    assert sample(1, 1).count() == sum(n for (_, label), n in labels.items() if label is not None)


def test_every_negative_has_the_same_chance(spark):
    shown = spark.range(400).selectExpr("id customer_id", "id item_id", "false is_order", "date'2025-06-24' dt")
    times = collections.Counter(r.item_id for seed in range(40) for r in sampled_negatives(shown, seed, 4).select("item_id").collect())
    assert sum(times.values()) == 4000 and len(times) > 390 and max(times.values()) < 28


def test_an_ordered_item_further_up_raises_both_measures(spark):
    shown = lambda *ordered: [(i, i in ordered) for i in range(1, 7)]
    days = [("2025-06-01", None, 1, shown(5)), ("2025-06-02", None, 1, shown(2)), ("2025-06-03", None, None, [None, *shown(1, 2)]), ("2025-06-04", None, 1, shown()), ("x", None, 1, shown(1))]
    found = {r.day.day: (round(r.mrr, 6), round(r.ndcg, 6)) for r in shown_order_quality(spark.createDataFrame(days, schemas.IMPRESSIONS)).collect()}
    third = (1 / math.log2(3) + 1 / math.log2(4)) / (1 + 1 / math.log2(3))
    assert found == {1: (0.2, round(1 / math.log2(6), 6)), 2: (0.5, round(1 / math.log2(3), 6)), 3: (0.5, round(third, 6))}


@pytest.mark.parametrize("job, bound", [
    (on_tables.customer_history, "LessThan(dt,dt=2025-08-20)"),
    (on_tables.customer_history_lookback, "GreaterThanOrEqual(dt,dt=2024-08-20)"),
    (on_tables.partition_readiness, "GreaterThanOrEqual(dt,dt=2025-08-18)"),
])
def test_days_are_bounded_in_the_scans(spark, job, bound):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        job(spark, data_dir("sf0.001")).explain()
    assert bound in plan.getvalue()
