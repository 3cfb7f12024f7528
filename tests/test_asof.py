"""The as-of join and the features at the instant a ranking was shown; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pitseq.operators.asof import latest_before
from pitseq.plans import duckdb_sql as sql
from pitseq.plans import on_tables
from pitseq.plans.shown_time import shown_time_features
from pitseq import schemas
from scenario import make_sources, rows, ts
from support import assert_same_rows, data_dir


def test_latest_event_before_each_question(spark):
    rng = random.Random(1)
    when = lambda: rng.choice([None, *[ts(f"2025-06-{d}", h) for d in (20, 21, 25, 26) for h in (0, 7, 23)]])
    events = [(rng.choice([1, 2, None]), when(), rng.choice([None, 1, 2])) for _ in range(60)]
    questions = [(rng.choice([1, 2, 3, None]), when(), i) for i in range(80)]
    told = spark.createDataFrame(events, "customer_id bigint, time timestamp, item bigint")
    asked = spark.createDataFrame(questions, "customer_id bigint, at timestamp, item bigint")
    found = latest_before(asked, told, "at", "time", values=("item",))
    key = lambda e: (e[1], e[2] is not None, e[2] or 0)
    expected = []
    for customer, at, number in questions:
        earlier = [e for e in events if customer is not None and at and e[0] == customer and e[1] and e[1] < at]
        best = max(earlier, key=key, default=None)
        expected.append((number, best and best[2], best and int(best[1].timestamp())))
    got = found.select(F.col("item"), F.col("latest.item").alias("i"), F.unix_timestamp("latest.time").alias("t"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_clicks_at_the_very_instant_and_orders_of_the_day_do_not_count(spark):
    noon = ts("2025-06-24", 12)
    clicks = [("bad", 1, None, noon), ("bad", 1, 5, ts("2025-06-24", 11)), ("bad", 1, 5, ts("2025-06-01", 9)), ("bad", 2, 5, noon), ("bad", None, 5, ts("2025-06-24", 11))]
    orders = [(dt.date(2025, 6, d), c, None) for c, d in ((1, 24), (1, 23), (1, 23), (1, 22), (1, 21), (2, 24))]
    src = make_sources(spark, clicks=clicks, orders=orders)
    shown = [(noon, c, None) for c in (1, 1, 2, 3, None)] + [(ts("2025-06-24", 12, 1), 1, []), (ts("2025-06-25", 0), 1, []), (None, 1, [])]
    rankings = spark.createDataFrame(shown, schemas.TIMED_IMPRESSIONS)
    found = shown_time_features(rankings, src.item_clicks, src.previous_orders, "2025-06-24", "2025-06-24", 2)
    hour = 3_600_000_000
    expected = [(1, hour, 3), (1, hour, 3), (2, None, 0), (3, None, 0), (None, None, 0), (1, hour // 60, 3)]
    assert rows(found.drop("shown_at")) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_features_equal_the_statement(spark, scale):
    root = data_dir(scale)
    assert_same_rows(on_tables.shown_time_features(spark, root), sql.SHOWN_TIME_FEATURES_SQL, root)
