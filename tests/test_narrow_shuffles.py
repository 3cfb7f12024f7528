"""Rows that are needed once per day or copy are not multiplied before a shuffle or a broadcast."""

from __future__ import annotations

import datetime as dt
from pitseq.operators.joins import join_spread
from scenario import make_sources, ts

FIRST, LAST = "2025-06-23", "2025-06-24"


def _sources(spark):
    clicks = [("2025-06-22", c, item, ts("2025-06-22", item)) for c in (1, 2) for item in (5, 6)] + [(FIRST, 1, 7, ts(FIRST, 7))]
    return make_sources(spark, clicks=clicks)


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()


def test_spread_join_copies_only_what_is_asked_for_and_broadcasts_nothing(spark):
    day = dt.date(2025, 6, 23)
    asking = spark.createDataFrame([(1, day, i) for i in range(40)] + [(2, day, 0), (None, day, 0), (1, day, 0)], "customer_id bigint, dt date, i int")
    table = spark.createDataFrame([(c, day, 10 * c) for c in range(1, 9) if c != 2], "customer_id bigint, dt date, orders int")
    joined = join_spread(asking, table, ["customer_id", "dt"])
    plan = "\n".join(_plan(joined))
    assert "Broadcast" not in plan and "Generate" not in plan
    assert sorted((r.customer_id or 0, r.i, r.orders or 0) for r in joined.collect()) == sorted([(0, 0, 0), (2, 0, 0), (1, 0, 10)] + [(1, i, 10) for i in range(40)])
