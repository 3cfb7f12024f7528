"""Examples joined in the order in which days are written: the same rows, and no sort once they carry histories."""

from __future__ import annotations

import datetime as dt

from pitseq.operators.joins import attach_history
from pitseq.sources.sinks import by_day

KEYS = ["customer_id", "dt"]


def test_ordered_join_keeps_all_rows_and_sorts_only_narrow_ones(spark):
    days = [dt.date(2025, 6, 1), dt.date(2025, 6, 2)]
    shown = [(c, item, None, d) for c in (1, 2, 3, None) for d in days for item in (5, 5, None, 6)]
    candidates = spark.createDataFrame(shown, "customer_id bigint, item_id bigint, is_order boolean, dt date")
    past = [(1, days[0], [9], [1]), (1, days[1], [8, 9], [2, 1]), (2, days[1], [None], [3])]
    history = spark.createDataFrame(past, "customer_id bigint, dt date, actions array<bigint>, action_types array<int>")
    plain = attach_history(candidates, history, 3, keys=KEYS)
    for hot in ([], [1, 3]):
        ordered = attach_history(candidates, history, 3, keys=KEYS, strategy="ordered", hot_customers=hot, place=by_day)
        assert sorted(map(repr, ordered.collect())) == sorted(map(repr, plain.select(*ordered.columns).collect()))
        plan = ordered._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        above_join = plan[: plan.index("SortMergeJoin")]
        assert "Sort [" not in above_join
