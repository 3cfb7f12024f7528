"""Histories rolled forward by a day; all rows are made up for the tests."""

from __future__ import annotations

import pytest

from pitseq.operators.history import history_state, top_n
from pitseq.plans.jobs import roll_state
from scenario import rows, ts

ACTIONS = "customer_id bigint, item_id bigint, action_type int, action_time timestamp"


@pytest.mark.parametrize("most", [0, 100])
def test_a_rolled_state_equals_one_built_from_all_actions(spark, most):
    at = lambda day: ts(f"2025-06-{day}", 9)
    before = [(1, 5, 1, at(10)), (1, None, 1, at(10)), (1, 6, 2, None), (1, 5, 1, at(10)), (2, 8, 3, at(11)), (4, 1, 1, None)]
    day = [(1, 5, 1, at(10)), (1, 7, 3, at(9)), (3, 9, 1, at(12)), (3, 9, 1, None), (4, None, 2, None)]
    build = lambda actions: history_state(top_n(spark.createDataFrame(actions, ACTIONS), ["customer_id"], 4), ["customer_id"])
    rolled = roll_state(build(before), spark.createDataFrame(day, ACTIONS), 4, most)
    assert rolled.schema["state"].dataType.simpleString() == build(before).schema["state"].dataType.simpleString()
    assert rows(rolled) == rows(build(before + day))


def test_histories_without_new_actions_are_not_ranked_again(spark):
    action = spark.createDataFrame([(1, 5, 1, ts("2025-06-10", 9))], ACTIONS)
    state = history_state(top_n(action, ["customer_id"], 4), ["customer_id"]).localCheckpoint()
    plan = roll_state(state, action, 4)._jdf.queryExecution().optimizedPlan().toString()
    assert "inline(state" not in plan
