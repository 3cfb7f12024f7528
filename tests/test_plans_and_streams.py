from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from pitseq.functions.days import parse_day
from pitseq.operators.actions import actions_from
from pitseq.operators.history import customer_history
from pitseq.plans.jobs import land_sources
from pitseq.plans.training import training_set, training_set_backfill, training_set_multi_window_features
from pitseq.sources.ingest import JSON_TABLES, read_json_sources
from pitseq.sources.tables import read_sources
from scenario import rows
from support import data_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def small(spark):
    return read_sources(spark, data_dir("sf0.001"))


def test_history_plan_has_one_exchange_and_map_side_limit(spark, small):
    plan = _plan(customer_history(actions_from(small), "2025-08-20", 20))
    assert plan.count("WindowGroupLimit") >= 2
    assert plan.count("Exchange ") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_training_plan_prunes_columns_pushes_day_and_uses_no_python(spark, small):
    plan = _plan(training_set(small, "2025-08-20", 20))
    assert "PushedFilters: [In(dt, [2025-08-20,dt=2025-08-20])" in plan
    assert "simple_id" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_arrival_day_folders_are_pruned(spark, small, scratch):
    # Clicks laid out as <table>/dt=<text>/ folders, as raw logs arrive.
    clicks = small.item_clicks.where("dt is not null and dt <> ''")
    clicks.write.partitionBy("dt").parquet(f"{scratch}/item_clicks")
    for name in ("add_to_carts", "previous_orders", "impressions"):
        small.by_name()[name].write.parquet(f"{scratch}/{name}")
    foldered = read_sources(spark, scratch)
    history = customer_history(actions_from(foldered), "2025-08-20", 20)
    assert re.search(r"item_clicks\], PartitionFilters: \[[^\]]*\bdt#", _plan(history))
    flat = small.replace(item_clicks=clicks)
    assert rows(history) == rows(customer_history(actions_from(flat), "2025-08-20", 20))


def test_landed_day_folders_are_pruned(spark, small, scratch):
    land_sources(spark, data_dir("sf0.001"), scratch)
    landed = read_sources(spark, scratch, "2025-08-20", "2025-08-20")
    plan = _plan(training_set(landed, "2025-08-20", 20))
    for table in ("item_clicks", "add_to_carts", "previous_orders", "impressions"):
        assert re.search(table + r"\], PartitionFilters: \[[^\]]*\bday#", plan)
    assert rows(training_set(landed, "2025-08-20", 20)) == rows(training_set(small, "2025-08-20", 20))


def test_only_json_folders_of_needed_days_are_read(spark, small, scratch):
    days = F.coalesce(parse_day("dt").cast("string"), F.lit("unknown"))
    for name in JSON_TABLES:
        lines = small.by_name()[name]
        lines.select(F.to_json(F.struct(*lines.columns)).alias("value"), days.alias("dt")).write.partitionBy("dt").text(f"{scratch}/{name}")
    needed = read_json_sources(spark, scratch, data_dir("sf0.001"), "2025-08-20", "2025-08-20")
    assert {re.search(r"dt=([^/]*)/", f)[1] for f in needed.impressions.inputFiles()} == {"2025-08-20"}
    clicked = {re.search(r"dt=([^/]*)/", f)[1] for f in needed.item_clicks.inputFiles()}
    assert clicked and max(clicked) < "2025-08-20"
    assert rows(training_set(needed, "2025-08-20", 20)) == rows(training_set(small, "2025-08-20", 20))
    assert read_json_sources(spark, scratch, data_dir("sf0.001"), "1999-01-01", "1999-01-01").item_clicks.count() == 0


def test_backfill_never_joins_history_to_every_day(spark, small):
    plan = _plan(training_set_backfill(small, "2025-08-18", "2025-08-31", 20))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("n", [20, 1500])
def test_actions_are_limited_before_the_customer_exchange_for_any_number_of_customers(spark, small, n):
    few = training_set(small, "2025-08-20", n)
    many = training_set(small, "2025-08-20", n, max_broadcast_rows=1)
    exchanged = [part for part in _plan(many).split("Exchange hashpartitioning(customer_id")[1:] if "item_clicks" in part]
    assert exchanged and all("WindowGroupLimit" in part.split("item_clicks")[0] for part in exchanged)
    assert rows(many) == rows(few)


def test_features_and_hot_customers_do_not_shuffle_attached_histories(spark, small):
    plain = training_set_backfill(small, "2025-08-18", "2025-08-19", 20)
    hot = training_set_backfill(small, "2025-08-18", "2025-08-19", 20, hot_rows=5)
    many = training_set_backfill(small, "2025-08-18", "2025-08-19", 20, max_broadcast_rows=1)
    assert rows(hot) == rows(many) == rows(plain)
    plan = _plan(training_set_multi_window_features(small, "2025-08-18", "2025-08-19", 20))
    above_first_join = plan[: plan.index("Join")]
    assert "Exchange" not in above_first_join


def test_day_bounds_reach_the_scans(spark, small):
    day = dt.date(2025, 8, 19)
    plan = _plan(actions_from(small, since=day, before=dt.date(2025, 8, 20)))
    assert plan.count("GreaterThanOrEqual(dt,dt=2025-08-19)") == 2 and "GreaterThanOrEqual(order_date,2025-08-19)" in plan
    assert rows(actions_from(small, since=day, before=dt.date(2025, 8, 20))) == rows(actions_from(small).where(F.col("day") == day))
