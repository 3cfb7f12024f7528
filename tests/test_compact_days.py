"""Compact training days read back as full ones; all rows are made up or from the small tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from pitseq.plans import compact, on_tables
from pitseq.plans.training import training_set, training_set_backfill
from pitseq.sources.tables import read_sources
from scenario import D, make_sources, rows, scenario_sources
from support import assert_same_rows, data_dir
from pitseq.plans import duckdb_sql as sql

FIRST, LAST = "2025-06-22", "2025-06-24"


@pytest.fixture()
def name(scratch):
    return scratch.rsplit("-", 1)[1].lower().replace("-", "_") + "_days"


def test_days_read_back_equal_the_training_set(spark, scratch, name):
    src = read_sources(spark, data_dir("sf0.001"))
    compact.compact_training_days(spark, src, name, scratch, "2025-08-18", "2025-08-31", 20, buckets=4)
    full = rows(training_set_backfill(src, "2025-08-18", "2025-08-31", 20))
    for hot_rows in (3, 10_000):
        assert rows(compact.read_compact_days(spark, name, "2025-08-18", "2025-08-31", 20, hot_rows)) == full
        day = compact.read_compact_day(spark, name, "2025-08-20", 20, hot_rows)
        assert rows(day.drop("dt")) == rows(training_set(src, "2025-08-20", 20))


def test_a_day_is_joined_without_a_shuffle(spark, scratch, name):
    src = scenario_sources(spark)
    compact.compact_training_days(spark, src, name, scratch, FIRST, LAST, 5, buckets=4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            compact.read_compact_day(spark, name, D, 5).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan.getvalue() and "Exchange" not in plan.getvalue()


def test_a_rerun_replaces_its_days_in_both_tables_and_a_new_session_finds_them(spark, scratch, name):
    src = scenario_sources(spark)
    compact.compact_training_days(spark, src, name, scratch, FIRST, LAST, 5, buckets=4)
    nothing_shown = src.replace(impressions=src.impressions.where(~F.col("dt").endswith(D)))
    assert compact.compact_training_days(spark, nothing_shown, name, scratch, D, D, 5, buckets=4).count() == 0
    left = rows(training_set_backfill(nothing_shown, FIRST, LAST, 5))
    assert len(left) == 1 and rows(compact.read_compact_days(spark, name, FIRST, LAST, 5)) == left
    for part in compact.COLUMNS:
        spark.sql(f"DROP TABLE {name}_{part}")
    compact.open_compact_days(spark, name, scratch, buckets=4)
    assert rows(compact.read_compact_days(spark, name, FIRST, LAST, 5)) == left


def test_unknown_customers_alone_on_a_day(spark, scratch, name):
    src = make_sources(spark, impressions=[("dt=2025-06-23", "a", None, [(5, True), None])])
    assert compact.compact_training_days(spark, src, name, scratch, FIRST, LAST, 2, buckets=2).count() == 0
    none = ([0, 0], [0, 0], dt.date(2025, 6, 23))
    assert rows(compact.read_compact_days(spark, name, FIRST, LAST, 2)) == sorted([(None, 5, True, *none), (None, None, None, *none)], key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_histories_equal_the_statement(spark, scale):
    root = data_dir(scale)
    assert_same_rows(on_tables.compact_training_days_job(spark, root), sql.COMPACT_TRAINING_DAYS_SQL, root)
