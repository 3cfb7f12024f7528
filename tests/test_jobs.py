from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from pitseq.operators.actions import actions_from
from pitseq.operators.history import customer_history
from pitseq.operators.quality import quality_profile
from pitseq.plans import jobs
from pitseq.plans.training import training_set, training_set_backfill
from pitseq.sources.sinks import read_days
from scenario import D, make_sources, rows, scenario_sources, ts

FIRST, LAST = "2025-06-22", "2025-06-24"


def _files(folder: str) -> dict[str, float]:
    out = {}
    for base, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(base, name)
                out[path] = os.path.getmtime(path)
    return out


def _with_dt(df, day):
    return df.withColumn("dt", F.lit(day).cast("date"))


def test_daily_job_writes_and_rerun_replaces_day(spark, scratch):
    src = scenario_sources(spark)
    out = jobs.daily_training_job(spark, src, scratch, D, 1000, salt_buckets=3)
    assert rows(out) == rows(training_set(src, D, 1000))
    empty = src.replace(impressions=src.impressions.limit(0))
    again = jobs.daily_training_job(spark, empty, scratch, D, 1000, salt_buckets=3)
    assert again.count() == 0
    assert read_days(spark, scratch).count() == 0


@pytest.mark.parametrize("bad", [{"day": "2025-13-01"}, {"n": 0}, {"salt_buckets": 0}])
def test_daily_job_rejects_bad_parameters_before_reading(spark, scratch, bad):
    args = {"day": D, "n": 10, "salt_buckets": 2} | bad
    with pytest.raises(ValueError):
        jobs.daily_training_job(spark, "/nonexistent/tables", scratch, args["day"], args["n"], args["salt_buckets"])


def test_backfill_job_resumes_after_stop(spark, scratch):
    src = scenario_sources(spark)
    jobs.backfill_training_job(spark, src, scratch, FIRST, LAST, 20, chunk_days=1, stop_after_chunks=1)
    assert os.path.isdir(os.path.join(scratch, "dt=2025-06-22"))
    assert not os.path.exists(os.path.join(scratch, "dt=2025-06-23"))
    done = jobs.backfill_training_job(spark, src, scratch, FIRST, LAST, 20, chunk_days=1)
    assert rows(done) == rows(training_set_backfill(src, FIRST, LAST, 20))


def test_backfill_job_leaves_other_days_alone(spark, scratch):
    src = scenario_sources(spark)
    jobs.backfill_training_job(spark, src, scratch, "2025-06-23", "2025-06-23", 5)
    before = _files(os.path.join(scratch, "dt=2025-06-23"))
    jobs.backfill_training_job(spark, src, scratch, "2025-06-24", "2025-06-24", 5)
    assert _files(os.path.join(scratch, "dt=2025-06-23")) == before


def test_incremental_history_equals_direct_histories(spark, scratch):
    src = scenario_sources(spark)
    jobs.incremental_history_job(spark, src, scratch, FIRST, LAST, 5, stop_after_days=1)
    rolled = jobs.incremental_history_job(spark, src, scratch, FIRST, LAST, 5)
    direct = None
    for day in ["2025-06-22", "2025-06-23", "2025-06-24"]:
        part = _with_dt(customer_history(actions_from(src), day, 5), day)
        direct = part if direct is None else direct.unionByName(part)
    assert rows(rolled) == rows(direct)


def test_late_row_lands_at_its_time_in_rolling_state(spark, scratch):
    clicks = [
        ("dt=2025-06-22", 1, 10, ts("2025-06-22", 12)),
        ("dt=2025-06-23", 1, 11, ts("2025-06-21", 8)),  # filed late, older than the first click
    ]
    src = make_sources(spark, clicks=clicks)
    rolled = jobs.incremental_history_job(spark, src, scratch, "2025-06-23", "2025-06-24", 3)
    got = {r["dt"]: r["actions"] for r in rolled.collect()}
    assert got == {dt.date(2025, 6, 23): [10, 0, 0], dt.date(2025, 6, 24): [10, 11, 0]}


def test_incremental_training_equals_backfill(spark, scratch):
    src = scenario_sources(spark)
    jobs.incremental_training_job(spark, src, scratch, FIRST, LAST, 30, stop_after_days=2)
    rolled = jobs.incremental_training_job(spark, src, scratch, FIRST, LAST, 30)
    assert rows(rolled) == rows(training_set_backfill(src, FIRST, LAST, 30))


def test_history_snapshots_equal_direct_histories(spark, scratch):
    src = scenario_sources(spark)
    snap = jobs.history_snapshot_job(spark, src, scratch, FIRST, LAST, 4)
    direct = None
    for day in ["2025-06-22", "2025-06-23", "2025-06-24"]:
        part = _with_dt(customer_history(actions_from(src), day, 4), day)
        direct = part if direct is None else direct.unionByName(part)
    assert rows(snap) == rows(direct)


def test_gated_job_holds_when_inputs_are_short(spark, scratch):
    src = scenario_sources(spark)
    out, readiness = jobs.gated_daily_training_job(spark, src, scratch, D, 10, min_rows=5)
    assert not readiness.ready and out.count() == 0
    assert not os.path.exists(os.path.join(scratch, f"dt={D}"))
    assert rows(spark.read.parquet(f"{scratch}/_held/dt={D}")) == sorted(readiness.short.items())
    out, readiness = jobs.gated_daily_training_job(spark, src, scratch, D, 10, min_rows=1)
    assert readiness.ready and rows(out) == rows(training_set(src, D, 10))


def test_backfill_job_empties_a_day_that_lost_its_rows(spark, scratch):
    src = scenario_sources(spark)
    jobs.daily_training_job(spark, src, scratch, D, 10, salt_buckets=1)
    assert read_days(spark, scratch).count() == 6
    no_rankings = src.replace(impressions=src.impressions.where(~F.col("dt").endswith(D)))
    jobs.backfill_training_job(spark, no_rankings, scratch, FIRST, LAST, 10)
    assert read_days(spark, scratch, D, D).count() == 0
    assert read_days(spark, scratch).count() == 1


def test_rebuilding_a_range_follows_its_parameters_and_inputs(spark, scratch):
    src = scenario_sources(spark)
    for n in (4, 6, 4):
        out = jobs.backfill_training_job(spark, src, scratch, FIRST, LAST, n)
        assert {len(r.actions) for r in out.collect()} == {n}
    shown_nothing = src.replace(impressions=src.impressions.where("false"))
    assert jobs.backfill_training_job(spark, shown_nothing, scratch, FIRST, LAST, 4).count() == 0


def test_an_extended_range_keeps_the_histories_of_newly_shown_customers(spark, scratch):
    src = scenario_sources(spark)
    jobs.incremental_training_job(spark, src, scratch, FIRST, "2025-06-23", 5)
    longer = jobs.incremental_training_job(spark, src, scratch, FIRST, LAST, 5)
    assert rows(longer) == rows(training_set_backfill(src, FIRST, LAST, 5))


def _until(src, day):
    """Only what has arrived before the run for ``day``: its rankings and the actions filed earlier."""
    earlier = F.regexp_replace("dt", "^dt=", "") < day
    return src.replace(item_clicks=src.item_clicks.where(earlier), add_to_carts=src.add_to_carts.where(earlier), previous_orders=src.previous_orders.where(F.col("order_date") < day))


def test_the_profile_observed_while_writing_equals_one_over_the_written_days(spark, scratch):
    src = scenario_sources(spark)
    for sources in (src, src.replace(impressions=src.impressions.where("dt not like '%2025-06-23'"))):
        jobs.backfill_training_job(spark, sources, scratch, FIRST, LAST, 5, chunk_days=2)
        stored = read_days(spark, f"{scratch}/{jobs.QUALITY}")
        expected = quality_profile(read_days(spark, scratch))
        assert rows(stored.select(*expected.columns)) == rows(expected)
