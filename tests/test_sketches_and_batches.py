from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from pitseq.functions.days import parse_day
from pitseq.functions.sequences import history_length
from pitseq.operators import sketches
from pitseq.sources.tables import read_sources
from support import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return read_sources(spark, data_dir("odd"))


def test_heavy_hitters_meet_their_error_bound(spark, odd):
    clicks = odd.item_clicks
    share, error = 0.005, 0.001
    total = clicks.count()
    exact = {r["customer_id"]: r["count"] for r in clicks.where("customer_id is not null").groupBy("customer_id").count().collect()}
    found = {r["customer_id"]: r["est_share"] for r in sketches.approx_hot_customers(clicks, share, error).collect()}
    for customer, c in exact.items():
        if c >= share * total:
            assert customer in found
        if c < (share - error) * total:
            assert customer not in found
    for customer, est in found.items():
        assert abs(est - exact[customer] / total) <= error
    assert 10000000007 in found


def test_heavy_hitters_on_many_small_partitions(spark, odd):
    clicks = odd.item_clicks.repartition(16)
    total = clicks.count()
    found = {r["customer_id"] for r in sketches.approx_hot_customers(clicks, 0.05, 0.01).collect()}
    exact = {r["customer_id"] for r in clicks.groupBy("customer_id").count().where(F.col("count") >= 0.05 * total).collect()}
    assert exact - {None} <= found


def test_distinct_estimates_within_five_percent(spark, odd):
    est = sketches.approx_distinct_customers_by_day({"item_clicks": odd.item_clicks})
    exact = (
        odd.item_clicks.select(parse_day("dt").alias("day"), "customer_id")
        .where("day is not null")
        .groupBy("day")
        .agg(F.countDistinct("customer_id").alias("n"))
    )
    joined = est.join(exact, "day").collect()
    assert joined and all(abs(r["est_customers"] - r["n"]) <= 0.05 * r["n"] + 1e-9 for r in joined)


def test_quantiles_have_rank_within_one_percent(spark, odd):
    frames = {"add_to_carts": odd.add_to_carts}
    out = sketches.approx_actions_per_customer_quantiles(frames).collect()
    counts = sorted(r["count"] for r in odd.add_to_carts.where("customer_id is not null").groupBy("customer_id").count().collect())
    n = len(counts)
    for r in out:
        below = sum(1 for c in counts if c < r["value"]) / n
        at_or_below = sum(1 for c in counts if c <= r["value"]) / n
        assert below - 0.01 <= r["q"] <= at_or_below + 0.01
        assert r["max_value"] == counts[-1]


def _examples(spark):
    # Made-up training rows over two days, with repeated rows and a large group of copies.
    rows = []
    for day in ("2025-08-18", "2025-08-19"):
        for i in range(37):
            rows.append((i % 5, i, i % 3 == 0, [i, 0], [1, 0], f"r{i}", i % 4, day))
        rows += [(9, 9, False, [9, 9], [1, 1], "copy", 0, day)] * 23
    schema = (
        "customer_id bigint, item_id bigint, is_order boolean, actions array<bigint>, action_types array<int>, "
        "ranking_id string, position int, dt string"
    )
    return spark.createDataFrame(rows, schema).withColumn("dt", F.col("dt").cast("date"))


def test_history_length_counts_non_padding(spark):
    df = spark.createDataFrame([([1, 3, 0, 0],), ([0, 0, 0, 0],), ([2, 2, 2, 1],)], "t array<int>")
    assert [r[0] for r in df.select(history_length("t")).collect()] == [2, 0, 4]


@pytest.mark.parametrize("buckets", [2, 7])
def test_salting_over_many_map_tasks_changes_nothing(spark, odd, buckets):
    from pitseq.operators.actions import actions_from
    from pitseq.operators.history import customer_history
    from pitseq.plans.training import training_set_backfill

    spread = odd.replace(item_clicks=odd.item_clicks.repartition(16), add_to_carts=odd.add_to_carts.repartition(5))
    plain = customer_history(actions_from(odd), "2025-08-25", 50)
    salted = customer_history(actions_from(spread), "2025-08-25", 50, salt_buckets=buckets)
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, salted.collect()))
    hot = salted.where(F.col("customer_id") == 10000000007).collect()
    assert len(hot) == 1 and 0 not in hot[0]["action_types"]
    back_plain = training_set_backfill(odd, "2025-08-20", "2025-08-23", 30)
    back_salted = training_set_backfill(spread, "2025-08-20", "2025-08-23", 30, salt_buckets=buckets)
    assert sorted(map(repr, back_plain.collect())) == sorted(map(repr, back_salted.collect()))
