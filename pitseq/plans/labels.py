"""Which examples a model learns from, and what it learns: labels from later actions, and sampled negatives."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitseq.functions.days import day_range, positive, utc_date, utc_midnight
from pitseq.operators.actions import ACTION_SOURCES
from pitseq.operators.asof import latest_before
from pitseq.operators.batching import shuffle_batches
from pitseq.plans.training import EXAMPLE_COLUMNS, training_set_backfill
from pitseq.sources.tables import Sources

LABELS = {"item_clicks": "clicked", "add_to_carts": "carted", "previous_orders": "ordered"}


def labels_from_logs(timed_impressions: DataFrame, sources: Sources, first: str | _dt.date, last: str | _dt.date, window_days: int = 7) -> DataFrame:
    """Every item shown on the UTC days [first, last] with ``clicked``, ``carted`` and ``ordered``.

    An action counts if the same customer did it with the same item from the
    instant of showing until ``window_days`` times 24 hours later. Orders have no
    hour, so those of the day itself and the days after it count. Looking for the
    last action before the window's end is enough: it lies in the window if any does.
    """
    days, hours = day_range(first, last), F.expr(f"INTERVAL {24 * positive(window_days, 'window_days')} HOURS")
    rankings = timed_impressions.where(utc_date("shown_at").between(days[0], days[-1]))
    shown = rankings.select("shown_at", "customer_id", F.posexplode("impressions").alias("position", "_e")).select(
        "shown_at", "customer_id", F.col("position").cast("int"), "_e.item_id", "_e.is_order"
    )
    pair = lambda item: F.when(F.col("customer_id").isNotNull() & F.col(item).isNotNull(), F.struct("customer_id", F.col(item).alias("item_id")))
    out = shown.withColumn("_pair", pair("item_id"))
    for source in ACTION_SOURCES:
        time = F.col(source.time) if source.time else utc_midnight(source.day)
        start = F.col("shown_at") if source.time else utc_midnight(utc_date("shown_at"))
        done = sources.by_name()[source.table].select(pair(source.item).alias("_pair"), time.alias("time"))
        found = latest_before(out.withColumn("_end", start + hours), done, "_end", "time", key="_pair")
        out = found.withColumn(LABELS[source.table], F.coalesce(F.col("latest.time") >= start, F.lit(False))).drop("latest", "_end")
    return out.drop("_pair")


def sampled_negatives(candidates: DataFrame, seed: int, keep_one_in: int) -> DataFrame:
    """All ordered items and one in ``keep_one_in`` of the others of each day, with the ``weight`` that makes up for it.

    Of a day's n items that were not ordered, n / keep_one_in are kept, rounded
    up: the first in the seeded order of ``shuffle_batches``. Items without a
    label are left out.
    """
    ordered = candidates.where("is_order").withColumn("weight", F.lit(1.0))
    others = candidates.where("not is_order")
    share = others.groupBy("dt").agg(F.count(F.lit(1)).alias("_n")).withColumn("_kept", F.ceil(F.col("_n") / positive(keep_one_in, "keep_one_in")))
    placed = shuffle_batches(others, seed, 1, 1).join(share, "dt").where(F.col("order_in_day") < F.col("_kept"))
    return ordered.unionByName(placed.select(*candidates.columns, (F.col("_n") / F.col("_kept")).alias("weight")))


def negative_sampled_training_days(sources: Sources, first: str | _dt.date, last: str | _dt.date, n: int = 1000, seed: int = 42, keep_one_in: int = 10) -> DataFrame:
    """``training_set_backfill`` with sampled negatives; they are chosen before histories are attached."""
    arrange = lambda candidates: sampled_negatives(candidates, seed, keep_one_in)
    return training_set_backfill(sources, first, last, n, keyed=True, arrange=arrange).select(*EXAMPLE_COLUMNS, "weight", "dt")
