"""Training examples cut at the instant a ranking was shown, not at the start of its day.

A history is the newest N of two parts: the customer's newest N actions from
before the day, and those of the day up to the instant. Per customer and day
all of them are numbered by age and packed into overlapping blocks of 2N, so
that each ranking finds its whole history in one block, however many
rankings and actions the customer has that day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitseq.functions.days import day_range, day_start_micros, positive, utc_date
from pitseq.functions.sequences import pad_to, zeros
from pitseq.operators.actions import ORDER, normalize_orders
from pitseq.operators.asof import latest_before
from pitseq.operators.backfill import backfill_ranked
from pitseq.operators.features import window_counts
from pitseq.operators.joins import join_spread
from pitseq.operators.shown import Shown, shown_customers

CUSTOMER_DAY = ["customer_id", "dt"]


def _numbered(actions: DataFrame, rankings: DataFrame) -> DataFrame:
    """Actions and rankings of each customer and day, with ``place``: how many of the day's actions came before.

    An action at the instant of a ranking comes after it. Places are counted
    within hours first, so that a busy customer's day is not one task.
    """
    events = actions.select(*CUSTOMER_DAY, "action_time", "item_id", "action_type", F.lit(1).alias("_acts")).unionByName(
        rankings.select(*CUSTOMER_DAY, F.col("shown_at").alias("action_time"), "impressions", F.lit(0).alias("_acts")),
        allowMissingColumns=True,
    ).withColumn("_hour", F.floor(F.unix_micros("action_time") / 3_600_000_000))
    oldest_first = ["action_time", "_acts", F.col("item_id").asc_nulls_first(), "action_type"]
    so_far = Window.partitionBy(*CUSTOMER_DAY, "_hour").orderBy(*oldest_first).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*CUSTOMER_DAY).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*CUSTOMER_DAY, "_hour").agg(F.sum("_acts").alias("_in_hour")).select(
        *CUSTOMER_DAY, "_hour", F.coalesce(F.sum("_in_hour").over(earlier), F.lit(0)).alias("_before")
    )
    placed = events.withColumn("_place", F.sum("_acts").over(so_far) - F.col("_acts"))
    return placed.join(hours, [*CUSTOMER_DAY, "_hour"]).withColumn("place", F.col("_place") + F.col("_before"))


def _blocks(actions: DataFrame, n: int) -> DataFrame:
    """Actions by place, newest first, as one array per block; each action is in two blocks."""
    block = F.floor(F.col("place") / n)
    return (
        actions.withColumn("block", F.explode(F.array(block, block + 1)))
        .groupBy(*CUSTOMER_DAY, "block")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("place")).alias("age"), "item_id", "action_type"))).alias("_h"))
    )


def training_set_at_shown_time(
    timed_impressions: DataFrame, actions: DataFrame, first: str | _dt.date, last: str | _dt.date, n: int = 1000
) -> DataFrame:
    """One example per item of the rankings shown on the UTC days [first, last], with the history at ``shown_at``.

    Clicks and carts count if their time is before ``shown_at``, whatever day
    they were filed under. Orders have no hour, so those of the same day don't count.
    """
    days = day_range(first, last)
    positive(n, "n")
    rankings = timed_impressions.withColumn("dt", utc_date("shown_at")).where(F.col("dt").between(days[0], days[-1]))
    known = rankings.where(F.col("customer_id").isNotNull())
    shown: Shown = shown_customers(known)
    timed = shown.before_limit(
        actions.where(F.col("customer_id").isNotNull() & F.col("action_time").isNotNull()).withColumn(
            "day", utc_date("action_time")
        )
    )
    older = backfill_ranked(timed, days[0], days[-1], n, shown=shown).select(
        *CUSTOMER_DAY, (-F.col("rank")).cast("long").alias("place"), "item_id", "action_type"
    )
    that_day = timed.where((F.col("action_type") != ORDER) & F.col("day").between(days[0], days[-1]))
    numbered = _numbered(that_day.withColumnRenamed("day", "dt"), known)
    newer = numbered.where("_acts = 1").select(*CUSTOMER_DAY, "place", "item_id", "action_type")
    # The newest action before the ranking has place - 1.
    placed = numbered.where("_acts = 0").select(
        *CUSTOMER_DAY,
        F.col("action_time").alias("shown_at"),
        "impressions",
        "place",
        F.floor((F.col("place") - 1) / n).alias("block"),
    )
    seen = F.slice(F.filter("_h", lambda a: a["age"] > -F.col("place")), 1, n)
    with_history = placed.join(_blocks(older.unionByName(newer), n), [*CUSTOMER_DAY, "block"], "left").select(
        "shown_at", "customer_id", "impressions", seen.alias("_h")
    )
    unknown = rankings.where(F.col("customer_id").isNull()).select("shown_at", "customer_id", "impressions")
    return (
        with_history.unionByName(unknown, allowMissingColumns=True)
        .select(
            "shown_at",
            "customer_id",
            F.coalesce(pad_to(F.col("_h.item_id"), n, "long"), zeros(n, "long")).alias("actions"),
            F.coalesce(pad_to(F.col("_h.action_type"), n, "int"), zeros(n, "int")).alias("action_types"),
            F.explode("impressions").alias("_e"),
        )
        .select("shown_at", "customer_id", "_e.item_id", "_e.is_order", "actions", "action_types")
    )


def shown_time_features(
    timed_impressions: DataFrame,
    item_clicks: DataFrame,
    previous_orders: DataFrame,
    first: str | _dt.date,
    last: str | _dt.date,
    window_days: int = 30,
) -> DataFrame:
    """Per ranking of the UTC days [first, last]: time since the last click, and recent orders, when it was shown.

    Clicks count by their time alone. Orders have no hour, so those of the W
    days before the ranking's day count.
    """
    days = day_range(first, last)
    rankings = timed_impressions.select("shown_at", "customer_id", utc_date("shown_at").alias("dt")).where(F.col("dt").between(days[0], days[-1]))
    shown = shown_customers(rankings)
    end = F.timestamp_micros(F.lit(day_start_micros(days[-1] + _dt.timedelta(days=1))))
    clicks = shown.before_limit(item_clicks.where(F.col("click_time") < end).select("customer_id", "click_time"))
    orders = window_counts(shown.before_limit(normalize_orders(previous_orders)), ["customer_id"], days[0], days[-1], [window_days])
    recent = F.coalesce(f"orders_{window_days}", F.lit(0).cast("bigint")).alias("order_count")
    counted = join_spread(rankings, orders, CUSTOMER_DAY).select("shown_at", "customer_id", recent)
    since = F.unix_micros("shown_at") - F.unix_micros("latest.click_time")
    return latest_before(counted, clicks, "shown_at", "click_time").select(
        "shown_at", "customer_id", since.alias("since_click_us"), "order_count"
    )
