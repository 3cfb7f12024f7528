"""One typed action log from the three action sources.

Each source is declared once (item, time and day columns, type code) and
normalised by the same operator. The unified log has the columns
``customer_id, item_id, action_type, action_time, day`` and keeps every
input row, repeats and nulls included.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitseq.functions.days import day_text_between, parse_day, utc_midnight

CLICK, CART, ORDER = 1, 2, 3

ACTION_COLUMNS = ["customer_id", "item_id", "action_type", "action_time", "day"]


@dataclass(frozen=True)
class ActionSource:
    """How one source maps onto the action log."""

    table: str
    code: int
    item: str
    time: str | None  # None: the action sits at midnight UTC of its day
    day: str
    day_is_date: bool  # True: the day column is already a DATE

    def normalize(self, df: DataFrame) -> DataFrame:
        day = F.col(self.day) if self.day_is_date else parse_day(self.day)
        time = F.col(self.time) if self.time else utc_midnight(F.col(self.day))
        return df.select(
            F.col("customer_id").cast("long").alias("customer_id"),
            F.col(self.item).cast("long").alias("item_id"),
            F.lit(self.code).cast("int").alias("action_type"),
            time.cast("timestamp").alias("action_time"),
            day.cast("date").alias("day"),
        )


CLICKS = ActionSource("item_clicks", CLICK, "item_id", "click_time", "dt", False)
CARTS = ActionSource("add_to_carts", CART, "config_id", "occurred_at", "dt", False)
ORDERS = ActionSource("previous_orders", ORDER, "config_id", None, "order_date", True)

ACTION_SOURCES = (CLICKS, CARTS, ORDERS)


def normalize_clicks(clicks: DataFrame) -> DataFrame:
    return CLICKS.normalize(clicks)


def normalize_add_to_carts(add_to_carts: DataFrame) -> DataFrame:
    return CARTS.normalize(add_to_carts)


def normalize_orders(previous_orders: DataFrame) -> DataFrame:
    return ORDERS.normalize(previous_orders)


def unify_actions(clicks: DataFrame, add_to_carts: DataFrame, previous_orders: DataFrame) -> DataFrame:
    """UNION ALL of the three normalised sources (no de-duplication)."""
    parts = [CLICKS.normalize(clicks), CARTS.normalize(add_to_carts), ORDERS.normalize(previous_orders)]
    return reduce(DataFrame.unionByName, parts)


def actions_from(sources, since: _dt.date | None = None, before: _dt.date | None = None) -> DataFrame:
    """The unified action log of a ``Sources`` bundle; with bounds, only days in [since, before).

    The bounds reach the scans, so files and row groups of other days are skipped.
    """
    if since is None and before is None:
        return unify_actions(sources.item_clicks, sources.add_to_carts, sources.previous_orders)
    filed = day_text_between("dt", since, before)
    actions = unify_actions(sources.item_clicks.where(filed), sources.add_to_carts.where(filed), sources.previous_orders)
    if since is not None:
        actions = actions.where(F.col("day") >= F.lit(since))
    return actions if before is None else actions.where(F.col("day") < F.lit(before))
