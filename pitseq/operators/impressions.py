"""Candidates: one row per item shown in a ranking.

``impressions`` is an array of ``(item_id, is_order)`` structs in display
order. Exploding keeps repeated rankings, gives no row for a null or empty
list, and gives a row with null fields for a null element.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitseq.functions.days import as_day, day_texts, parse_day

CANDIDATE_COLUMNS = ["customer_id", "item_id", "is_order"]


def explode_impressions(impressions: DataFrame) -> DataFrame:
    """All rankings of all days flattened: day, ranking_id, customer_id, position, item_id, is_order."""
    return impressions.select(
        parse_day("dt").alias("day"),
        "ranking_id",
        F.col("customer_id").cast("long").alias("customer_id"),
        F.posexplode("impressions").alias("position", "element"),
    ).select(
        "day",
        "ranking_id",
        "customer_id",
        F.col("position").cast("int").alias("position"),
        F.col("element.item_id").cast("long").alias("item_id"),
        F.col("element.is_order").alias("is_order"),
    )


def filter_impression_days(impressions: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Rankings whose parsed day is one of ``days``.

    The text IN-list is exactly equivalent to the parsed comparison (only two
    texts name a given day) and is pushed down to the Parquet scan.
    """
    texts = [t for d in days for t in day_texts(d)]
    return impressions.where(F.col("dt").isin(texts))


def impressions_for_date(impressions: DataFrame, day: str | _dt.date, keyed: bool = False) -> DataFrame:
    """Candidates of one day: customer_id, item_id, is_order (plus ranking_id, position if keyed)."""
    d = as_day(day)
    exploded = explode_impressions(filter_impression_days(impressions, [d]))
    cols = CANDIDATE_COLUMNS + (["ranking_id", "position"] if keyed else [])
    return exploded.select(*cols)


def impressions_for_days(impressions: DataFrame, days: list[_dt.date], keyed: bool = False) -> DataFrame:
    """Candidates of several days, with their day as ``dt``."""
    exploded = explode_impressions(filter_impression_days(impressions, days))
    cols = CANDIDATE_COLUMNS + (["ranking_id", "position"] if keyed else [])
    return exploded.select(*cols, F.col("day").alias("dt"))
