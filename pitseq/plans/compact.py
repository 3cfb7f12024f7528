"""Training days in two tables: narrow examples, and each customer's history once a day.

A customer who is shown many items has the same history in every example of the
day. Here it is written once, without padding, and the examples carry only its
key. Both tables are bucketed by customer, so reading a day back as full
training examples joins them where they lie.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitseq.functions.days import as_day, day_range, positive
from pitseq.functions.sequences import pad_to
from pitseq.operators.actions import actions_from
from pitseq.operators.backfill import backfill_ranked
from pitseq.operators.history import history_state
from pitseq.operators.impressions import impressions_for_days
from pitseq.operators.joins import attach_history
from pitseq.operators.shown import HOT_ROWS, MAX_HOT_CUSTOMERS, shown_customers
from pitseq.sources.bucketed import BUCKETS, open_table, replace_days
from pitseq.sources.tables import Sources

KEYS = ["customer_id", "dt"]
COLUMNS = {
    "examples": "customer_id bigint, item_id bigint, is_order boolean",
    "histories": "customer_id bigint, actions array<bigint>, action_types array<int>, examples bigint",
}


def open_compact_days(spark: SparkSession, name: str, root: str, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Examples and histories under ``root``, as the catalogue tables ``<name>_examples`` and ``<name>_histories``."""
    examples, histories = (open_table(spark, f"{name}_{part}", f"{root.rstrip('/')}/{part}", columns, buckets) for part, columns in COLUMNS.items())
    return examples, histories


def compact_training_days(
    spark: SparkSession, sources: Sources, name: str, root: str, first: str | _dt.date, last: str | _dt.date, n: int = 1000, buckets: int = BUCKETS
) -> DataFrame:
    """Write the training days [first, last] in both tables, replacing those days; returns their histories.

    A history has the customer's newest ``n`` actions before dt and the number
    of ``examples`` that refer to it. Customers without earlier actions have none.
    """
    days = day_range(first, last)
    positive(n, "n")
    open_compact_days(spark, name, root, buckets)
    candidates = impressions_for_days(sources.impressions, days)
    per_day = candidates.groupBy("dt", F.isnotnull("customer_id").alias("known")).count().collect()
    replace_days(candidates, f"{name}_examples", days, {r["dt"] for r in per_day}, buckets)

    shown = shown_customers(candidates)
    ranked = backfill_ranked(actions_from(sources, before=days[-1]), days[0], days[-1], n, shown=shown)
    referring = candidates.where(F.col("customer_id").isNotNull()).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("examples"))
    packed = history_state(ranked, KEYS).join(referring, KEYS).select(
        *KEYS, F.col("state.item_id").alias("actions"), F.col("state.action_type").alias("action_types"), "examples"
    )
    replace_days(packed, f"{name}_histories", days, {r["dt"] for r in per_day if r["known"]}, buckets)
    return open_compact_days(spark, name, root, buckets)[1].where(F.col("dt").between(days[0], days[-1]))


def _hot(histories: DataFrame, hot_rows: int) -> list[int]:
    busiest = histories.where(F.col("examples") >= hot_rows).groupBy("customer_id").agg(F.sum("examples").alias("_n"))
    return [r["customer_id"] for r in busiest.orderBy(F.desc("_n")).limit(MAX_HOT_CUSTOMERS).collect()]


def _full(examples: DataFrame, histories: DataFrame, keys: list[str], n: int, hot_rows: int) -> DataFrame:
    hot = _hot(histories, hot_rows)
    joined = attach_history(examples, histories.select(*keys, "actions", "action_types"), n, keys=keys, hot_customers=hot)
    padded = {"actions": pad_to(F.col("actions"), n, "bigint"), "action_types": pad_to(F.col("action_types"), n, "int")}
    return joined.withColumns(padded)


def read_compact_day(spark: SparkSession, name: str, day: str | _dt.date, n: int = 1000, hot_rows: int = HOT_ROWS) -> DataFrame:
    """A day's full training examples; the tables are joined bucket by bucket, without a shuffle.

    Only the few customers with ``hot_rows`` examples or more get their histories
    by broadcast, so that their wide rows are not made in one task.
    """
    examples, histories = (spark.table(f"{name}_{part}").where(F.col("dt") == F.lit(as_day(day))) for part in COLUMNS)
    return _full(examples, histories, ["customer_id"], n, hot_rows)


def read_compact_days(
    spark: SparkSession, name: str, first: str | _dt.date, last: str | _dt.date, n: int = 1000, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """The full training examples of a range of days."""
    days = day_range(first, last)
    examples, histories = (spark.table(f"{name}_{part}").where(F.col("dt").between(days[0], days[-1])) for part in COLUMNS)
    return _full(examples, histories, KEYS, n, hot_rows)
