"""As-of join: for every question the latest event before its instant.

Events and questions of a customer are put in one order and the last event is
carried forward, so no event meets any question but the next ones. The order is
kept per customer and day; what the days before end with is carried from day to
day, so no task gets the whole log of a busy customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitseq.functions.days import utc_date

EVENT, QUESTION = 1, 0  # at the same instant the question comes first


def latest_before(
    questions: DataFrame, events: DataFrame, at: str, time: str, key: str = "customer_id", values: tuple[str, ...] = (), name: str = "latest"
) -> DataFrame:
    """``questions`` with the struct ``name``: ``time`` and ``values`` of the key's latest event before ``at``.

    Null if there is none, or if the key or the instant is unknown. Events at
    the very instant don't count; of several at one time the one with the
    largest values is taken.
    """
    event = F.struct(time, *values)
    told = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(time).alias("_at")).agg(F.max(event).alias("_event"))
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = questions.where(known).select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*questions.columns).alias("_question"))
    told, asked = (df.withColumn("_day", utc_date("_at")) for df in (told, asked))
    both = told.withColumn("_kind", F.lit(EVENT)).unionByName(asked.withColumn("_kind", F.lit(QUESTION)), allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_day").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    answered = both.withColumn("_same_day", F.last("_event", ignorenulls=True).over(so_far)).where(F.col("_kind") == QUESTION)

    ends = told.groupBy("_key", "_day").agg(F.max("_event").alias("_end"))
    days = asked.select("_key", "_day").distinct().join(ends, ["_key", "_day"], "full")
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    found = answered.join(carried, ["_key", "_day"], "left").select("_question.*", F.coalesce("_same_day", "_before").alias(name))
    unknown = questions.where(~known).withColumn(name, F.lit(None).cast(found.schema[name].dataType))
    return found.unionByName(unknown)
