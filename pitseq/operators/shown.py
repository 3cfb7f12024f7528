"""Who was shown something on which days, so that only their actions are carried to those days.

The customers are counted once. A small set is broadcast and filters the
action log before any shuffle. A larger one is joined after each customer's
actions have been cut to the newest N, so a customer with very many actions
never crosses the network whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitseq.operators.joins import DEFAULT_MAX_BROADCAST_ROWS

# A customer with this many candidates gets their history by broadcast, if they also
# hold at least one part in MAX_HOT_CUSTOMERS of all candidates.
HOT_ROWS = 10_000
MAX_HOT_CUSTOMERS = 500


@dataclass(frozen=True)
class Shown:
    """Customers with the days on which they were shown something (``_days``)."""

    days: DataFrame
    small: bool
    hot: list[int]

    def before_limit(self, actions: DataFrame) -> DataFrame:
        """Only shown customers' rows, where that needs no shuffle; otherwise all rows."""
        return actions.join(self.days.select("customer_id"), "customer_id", "left_semi") if self.small else actions

    def after_limit(self, ranked: DataFrame) -> DataFrame:
        """Only shown customers' rows, if ``before_limit`` has not filtered them."""
        return ranked if self.small else ranked.join(self.days.select("customer_id"), "customer_id", "left_semi")

    def fan_out(self, df: DataFrame) -> DataFrame:
        """One copy of each row, as ``dt``, per day in ``_lo .. _hi`` on which its customer was shown something."""
        seen = F.filter("_days", lambda d: (d >= F.col("_lo")) & (d <= F.col("_hi")))
        out = df.join(self.days, "customer_id").withColumn("dt", F.explode(seen)).drop("_days", "_seg", "_lo", "_hi")
        # Partition the narrow rows by both keys here, or the packed histories would move at the next join.
        return out if self.small else out.repartition("customer_id", "dt")


def shown_customers(
    candidates: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, hot_rows: int = HOT_ROWS
) -> Shown:
    """Count the customers of ``candidates`` (customer_id, dt) and find the hot ones, at most MAX_HOT_CUSTOMERS."""
    per = (
        candidates.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set("dt").alias("_days"), F.count(F.lit(1)).alias("_rows"))
    )
    customers, rows, most = per.agg(F.count(F.lit(1)), F.sum("_rows"), F.max("_rows")).first()
    least = max(hot_rows, -(-(rows or 0) // MAX_HOT_CUSTOMERS))
    hot = [r[0] for r in per.where(F.col("_rows") >= least).select("customer_id").collect()] if (most or 0) >= least else []
    small = customers <= max_broadcast_rows
    days = per.select("customer_id", "_days")
    return Shown(F.broadcast(days) if small else days, small, hot)
