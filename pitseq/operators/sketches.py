"""Approximate monitoring in one bounded-memory pass.

* Heavy customers: a Misra-Gries summary of k = ceil(1/e) counters per
  partition (built batch by batch over Arrow batches), merged by summing.
  Each estimate undercounts by at most T/(k+1) <= e*T, so every customer
  with at least p*T rows is found and none below (p - e)*T is reported.
* Distinct customers per day: HyperLogLog++ (``approx_count_distinct``).
* Quantiles: Spark's ``percentile_approx`` with rank error 1/accuracy.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitseq.functions.sequences import history_length
from pitseq.operators.quality import source_day

QUANTILE_ACCURACY = 10_000
# Sizes of the stored daily sketches: 2^14 registers (0.8 % standard error), and ranks within 0.5 %.
CUSTOMER_SKETCH_BITS, LENGTH_SKETCH_SIZE = 14, 800


def misra_gries_summary(df: DataFrame, key: str, k: int) -> DataFrame:
    """Per partition, at most k (key, count) counters; null keys are not counted."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch[key].dropna().astype("int64").value_counts()
            counters = counters.add(seen, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: counters.index.astype("int64"), "count": counters.values.astype("int64")})

    return df.select(F.col(key).cast("long").alias(key)).mapInPandas(summarise, f"{key} long, count long")


def approx_hot_customers(df: DataFrame, share: float, error: float) -> DataFrame:
    """customer_id, est_share for customers with at least ``share`` of the rows, within ``error``."""
    if not 0 < error < share <= 1:
        raise ValueError("need 0 < error < share <= 1")
    total = df.count()
    k = math.ceil(1 / error)
    merged = misra_gries_summary(df, "customer_id", k).groupBy("customer_id").agg(F.sum("count").alias("est"))
    return merged.where(F.col("est") >= F.lit((share - error) * total)).select(
        "customer_id", (F.col("est") / F.lit(total)).alias("est_share")
    )


def approx_distinct_customers_by_day(frames: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """source, day, est_customers: HyperLogLog++ estimate of distinct customers per day."""
    parts = [
        df.select(source_day(table, df).alias("day"), "customer_id")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers"))
        .select(F.lit(table).alias("source"), "day", "est_customers")
        for table, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _quantile_rows(agg: DataFrame, keys: list[str], qs: list[float], extra: list[str]) -> DataFrame:
    return agg.select(
        *keys,
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
        ),
        *extra,
    ).select(*keys, "q", F.col("value").cast("double").alias("value"), *extra)


def approx_actions_per_customer_quantiles(
    frames: dict[str, DataFrame], qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """source, q, value, max_value: quantiles of rows per known customer, and the exact maximum."""
    parts = []
    for table, df in frames.items():
        per_customer = df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("_n")
        )
        agg = per_customer.agg(
            F.percentile_approx("_n", list(qs), QUANTILE_ACCURACY).alias("_v"), F.max("_n").alias("max_value")
        ).select(F.lit(table).alias("source"), "_v", "max_value")
        parts.append(_quantile_rows(agg, ["source"], list(qs), ["max_value"]))
    return reduce(DataFrame.unionByName, parts)


def approx_history_length_quantiles(examples: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """dt, q, value: quantiles of history length per training day."""
    agg = examples.groupBy("dt").agg(
        F.percentile_approx(history_length("action_types"), list(qs), QUANTILE_ACCURACY).alias("_v")
    )
    return _quantile_rows(agg, ["dt"], list(qs), [])


def daily_summaries(examples: DataFrame) -> DataFrame:
    """dt, examples, customers and lengths: a small mergeable summary of each training day.

    ``customers`` is a HyperLogLog sketch of the known customers, ``lengths`` a
    KLL sketch of the history lengths; each takes a few kilobytes, whatever the
    day's size. Their errors are below 1 % here, and merging doesn't add to them.
    """
    return examples.groupBy("dt").agg(
        F.count(F.lit(1)).alias("examples"),
        F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("customers"),
        F.kll_sketch_agg_bigint(history_length("action_types").cast("bigint"), LENGTH_SKETCH_SIZE).alias("lengths"),
    )


def profile_ranges(summaries: DataFrame, ranges: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Examples, estimated distinct customers and history-length quantiles of each range of days.

    ``ranges`` has first_day and last_day; both count. Only the summaries of
    ``daily_summaries`` are read. Ranges without examples give no row.
    """
    merged = (
        ranges.withColumn("dt", F.explode(F.sequence("first_day", "last_day")))
        .join(summaries, "dt")
        .groupBy("first_day", "last_day")
        .agg(F.sum("examples").alias("examples"), F.hll_union_agg("customers").alias("_c"), F.kll_merge_agg_bigint("lengths").alias("_l"))
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("_l", F.lit(q)).cast("double").alias(f"p{round(100 * q)}") for q in qs]
    customers = F.hll_sketch_estimate("_c").cast("double").alias("est_customers")
    return merged.select("first_day", "last_day", "examples", customers, *quantiles)
