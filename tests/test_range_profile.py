"""Quantiles and distinct customers from daily sketches, against exact figures of planted examples."""

from __future__ import annotations

import bisect
import datetime as dt
import random

from pitseq.operators.sketches import approx_history_length_quantiles, daily_summaries, profile_ranges

DAYS = [dt.date(2025, 6, d) for d in range(1, 6)]


def planted(spark):
    """Made-up examples: cold starts, ties and long histories; every customer is back on later days; the 3rd has none."""
    rng, out = random.Random(8), []
    for day in (d for d in DAYS if d.day != 3):
        for _ in range(1500 * day.day):
            length = rng.choice([0, 0, rng.randint(1, 30), 30])
            out.append((rng.choice([None, rng.randint(1, 4000), 7]), [1] * length + [0] * (30 - length), day))
    return out, spark.createDataFrame(out, "customer_id bigint, action_types array<int>, dt date")


def within(lengths: list[int], value: float, q: float, error: float = 0.01) -> bool:
    """The ranks that ``value`` spans touch q - error .. q + error."""
    lengths = sorted(lengths)
    below, upto = bisect.bisect_left(lengths, value) / len(lengths), bisect.bisect_right(lengths, value) / len(lengths)
    return value in lengths and below <= q + error and upto >= q - error


def test_ranges_from_stored_summaries(spark, scratch):
    rows, examples = planted(spark)
    daily_summaries(examples).write.parquet(f"{scratch}/daily")
    ranges = spark.createDataFrame([(a, b) for a in DAYS for b in DAYS if a <= b], "first_day date, last_day date")
    found = profile_ranges(spark.read.parquet(f"{scratch}/daily"), ranges).collect()
    assert len(found) == 14  # all but the 3rd alone
    for r in found:
        inside = [x for x in rows if r.first_day <= x[2] <= r.last_day]
        customers = len({c for c, _, _ in inside if c is not None})
        assert r.examples == len(inside) and abs(r.est_customers - customers) <= 0.05 * customers
        lengths = [sum(t) for _, t, _ in inside]
        assert all(within(lengths, v, q) for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)))


def test_quantiles_of_each_day(spark):
    rows, examples = planted(spark)
    found = approx_history_length_quantiles(examples).collect()
    assert len(found) == 12
    for r in found:
        assert within([sum(t) for _, t, d in rows if d == r.dt], r.value, r.q)
