"""Histories of a run of days stay unpadded until the last step and equal those ranked day by day."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pitseq.operators.backfill import backfill_ranked, backfill_sequences
from pitseq.operators.history import pack_sequences


@pytest.mark.parametrize("lookback_days", [None, 3])
def test_each_day_takes_its_newest_actions_without_padding(spark, lookback_days):
    rng, start = random.Random(1), dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(300):
        day = rng.randrange(10)
        time = None if rng.random() < 0.1 else start + dt.timedelta(days=day, hours=rng.randrange(3))
        rows.append((rng.choice([1, 2, 3, None]), rng.choice([0, 5, 6, None]), rng.randint(1, 3), time, (start + dt.timedelta(days=day)).date()))
    rows.append((9, 7, 1, start, start.date()))
    actions = spark.createDataFrame(rows, "customer_id bigint, item_id bigint, action_type int, action_time timestamp, day date")
    span = "2025-08-04", "2025-08-08", 20, lookback_days
    ranked = pack_sequences(backfill_ranked(actions, *span), ["customer_id", "dt"], None)
    found = backfill_sequences(actions, *span).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, ranked.collect()))
    assert {len(r.actions) for r in found if r.customer_id == 9} <= {1} and max(len(r.actions) for r in found) == 20
