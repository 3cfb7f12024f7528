"""The order model: its features, and scoring in a session that has done other work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from pitseq.operators.model import FEATURES, order_propensity, sequence_features
from scenario import make_sources, ts


def test_scores_held_out_days_after_metrics_were_observed(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    clicks = [("2025-06-20", c, 100 + c, ts("2025-06-20", 9)) for c in range(8)]
    days = ["2025-06-22", "2025-06-23", "2025-06-24"]
    # Customers order what they have clicked.
    impressions = [(d, None, c, [(100 + c, True), (500, False)]) for d in days for c in range(8)]
    found = order_propensity(make_sources(spark, clicks, impressions=impressions), days[0], days[2], days[2], 5).collect()
    assert [(r.dt, r.rows, r.orders, r.auc) for r in found] == [(dt.date(2025, 6, 24), 16, 8, 1.0)]
    assert 0 < found[0].log_loss < 0.5


def test_features_do_not_depend_on_padding(spark):
    schema = "item_id bigint, actions array<bigint>, action_types array<int>, since_click_us bigint, order_count bigint"
    seen, kinds = [7, None, 8, 7], [1, 2, 3, 3]
    short = [(item, seen, kinds, 43_200_000_000, 2) for item in (7, 8, 0, None)] + [(7, [], [], None, 0)]
    padded = [(item, a + [0] * (6 - len(a)), t + [0] * (6 - len(t)), s, o) for item, a, t, s, o in short]
    counts = (4.0, 1.0, 1.0, 2.0)
    expected = [
        (*counts, 1.0, 0.0, 1.0, 1.0, 0.5, 2.0),
        (*counts, 0.0, 0.0, 1.0, 1 - 2 / 6, 0.5, 2.0),
        (*counts, 0.0, 0.0, 0.0, 0.0, 0.5, 2.0),
        (*counts, 0.0, 0.0, 0.0, 0.0, 0.5, 2.0),
        (0.0,) * 8 + (400.0, 0.0),
    ]
    for rows in (short, padded):
        found = sequence_features(spark.createDataFrame(rows, schema).coalesce(1), 6).select(*FEATURES).collect()
        assert [tuple(r) for r in found] == expected
