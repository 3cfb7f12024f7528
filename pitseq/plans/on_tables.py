"""Every job of the library, run over a tables root with its default parameters.

Each function takes ``(spark, root)``, where ``root`` holds the source
tables (``impressions``, ``item_clicks``, ``add_to_carts``,
``previous_orders``, ``erasure_requests``), and returns a DataFrame. Jobs
that write (daily partitions, snapshots, erasure) write under the session's
work folder (``spark.checkpoint.dir``) and return what they wrote, read back.
The parameters are in ``pitseq.plans.defaults``; the functions of
``pitseq.plans.training``, ``pitseq.plans.jobs`` and ``pitseq.operators``
take them explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitseq.operators import batching, erasure, model, quality, sketches
from pitseq.operators import features as feats
from pitseq.functions.days import as_day, day_range
from pitseq.operators.actions import actions_from
from pitseq.operators.actions import normalize_add_to_carts as normalize_add_to_carts_op
from pitseq.operators.actions import normalize_clicks as normalize_clicks_op
from pitseq.operators.actions import normalize_orders as normalize_orders_op
from pitseq.operators.history import customer_history as _customer_history
from pitseq.operators.history import before_day, history_without_repeats, rank_recent_actions
from pitseq.operators.impressions import explode_impressions as _explode
from pitseq.operators.impressions import filter_impression_days
from pitseq.operators.impressions import impressions_for_date as _for_date
from pitseq.plans import defaults as P
from pitseq.plans import compact, daily_runs, jobs, labels, shown_time
from pitseq.plans import training as tr
from pitseq.session import work_path
from pitseq.sources.sinks import read_days
from pitseq.sources.tables import read_erasure_requests, read_sources, read_table


def _src(spark: SparkSession, root: str):
    return read_sources(spark, root)


def _earlier_actions(spark: SparkSession, root: str, lookback_days: int | None = None) -> DataFrame:
    """Actions filed before the process day, bounded in the scans themselves."""
    day = as_day(P.DAY)
    return actions_from(_src(spark, root), None if lookback_days is None else day - dt.timedelta(days=lookback_days), day)


# --- Actions, candidates, histories -------------------------------------------------


def unified_action_log(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, add-to-carts and orders as one typed log with a parsed day."""
    return actions_from(_src(spark, root))


def explode_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Every shown item of every ranking, with ranking id, position and day."""
    return _explode(_src(spark, root).impressions)


def impressions_for_date(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of the process day: one row per shown item."""
    return _for_date(_src(spark, root).impressions, P.DAY)


def ranked_recent_actions(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's latest N actions before the day, numbered newest first."""
    ranked = rank_recent_actions(_earlier_actions(spark, root), P.DAY, P.N)
    return ranked.select("customer_id", "item_id", "action_type", "action_time", "day", F.col("rank").cast("int"))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Latest N actions before the day as two aligned zero-padded sequences."""
    return _customer_history(_earlier_actions(spark, root), P.DAY, P.N)


def customer_history_salted(spark: SparkSession, root: str) -> DataFrame:
    """The same histories, computed through S salt buckets per customer."""
    return _customer_history(_earlier_actions(spark, root), P.DAY, P.N, salt_buckets=P.SALT_BUCKETS)


def customer_history_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Histories restricted to the lookback window [D - L, D)."""
    return _customer_history(_earlier_actions(spark, root, P.LOOKBACK_DAYS), P.DAY, P.N, lookback_days=P.LOOKBACK_DAYS)


# --- Training sets -------------------------------------------------------------------


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """One labelled example per item shown on the day, with the customer's history."""
    return tr.training_set(_src(spark, root), P.DAY, P.N)


def training_set_salted(spark: SparkSession, root: str) -> DataFrame:
    """The training set built with salted histories; equal to the unsalted one."""
    return tr.training_set(_src(spark, root), P.DAY, P.N, salt_buckets=P.SALT_BUCKETS)


def training_set_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The training set with ranking_id and list position kept."""
    return tr.training_set(_src(spark, root), P.DAY, P.N, keyed=True)


def training_set_lookback(spark: SparkSession, root: str) -> DataFrame:
    """The training set with histories bounded to the lookback window."""
    return tr.training_set(_src(spark, root), P.DAY, P.N, lookback_days=P.LOOKBACK_DAYS)


def attach_history_tuned(spark: SparkSession, root: str) -> DataFrame:
    """The training set joined with the co-partitioned strategy."""
    return tr.training_set(_src(spark, root), P.DAY, P.N, strategy="co-partitioned")


def attach_history_broadcast(spark: SparkSession, root: str) -> DataFrame:
    """The training set joined with the (size-checked) broadcast strategy."""
    return tr.training_set(_src(spark, root), P.DAY, P.N, strategy="broadcast")


def training_set_with_features(spark: SparkSession, root: str) -> DataFrame:
    """The training set plus time since last click and the 30-day order count."""
    return tr.training_set_with_features(_src(spark, root), P.DAY, P.N, P.ORDER_WINDOW_DAYS)


def training_set_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Training examples for 14 days, each with its own cutoff."""
    return tr.training_set_backfill(_src(spark, root), P.FIRST_DAY, P.LAST_DAY, P.N)


def training_set_backfill_lookback(spark: SparkSession, root: str) -> DataFrame:
    """The 14-day backfill with histories bounded to the lookback window of each day."""
    return tr.training_set_backfill(_src(spark, root), P.FIRST_DAY, P.LAST_DAY, P.N, lookback_days=P.LOOKBACK_DAYS)


def training_set_backfill_with_features(spark: SparkSession, root: str) -> DataFrame:
    """The 14-day backfill plus features, each as of its own day."""
    return tr.training_set_backfill_with_features(
        _src(spark, root), P.FIRST_DAY, P.LAST_DAY, P.N, P.ORDER_WINDOW_DAYS
    )


def training_set_multi_window_features(spark: SparkSession, root: str) -> DataFrame:
    """The 14-day backfill plus the customer's click, cart and order counts over 7, 30 and 90 days."""
    return tr.training_set_multi_window_features(_src(spark, root), P.FIRST_DAY, P.LAST_DAY, P.N, P.COUNT_WINDOWS)


def training_set_item_features(spark: SparkSession, root: str) -> DataFrame:
    """The 14-day backfill plus how often the shown item was clicked, carted and ordered in the 30 days before."""
    return tr.training_set_item_features(_src(spark, root), P.FIRST_DAY, P.LAST_DAY, P.N, P.ORDER_WINDOW_DAYS)


def training_set_at_shown_time(spark: SparkSession, root: str) -> DataFrame:
    """Examples whose histories end at the instant the ranking was shown."""
    rankings = read_table(spark, root, "timed_impressions")
    return shown_time.training_set_at_shown_time(rankings, actions_from(_src(spark, root)), P.FIRST_DAY, P.LAST_DAY, P.N)


def shown_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Per ranking, time since the last click and recent orders at the instant it was shown."""
    rankings, sources = read_table(spark, root, "timed_impressions"), _src(spark, root)
    return shown_time.shown_time_features(
        rankings, sources.item_clicks, sources.previous_orders, P.FIRST_DAY, P.LAST_DAY, P.ORDER_WINDOW_DAYS
    )


def training_labels_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every shown item with whether the customer clicked, carted or ordered it in the week after."""
    rankings = read_table(spark, root, "timed_impressions")
    return labels.labels_from_logs(rankings, _src(spark, root), P.LABELLED_FROM, P.LABELLED_TO, P.LABEL_DAYS)


def negative_sampled_training_days(spark: SparkSession, root: str) -> DataFrame:
    """The 14-day backfill with all ordered items and a weighted tenth of the others."""
    return labels.negative_sampled_training_days(_src(spark, root), P.FIRST_DAY, P.LAST_DAY, P.N, P.SEED, P.KEEP_ONE_IN)


def training_day_lineage(spark: SparkSession, root: str) -> DataFrame:
    """The source days that feed the histories of each training day."""
    return tr.training_day_lineage(_src(spark, root), P.FIRST_DAY, P.LAST_DAY, P.N)


def history_dedup_view(spark: SparkSession, root: str) -> DataFrame:
    """Histories with repeated actions counted once, and how much of each plain history repeats."""
    return history_without_repeats(actions_from(_src(spark, root), before=as_day(P.DEDUP_DAY)), P.DEDUP_DAY, P.N)


# --- Features --------------------------------------------------------------------------


def action_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time since the same customer's previous action, for every action."""
    return feats.action_gaps(actions_from(_src(spark, root)))


def time_since_last_click(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, time from the last click before the day to its start."""
    return feats.time_since_last_click(_earlier_actions(spark, root), P.DAY)


def rolling_order_count(spark: SparkSession, root: str) -> DataFrame:
    """Per order row, the customer's orders in the preceding 30 days, that day included."""
    return feats.rolling_order_count(_src(spark, root).previous_orders, P.ORDER_WINDOW_DAYS)


def order_count_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, orders in the 30 days before the day, the day left out."""
    return feats.order_count_as_of(_src(spark, root).previous_orders, P.DAY, P.ORDER_WINDOW_DAYS)


# --- Reports over training days -------------------------------------------------------


def _backfill(spark: SparkSession, root: str, n: int = P.N) -> DataFrame:
    return tr.training_set_backfill(_src(spark, root), P.FIRST_DAY, P.LAST_DAY, n)


def history_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per training day, how many examples have each history length."""
    return quality.history_length_distribution(_backfill(spark, root))


def history_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per training day, history entries of each action type."""
    return quality.history_type_mix(_backfill(spark, root))


def training_day_drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    """How far each training day's labels and histories are from those of the days before it."""
    return quality.training_day_drift(_backfill(spark, root), P.DRIFT_LIMIT)


def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per training day: rows, labels, cold starts and history-length range; stored beside them for alerting."""
    out = _written_backfill(spark, root, P.N)
    profile = read_days(spark, f"{out}/{jobs.QUALITY}")
    return profile.select("dt", *[c for c in profile.columns if c != "dt"])


def approx_history_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of history length per training day."""
    return sketches.approx_history_length_quantiles(_backfill(spark, root))


def approx_training_range_profile(spark: SparkSession, root: str) -> DataFrame:
    """Customers and history lengths of every range within the training span, from one stored summary per day."""
    path = f"{work_path(spark, 'summaries')}/daily"
    sketches.daily_summaries(_backfill(spark, root)).write.parquet(path)
    days = day_range(P.FIRST_DAY, P.LAST_DAY)
    ranges = spark.createDataFrame([(a, b) for a in days for b in days if a <= b], "first_day date, last_day date")
    return sketches.profile_ranges(spark.read.parquet(path), ranges)


def history_truncation_report(spark: SparkSession, root: str) -> DataFrame:
    """How many customers have histories as of the day, and how many are cut at N."""
    return quality.history_truncation_report(_earlier_actions(spark, root), P.DAY, P.N)


# --- Source checks ----------------------------------------------------------------------


def hot_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding at least 1% of a source's rows."""
    return quality.hot_customers(_src(spark, root).by_name(), P.HOT_SHARE)


def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the declared schema: nulls in non-null columns and unreadable days."""
    return quality.contract_violations(_src(spark, root).by_name())


def partition_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Rows and latest event time per source and day of the training span."""
    return quality.partition_readiness(_src(spark, root).by_name(), P.FIRST_DAY, P.LAST_DAY, P.MIN_ROWS)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Click and cart rows filed on another day than their event time."""
    return quality.late_arrival_report(_src(spark, root).by_name())


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split each source into usable rows and quarantined rows; returns the counts."""
    return jobs.quarantine_job(spark, _src(spark, root), work_path(spark, "quarantine"))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source, rows that exactly repeat another row."""
    return quality.duplicate_rows_report(_src(spark, root).by_name())


def erasure_scope(spark: SparkSession, root: str) -> DataFrame:
    """For each erasure request, the rows of each source holding that customer."""
    return quality.erasure_scope(read_erasure_requests(spark, root), _src(spark, root).by_name())


def approx_hot_customers(spark: SparkSession, root: str) -> DataFrame:
    """Heavy click customers from one bounded-memory pass (Misra-Gries)."""
    return sketches.approx_hot_customers(_src(spark, root).item_clicks, P.HOT_SHARE, P.HOT_ERROR)


def approx_distinct_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per source and day."""
    return sketches.approx_distinct_customers_by_day(_src(spark, root).by_name())


def approx_actions_per_customer_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of rows per customer in each action source."""
    frames = {k: v for k, v in _src(spark, root).by_name().items() if k != "impressions"}
    return sketches.approx_actions_per_customer_quantiles(frames)


# --- Jobs that write -----------------------------------------------------------------------


def daily_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the day's examples and replace the output partition dt=D; returns it read back."""
    return jobs.daily_training_job(spark, root, work_path(spark, "daily"), P.DAY, P.N, P.SALT_BUCKETS)


def gated_daily_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The daily job, run only once the previous day's clicks and carts have arrived."""
    out, _ = jobs.gated_daily_training_job(spark, _src(spark, root), work_path(spark, "gated"), P.DAY, P.N, 1)
    return out


def _written_backfill(spark: SparkSession, root: str, n: int) -> str:
    out = work_path(spark, f"backfill-n{n}")
    jobs.backfill_training_job(spark, _src(spark, root), out, P.FIRST_DAY, P.LAST_DAY, n)
    return out


def backfill_training_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the 14 training days resumably; returns them read back."""
    out = work_path(spark, "backfill")
    sources = _src(spark, root)
    jobs.backfill_training_job(spark, sources, out, P.FIRST_DAY, P.LAST_DAY, P.N, stop_after_chunks=1)
    return jobs.backfill_training_job(spark, sources, out, P.FIRST_DAY, P.LAST_DAY, P.N)


def compact_training_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Write training days with each history stored once a day; returns the histories."""
    out = work_path(spark, "compact")
    name = out.rsplit("/", 1)[1].replace("-", "_")
    written = compact.compact_training_days(spark, _src(spark, root), name, out, P.FIRST_DAY, P.LAST_DAY, P.N)
    return written.select("dt", "customer_id", "actions", "action_types", "examples")


def scan_training_days(spark: SparkSession, root: str) -> DataFrame:
    """Read back a week of written training days (partition-pruned)."""
    out = _written_backfill(spark, root, P.N)
    return read_days(spark, out, "2025-08-20", "2025-08-26")


def output_invariant_check(spark: SparkSession, root: str) -> DataFrame:
    """Validate the written training days: lengths, padding, pairing and type codes."""
    out = _written_backfill(spark, root, P.SHORT_N)
    return quality.output_invariant_check(read_days(spark, out), P.SHORT_N)


def history_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Write each day's customer histories as a dated table; returns it read back."""
    return jobs.history_snapshot_job(spark, _src(spark, root), work_path(spark, "snapshots"), P.FIRST_DAY, P.LAST_DAY, P.N)


def incremental_history_update(spark: SparkSession, root: str) -> DataFrame:
    """Histories rolled forward day by day from stored state, with one stop and restart."""
    out = work_path(spark, "rolling-history")
    sources = _src(spark, root)
    jobs.incremental_history_job(spark, sources, out, P.FIRST_DAY, P.LAST_DAY, P.N, stop_after_days=3)
    return jobs.incremental_history_job(spark, sources, out, P.FIRST_DAY, P.LAST_DAY, P.N)


def incremental_training_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Training days from rolling history states, with one stop and restart."""
    out = work_path(spark, "rolling-training")
    sources = _src(spark, root)
    jobs.incremental_training_job(spark, sources, out, P.FIRST_DAY, P.LAST_DAY, P.N, stop_after_days=3)
    return jobs.incremental_training_job(spark, sources, out, P.FIRST_DAY, P.LAST_DAY, P.N)


def rolling_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """One daily run after another, each from the histories that the run before it stored."""
    out, sources = work_path(spark, "daily-runs"), _src(spark, root)
    for day in day_range(P.FIRST_DAY, P.LAST_DAY):
        daily_runs.rolling_daily_run(spark, sources, out, day, P.N)
    return read_days(spark, out, P.FIRST_DAY, P.LAST_DAY)


def daily_runs_with_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Daily runs with all erasure requests carried out before the last of them."""
    out, landed = work_path(spark, "daily-runs"), work_path(spark, "landed")
    sources = jobs.land_sources(spark, root, landed)
    *days, last = day_range(P.FIRST_DAY, P.LAST_DAY)
    for day in days:
        daily_runs.rolling_daily_run(spark, sources, out, day, P.N)
    erasure.erase_everywhere(spark, landed, out, read_erasure_requests(spark, root))
    daily_runs.rolling_daily_run(spark, read_sources(spark, landed), out, last, P.N)
    return read_days(spark, out, P.FIRST_DAY, P.LAST_DAY)


def shuffle_batches(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable shuffle of each training day into shards and batches."""
    arrange = lambda candidates: batching.shuffle_batches(candidates, P.SEED, P.SHARDS, P.BATCH_SIZE).drop("order_in_day")
    return tr.training_set_backfill(_src(spark, root), P.FIRST_DAY, P.LAST_DAY, P.N, keyed=True, arrange=arrange)


def loader_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Write shuffled days as (dt, shard) folders in batch order; returns them read back."""
    out = work_path(spark, "shards")
    written = jobs.loader_shards_job(
        spark, _src(spark, root), out, P.FIRST_DAY, P.LAST_DAY, P.N, P.SEED, P.SHARDS, P.BATCH_SIZE
    )
    cols = ["customer_id", "item_id", "is_order", "actions", "action_types", "ranking_id", "position"]
    return written.select(*cols, "dt", F.col("shard").cast("int"), F.col("batch").cast("int"))


# --- Erasure ------------------------------------------------------------------------------


def erase_customers(spark: SparkSession, root: str) -> DataFrame:
    """Erase every requested customer from written training days (N = 20)."""
    out = _written_backfill(spark, root, P.SHORT_N)
    ids = read_erasure_requests(spark, root).select("customer_id")
    return erasure.erase_from_partitioned(spark, out, ids, "dt")


def _erase_sources(spark: SparkSession, root: str, landed: str) -> DataFrame:
    jobs.land_sources(spark, root, landed)
    requests = read_erasure_requests(spark, root)
    return erasure.erase_from_sources(spark, landed, requests)


def erase_customers_from_sources(spark: SparkSession, root: str) -> DataFrame:
    """Erase every requested customer from a day-partitioned copy of the four sources."""
    return _erase_sources(spark, root, work_path(spark, "landed"))


def erasure_audit(spark: SparkSession, root: str) -> DataFrame:
    """After erasing sources and training days, count what is left of each requested customer."""
    landed = work_path(spark, "landed")
    _erase_sources(spark, root, landed)
    out = _written_backfill(spark, root, P.SHORT_N)
    requests = read_erasure_requests(spark, root)
    erasure.erase_from_partitioned(spark, out, requests.select("customer_id"), "dt")
    return erasure.erasure_audit(requests, read_sources(spark, landed).by_name(), read_days(spark, out))


# --- Model -----------------------------------------------------------------------------------


def order_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on the first ten training days, score the last four; metrics per held-out day."""
    return model.order_propensity(_src(spark, root), P.FIRST_DAY, "2025-08-27", "2025-08-31", P.N)


# --- Single operators over the tables --------------------------------------------------


def scan_previous_orders(spark: SparkSession, root: str) -> DataFrame:
    """The orders table read with its declared schema (three columns)."""
    return _src(spark, root).previous_orders


def normalize_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks as typed actions (type 1)."""
    return normalize_clicks_op(_src(spark, root).item_clicks)


def normalize_add_to_carts(spark: SparkSession, root: str) -> DataFrame:
    """Add-to-carts as typed actions (type 2); the size variant is dropped."""
    return normalize_add_to_carts_op(_src(spark, root).add_to_carts)


def normalize_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders as typed actions (type 3) at midnight UTC of their date."""
    return normalize_orders_op(_src(spark, root).previous_orders)


def point_in_time_filter(spark: SparkSession, root: str) -> DataFrame:
    """Actions of known customers whose day is before the process day."""
    return before_day(_earlier_actions(spark, root), P.DAY)


def lookback_filter(spark: SparkSession, root: str) -> DataFrame:
    """Actions of known customers whose day lies in [D - L, D)."""
    return before_day(_earlier_actions(spark, root, P.LOOKBACK_DAYS), P.DAY, P.LOOKBACK_DAYS)


def filter_impression_day(spark: SparkSession, root: str) -> DataFrame:
    """Rankings filed under the process day (prefixed or bare dt), unexploded."""
    return filter_impression_days(_src(spark, root).impressions, [as_day(P.DAY)])


def salted_top_n(spark: SparkSession, root: str) -> DataFrame:
    """Long-form histories through S salt buckets; equal to the unsalted ranking."""
    ranked = rank_recent_actions(_earlier_actions(spark, root), P.DAY, P.N, salt_buckets=P.SALT_BUCKETS)
    return ranked.select("customer_id", "item_id", "action_type", "action_time", "day", F.col("rank").cast("int"))


def impressions_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per impression day: ranking and item volumes, list faults and label counts."""
    return quality.impressions_profile(_src(spark, root).impressions)


def shown_order_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how near the top the shown rankings had the ordered items."""
    return quality.shown_order_quality(_src(spark, root).impressions)
