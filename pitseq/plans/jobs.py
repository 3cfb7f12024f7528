"""Jobs that read sources and write day-partitioned output.

* ``daily_training_job``: day D's examples replace ``<out>/dt=D``.
* ``backfill_training_job``: a range of days, in chunks, resumable via the manifest.
* ``history_snapshot_job``: each day's customer histories as a dated table.
* ``incremental_history_job``: histories rolled forward one day at a time from the
  previous day's stored state plus that day's actions.
* ``incremental_training_job``: the same rolling state, joined to each day's candidates.
* ``gated_daily_training_job``: the daily job, run only when the inputs have arrived.
* ``loader_shards_job``: shuffled days written as (dt, shard) folders in batch order.
* ``quarantine_job``: valid rows and quarantined rows (with a reason) written apart.
* ``land_sources``: raw tables copied into day-partitioned Parquet tables.

Parameters are validated before anything is read.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitseq import schemas
from pitseq.functions.days import as_day, day_range, day_texts, positive
from pitseq.operators.actions import actions_from
from pitseq.operators.backfill import backfill_sequences
from pitseq.operators.batching import shuffle_batches
from pitseq.operators.history import (
    history_state,
    merge_states,
    pad_sequences,
    rank_recent_actions,
    state_to_sequences,
    top_n,
)
from pitseq.operators.impressions import impressions_for_date, impressions_for_days
from pitseq.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, attach_history, broadcast_if_small
from pitseq.operators.quality import observe_profile, quarantine_reason, source_day, union_all
from pitseq.plans.training import training_set, training_set_backfill
from pitseq.sources.sinks import (
    STATE,
    by_day,
    day_path,
    finish_run,
    finished_days,
    new_run_id,
    read_days,
    record_days,
    write_day,
    write_days,
)
from pitseq.sources.tables import Sources, read_sources


# Folder under an output root for the profiles of its days.
QUALITY = "_quality"


def consecutive(days: list[_dt.date], size: int) -> list[list[_dt.date]]:
    """Split days into runs of consecutive days of at most ``size`` days."""
    out: list[list[_dt.date]] = []
    for d in days:
        if out and (d - out[-1][-1]).days == 1 and len(out[-1]) < size:
            out[-1].append(d)
        else:
            out.append([d])
    return out


def daily_training_job(
    spark: SparkSession,
    sources: Sources | str,
    out_root: str,
    day: str,
    n: int = 1000,
    salt_buckets: int = 10,
) -> DataFrame:
    """Build day D's training set and replace ``<out_root>/dt=D``; returns the written rows.

    ``sources`` is a tables root (read with the declared schemas) or a
    ``Sources`` bundle. D, N and S are checked before anything is read.
    """
    d = as_day(day)
    positive(n, "n")
    positive(salt_buckets, "salt_buckets")
    if isinstance(sources, str):
        sources = read_sources(spark, sources, d, d)
    write_day(training_set(sources, d, n, salt_buckets=salt_buckets), out_root, d)
    return spark.read.parquet(day_path(out_root, d))


def backfill_training_job(
    spark: SparkSession,
    sources: Sources,
    out_root: str,
    first: str,
    last: str,
    n: int = 1000,
    chunk_days: int = 7,
    stop_after_chunks: int | None = None,
) -> DataFrame:
    """Write every day of [first, last] under ``<out_root>/dt=D``, skipping days already finished.

    Days are built in chunks of consecutive unfinished days; each chunk is
    one backfill plan and one write, then recorded in the manifest. A stop
    between chunks loses nothing: the same call continues with the rest. After
    a finished run, a new call builds all days anew. Each day's quality profile,
    taken while it is written, is stored under ``<out_root>/_quality``.
    ``stop_after_chunks`` ends the run early (to exercise a restart).
    """
    days = day_range(first, last)
    positive(n, "n")
    params = f"n={n} {days[0]}..{days[-1]}"
    done = finished_days(spark, out_root, "training", params)
    todo = [d for d in days if d not in done]
    run_id = new_run_id()
    for i, chunk in enumerate(consecutive(todo, chunk_days)):
        if stop_after_chunks is not None and i >= stop_after_chunks:
            return read_days(spark, out_root, days[0], days[-1])
        shown = impressions_for_days(sources.impressions, chunk).select("dt").distinct().collect()
        present = {r["dt"] for r in shown}
        examples = training_set_backfill(sources, chunk[0], chunk[-1], n, strategy="ordered", place=by_day)
        examples, profile = observe_profile(examples, chunk)
        write_days(examples, out_root, chunk, present)
        write_days(profile(), f"{out_root.rstrip('/')}/{QUALITY}", chunk, present)
        record_days(spark, out_root, "training", params, chunk, run_id)
    finish_run(spark, out_root, "training", params, run_id)
    return read_days(spark, out_root, days[0], days[-1])


def history_snapshot_job(
    spark: SparkSession, sources: Sources, out_root: str, first: str, last: str, n: int = 1000
) -> DataFrame:
    """Write each day's customer histories under ``<out_root>/dt=D``; returns them read back."""
    days = day_range(first, last)
    actions = actions_from(sources, before=days[-1])
    histories = by_day(backfill_sequences(actions, days[0], days[-1], n))
    first_day = actions.where(F.col("customer_id").isNotNull()).agg(F.min("day")).collect()[0][0]
    present = {d for d in days if first_day is not None and first_day < d}
    write_days(pad_sequences(histories, n), out_root, days, present)
    return read_days(spark, out_root, days[0], days[-1])


def roll_state(state: DataFrame | None, day_actions: DataFrame, n: int, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The history state after a day: the state before it merged with that day's actions.

    Only customers with actions on that day are merged; the others' histories
    pass as they are, and stay where they are if those customers are few enough
    to be broadcast.
    """
    added = history_state(top_n(day_actions, ["customer_id"], n), ["customer_id"])
    if state is None:
        return added
    active, few = broadcast_if_small(day_actions.select("customer_id").distinct(), max_broadcast_rows)
    before = state.join(active, "customer_id", "left_semi") if few else state
    merged = before.join(added.withColumnRenamed("state", "_added"), "customer_id", "full").select(
        "customer_id", F.when(F.col("_added").isNull(), F.col("state")).otherwise(merge_states("state", "_added", n)).alias("state")
    )
    return state.join(active, "customer_id", "left_anti").unionByName(merged) if few else merged


def state_root(root: str, job: str, n: int) -> str:
    """Where ``job`` keeps the histories of length ``n`` that it rolls forward; no other job or length writes there."""
    return f"{root.rstrip('/')}/{STATE}/{job}-n{n}"


def state_path(root: str, job: str, n: int, d: _dt.date) -> str:
    return f"{state_root(root, job, n)}/dt={d.isoformat()}"


def _rolling_states(
    spark: SparkSession,
    sources: Sources,
    root: str,
    days: list[_dt.date],
    n: int,
    job: str,
    on_day=None,
    stop_after_days: int | None = None,
) -> None:
    """Store the history state of each day, from the previous day's state plus that day's actions.

    The state of the first day is built from all earlier actions. Each state
    holds every customer, since a later range may show others, and is written (which cuts the lineage) before it is used for the next day;
    a restart continues after the last day recorded as finished.
    """
    params = f"n={n} {days[0]}..{days[-1]}"
    done = finished_days(spark, root, job, params)
    run_id = new_run_id()
    state: DataFrame | None = None
    steps = 0
    for i, d in enumerate(days):
        if d in done:
            continue
        if stop_after_days is not None and steps >= stop_after_days:
            return
        prev = days[i - 1] if i > 0 else None
        if prev is not None and prev in done:
            state = spark.read.parquet(state_path(root, job, n, prev))
            day_actions = actions_from(sources, since=prev, before=d).where(F.col("customer_id").isNotNull()).drop("day")
            new_state = roll_state(state, day_actions, n)
        else:
            ranked = rank_recent_actions(actions_from(sources, before=d), d, n)
            new_state = history_state(ranked, ["customer_id"])
        new_state.write.mode("overwrite").parquet(state_path(root, job, n, d))
        if on_day is not None:
            on_day(d, spark.read.parquet(state_path(root, job, n, d)))
        record_days(spark, root, job, params, [d], run_id)
        done = done | {d}
        steps += 1
    finish_run(spark, root, job, params, run_id)


def incremental_history_job(
    spark: SparkSession,
    sources: Sources,
    root: str,
    first: str,
    last: str,
    n: int = 1000,
    stop_after_days: int | None = None,
) -> DataFrame:
    """Roll histories forward over [first, last]; returns customer_id, actions, action_types, dt."""
    days = day_range(first, last)
    positive(n, "n")
    _rolling_states(spark, sources, root, days, n, "history", stop_after_days=stop_after_days)
    states = spark.read.parquet(state_root(root, "history", n)).where(F.col("dt").between(days[0], days[-1]))
    return state_to_sequences(states, ["customer_id", "dt"], n).select("customer_id", "actions", "action_types", "dt")


def incremental_training_job(
    spark: SparkSession,
    sources: Sources,
    out_root: str,
    first: str,
    last: str,
    n: int = 1000,
    stop_after_days: int | None = None,
) -> DataFrame:
    """Training days built from rolling history states; each day replaces ``<out_root>/dt=D``."""
    days = day_range(first, last)
    positive(n, "n")

    def write_examples(d: _dt.date, state: DataFrame) -> None:
        candidates = impressions_for_date(sources.impressions, d)
        history = state_to_sequences(state, ["customer_id"])
        write_day(attach_history(candidates, history, n), out_root, d)

    _rolling_states(spark, sources, out_root, days, n, "training-incremental", write_examples, stop_after_days)
    return read_days(spark, out_root, days[0], days[-1])


@dataclass(frozen=True)
class Readiness:
    ready: bool
    short: dict[str, int]


def check_readiness(sources: Sources, day: str, min_rows: int) -> Readiness:
    """Clicks and carts need ``min_rows`` rows on D - 1, impressions at least one row on D."""
    d = as_day(day)
    prev = d - _dt.timedelta(days=1)
    needed_day = {"item_clicks": prev, "add_to_carts": prev, "impressions": d}
    counts = {t: sources.by_name()[t].where(F.col("dt").isin(day_texts(x))).count() for t, x in needed_day.items()}
    need = {"item_clicks": min_rows, "add_to_carts": min_rows, "impressions": 1}
    short = {k: v for k, v in counts.items() if v < need[k]}
    return Readiness(not short, short)


def gated_daily_training_job(
    spark: SparkSession, sources: Sources, out_root: str, day: str, n: int = 1000, min_rows: int = 1
) -> tuple[DataFrame, Readiness]:
    """Run the daily job only when the sources are ready.

    Otherwise no examples are written, only which sources are short, with
    their rows so far, under ``<out_root>/_held/dt=D``.
    """
    d = as_day(day)
    positive(n, "n")
    readiness = check_readiness(sources, d.isoformat(), min_rows)
    if not readiness.ready:
        short = spark.createDataFrame(list(readiness.short.items()), "source string, rows bigint")
        short.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/_held/dt={d.isoformat()}")
        return spark.createDataFrame([], schemas.TRAINING_EXAMPLE), readiness
    write_day(training_set(sources, d, n), out_root, d)
    return spark.read.parquet(day_path(out_root, d)), readiness


def loader_shards_job(
    spark: SparkSession,
    sources: Sources,
    out_root: str,
    first: str,
    last: str,
    n: int,
    seed: int,
    shards: int,
    batch_size: int,
) -> DataFrame:
    """Write ``<out_root>/dt=D/shard=K/`` folders, whose files in name order hold the batches in order; returns them read back."""
    days = day_range(first, last)
    arrange = lambda candidates: shuffle_batches(candidates, seed, shards, batch_size)
    order = ["dt", "shard", "order_in_day"]
    place = lambda examples: examples.repartitionByRange(*order).sortWithinPartitions(*order).drop("order_in_day")
    ordered = training_set_backfill(sources, days[0], days[-1], n, keyed=True, arrange=arrange, place=place)
    shown = impressions_for_days(sources.impressions, days).select("dt").distinct().collect()
    write_days(ordered, out_root, days, {r["dt"] for r in shown}, partition_by=("shard",))
    return read_days(spark, out_root, days[0], days[-1])


def quarantine_job(spark: SparkSession, sources: Sources, out_root: str) -> DataFrame:
    """Write ``<out>/valid/<table>`` unchanged and ``<out>/quarantine/<table>`` with a reason column."""
    parts = []
    for table, df in sources.by_name().items():
        reason = quarantine_reason(table)
        df.where(reason.isNull()).write.mode("overwrite").parquet(f"{out_root}/valid/{table}")
        df.where(reason.isNotNull()).withColumn("reason", reason).write.mode("overwrite").parquet(
            f"{out_root}/quarantine/{table}"
        )
        parts.append(
            spark.createDataFrame(
                [
                    (
                        table,
                        spark.read.parquet(f"{out_root}/valid/{table}").count(),
                        spark.read.parquet(f"{out_root}/quarantine/{table}").count(),
                    )
                ],
                "source string, valid_rows bigint, quarantined_rows bigint",
            )
        )
    return union_all(parts)


def land_sources(spark: SparkSession, tables_root: str, out_root: str) -> Sources:
    """Copy the four sources into ``<out_root>/<table>/day=D/`` Parquet tables; returns them.

    The rows of a day are brought together first, or every task would add a small file to every day.
    """
    sources = read_sources(spark, tables_root)
    for table, df in sources.by_name().items():
        df.withColumn("day", source_day(table, df)).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(
            f"{out_root}/{table}"
        )
    return read_sources(spark, out_root)


