"""Data-quality checks and monitoring reports over sources and training output.

All of them are single aggregation passes (partial aggregation on the map
side, so a hot customer or a large group of copies collapses before the
shuffle). Results are small tables keyed by source, day or column.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitseq import schemas
from pitseq.functions.days import as_day, day_range, day_text_between, parse_day, positive, utc_date
from pitseq.functions.sequences import equals, history_length
from pitseq.operators.history import before_day
from pitseq.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, restrict_to_keys

ACTION_TABLES = ("item_clicks", "add_to_carts", "previous_orders")
ALL_TABLES = ("item_clicks", "add_to_carts", "previous_orders", "impressions")

# Event-time column of each timed source.
EVENT_TIME = {"item_clicks": "click_time", "add_to_carts": "occurred_at"}
# Item column of each action source.
ITEM_COLUMN = {"item_clicks": "item_id", "add_to_carts": "config_id", "previous_orders": "config_id"}


def source_day(table: str, df: DataFrame) -> Column:
    """The day of a source row: parsed ``dt``, or ``order_date`` for orders."""
    return F.col("order_date") if table == "previous_orders" else parse_day("dt")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --- Training output reports -------------------------------------------------------


def history_length_distribution(examples: DataFrame) -> DataFrame:
    """dt, history_length, examples: how many examples carry each history length per day."""
    return (
        examples.groupBy("dt", history_length("action_types").alias("history_length"))
        .agg(F.count(F.lit(1)).alias("examples"))
    )


def history_type_mix(examples: DataFrame) -> DataFrame:
    """dt, action_type, entries: history entries of each type (1, 2, 3) per day, zeros included."""
    counts = [F.sum(F.size(F.filter("action_types", equals(c)))).alias(f"t{c}") for c in (1, 2, 3)]
    per_day = examples.groupBy("dt").agg(*counts)
    return per_day.select(
        "dt",
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("action_type"), F.col(f"t{c}").cast("long").alias("entries")) for c in (1, 2, 3)]
            )
        ),
    )


PROFILE = (
    "dt date, rows bigint, orders bigint, null_labels bigint, label_rate double, cold_start_rate double, "
    "min_history int, mean_history double, max_history int"
)


def _profile(length: Column, of: Callable[[Column], Column] = lambda value: value) -> list[Column]:
    """The aggregates of a profile after its day; ``of`` may take away the values of other days."""
    labelled = F.count(of(F.col("is_order")))
    return [
        F.count(of(F.lit(1))).alias("rows"),
        F.count_if(of(F.col("is_order"))).alias("orders"),
        F.count_if(of(F.col("is_order").isNull())).alias("null_labels"),
        F.when(labelled > 0, F.count_if(of(F.col("is_order"))) / labelled).alias("label_rate"),
        F.avg(of((length == 0).cast("double"))).alias("cold_start_rate"),
        F.min(of(length)).cast("int").alias("min_history"),
        F.avg(of(length.cast("double"))).alias("mean_history"),
        F.max(of(length)).cast("int").alias("max_history"),
    ]


def quality_profile(examples: DataFrame) -> DataFrame:
    """Per dt: rows, orders, null_labels, label_rate, cold_start_rate, min/mean/max history."""
    return examples.groupBy("dt").agg(*_profile(history_length("action_types")))


def observe_profile(examples: DataFrame, days: list[_dt.date]) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """``examples`` to write as they are, and their ``quality_profile``, which is at hand once they are written.

    The figures are taken while the rows pass to the one action that consumes
    them, so the written days need not be read again.
    """
    observed, spark = Observation(), examples.sparkSession
    metrics = [
        m.alias(f"{i}_{j}")
        for i, day in enumerate(days)
        for j, m in enumerate(_profile(F.col("_length"), lambda value, day=day: F.when(F.col("dt") == F.lit(day), value)))
    ]
    passing = examples.withColumn("_length", history_length("action_types")).observe(observed, *metrics).drop("_length")

    def profile() -> DataFrame:
        figures = observed.get
        rows = [(day, *[figures[f"{i}_{j}"] for j in range(len(metrics) // len(days))]) for i, day in enumerate(days)]
        return spark.createDataFrame([r for r in rows if r[1]], PROFILE)

    return passing, profile


def output_invariant_check(examples: DataFrame, n: int) -> DataFrame:
    """Per dt: rows and counts of rows breaking the sequence invariants (all 0 when correct)."""
    positive(n, "n")
    items, types = F.col("actions"), F.col("action_types")
    bad_length = items.isNull() | types.isNull() | (F.size(items) != n) | (F.size(types) != n)
    m = F.greatest(F.size(types) - 1, F.lit(0))
    steps = F.zip_with(F.slice(types, 1, m), F.slice(types, 2, m), lambda a, b: (a == 0) & (b != 0))
    bad_padding = F.exists(steps, lambda x: x)
    bad_pairing = F.exists(
        F.arrays_zip(types.alias("t"), items.alias("i")),
        lambda z: (z["t"] == 0) & F.coalesce(z["i"] != 0, F.lit(True)),
    )
    bad_type = F.exists(types, lambda t: t.isNull() | (t < 0) | (t > 3))
    return examples.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_length).alias("bad_length"),
        F.count_if(F.coalesce(bad_padding, F.lit(False))).alias("bad_padding"),
        F.count_if(F.coalesce(bad_pairing, F.lit(False))).alias("bad_pairing"),
        F.count_if(F.coalesce(bad_type, F.lit(False))).alias("bad_type"),
    )


def compare_runs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per dt: rows_a, rows_b and the multiset differences only_a, only_b (all columns compared)."""
    cols = [c for c in a.columns]
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_a").alias("_ca"), F.sum("_b").alias("_cb"))
    return per_row.groupBy("dt").agg(
        F.sum("_ca").cast("long").alias("rows_a"),
        F.sum("_cb").cast("long").alias("rows_b"),
        F.sum(F.greatest(F.col("_ca") - F.col("_cb"), F.lit(0))).cast("long").alias("only_a"),
        F.sum(F.greatest(F.col("_cb") - F.col("_ca"), F.lit(0))).cast("long").alias("only_b"),
    )


def history_truncation_report(actions: DataFrame, day: str | _dt.date, n: int) -> DataFrame:
    """as_of, customers, truncated, max_actions for histories as of ``day``."""
    d = as_day(day)
    positive(n, "n")
    per_customer = before_day(actions, d).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_c"))
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_c") > n).alias("truncated"),
        F.max("_c").alias("max_actions"),
    ).select(F.lit(d).alias("as_of"), "customers", "truncated", "max_actions")


# --- Source checks -------------------------------------------------------------------


def hot_customers(frames: dict[str, DataFrame], share: float) -> DataFrame:
    """source, customer_id, rows, share: customers holding at least ``share`` of a source's rows."""
    parts = []
    for table, df in frames.items():
        total = df.count()
        if total == 0:
            continue
        per_customer = (
            df.where(F.col("customer_id").isNotNull())
            .groupBy(F.col("customer_id").cast("long").alias("customer_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parts.append(
            per_customer.where(F.col("rows") >= F.lit(share * total)).select(
                F.lit(table).alias("source"), "customer_id", "rows", (F.col("rows") / F.lit(total)).alias("share")
            )
        )
    return union_all(parts)


def contract_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, rule, rows: nulls in declared non-null columns and unreadable days."""
    parts = []
    for table, df in frames.items():
        checks: list[tuple[str, str, Column]] = [
            (c, "null", F.count_if(F.col(c).isNull())) for c in schemas.DECLARED_NOT_NULL[table]
        ]
        if table == "impressions":
            bad_elements = F.array_size(F.filter("impressions", lambda e: e.isNull() | e["item_id"].isNull()))
            checks.append(("impressions.item_id", "null", F.coalesce(F.sum(bad_elements), F.lit(0))))
        if "dt" in df.columns:
            checks.append(("dt", "bad_day", F.count_if(F.col("dt").isNotNull() & parse_day("dt").isNull())))
        agg = df.agg(*[expr.cast("long").alias(f"_{i}") for i, (_, _, expr) in enumerate(checks)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    F.col(f"_{i}").alias("rows"),
                )
                for i, (col, rule, _) in enumerate(checks)
            ]
        )
        parts.append(agg.select(F.inline(rows)))
    return union_all(parts)


def schema_drift(spark: SparkSession, frames: dict[str, DataFrame], declared: dict[str, T.StructType]) -> DataFrame:
    """copy_name, column_name, status, declared_type, actual_type for every column that differs.

    ``frames`` maps a copy name to its DataFrame and ``declared`` maps the same
    names to the declared schema. Nested fields are part of their column's type.
    """
    rows = []
    for name, df in frames.items():
        want = {f.name: f.dataType.simpleString() for f in declared[name].fields}
        have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for col, typ in want.items():
            if col not in have:
                rows.append((name, col, "missing", typ, None))
            elif have[col] != typ:
                rows.append((name, col, "type", typ, have[col]))
        for col, typ in have.items():
            if col not in want:
                rows.append((name, col, "extra", None, typ))
    schema = "copy_name string, column_name string, status string, declared_type string, actual_type string"
    return spark.createDataFrame(rows, schema)


def partition_readiness(
    frames: dict[str, DataFrame], first: str | _dt.date, last: str | _dt.date, min_rows: int
) -> DataFrame:
    """source, day, rows, latest_event, ready for every source and every day of the range."""
    days = day_range(first, last)
    parts = []
    for table, df in frames.items():
        day = source_day(table, df)
        if "dt" in df.columns:  # plain comparisons, by which the scan skips other days
            df = df.where(day_text_between("dt", days[0], days[-1] + _dt.timedelta(days=1)))
        latest = F.max(F.col(EVENT_TIME[table])) if table in EVENT_TIME else F.lit(None).cast("timestamp")
        per_day = (
            df.select(day.alias("day"), *([EVENT_TIME[table]] if table in EVENT_TIME else []))
            .where(F.col("day").between(F.lit(days[0]), F.lit(days[-1])))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), latest.alias("latest_event"))
        )
        calendar = (
            df.sparkSession.range(1)
            .select(F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1]))).alias("day"))
        )
        full = calendar.join(per_day, "day", "left").select(
            F.lit(table).alias("source"),
            "day",
            F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows"),
            "latest_event",
        )
        parts.append(full)
    return union_all(parts).withColumn("ready", F.col("rows") >= F.lit(min_rows))


def late_arrival_report(frames: dict[str, DataFrame]) -> DataFrame:
    """source, day, rows, late_rows, early_rows, null_time_rows for the timed sources."""
    parts = []
    for table, df in frames.items():
        if table not in EVENT_TIME:
            continue
        t = F.col(EVENT_TIME[table])
        event_day = utc_date(t)
        parts.append(
            df.select(parse_day("dt").alias("day"), t.alias("_t"), event_day.alias("_e"))
            .where(F.col("day").isNotNull())
            .groupBy("day")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("_e") < F.col("day")).alias("late_rows"),
                F.count_if(F.col("_e") > F.col("day")).alias("early_rows"),
                F.count_if(F.col("_t").isNull()).alias("null_time_rows"),
            )
            .select(F.lit(table).alias("source"), "*")
        )
    return union_all(parts)


def quarantine_reason(table: str) -> Column:
    """Why a source row cannot enter a history or candidate set; null when it can."""
    day = F.col("order_date") if table == "previous_orders" else parse_day("dt")
    reason = F.when(F.col("customer_id").isNull(), F.lit("null customer_id")).when(
        day.isNull(), F.lit("null order_date" if table == "previous_orders" else "unreadable or null dt")
    )
    if table in ITEM_COLUMN:
        reason = reason.when(F.col(ITEM_COLUMN[table]).isNull(), F.lit(f"null {ITEM_COLUMN[table]}"))
    return reason


def quarantine_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """source, valid_rows, quarantined_rows."""
    parts = []
    for table, df in frames.items():
        bad = quarantine_reason(table).isNotNull()
        parts.append(
            df.agg(
                F.count_if(~bad).alias("valid_rows"),
                F.count_if(bad).alias("quarantined_rows"),
            ).select(F.lit(table).alias("source"), "*")
        )
    return union_all(parts)


def duplicate_rows_report(frames: dict[str, DataFrame]) -> DataFrame:
    """source, rows, distinct_rows, repeated_rows (all columns compared, nulls equal)."""
    parts = []
    for table, df in frames.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(table).alias("source"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return union_all(parts)


def erasure_scope(
    requests: DataFrame, frames: dict[str, DataFrame], max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """request_id, customer_id and, per source, the rows holding that customer."""
    names = {
        "item_clicks": "click_rows",
        "add_to_carts": "cart_rows",
        "previous_orders": "order_rows",
        "impressions": "impression_rows",
    }
    out = requests.select("request_id", F.col("customer_id").cast("long").alias("customer_id"))
    wanted = out.select("customer_id")
    for table, df in frames.items():
        counts = (
            restrict_to_keys(df.select(F.col("customer_id").cast("long").alias("customer_id")), wanted, "customer_id",
                             max_broadcast_rows)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias(names[table]))
        )
        out = out.join(counts, "customer_id", "left")
    return out.select(
        "request_id", "customer_id", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in names.values()]
    )


def impressions_profile(impressions: DataFrame) -> DataFrame:
    """Per impression day: rankings, null and empty lists, shown items, faulty elements, labels, customers."""
    lists = F.col("impressions")

    def total(col: Column) -> Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast("long")

    return (
        impressions.select(parse_day("dt").alias("day"), "customer_id", "impressions")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rankings"),
            F.count_if(lists.isNull()).alias("null_lists"),
            F.count_if(F.array_size(lists) == 0).alias("empty_lists"),
            total(F.array_size(lists)).alias("shown_items"),
            total(F.array_size(F.filter(lists, lambda e: e.isNull() | e["item_id"].isNull()))).alias("null_elements"),
            total(F.array_size(F.filter(lists, lambda e: F.coalesce(e["is_order"], F.lit(False))))).alias("ordered_items"),
            F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


DRIFT_CLASSES = {"label": ["true", "false", "null"], "history": list("01234"), "latest_type": list("0123")}


def training_day_drift(examples: DataFrame, limit: float = 0.1, reference_days: int = 7) -> DataFrame:
    """dt, feature, examples, distance and alert: how far each training day is from the days before it.

    Three features put every example into one class: its label, the magnitude of
    its history length, and the type of its latest action. ``distance`` is half the
    summed difference between the classes' shares of the day and of the latest
    ``reference_days`` earlier days that have examples: 0 if alike, 1 if nothing is
    shared, null for the first day. ``alert`` is a distance above ``limit``.
    """
    length = history_length("action_types")
    classes = {
        "label": F.coalesce(F.col("is_order").cast("string"), F.lit("null")),
        "history": F.when(length == 0, "0").otherwise(F.least(F.length(length.cast("string")), F.lit(4)).cast("string")),
        "latest_type": F.get("action_types", F.lit(0)).cast("string"),
    }
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("class")) for name, value in classes.items()]))
    counts = examples.select("dt", each).groupBy("dt", "feature", "class").agg(F.count(F.lit(1)).alias("_n"))
    every = [F.struct(F.lit(name).alias("feature"), F.lit(value).alias("class")) for name, values in DRIFT_CLASSES.items() for value in values]
    grid = counts.select("dt").distinct().select("dt", F.inline(F.array(*every)))
    earlier = Window.partitionBy("feature", "class").orderBy("dt").rowsBetween(-reference_days, -1)
    of_day = Window.partitionBy("dt", "feature")
    share = lambda n: F.col(n) / F.sum(n).over(of_day)
    compared = (
        grid.join(counts, ["dt", "feature", "class"], "left")
        .withColumn("_n", F.coalesce("_n", F.lit(0)))
        .withColumn("_before", F.sum("_n").over(earlier))
        .select("dt", "feature", "_n", F.abs(share("_n") - share("_before")).alias("_apart"))
    )
    distance = F.sum("_apart") / 2
    return compared.groupBy("dt", "feature").agg(
        F.sum("_n").alias("examples"), distance.alias("distance"), F.coalesce(distance > limit, F.lit(False)).alias("alert")
    )


def shown_order_quality(impressions: DataFrame) -> DataFrame:
    """day, rankings, mrr and ndcg: how near the top the shown rankings had the items that were ordered.

    Only rankings with an ordered item count. ``mrr`` is the mean of 1 / position
    of the first one, ``ndcg`` the mean discounted gain over that of a ranking
    with all of them at the top.
    """
    gain = lambda places: F.aggregate(places, F.lit(0.0), lambda total, place: total + 1 / F.log2(place + 1))
    marked = F.transform("impressions", lambda e, i: F.when(e["is_order"], i + 1))
    ordered = impressions.select(parse_day("dt").alias("day"), F.array_compact(marked).alias("_at")).where(F.col("day").isNotNull() & (F.size("_at") > 0))
    best = F.sequence(F.lit(1), F.size("_at"))
    return ordered.groupBy("day").agg(
        F.count(F.lit(1)).alias("rankings"), F.avg(1 / F.get("_at", F.lit(0))).alias("mrr"), F.avg(gain("_at") / gain(best)).alias("ndcg")
    )
