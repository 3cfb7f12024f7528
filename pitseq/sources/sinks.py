"""Writing and reading back day-partitioned output, with a record of finished days.

Layout: ``<root>/dt=YYYY-MM-DD/part-*.parquet``. A day is replaced by
overwriting its leaf folder, which also clears it when the new result is
empty (a dynamic partition overwrite would leave the old rows of a day that
now has none). Finished days are recorded in ``<root>/_manifest``, a small
Parquet table that Spark's readers skip because of the leading underscore.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pitseq.functions.days import as_day

MANIFEST = "_manifest"
# Folder under an output root for the customer histories that rolling jobs carry from day to day.
STATE = "_state"
# Padded and repeated histories take far less room with it than with the default.
COMPRESSION = "zstd"
# A task writes so many folders at a time without sorting; Spark sorts the rows of any further ones.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 8
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType(), True),
        T.StructField("job", T.StringType(), False),
        T.StructField("params", T.StringType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("finished_at", T.TimestampType(), False),
    ]
)


def day_path(root: str, day: str | _dt.date) -> str:
    return f"{root.rstrip('/')}/dt={as_day(day).isoformat()}"


def write_day(df: DataFrame, root: str, day: str | _dt.date) -> None:
    """Replace ``<root>/dt=D`` with the rows of ``df`` (which has no ``dt`` column)."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(day_path(root, day))


def by_day(df: DataFrame) -> DataFrame:
    """Rows in the order in which ``write_days`` needs them; sorted before they get wide, they are not sorted again."""
    return df.sortWithinPartitions("dt")


def write_days(
    df: DataFrame,
    root: str,
    days: list[_dt.date],
    present_days: set[_dt.date] | None = None,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Replace each day of ``days`` with its rows of ``df`` (which has a ``dt`` column).

    Days present in ``df`` are replaced together by one dynamic partition
    overwrite; the other days of ``days`` are then emptied explicitly, so a
    day that lost all its rows does not keep old ones. ``present_days``, the
    days that have rows, should come from a cheap source (such as the day's
    candidates); without it the plan is run once more to find them. Other
    days under ``root`` are not touched.
    """
    spark = df.sparkSession
    data = df.where(F.col("dt").isin(days))
    empty = spark.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name != "dt"]))

    def clear(day: _dt.date) -> None:
        empty.write.mode("overwrite").partitionBy(*partition_by).parquet(day_path(root, day))

    for d in days if partition_by else ():  # else folders below a day that now gets fewer would keep old rows
        clear(d)
    (
        data.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy("dt", *partition_by)
        .parquet(root)
    )
    if present_days is None:
        present_days = {r["dt"] for r in data.select("dt").distinct().collect()}
    for d in days:
        if d not in present_days and not partition_by:
            clear(d)


def write_folders(df: DataFrame, root: str, column: str) -> None:
    """Replace the ``column=`` folders that ``df`` has rows for, where ``df`` was read from such folders.

    A task then holds rows of few folders, so it keeps their files open instead of
    sorting its rows, which may be very wide, by folder.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_SETTING)
    conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", COMPRESSION)
            .partitionBy(column)
            .parquet(root)
        )
    finally:
        conf.set(OPEN_FILES_SETTING, before)


def read_days(
    spark: SparkSession, root: str, first: str | _dt.date | None = None, last: str | _dt.date | None = None
) -> DataFrame:
    """Rows stored under ``root`` with dt from the folder name, pruned to [first, last]."""
    df = spark.read.parquet(root)
    if first is not None:
        df = df.where(F.col("dt") >= F.lit(as_day(first, "first")))
    if last is not None:
        df = df.where(F.col("dt") <= F.lit(as_day(last, "last")))
    return df


def finished_days(spark: SparkSession, root: str, job: str, params: str) -> set[_dt.date]:
    """Days that an unfinished run of ``job`` with the same ``params`` has written.

    Only the job's latest records count: a finished run, or one with other
    parameters, has replaced what was written before it.
    """
    try:
        done = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/{MANIFEST}")
    except AnalysisException:
        return set()
    days: set[_dt.date] = set()
    for r in done.where(F.col("job") == job).orderBy(F.desc(MANIFEST_SCHEMA.names[4])).collect():
        if r["params"] != params or r["dt"] is None:
            break
        days.add(r["dt"])
    return days


def finish_run(spark: SparkSession, root: str, job: str, params: str, run_id: str) -> None:
    """Record, without a day, that a run is complete, so that the next one starts over."""
    record_days(spark, root, job, params, [None], run_id)


def record_days(spark: SparkSession, root: str, job: str, params: str, days: list[_dt.date | None], run_id: str) -> None:
    """Append finished days to the manifest."""
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [(d, job, params, run_id, now) for d in days]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/{MANIFEST}"
    )


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
