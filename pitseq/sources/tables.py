"""Readers for the four interaction sources and the erasure requests.

A *tables root* is a folder holding one Parquet table per source, named
``<root>/<name>.parquet`` (a file or a folder) or ``<root>/<name>`` (a
folder, possibly partitioned by day). Tables are read with their declared
schema; a folder partition column that is not part of that schema (such as
``day`` in a landed copy) is dropped, so every reader returns exactly the
declared columns.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitseq import schemas
from pitseq.functions.days import day_range


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Locate table ``name`` under ``root``: ``name.parquet`` first, then ``name``."""
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        try:
            spark.read.schema((schemas.SOURCES | schemas.OTHERS)[name]).parquet(candidate).schema
        except AnalysisException:
            continue
        return candidate
    raise FileNotFoundError(f"no table {name!r} under {root}")


def days_needed(
    name: str, first: str | _dt.date | None, last: str | _dt.date | None
) -> tuple[_dt.date | None, _dt.date | None]:
    """``since, before``: the days of source ``name`` that training days ``first`` to ``last`` are built from.

    Rankings are needed of the training days themselves, actions of all days
    before the last. Without a range there are no bounds.
    """
    if first is None and last is None:
        return None, None
    days = day_range(first, last)
    return (days[0], days[-1] + _dt.timedelta(days=1)) if name == "impressions" else (None, days[-1])


def read_table(
    spark: SparkSession, root: str, name: str, since: _dt.date | None = None, before: _dt.date | None = None
) -> DataFrame:
    """Read one source table with its declared schema.

    Of a table in ``day=`` folders, only those with since <= day < before are
    read; other tables are read whole.
    """
    schema = (schemas.SOURCES | schemas.OTHERS)[name]
    df = spark.read.schema(schema).parquet(table_path(spark, root, name))
    if "day" in df.columns and "day" not in schema.fieldNames():
        if since:
            df = df.where(F.col("day") >= F.lit(since))
        if before:
            df = df.where(F.col("day") < F.lit(before))
    return df.select(*[f.name for f in schema.fields])


def read_as_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table with the columns and types that its files have, for comparison with the declared schema."""
    return spark.read.parquet(table_path(spark, root, name))


@dataclass(frozen=True)
class Sources:
    """The four inputs of the daily job, as DataFrames with declared schemas."""

    impressions: DataFrame
    item_clicks: DataFrame
    add_to_carts: DataFrame
    previous_orders: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "item_clicks": self.item_clicks,
            "add_to_carts": self.add_to_carts,
            "previous_orders": self.previous_orders,
            "impressions": self.impressions,
        }

    def replace(self, **frames: DataFrame) -> "Sources":
        values = self.by_name()
        values.update(frames)
        return Sources(**values)


def read_sources(
    spark: SparkSession, root: str, first: str | _dt.date | None = None, last: str | _dt.date | None = None
) -> Sources:
    """Read impressions, item_clicks, add_to_carts and previous_orders from a tables root.

    With a range of training days, ``day=`` folders that they don't need are skipped.
    """
    return Sources(**{name: read_table(spark, root, name, *days_needed(name, first, last)) for name in schemas.SOURCES})


def read_erasure_requests(spark: SparkSession, root: str) -> DataFrame:
    """Read the erasure requests table."""
    return read_table(spark, root, "erasure_requests")
