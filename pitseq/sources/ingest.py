"""Reading raw JSON Lines day folders with declared schemas, and landing them as Parquet.

Raw logs arrive as ``<source>/dt=<day>/*.json``. They are parsed with the
declared schema plus a corrupt-record column (never inferred): a line that is
not a JSON object, or that holds a value not fitting its declared type (an
id beyond 64 bits, a bad timestamp), is kept as text in a quarantine folder
instead of becoming a row of nulls. Files are read recursively, so ``dt``
comes from each line, not from the folder name; the names only serve to skip
folders of days that are not needed.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitseq import schemas
from pitseq.functions.days import as_day
from pitseq.operators.quality import source_day
from pitseq.sources import fs
from pitseq.sources.tables import Sources, days_needed, read_table

CORRUPT = "_corrupt_record"
JSON_TABLES = ("item_clicks", "add_to_carts", "impressions")


def day_folders(spark: SparkSession, path: str, since: _dt.date | None, before: _dt.date | None) -> list[str]:
    """The ``dt=<day>`` folders under ``path`` with since <= day < before; folders of no valid day are left out."""
    found = []
    for name in sorted(fs.list_names(spark, path)):
        try:
            day = as_day(unquote(name).rpartition("=")[2])
        except ValueError:
            continue
        if (since is None or day >= since) and (before is None or day < before):
            found.append(f"{path}/{name}")
    return found


def read_json_lines(
    spark: SparkSession,
    path: str,
    name: str,
    keep_corrupt: bool = False,
    since: _dt.date | None = None,
    before: _dt.date | None = None,
) -> DataFrame:
    """Parse JSON Lines under ``path`` with the declared schema of ``name``.

    With ``keep_corrupt`` the raw text of unreadable lines is kept in
    ``_corrupt_record`` (null for good lines). With ``since`` or ``before``
    only the day folders within these bounds are listed and read.
    """
    declared = schemas.SOURCES[name]
    schema = T.StructType(declared.fields + ([T.StructField(CORRUPT, T.StringType(), True)] if keep_corrupt else []))
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true").option("mode", "PERMISSIVE")
    if keep_corrupt:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    if since is None and before is None:
        return reader.json(path)
    folders = day_folders(spark, path.rstrip("/"), since, before)
    return reader.json(folders) if folders else spark.createDataFrame([], schema)


def read_json_sources(
    spark: SparkSession,
    json_root: str,
    orders_root: str,
    first: str | _dt.date | None = None,
    last: str | _dt.date | None = None,
) -> Sources:
    """Sources from ``<json_root>/<table>/dt=*/`` JSON folders and a Parquet orders table.

    With a range of training days, only the day folders that they need are read.
    """
    logs = {
        name: read_json_lines(spark, f"{json_root}/{name}", name, False, *days_needed(name, first, last))
        for name in JSON_TABLES
    }
    return Sources(**logs, previous_orders=read_table(spark, orders_root, "previous_orders", *days_needed("previous_orders", first, last)))


def ingest_json(spark: SparkSession, json_root: str, out_root: str, tables=JSON_TABLES) -> DataFrame:
    """Land each JSON source as ``<out>/<table>/day=D`` Parquet; unreadable lines go to ``<out>/_quarantine``.

    Returns source, rows (lines read), bad_lines.
    """
    counts = []
    for name in tables:
        raw = read_json_lines(spark, f"{json_root}/{name}", name, keep_corrupt=True).checkpoint(eager=True)
        good = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
        good.withColumn("day", source_day(name, good)).write.mode("overwrite").partitionBy("day").parquet(
            f"{out_root}/{name}"
        )
        raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line")).write.mode("overwrite").parquet(
            f"{out_root}/_quarantine/{name}"
        )
        counts.append(
            raw.agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(CORRUPT)).alias("bad_lines")).select(
                F.lit(name).alias("source"), "rows", "bad_lines"
            )
        )
    return reduce(DataFrame.unionByName, counts)
