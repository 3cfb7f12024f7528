"""Day-partitioned Parquet tables whose rows are bucketed by customer.

Two such tables with equally many buckets join on the customer without a
shuffle. Spark keeps the bucketing in its catalogue, so a table is declared
there over its folder; ``open_table`` does so again in any later session.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitseq.sources import fs

BUCKETS = 32


def open_table(spark: SparkSession, name: str, path: str, columns: str, buckets: int = BUCKETS) -> DataFrame:
    """The table ``name`` over ``path`` with ``columns`` (DDL, customer_id among them) and the day ``dt``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, dt DATE) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY (dt) CLUSTERED BY (customer_id) SORTED BY (customer_id) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    if fs.exists(spark, path):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def replace_days(rows: DataFrame, name: str, days: list[_dt.date], present: set[_dt.date], buckets: int = BUCKETS) -> None:
    """Replace the ``days`` of table ``name`` by those of ``rows``, of which only the ``present`` ones have any.

    Days without rows are emptied; those not named stay as they are.
    """
    spark = rows.sparkSession
    fields = spark.table(name).schema.fields
    # Rows of a day and bucket meet in one task, so that every bucket is one sorted file.
    together = rows.where(F.col("dt").isin(days)).select(*[f.name for f in fields]).repartition("dt", F.pmod(F.hash("customer_id"), F.lit(buckets)))
    together.write.insertInto(name, overwrite=True)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields if f.name != "dt")
    for day in days:
        if day not in present:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (dt = '{day}') SELECT {nothing} WHERE false")
