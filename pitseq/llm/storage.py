"""Reading corpus tables and cutting lineage through the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitseq.session import work_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a tables folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the session's shared folder, so that lost executors never cost its recomputation."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
