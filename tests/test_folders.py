"""Rewriting the folders of a partitioned table; all rows are made up for the tests."""

from __future__ import annotations

from pitseq.sources.sinks import OPEN_FILES_SETTING, write_folders


def test_rows_read_from_folders_are_written_back_unsorted(spark, scratch):
    def rewritten(days: int) -> list:
        spark.range(days * 3).selectExpr("id", f"id % {days} AS day").write.mode("overwrite").partitionBy("day").parquet(f"{scratch}/{days}")
        table = spark.read.parquet(f"{scratch}/{days}")
        write_folders(table, f"{scratch}/{days}-again", "day")
        return [sorted(map(tuple, spark.read.parquet(f"{scratch}/{days}{again}").collect())) for again in ("", "-again")]

    setting = spark.conf.get(OPEN_FILES_SETTING)
    for days in (2, 20):  # fewer and more folders than a task keeps open
        first, again = rewritten(days)
        assert len(first) == days * 3 and first == again
    assert spark.conf.get(OPEN_FILES_SETTING) == setting
