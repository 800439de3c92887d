"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linemill.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the checkpoint folder and read it back.

    What follows then starts from files that survive the loss of an executor, and reads the same
    rows however often it runs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
