"""Reading the input tables.

Every table is one Parquet data set ``<data_dir>/<name>.parquet``.  Reads select only the
columns a job uses, so the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, optionally projecting to ``columns``."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of several inputs with the same columns (matched by name); duplicates kept."""
    return reduce(DataFrame.unionByName, dfs)
