"""Helpers for per-file data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeats_per_file(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per src_file, rows whose ``key`` already occurred on an earlier (src_file,
    byte_offset) row; computed from per-(key, file) counts."""
    per_key_file = rows.groupBy(*key, "src_file").agg(F.count(F.lit(1)).alias("_c"))
    first_file = per_key_file.groupBy(*key).agg(F.min("src_file").alias("_first"))
    return (
        per_key_file.join(first_file, key)
        .select(
            "src_file",
            (F.col("_c") - F.when(F.col("src_file") == F.col("_first"), 1).otherwise(0)).alias("_r"),
        )
        .groupBy("src_file")
        .agg(F.sum("_r").cast("bigint").alias("repeated"))
    )
