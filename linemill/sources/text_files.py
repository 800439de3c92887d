"""Reading raw text files, for running the jobs on files instead of tables.

``read_whole_files`` yields the same ``(path, body)`` shape as the prose table, so every
prose job runs unchanged on a folder of text files.  ``read_lines`` yields one row per
line with the file's path; Spark's text source ends lines at LF, CR or CRLF.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linemill.functions.text import LINE_PIECE_PATTERN, base_name, strip_terminator
from linemill.operators.lines import line_start_offsets
from linemill.session import scratch_path
from linemill.sources.outputs import store
from linemill.sources.tables import union_inputs


def _decoded_path() -> F.Column:
    # The file path in the metadata column is URI-encoded; '+' must survive url_decode.
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per line of the given files or folders: ``(path, line)``.

    Several paths are read as one input (a union of all their lines); a path listed
    twice is read twice.
    """
    return union_inputs(
        *[spark.read.text(p).select(_decoded_path().alias("path"), F.col("value").alias("line")) for p in paths]
    )


def read_whole_files(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per file: ``(path, body)``, the body as stored (byte-order mark kept).

    Spark's file scan skips zero-length files, so an empty file yields no row.
    """
    # text() sets its own wholetext default, so the flag goes in the call itself.
    return union_inputs(
        *[
            spark.read.text(p, wholetext=True).select(_decoded_path().alias("path"), F.col("value").alias("body"))
            for p in paths
        ]
    )


@F.pandas_udf(T.StructType().add("before", T.LongType()).add("lines_before", T.LongType()))
def _totals_so_far(rows: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Bytes and lines of the rows that come before each row in its split.

    A task reads a split's rows in order, one split after the other.  The first column tells splits
    apart; only these numbers pass through Python, not the text.
    """
    split, sums = None, np.zeros(2, np.int64)
    for splits, *amounts in rows:
        keys, added = splits.to_numpy(), np.stack(amounts, axis=1).astype(np.int64)
        before = np.zeros_like(added)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if keys[start] != split:
                split, sums = keys[start], np.zeros(2, np.int64)
            totals = sums + np.cumsum(added[start:end], axis=0)
            before[start:end] = totals - added[start:end]
            sums = totals[-1]
        yield pd.DataFrame(before, columns=["before", "lines_before"])


def _lines_of_splits(spark: SparkSession, path: str) -> DataFrame:
    rows = (
        # With LF as the only separator, every row but a file's last one has lost exactly one byte.
        spark.read.text(path, lineSep="\n")
        .select(
            _decoded_path().alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_size").alias("_size"),
            F.concat("value", F.lit("\n")).alias("_row"),
        )
        .withColumn("_pieces", F.regexp_extract_all("_row", F.lit(LINE_PIECE_PATTERN), 0))
    )
    n_bytes, n_lines = F.octet_length("_row").cast("bigint"), F.size("_pieces").cast("bigint")
    file = Window.partitionBy("path")
    earlier = file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        rows.groupBy("path", "_block", "_size")
        .agg(F.sum(n_bytes).alias("_bytes"), F.sum(n_lines).alias("_lines"))
        .select(
            "path",
            "_block",
            F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_start"),
            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_first"),
            # The reader drops a byte-order mark, so the file has three more bytes than its rows.
            F.when(F.col("_size") - F.sum("_bytes").over(file) >= 2, 3).otherwise(0).alias("_mark"),
        )
    )
    # One row per split.  As a table, its size is known, so it can go to the lines.
    splits = store(splits, scratch_path(spark, "splits"))
    line_no = F.col("_first") + F.col("_before.lines_before") + F.col("_i") + 1
    place = F.col("_start") + F.col("_before.before") + F.col("_piece.start") + F.col("_mark")
    return (
        rows.withColumn("_before", _totals_so_far(F.xxhash64("path", "_block"), n_bytes, n_lines))
        .withColumn("_starts", line_start_offsets(F.transform("_pieces", lambda p: F.octet_length(p).cast("bigint"))))
        .join(splits, ["path", "_block"])
        .select(
            "path", "_first", "_before", "_start", "_mark",
            F.posexplode(F.arrays_zip(F.col("_pieces").alias("text"), F.col("_starts").alias("start"))).alias("_i", "_piece"),
        )
        .select(
            "path",
            base_name("path").alias("file"),
            line_no.alias("line_no"),
            F.when(line_no == 1, F.lit(0)).otherwise(place).cast("bigint").alias("byte_offset"),
            strip_terminator("_piece.text").alias("line"),
        )
    )


def read_lines_with_offsets(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per line with its place in the file:
    ``(path, file, line_no, byte_offset, line)``.

    Large files are cut into splits that several tasks read.  A line's offset is the number of bytes
    in earlier splits and, within its own, in earlier lines.  Lines end at LF, CRLF or a lone CR; a
    byte-order mark isn't text but counts in later lines' offsets.  Splits end at an LF, so a stretch
    without any is one task's work.
    """
    return union_inputs(*[_lines_of_splits(spark, p) for p in paths])
