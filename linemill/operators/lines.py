"""Turning whole files (one row per body) into one row per line.

Lines end at LF, CRLF or a lone CR; the terminator is not part of the line, a final
terminator adds no line and an empty body has none.  A byte-order mark at the start of
a body is removed from the first line but still counted in later lines' byte offsets,
so an offset always points at the line's first byte in the file.

The split is a built-in regular expression; each line is exploded from its own body, so
no shuffle is needed.  Byte offsets are running sums of the pieces' UTF-8 lengths inside
one body.  Spark SQL has no linear-time prefix sum over an array (``aggregate`` with
``array_append`` copies the array each step), and a window over the exploded lines would
shuffle every line of the corpus by path.  A vectorised pandas UDF computes the sums
instead, inside the task that already holds the body.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linemill.functions.text import LINE_PIECE_PATTERN, base_name, strip_bom, strip_terminator


@F.pandas_udf(T.ArrayType(T.LongType()))
def line_start_offsets(lengths: pd.Series) -> pd.Series:
    """For each array of piece lengths, the exclusive running sum (start offsets)."""

    def starts(a: np.ndarray) -> np.ndarray:
        a = np.asarray(a, dtype=np.int64)
        out = np.zeros(len(a), dtype=np.int64)
        if len(a) > 1:
            np.cumsum(a[:-1], out=out[1:])
        return out

    return lengths.map(starts)


def file_lines(
    files: DataFrame,
    path_col: str = "path",
    body_col: str = "body",
    with_offsets: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per line: ``path, file, line_no, [byte_offset,] line`` plus ``keep`` columns.

    ``line_no`` is 1-based; ``byte_offset`` counts the UTF-8 bytes of the body before the
    line (earlier lines, their terminators and any byte-order mark), the first line
    always having offset 0.
    """
    pieces = F.regexp_extract_all(F.col(body_col), F.lit(LINE_PIECE_PATTERN), 0)
    staged = files.select(
        F.col(path_col).alias("path"), *keep, pieces.alias("_pieces")
    )
    if with_offsets:
        staged = staged.withColumn(
            "_starts", line_start_offsets(F.transform("_pieces", lambda x: F.octet_length(x).cast("bigint")))
        )
        exploded = staged.select(
            "path",
            *keep,
            F.posexplode(F.arrays_zip(F.col("_pieces").alias("piece"), F.col("_starts").alias("start"))).alias(
                "_pos", "_item"
            ),
        ).select(
            "path",
            *keep,
            "_pos",
            F.col("_item.piece").alias("_piece"),
            F.col("_item.start").alias("byte_offset"),
        )
    else:
        exploded = staged.select("path", *keep, F.posexplode("_pieces").alias("_pos", "_piece"))
    text = strip_terminator("_piece")
    line = F.when(F.col("_pos") == 0, strip_bom(text)).otherwise(text)
    cols = ["path", base_name("path").alias("file"), (F.col("_pos") + 1).cast("bigint").alias("line_no")]
    if with_offsets:
        cols.append("byte_offset")
    cols.append(line.alias("line"))
    return exploded.select(*cols, *keep)
