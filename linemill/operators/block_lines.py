"""Lines of text files too large for one row, stored as blocks of bytes.

A block's border means nothing: a line, a character or a CRLF may lie across it.  Every block is
split by its own task.  Only the pieces at its edges are put together with those of its neighbours,
so the tasks that read a file share its work.

Bytes are handled as Latin-1 text, one character a byte, until the lines are whole: in UTF-8, the
bytes of LF and CR are never part of another character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.text import LINE_PIECE_PATTERN, base_name, strip_bom, strip_terminator
from linemill.operators.lines import line_start_offsets

#: Line starts are carried from block to block within so many bytes of a file, then between these ranges.
RANGE_BYTES = 64 * 1024 * 1024

_LATIN = "ISO-8859-1"
_BOM = b"\xef\xbb\xbf".decode(_LATIN)


def _ends_line(last: Column) -> Column:
    return last.isin("\r", "\n")


def _block_marks(blocks: DataFrame) -> DataFrame:
    """Per block: ``_fresh`` (it begins a line), ``_skip`` (1 if it begins with the LF of a CRLF)
    and ``_carried`` (start of the line that runs into it).  No text is shuffled."""
    text = F.decode("data", _LATIN)
    body = strip_terminator(text)
    tail = F.substring_index(F.substring_index(body, "\n", -1), "\r", -1)
    facts = blocks.select(
        "path",
        "block_start",
        F.length(text).alias("_length"),
        F.substring(text, 1, 1).alias("_first"),
        F.substring(text, -1, 1).alias("_last"),
        F.when(F.length(body) > F.length(tail), F.length(body) - F.length(tail)).alias("_inner"),
    ).distinct()
    before = facts.select(
        "path", (F.col("block_start") + F.col("_length")).alias("block_start"), F.col("_last").alias("_before")
    )
    # Without a block that ends where this one begins, a new line begins.
    fresh = F.col("_before").isNull() | _ends_line(F.col("_before"))
    skip = F.when((F.col("_before") == "\r") & (F.col("_first") == "\n"), 1).otherwise(0)
    known = (
        facts.join(before, ["path", "block_start"], "left")
        .withColumn("_fresh", fresh)
        .withColumn("_skip", skip)
        .withColumn("_range", F.floor(F.col("block_start") / RANGE_BYTES))
        .withColumn(
            "_start",
            F.col("block_start")
            + F.coalesce("_inner", F.when(F.col("_fresh") & (F.col("_length") > F.col("_skip")), F.col("_skip"))),
        )
    )
    earlier = (Window.unboundedPreceding, -1)
    near = F.max("_start").over(Window.partitionBy("path", "_range").orderBy("block_start").rowsBetween(*earlier))
    far = F.max("_top").over(Window.partitionBy("path").orderBy("_range").rowsBetween(*earlier))
    ranges = known.groupBy("path", "_range").agg(F.max("_start").alias("_top")).select("path", "_range", far.alias("_far"))
    return (
        known.withColumn("_near", near)
        .join(ranges, ["path", "_range"])
        .select("path", "block_start", "_fresh", "_skip", F.coalesce("_near", "_far").alias("_carried"))
    )


def block_lines(blocks: DataFrame) -> DataFrame:
    """``(path, file, byte_offset, line)`` of blocks ``(path, block_start, data)``.

    Lines end at LF, CRLF or a lone CR.  ``byte_offset`` is the place of the line's first byte in
    the file; a byte-order mark is no text, and the line after it has offset 0.  Bytes before and
    after a gap belong to different lines.  Copies of a block count once, empty ones not at all.
    """
    blocks = blocks.select("path", "block_start", "data").where(F.octet_length("data") > 0)
    text = F.decode("data", _LATIN)
    pieces = F.regexp_extract_all(text.substr(F.col("_skip") + 1, F.length(text)), F.lit(LINE_PIECE_PATTERN), 0)
    found = (
        blocks.repartition("path", "block_start")
        .distinct()
        .join(_block_marks(blocks), ["path", "block_start"])
        .select("path", "_fresh", "_carried", (F.col("block_start") + F.col("_skip")).alias("_from"), pieces.alias("_pieces"))
        .withColumn("_starts", line_start_offsets(F.transform("_pieces", lambda p: F.length(p).cast("bigint"))))
        .select(
            "path", "_fresh", "_carried", "_from",
            F.posexplode(F.arrays_zip(F.col("_pieces").alias("piece"), F.col("_starts").alias("start"))).alias("_i", "_p"),
        )
        .select(
            "path",
            (F.col("_from") + F.col("_p.start")).alias("_at"),
            F.when((F.col("_i") == 0) & ~F.col("_fresh"), F.col("_carried"))
            .otherwise(F.col("_from") + F.col("_p.start"))
            .alias("byte_offset"),
            F.col("_p.piece").alias("_raw"),
        )
    )
    whole = (F.col("_at") == F.col("byte_offset")) & _ends_line(F.substring("_raw", -1, 1))
    joined = (
        found.where(~whole)
        .groupBy("path", "byte_offset")
        .agg(F.array_sort(F.collect_list(F.struct("_at", "_raw"))).alias("_parts"))
        .select("path", "byte_offset", F.array_join(F.col("_parts._raw"), "").alias("_raw"))
    )
    lines = found.where(whole).select("path", "byte_offset", "_raw").unionByName(joined)
    line = F.encode(strip_terminator("_raw"), _LATIN).cast("string")
    return lines.where((F.col("byte_offset") > 0) | (F.col("_raw") != _BOM)).select(
        "path",
        base_name("path").alias("file"),
        "byte_offset",
        F.when(F.col("byte_offset") == 0, strip_bom(line)).otherwise(line).alias("line"),
    )
