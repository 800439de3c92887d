"""Streaming versions of the counting and maximum jobs.

Each job reads a landing folder of Parquet files (the columns of the matching input
table) and keeps its result in ``<state_dir>/table``, with the stream's progress in
``<state_dir>/checkpoint``.  A call processes every file that has landed and returns
when the stream is idle; calling it again later processes only the files that landed
since, and a call that was killed half-way is finished by the next one without counting
a file twice.

The final table equals the batch job over all landed files, whatever the batch sizes,
because batches are folded by key with sum or max, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linemill.operators import incremental, text
from linemill.operators.lateness import file_years, late_files
from linemill.operators.records import (
    accepted,
    first_field,
    is_valid_reading,
    parse_weather,
    quarantine,
)
from linemill.plans.prose import bigram_count_of
from linemill.streaming.landing import landed_stream, merge_stream, run_until_idle

PROSE_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("body", T.StringType())]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


Step = incremental.Step

WORD_COUNTS = incremental.fold_by_key(["word"], {"n": "sum"})
BIGRAM_COUNTS = incremental.fold_by_key(["first", "second"], {"n": "sum"})
KEY_COUNTS = incremental.fold_by_key(["key"], {"n": "sum"})
YEARLY_MAXIMA = incremental.fold_by_key(["year"], {"max_temperature": "max"})
DAILY_MAXIMA = incremental.fold_by_key(["station", "day"], {"max_temperature": "max", "readings": "sum"})


def _run(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    schema: T.StructType,
    files_per_batch: int,
    aggregate: Step,
    fold: Step,
    *beside: tuple[str, Step],
) -> DataFrame:
    """Add what has landed to ``<state_dir>/table``, and the result of each step in ``beside``,
    as it is, to the table of that name."""
    base = state_dir.rstrip("/")
    table = incremental.StoredTable(spark, f"{base}/table", fold)
    others = [(incremental.StoredTable(spark, f"{base}/{name}", _as_is), step) for name, step in beside]
    stream = landed_stream(spark, landing_dir, schema, files_per_batch)
    run_until_idle(merge_stream(stream, f"{base}/checkpoint", [*others, (table, aggregate)]))
    return table.read()


def _as_is(rows: DataFrame) -> DataFrame:
    return rows


def rejected(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The lines that a streaming job set aside, each with its place and the reason."""
    return incremental.StoredTable(spark, f"{state_dir.rstrip('/')}/quarantine", _as_is).read()


# ---------------------------------------------------------------- prose


def word_counts(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 8) -> DataFrame:
    """``(word, n)`` over every prose file that has landed."""
    return _run(spark, landing_dir, state_dir, PROSE_SCHEMA, files_per_batch, text.count_words, WORD_COUNTS)


def bigram_counts(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 8) -> DataFrame:
    """``(first, second, n)`` over every prose file that has landed."""
    return _run(spark, landing_dir, state_dir, PROSE_SCHEMA, files_per_batch, bigram_count_of, BIGRAM_COUNTS)


# ---------------------------------------------------------------- loan log


def key_counts(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 8) -> DataFrame:
    """``(key, n)`` over every loan line that has landed; lines of only commas are set aside
    (see ``rejected``)."""
    return _run(
        spark, landing_dir, state_dir, LINES_SCHEMA, files_per_batch,
        lambda batch: accepted(first_field(batch)).groupBy("key").agg(F.count(F.lit(1)).alias("n")),
        KEY_COUNTS,
        ("quarantine", lambda batch: quarantine(first_field(batch), "line")),
    )


# ---------------------------------------------------------------- weather


def _usable(batch: DataFrame, check_date: bool = False) -> DataFrame:
    return accepted(parse_weather(batch, check_date=check_date)).filter(is_valid_reading())


def landed_late(spark: SparkSession, state_dir: str) -> DataFrame:
    """The files that ``yearly_max_temperature`` took after files of a newer year had landed:
    ``(src_file, landed_at, year, newest_year)``.

    A file is held against all that landed before it, whichever batch they came with.
    """
    files = incremental.StoredTable(spark, f"{state_dir.rstrip('/')}/files", file_years).read()
    return late_files(files)


def yearly_max_temperature(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 8
) -> DataFrame:
    """``(year, max_temperature)`` over every weather record that has landed.

    Late files count like any other and are listed by ``landed_late``; malformed records are
    set aside (see ``rejected``).
    """
    return _run(
        spark, landing_dir, state_dir, RECORDS_SCHEMA, files_per_batch,
        lambda batch: _usable(batch).groupBy("year").agg(F.max("temperature").alias("max_temperature")),
        YEARLY_MAXIMA,
        ("quarantine", lambda batch: quarantine(parse_weather(batch, check_date=False), "record")),
        ("files", lambda batch: file_years(accepted(parse_weather(batch)))),
    )


def daily_station_max(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 8
) -> DataFrame:
    """``(station, day, max_temperature, readings)``, kept current as weather files land.

    A late file updates the days it holds.  Records without a valid date belong to no day and are
    set aside with the other malformed ones (see ``rejected``).
    """
    return _run(
        spark, landing_dir, state_dir, RECORDS_SCHEMA, files_per_batch,
        lambda batch: _usable(batch, check_date=True)
        .groupBy("station", F.col("obs_date").alias("day"))
        .agg(F.max("temperature").alias("max_temperature"), F.count(F.lit(1)).alias("readings")),
        DAILY_MAXIMA,
        ("quarantine", lambda batch: quarantine(parse_weather(batch), "record")),
    )
