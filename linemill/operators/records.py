"""Parsers that turn tables of raw lines into typed rows.

Each ``parse_*`` function keeps every input row and adds the parsed columns plus
``reason``: NULL for a well-formed line, otherwise a short defect name.  ``accepted``
keeps the well-formed rows and ``quarantine`` keeps the rest with their provenance, so
one scan feeds both the result and the rejected-line table.  Parsers whose defect name
takes several tests also add a plain ``_ok`` flag: ``accepted`` filters on it, so the
common path never evaluates the defect classification.  All parsing is built-in
column expressions and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.numbers import is_int_token, parse_int32
from linemill.functions.text import first_folder, space_split, strip_bom

# Quality codes that make a temperature reading usable.
ACCEPTED_QUALITY_CODES = ["0", "1", "4", "5", "9"]
# Temperature text that marks a missing reading.
MISSING_TEMPERATURE = 9999
# Actions a well-formed loan line may carry.
LOAN_ACTIONS = ["BORROW", "RENEW", "RETURN"]
# Key of the loan log's header line.
LOAN_HEADER_KEY = "student_no"

# Defect names each parser can give in ``reason``.
KEYED_DOC_DEFECTS = ["only_spaces"]
EDGE_DEFECTS = ["fewer_than_two_tokens"]
INT_DEFECTS = ["empty", "not_integer", "out_of_range", "other"]
WEATHER_DEFECTS = ["short_record", "bad_temperature", "bad_date"]
LOAN_DEFECTS = ["empty", "header", "malformed"]


_OK = "_ok"


def _is_ok(df: DataFrame) -> Column:
    return F.col(_OK) if _OK in df.columns else F.col("reason").isNull()


def accepted(df: DataFrame) -> DataFrame:
    """Rows that parsed, without the ``reason`` column."""
    return df.filter(_is_ok(df)).drop("reason", _OK)


class MalformedLineError(ValueError):
    """A strict run met a line that doesn't parse; the attributes say where and why."""

    def __init__(self, src_file: str, byte_offset: int | None, reason: str, line: str) -> None:
        place = src_file if byte_offset is None else f"{src_file} at byte {byte_offset}"
        super().__init__(f"{place}: {reason}: {line[:200]!r}")
        self.src_file, self.byte_offset, self.reason, self.line = src_file, byte_offset, reason, line


def require_well_formed(df: DataFrame, line_col: str = "line") -> None:
    """Raise ``MalformedLineError`` if a parsed row was rejected; any one of them is named."""
    offset = F.col("byte_offset") if "byte_offset" in df.columns else F.lit(None).cast("bigint")
    bad = df.filter(~_is_ok(df)).select("src_file", offset.alias("byte_offset"), "reason", line_col).first()
    if bad:
        raise MalformedLineError(*bad)


def quarantine(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Rejected rows with their provenance: ``(src_file, byte_offset, line, reason)``."""
    return df.filter(~_is_ok(df)).select(
        "src_file", "byte_offset", F.col(line_col).alias("line"), "reason"
    )


def reject_counts(df: DataFrame) -> DataFrame:
    """Number of rejected rows per defect: ``(reason, lines)``."""
    return df.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count("*").alias("lines"))


def write_quarantine(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Store the rejected rows as a Parquet table at ``path`` (which must not exist)."""
    quarantine(df, line_col).write.mode("errorifexists").parquet(path)


# ---------------------------------------------------------------- keyed documents


def parse_keyed_docs(lines: DataFrame) -> DataFrame:
    """``<doc_id> <word> <word> ...`` lines: adds ``doc_id``, ``words`` and ``reason``.

    The line is split at single spaces (trailing empties dropped).  Token 1 is the id and
    the rest are the words, possibly none and possibly ``''``.  A line of only spaces has
    no tokens and is rejected as ``only_spaces``.
    """
    tokens = space_split("line")
    return (
        lines.withColumn("_tokens", tokens)
        .withColumn("doc_id", F.get(F.col("_tokens"), 0))
        .withColumn(
            "words",
            F.slice(F.col("_tokens"), 2, F.greatest(F.size("_tokens") - 1, F.lit(0))),
        )
        .withColumn("reason", F.when(F.size("_tokens") == 0, F.lit("only_spaces")))
        .drop("_tokens")
    )


# ---------------------------------------------------------------- family edges


def parse_edges(lines: DataFrame) -> DataFrame:
    """``<child> <parent>`` lines: adds ``child``, ``parent``, ``fields`` and ``reason``.

    Token 1 is the child and token 2 the parent; further tokens are ignored.  Lines with
    fewer than two tokens are rejected.  A header line is an ordinary edge.
    """
    tokens = space_split("line")
    return (
        lines.withColumn("_tokens", tokens)
        .withColumn("child", F.get(F.col("_tokens"), 0))
        .withColumn("parent", F.get(F.col("_tokens"), 1))
        .withColumn("fields", F.size("_tokens"))
        .withColumn("reason", F.when(F.size("_tokens") < 2, F.lit("fewer_than_two_tokens")))
        .drop("_tokens")
    )


# ---------------------------------------------------------------- integers


def _int_defect(tokens: list[Column], value_ok: Column, line: Column) -> Column:
    """Defect class of an integer line: empty, not_integer, out_of_range or other."""
    present = [t.isNotNull() for t in tokens]
    shaped = [is_int_token(t) for t in tokens]
    any_bad_shape = F.lit(False)
    for p, s in zip(present, shaped):
        any_bad_shape = any_bad_shape | (p & ~s)
    too_large = F.lit(False)
    for t, p in zip(tokens, present):
        too_large = too_large | (p & parse_int32(t).isNull())
    return (
        F.when(value_ok, F.lit(None).cast("string"))
        .when(F.length(line) == 0, F.lit("empty"))
        .when(any_bad_shape, F.lit("not_integer"))
        .when(too_large, F.lit("out_of_range"))
        .otherwise(F.lit("other"))
    )


def parse_ints(lines: DataFrame) -> DataFrame:
    """One integer per line: adds ``input``, ``value`` and ``reason``.

    The whole line must be an optional sign and ASCII digits within 32 bits.  ``input``
    is the first folder of ``src_file`` (``in1``, ``in2`` or ``in3``).
    """
    line = F.col("line")
    value = parse_int32(line)
    return (
        lines.withColumn("input", first_folder("src_file"))
        .withColumn("value", value)
        .withColumn("reason", _int_defect([line], value.isNotNull(), line))
        .withColumn(_OK, F.col("value").isNotNull())
    )


def parse_int_pairs(lines: DataFrame) -> DataFrame:
    """``<int> <int>`` lines: adds ``first``, ``second`` and ``reason``.

    Tokens 1 and 2 of the single-space split must each be a 32-bit integer; further
    tokens are ignored.
    """
    tokens = space_split("line")
    t1 = F.get(F.col("_tokens"), 0)
    t2 = F.get(F.col("_tokens"), 1)
    first = parse_int32(t1)
    second = parse_int32(t2)
    return (
        lines.withColumn("_tokens", tokens)
        .withColumn("first", first)
        .withColumn("second", second)
        .withColumn(
            "reason",
            _int_defect([t1, t2], first.isNotNull() & second.isNotNull(), F.col("line")),
        )
        .withColumn(_OK, F.col("first").isNotNull() & F.col("second").isNotNull())
        .drop("_tokens")
    )


def shard_of(key: Column | str, shards: int = 3) -> Column:
    """Shard number of an integer key: its low 31 bits modulo ``shards``."""
    k = F.col(key) if isinstance(key, str) else key
    return (k.bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(shards)).cast("int")


# ---------------------------------------------------------------- weather records


def _field(record: Column, start: int, end: int) -> Column:
    """Characters ``[start, end)`` (zero-based code points) of a fixed-width record."""
    return F.substring(record, start + 1, end - start)


def parse_weather(records: DataFrame, record_col: str = "record", check_date: bool = True) -> DataFrame:
    """Fixed-width observation records: adds station, year, obs_date, temperature, quality.

    Positions are zero-based code points, end excluded: station [4,10), year [15,19),
    date [15,23), temperature [87,92) as one optional sign then ASCII digits, quality
    [92].  A record shorter than 93 characters, with a bad temperature, or (when
    ``check_date``) with a date that is not a calendar date, is rejected.  9999 and -9999
    are kept as values; ``valid_readings`` decides what is usable.
    """
    r = F.col(record_col)
    temp_text = _field(r, 87, 92)
    date_text = _field(r, 15, 23)
    long_enough = F.length(r) >= 93
    temp_ok = temp_text.rlike(r"\A[+-]?[0-9]+\z")
    obs_date = F.when(date_text.rlike(r"\A[0-9]{8}\z"), F.try_to_date(date_text, "yyyyMMdd"))
    reason = (
        F.when(~long_enough, F.lit("short_record"))
        .when(~temp_ok, F.lit("bad_temperature"))
    )
    ok = long_enough & temp_ok
    if check_date:
        reason = reason.when(obs_date.isNull(), F.lit("bad_date"))
        ok = ok & obs_date.isNotNull()
    return (
        records.withColumn("station", _field(r, 4, 10))
        .withColumn("year", _field(r, 15, 19))
        .withColumn("obs_date", obs_date)
        .withColumn("temperature", F.when(long_enough & temp_ok, temp_text.try_cast("int")))
        .withColumn("quality", _field(r, 92, 93))
        .withColumn("reason", reason)
        .withColumn(_OK, F.coalesce(ok, F.lit(False)))
    )


def is_valid_reading(temperature: Column | str = "temperature", quality: Column | str = "quality") -> Column:
    """Usable reading: not the missing marker and an accepted quality code."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    q = F.col(quality) if isinstance(quality, str) else quality
    return (t != F.lit(MISSING_TEMPERATURE)) & q.isin(*ACCEPTED_QUALITY_CODES)


def valid_readings(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Well-formed records (length and temperature checked) with a usable reading."""
    parsed = accepted(parse_weather(records, record_col, check_date=False))
    return parsed.filter(is_valid_reading())


# ---------------------------------------------------------------- loan log


def first_field(lines: DataFrame) -> DataFrame:
    """Adds ``key``, the text before the first comma (or the whole line), and ``reason``.

    Nothing is trimmed or unquoted.  A line made only of commas is rejected.
    """
    line = F.col("line")
    return lines.withColumn("key", F.substring_index(line, ",", 1)).withColumn(
        "reason", F.when(line.rlike(r"\A,+\z"), F.lit("only_commas"))
    )


def parse_loans(lines: DataFrame) -> DataFrame:
    """CSV loan lines ``student_no,item,borrowed_at,action,...``: adds typed fields.

    Well-formed when the student number is non-empty without a quote, the third field is
    a ``yyyy-MM-dd HH:mm:ss`` timestamp and the fourth is BORROW, RENEW or RETURN.  Other
    lines get ``reason`` ``empty``, ``header`` or ``malformed``.  Only the first four
    fields are split off, so a quoted title with commas does not matter.
    """
    line = F.col("line")
    parts = F.split(line, ",", 5)
    student = F.get(parts, 0)
    item = F.get(parts, 1)
    ts_text = F.get(parts, 2)
    action = F.get(parts, 3)
    # The timestamp text is UTC; parsing it with an explicit zone keeps the instant
    # independent of the session time zone.
    event_time = F.when(
        ts_text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(F.concat(ts_text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )
    well_formed = (
        (F.length(student) > 0)
        & ~student.contains('"')
        & item.isNotNull()
        & event_time.isNotNull()
        & action.isin(*LOAN_ACTIONS)
    )
    header = strip_bom(F.substring_index(line, ",", 1)) == F.lit(LOAN_HEADER_KEY)
    reason = (
        F.when(well_formed, F.lit(None).cast("string"))
        .when(F.length(line) == 0, F.lit("empty"))
        .when(header, F.lit("header"))
        .otherwise(F.lit("malformed"))
    )
    return (
        lines.withColumn("student_no", student)
        .withColumn("item", item)
        .withColumn("event_time", event_time)
        .withColumn(
            "event_month",
            F.when(event_time.isNotNull(), F.to_date(F.concat(F.substring(ts_text, 1, 7), F.lit("-01")))),
        )
        .withColumn("action", action)
        .withColumn("reason", reason)
        .withColumn(_OK, F.coalesce(well_formed, F.lit(False)))
    )
