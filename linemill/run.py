"""The ten classic line jobs, run from text files to tab-separated text output.

    python -m linemill.run [--strict] <job> <input> [<input> ...] <output>

Inputs are files or folders of text (several are read as one input, a path given twice
is read twice); the output folder must not exist.  Each job writes ``key TAB value``
lines with no header or quoting, in key order across its part files, except
``max_per_key``, which writes three shard files.  Lines that do not parse are not fatal: they are
stored as Parquet in ``<output>-rejected/lines``, and their number per reason in
``<output>-rejected/counts``.  With ``--strict``, such a line stops the job before it writes anything.

The same functions can be called from Python with a session: ``run(spark, job, inputs,
output)``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import whitespace_words
from linemill.operators import graph, text
from linemill.operators.ordering import global_row_number
from linemill.operators.records import (
    accepted,
    first_field,
    is_valid_reading,
    parse_edges,
    parse_int_pairs,
    parse_ints,
    parse_keyed_docs,
    parse_weather,
    reject_counts,
    require_well_formed,
    shard_of,
)
from linemill.operators.tokens import adjacent_pairs
from linemill.session import build_session
from linemill.sources.outputs import store
from linemill.sources.sinks import write_kv, write_sharded
from linemill.sources.text_files import read_lines, read_lines_with_offsets

SHARDS = 3


def _lines(spark: SparkSession, inputs: Sequence[str]) -> DataFrame:
    """``(src_file, line_id, line)``; ``line_id`` only tells equal lines apart."""
    return read_lines(spark, *inputs).select(
        F.col("path").alias("src_file"), F.monotonically_increasing_id().alias("line_id"), "line"
    )


def _kept(parsed: DataFrame, output: str, strict: bool) -> DataFrame:
    """The lines that parsed; the others are stored beside the output, and counted.

    In a strict run, any such line raises an error that names it.
    """
    if strict:
        require_well_formed(parsed)
    rejected = parsed.where("reason is not null").select("src_file", "line", "reason")
    lines = store(rejected, f"{output.rstrip('/')}-rejected/lines")
    store(reject_counts(lines), f"{output.rstrip('/')}-rejected/counts")
    return accepted(parsed)


def word_count(spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False) -> None:
    words = read_lines(spark, *inputs).select(F.explode(whitespace_words("line")).alias("word"))
    write_kv(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), output, ["word", "n"], ["word"])


def bigram_count(spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False) -> None:
    pairs = text.count_bigrams(adjacent_pairs(read_lines(spark, *inputs)))
    write_kv(pairs, output, ["first", "second", "n"], ["first", "second"])


def inverted_index(spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False) -> None:
    docs = _kept(parse_keyed_docs(_lines(spark, inputs)), output, strict)
    write_kv(text.inverted_index(docs), output, ["word", "postings"], ["word"])


def offset_index(spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False) -> None:
    index = text.offset_index(read_lines_with_offsets(spark, *inputs))
    write_kv(index, output, ["word", "postings"], ["word"])


def grandparents(spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False) -> None:
    edges = _kept(parse_edges(_lines(spark, inputs)), output, strict)
    write_kv(graph.two_hop_paths(edges), output, ["grandchild", "grandparent"])


def ranked_sort(spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False) -> None:
    values = _kept(parse_ints(_lines(spark, inputs)), output, strict)
    numbered = global_row_number(values, ["value"], tie_breakers=["src_file", "line_id"], keep=["value"])
    write_kv(numbered, output, ["pos", "value"], [])


def max_temperature(spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False) -> None:
    records = _kept(parse_weather(_lines(spark, inputs), "line", check_date=False), output, strict)
    yearly = records.where(is_valid_reading()).groupBy("year").agg(F.max("temperature").alias("max_temperature"))
    write_kv(yearly, output, ["year", "max_temperature"], ["year"])


def max_per_key(spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False) -> None:
    pairs = _kept(parse_int_pairs(_lines(spark, inputs)), output, strict)
    best = pairs.groupBy("first").agg(F.max("second").alias("second"))
    write_sharded(best.withColumn("shard", shard_of("first", SHARDS)), output, "shard",
                  ["first", "second"], ["first"], SHARDS)


def secondary_sort(spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False) -> None:
    pairs = _kept(parse_int_pairs(_lines(spark, inputs)), output, strict)
    write_kv(pairs, output, ["first", "second"], ["first", "second"])


def count_by_key(spark: SparkSession, inputs: Sequence[str], output: str, strict: bool = False) -> None:
    keyed = _kept(first_field(_lines(spark, inputs)), output, strict)
    write_kv(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")), output, ["key", "n"], ["key"])


JOBS: dict[str, Callable[[SparkSession, Sequence[str], str, bool], None]] = {
    "word_count": word_count,
    "bigram_count": bigram_count,
    "inverted_index": inverted_index,
    "offset_index": offset_index,
    "grandparents": grandparents,
    "ranked_sort": ranked_sort,
    "max_temperature": max_temperature,
    "max_per_key": max_per_key,
    "secondary_sort": secondary_sort,
    "count_by_key": count_by_key,
}


def run(spark: SparkSession, job: str, inputs: Sequence[str], output: str, strict: bool = False) -> None:
    """Run ``job`` over ``inputs`` and write its text output to ``output``; if ``strict``, only if
    every line is well-formed."""
    JOBS[job](spark, list(inputs), output, strict)


def main(argv: Sequence[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    strict = "--strict" in args[:1]
    args = args[strict:]
    if len(args) < 3 or args[0] not in JOBS:
        print(f"usage: python -m linemill.run [--strict] {{{','.join(JOBS)}}} <input>... <output>", file=sys.stderr)
        return 2
    spark = build_session(app_name=f"linemill-{args[0]}")
    run(spark, args[0], args[1:-1], args[-1], strict)
    return 0


if __name__ == "__main__":
    sys.exit(main())
