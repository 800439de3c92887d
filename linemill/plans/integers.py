"""Jobs over the integer lists (three inputs ``in1``, ``in2``, ``in3``) and the integer
pair lines ``<int> <int>``.

A value line is valid when it is exactly an optional sign and ASCII digits within the
signed 32-bit range; a pair line when its first two single-space tokens are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.operators import sketches
from linemill.operators.ordering import global_row_number, row_number_within
from linemill.operators.records import (
    require_well_formed,
    INT_DEFECTS,
    accepted,
    parse_int_pairs as parse_pairs,
    parse_ints as parse_values,
    shard_of,
    write_quarantine,
)
from linemill.operators.segments import PER_SEGMENT, list_segments
from linemill.operators.selection import values_at_positions
from linemill.session import scratch_path
from linemill.sources.outputs import RejectCounter, job_folder, store, store_reject_counts
from linemill.sources.sinks import write_kv, write_ordered_shards, write_sharded
from linemill.sources.tables import read_table

VALUES = "int_values"
PAIRS = "int_pairs"
# Quantiles reported by value_quantiles.
VALUE_QUANTILES = [0.001, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999]
# Number of output shards of the maximum-per-key and shard jobs.
SHARDS = 3


def lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Raw lines of one of the integer tables with their place."""
    return read_table(spark, data_dir, table, "src_file", "byte_offset", "line")


def values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid integer lines of all three inputs: ``(src_file, byte_offset, input, value)``."""
    return accepted(parse_values(lines(spark, data_dir, VALUES))).select(
        "src_file", "byte_offset", "input", "value"
    )


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pair lines: ``(src_file, byte_offset, first, second)``."""
    return accepted(parse_pairs(lines(spark, data_dir, PAIRS))).select(
        "src_file", "byte_offset", "first", "second"
    )


# ---------------------------------------------------------------- single integers


def parse_ints(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid integer lines with their input.  Invalid lines are stored with their
    provenance and reason in ``quarantine_dir`` (default: a fresh folder under the
    checkpoint folder)."""
    write_quarantine(
        parse_values(lines(spark, data_dir, VALUES)), quarantine_dir or scratch_path(spark, "ints_quarantine")
    )
    return values(spark, data_dir)


def ranked_sort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """All valid values of the three inputs in ascending order, numbered 1..N.

    Writes ``pos TAB value`` in position order to ``out_dir/text`` and the count of
    rejected lines per reason to ``out_dir/rejected``.

    With ``strict``, a malformed line stops the job before it writes anything.
    """
    if strict:
        require_well_formed(parse_values(lines(spark, data_dir, VALUES)))
    out = job_folder(spark, "ranked_sort", out_dir)
    numbered = global_row_number(
        values(spark, data_dir), ["value"], tie_breakers=["src_file", "byte_offset"], keep=["value"]
    )
    result = numbered.select("pos", "value")
    store_reject_counts(parse_values(lines(spark, data_dir, VALUES)), f"{out}/rejected")
    write_kv(result, f"{out}/text", ["pos", "value"], [])
    return result


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each value overall and in each of the three inputs."""
    v = values(spark, data_dir)

    def in_input(name: str):
        return F.sum(F.when(F.col("input") == name, 1).otherwise(0)).cast("bigint").alias(f"n_{name}")

    return v.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), in_input("in1"), in_input("in2"), in_input("in3")
    )


def value_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, minimum, maximum and lower/upper median of all valid values.

    The medians come from radix selection (two counting passes), not from a sort.
    """
    v = values(spark, data_dir).select("value")
    stats = v.agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    ).first()
    n = stats["n"]
    lower, upper = values_at_positions(v, "value", [(n + 1) // 2, n // 2 + 1])
    return spark.createDataFrame(
        [(n, stats["min_value"], stats["max_value"], lower, upper)],
        "n bigint, min_value int, max_value int, lower_median int, upper_median int",
    )


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of all valid values, rank error at most N / 10000."""
    return sketches.quantiles(values(spark, data_dir), "value", VALUE_QUANTILES)


def value_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per equal-width bucket (256 over the 32-bit range) with each bucket's first
    position in the ranked sort."""
    v = values(spark, data_dir)
    bucket = F.floor((F.col("value").cast("bigint") + F.lit(2**31)) / F.lit(2**24)).cast("int")
    per = v.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    # At most 256 rows: the running sum over them runs in one small task.
    before = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    return per.select(
        "bucket", "n", "min_value", "max_value", (F.coalesce(before, F.lit(0)) + 1).cast("bigint").alias("first_pos")
    )


def int_input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file of either integer table: all lines, valid lines and each rejection kind."""

    def report(parsed: DataFrame, kind: str) -> DataFrame:
        def count_if(reason: str):
            return F.sum(F.when(F.col("reason") == reason, 1).otherwise(0)).cast("bigint").alias(reason)

        return parsed.groupBy("src_file").agg(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("valid"),
            count_if("empty"),
            count_if("not_integer"),
            count_if("out_of_range"),
            count_if("other"),
        )

    return report(parse_values(lines(spark, data_dir, VALUES)), "value").unionByName(
        report(parse_pairs(lines(spark, data_dir, PAIRS)), "pair")
    )


# ---------------------------------------------------------------- integer pairs


def parse_int_pairs(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid pair lines.  Malformed lines are stored with their provenance and reason in
    ``quarantine_dir`` (default: a fresh folder under the checkpoint folder)."""
    write_quarantine(
        parse_pairs(lines(spark, data_dir, PAIRS)), quarantine_dir or scratch_path(spark, "pairs_quarantine")
    )
    return pairs(spark, data_dir)


def max_per_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Largest second value per first value, with the output shard of the key.

    Stores the maxima in ``out_dir/maxima``, writes three files to ``out_dir/text``, file
    k holding shard k as ``first TAB second`` ordered by first, and the count of rejected
    lines per reason to ``out_dir/rejected``.

    With ``strict``, a malformed line stops the job before it writes anything.
    """
    if strict:
        require_well_formed(parse_pairs(lines(spark, data_dir, PAIRS)))
    out = job_folder(spark, "max_per_key", out_dir)
    rejects = RejectCounter("max_per_key_rejects", INT_DEFECTS)
    valid = accepted(rejects.watch(parse_pairs(lines(spark, data_dir, PAIRS))))
    best = valid.groupBy("first").agg(F.max("second").alias("second"))
    maxima = store(best.select("first", "second", shard_of("first", SHARDS).alias("shard")), f"{out}/maxima")
    rejects.write(spark, f"{out}/rejected")
    write_sharded(maxima, f"{out}/text", "shard", ["first", "second"], ["first"], SHARDS)
    return maxima


def secondary_sort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Every valid pair ordered by first then second, numbered 1..N.

    Writes ``first TAB second`` in position order to ``out_dir/text`` (part files
    concatenate to the global order) and the count of rejected lines per reason to
    ``out_dir/rejected``.

    With ``strict``, a malformed line stops the job before it writes anything.
    """
    if strict:
        require_well_formed(parse_pairs(lines(spark, data_dir, PAIRS)))
    out = job_folder(spark, "secondary_sort", out_dir)
    numbered = global_row_number(
        pairs(spark, data_dir),
        ["first", "second"],
        tie_breakers=["src_file", "byte_offset"],
        keep=["first", "second"],
    )
    result = numbered.select("pos", "first", "second")
    store_reject_counts(parse_pairs(lines(spark, data_dir, PAIRS)), f"{out}/rejected")
    write_kv(result, f"{out}/text", ["first", "second"], [])
    return result


def top_n_per_key(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` largest second values of each first value, duplicates kept, ranked.

    The rank filter lets Spark keep only ``n`` rows per key in each task before the
    shuffle (a partial window group limit), so a very frequent key moves little data.
    """
    w = Window.partitionBy("first").orderBy(F.col("second").desc())
    ranked = pairs(spark, data_dir).select("first", "second", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= n).select("first", "rank", "second")


def pair_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first value: rows, minimum, maximum, distinct and sum of second values."""
    per_value = pairs(spark, data_dir).groupBy("first", "second").agg(F.count(F.lit(1)).alias("_c"))
    return per_value.groupBy("first").agg(
        F.sum("_c").cast("bigint").alias("rows"),
        F.min("second").alias("min_second"),
        F.max("second").alias("max_second"),
        F.count(F.lit(1)).alias("distinct_seconds"),
        F.sum(F.col("second").cast("bigint") * F.col("_c")).cast("bigint").alias("sum_second"),
    )


def values_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first value, all its second values ascending, repeats kept.

    Repeats are counted before the shuffle, so each key's list is assembled from
    distinct (value, count) entries.
    """
    per_value = pairs(spark, data_dir).groupBy("first", "second").agg(F.count(F.lit(1)).alias("_c"))
    grouped = per_value.groupBy("first").agg(F.array_sort(F.collect_list(F.struct("second", "_c"))).alias("_v"))
    seconds = F.flatten(F.transform("_v", lambda x: F.array_repeat(x["second"], x["_c"].cast("int"))))
    return grouped.select("first", seconds.alias("seconds"))


def values_per_key_segments(spark: SparkSession, data_dir: str, per_segment: int = PER_SEGMENT) -> DataFrame:
    """``values_per_key`` in rows of at most ``per_segment`` values: ``(first, segment, seconds)``."""
    return list_segments(
        pairs(spark, data_dir), "first", "second", ["second"], ["src_file", "byte_offset"], per_segment
    ).withColumnRenamed("items", "seconds")


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid (first, second) pairs with the number of lines carrying each."""
    return pairs(spark, data_dir).groupBy("first", "second").agg(F.count(F.lit(1)).alias("lines"))


def pair_shards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid pair with its shard and its place in the shard (first ascending,
    second descending).

    Positions come from one global numbering, so a shard holding a third of the rows is
    still sorted by many tasks.  The numbered rows are stored in ``out_dir/numbered``;
    ``out_dir/text/shard=<k>`` holds shard k as ``first TAB second`` in position order,
    as part files written by many tasks that concatenate in name order (one file per
    shard would put a third of the data through one writer).
    """
    out = job_folder(spark, "pair_shards", out_dir)
    p = pairs(spark, data_dir).withColumn("shard", shard_of("first", SHARDS))
    numbered = row_number_within(
        p,
        ["shard"],
        [F.col("first").asc(), F.col("second").desc()],
        tie_breakers=["src_file", "byte_offset"],
        keep=["shard", "first", "second"],
    )
    write_ordered_shards(numbered, f"{out}/text", "shard", ["first", "second"], ["pos"])
    return store(numbered.select("shard", "pos", "first", "second"), f"{out}/numbered")
