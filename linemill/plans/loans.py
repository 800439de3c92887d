"""Jobs over the library loan log: CSV lines ``student_no,item,borrowed_at,action,title``.

Two readings of a line are used.  The *key* of a line is the text before its first comma
(``records.first_field``): nothing is trimmed or unquoted, so ``' S1'``, ``'s1'`` and
``'"S1'`` are three keys, and a line of only commas is malformed.  A *well-formed* line
(``records.parse_loans``) has a non-empty student number without a quote, a
``yyyy-MM-dd HH:mm:ss`` timestamp read as UTC and an action BORROW, RENEW or RETURN.

Every count is a partial aggregation before the shuffle, so the front-desk card that
sits on a few percent of all lines costs one row per map task, not one task's worth of
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.dates import utc_day
from linemill.functions.text import strip_bom
from linemill.operators import incremental, sketches
from linemill.operators.records import (
    require_well_formed,
    LOAN_DEFECTS,
    LOAN_HEADER_KEY,
    accepted,
    first_field as key_of,
    parse_loans,
    reject_counts,
    write_quarantine,
)
from linemill.operators.spans import most_open
from linemill.session import scratch_path
from linemill.sources.outputs import RejectCounter, job_folder, store
from linemill.sources.sinks import write_kv
from linemill.sources.tables import read_table

TABLE = "borrow_log"
# Log of items that come back and are lent again, in the same format.
ITEMS_TABLE = "item_log"
# Days a loan line may take to land before it counts as late.
LATE_AFTER_DAYS = 7
# Keys listed by top_borrowers.
TOP_BORROWERS = 20

_MICROS_PER_HOUR = 3_600_000_000


def loan_lines(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE, "src_file", "byte_offset", "line", *extra)


def keyed_lines(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Every line with its ``key`` and ``reason`` (``only_commas`` or NULL)."""
    return key_of(loan_lines(spark, data_dir, *extra))


def well_formed(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Well-formed loan lines with ``student_no, item, event_time, event_month, action``."""
    return accepted(parse_loans(loan_lines(spark, data_dir, *extra)))


def key_counts(keyed: DataFrame) -> DataFrame:
    """``(key, n)`` over the accepted lines of a keyed DataFrame."""
    return accepted(keyed).groupBy("key").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- keys and counts


def first_field(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``(src_file, byte_offset, key)`` for every line that is not only commas.

    The rejected lines are stored with their provenance as a Parquet table in
    ``quarantine_dir`` (default: a fresh folder under the checkpoint folder).
    """
    keyed = keyed_lines(spark, data_dir)
    write_quarantine(keyed, quarantine_dir or scratch_path(spark, "first_field_quarantine"))
    return accepted(keyed).select("src_file", "byte_offset", "key")


def count_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Lines per key, repeats included; lines of only commas are rejected and counted.

    One scan and one shuffle produce both: the lines are grouped by ``(key, reason)``
    and the result is stored as Parquet in ``out_dir/counts``.  From that small table the
    job writes ``key TAB n`` lines in key order to ``out_dir/text`` and the rejected
    counts to ``out_dir/rejected``, and returns ``(key, n)``.

    With ``strict``, a malformed line stops the job before it writes anything.
    """
    if strict:
        require_well_formed(keyed_lines(spark, data_dir))
    out = (out_dir or scratch_path(spark, "count_by_key")).rstrip("/")
    grouped = keyed_lines(spark, data_dir).groupBy("key", "reason").agg(F.count(F.lit(1)).alias("n"))
    grouped.write.mode("errorifexists").parquet(f"{out}/counts")
    stored = spark.read.parquet(f"{out}/counts")
    counts = accepted(stored).select("key", "n")
    write_kv(counts, f"{out}/text", ["key", "n"], order_by=["key"])
    stored.filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.sum("n").alias("lines")
    ).write.mode("errorifexists").parquet(f"{out}/rejected")
    return counts


def top_borrowers(spark: SparkSession, data_dir: str, k: int = TOP_BORROWERS) -> DataFrame:
    """The ``k`` keys with the most lines: ``(rank, key, n, share)``.

    Ties in ``n`` go to the smaller key by UTF-8 bytes.  The top ``k`` is taken with a
    per-partition bounded heap (TakeOrderedAndProject); the total behind ``share`` is a
    scalar subquery over the same counts.
    """
    counts = key_counts(keyed_lines(spark, data_dir))
    total = counts.select(F.sum("n")).scalar()
    top = counts.orderBy(F.col("n").desc(), F.col("key").asc()).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("key").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "key",
        "n",
        (F.col("n") / total).cast("double").alias("share"),
    )


def key_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n, keys, lines)``: how many keys have exactly ``n`` lines."""
    counts = key_counts(keyed_lines(spark, data_dir))
    return (
        counts.groupBy("n")
        .agg(F.count(F.lit(1)).alias("keys"))
        .select("n", "keys", (F.col("n") * F.col("keys")).alias("lines"))
    )


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per landing day (UTC) plus a whole-log row with day NULL.

    One HLL sketch per day and map task is shuffled; the whole-log figure is the union of
    the day sketches, so the lines are read once.
    """
    # A line of only commas has no key, but its day has a row.
    keyed = keyed_lines(spark, data_dir, "landed_at").select(
        utc_day("landed_at").alias("day"), F.when(F.col("reason").isNull(), F.col("key")).alias("key")
    )
    est = sketches.distinct_by_group(keyed, "day", "key")
    return est.select("day", F.col("estimate").cast("bigint").alias("keys_est"))


def loan_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, empty, only-comma, header, empty-key, odd-key and repeated lines.

    Classes are exclusive and tested in that order.  A header's key is ``student_no``
    after one leading byte-order mark; an odd key holds a space, a quote, a lower-case
    ASCII letter or a non-ASCII character.  A repeated line equals an earlier line of the
    same file.  The lines are first grouped by ``(src_file, line)``, so each distinct
    line is classified once and the repeats fall out of the group sizes.
    """
    per_line = loan_lines(spark, data_dir).groupBy("src_file", "line").agg(F.count(F.lit(1)).alias("_c"))
    line = F.col("line")
    key = F.substring_index(line, ",", 1)
    empty = F.length(line) == 0
    only_commas = line.rlike(r"\A,+\z")
    header = strip_bom(key) == F.lit(LOAN_HEADER_KEY)
    empty_key = key == F.lit("")
    odd_key = key.rlike(r"""[ "'a-z]|[^\x00-\x7F]""")
    kind = (
        F.when(empty, F.lit("empty"))
        .when(only_commas, F.lit("only_commas"))
        .when(header, F.lit("headers"))
        .when(empty_key, F.lit("empty_key"))
        .when(odd_key, F.lit("odd_key"))
    )
    classified = per_line.select("src_file", "_c", kind.alias("_kind"))

    def lines_of(name: str) -> F.Column:
        return F.sum(F.when(F.col("_kind") == name, F.col("_c")).otherwise(0)).cast("bigint").alias(name)

    return classified.groupBy("src_file").agg(
        F.sum("_c").cast("bigint").alias("lines"),
        *[lines_of(n) for n in ("empty", "only_commas", "headers", "empty_key", "odd_key")],
        F.sum(F.col("_c") - 1).cast("bigint").alias("repeated"),
    )


# ---------------------------------------------------------------- well-formed loan events


def skipped_loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(reason, lines)`` for the lines the loan-event jobs skip: empty, header, malformed."""
    return reject_counts(parse_loans(loan_lines(spark, data_dir)))


def loans_per_student_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed lines per student number (as written), event month and action.

    The skipped lines are counted per reason (empty, header, malformed) during the same
    scan and stored in ``out_dir/skipped``; the counts are stored in ``out_dir/counts``.
    """
    out = job_folder(spark, "loans_per_student_month", out_dir)
    skipped = RejectCounter("loans_skipped", LOAN_DEFECTS)
    loans = accepted(skipped.watch(parse_loans(loan_lines(spark, data_dir))))
    counts = store(
        loans.groupBy("student_no", F.col("event_month").alias("month"), "action").agg(
            F.count(F.lit(1)).alias("n")
        ),
        f"{out}/counts",
    )
    skipped.write(spark, f"{out}/skipped")
    return counts


def distinct_items_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: well-formed lines, distinct items borrowed, distinct items overall.

    The (student, item) pairs are de-duplicated map-side before the shuffle, so a card
    with very many lines sends one row per item and task.
    """
    loans = well_formed(spark, data_dir)
    per_item = loans.groupBy("student_no", "item").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.max(F.when(F.col("action") == "BORROW", 1).otherwise(0)).alias("_borrowed"),
    )
    return per_item.groupBy("student_no").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_borrowed").cast("bigint").alias("borrowed_items"),
        F.count(F.lit(1)).alias("items"),
    )


def borrower_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the students who first used the library in a month, those active in each later month.

    ``(cohort, months_later, active, cohort_size, share)``, from well-formed lines; all actions
    count alike, and months without an active student of the cohort have no row.
    """
    months = well_formed(spark, data_dir).select("student_no", F.col("event_month").alias("_month")).distinct()
    cohort = F.min("_month").over(Window.partitionBy("student_no"))
    active = (
        months.withColumn("cohort", cohort)
        .groupBy("cohort", F.months_between("_month", "cohort").cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # Everybody is active in the month that they begin.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).withColumn("share", F.col("active") / F.col("cohort_size"))


def late_loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: well-formed lines, lines landing more than seven days after their event,
    and the largest landing delay in whole hours (rounded down)."""
    loans = well_formed(spark, data_dir, "landed_at")
    delay = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("event_time"))
    late = delay > F.lit(LATE_AFTER_DAYS * 24 * _MICROS_PER_HOUR)
    return loans.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late"),
        F.floor(F.max(delay) / F.lit(_MICROS_PER_HOUR)).cast("bigint").alias("max_delay_hours"),
    )


# ---------------------------------------------------------------- stored table


def count_by_key_merge(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Per-key counts kept in the stored table at ``table_path``, each loan file added once.

    ``first_landed`` is the earliest landing time of a file holding the key.  Running the job
    again adds only files that have landed since.
    """
    fold = incremental.fold_by_key(["key"], {"n": "sum", "first_landed": "min"})
    return incremental.StoredTable(spark, table_path, fold).add_new(
        accepted(keyed_lines(spark, data_dir, "landed_at")),
        "src_file",
        lambda new: new.groupBy("key").agg(
            F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first_landed")
        ),
    )


def peak_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: number of loans, the most open at one moment, and the first such second.

    A loan runs from a BORROW to the student's next RETURN of the item, or on for good.  One more row,
    with a null item, gives the same for all items together.
    """
    events = (
        accepted(parse_loans(read_table(spark, data_dir, ITEMS_TABLE, "src_file", "byte_offset", "line")))
        .where(F.col("action").isin("BORROW", "RETURN"))
        .select("student_no", "item", F.unix_seconds("event_time").alias("second"), (F.col("action") == "BORROW").alias("_out"))
        .distinct()
    )
    # Within a second, the return comes first.
    in_turn = Window.partitionBy("student_no", "item").orderBy("second", "_out")
    changes = (
        events.withColumn("_was_out", F.coalesce(F.lag("_out").over(in_turn), F.lit(False)))
        .where("_out <> _was_out")
        .select(F.explode(F.array("item", F.lit(None))).alias("item"), "second", F.when(F.col("_out"), 1).otherwise(-1).alias("step"))
    )
    changes = store(changes, scratch_path(spark, "loan-changes"))
    loans = changes.where("step = 1").groupBy("item").agg(F.count(F.lit(1)).alias("loans"))
    peaks = most_open(changes, "item")
    moment = F.date_format(F.timestamp_seconds("peak_second"), "yyyy-MM-dd HH:mm:ss")
    return loans.join(peaks, loans["item"].eqNullSafe(peaks["item"])).select(loans["item"], "loans", "peak", moment.alias("peak_at"))
