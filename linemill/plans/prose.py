"""Jobs over the prose corpus: one row per file, ``(path, body)``.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; the ``*_of`` functions
take the files DataFrame instead, so the same logic runs on a folder of text files read
with ``linemill.sources.read_whole_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.dates import utc_day
from linemill.functions.text import (
    LINE_PIECE_PATTERN,
    folder_of,
    strip_bom,
    strip_terminator,
    whitespace_words,
)
from linemill.operators import incremental, sketches, text, tokens
from linemill.operators.block_lines import block_lines
from linemill.operators.lines import file_lines as split_lines
from linemill.operators.ordering import global_row_number
from linemill.operators.segments import PER_SEGMENT, list_segments
from linemill.operators.spelling import one_slip_apart
from linemill.session import scratch_path
from linemill.sources.outputs import job_folder, store
from linemill.sources.sinks import write_kv, write_lines
from linemill.sources.tables import read_table

TABLE = "prose_files"
BLOCKS = "file_blocks"


def prose(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The prose files, narrowed to ``columns``."""
    return read_table(spark, data_dir, TABLE, *(columns or ("path", "body")))


# ---------------------------------------------------------------- counts


def word_count_of(files: DataFrame) -> DataFrame:
    """``(word, n)`` over all bodies."""
    return text.count_words(files)


def word_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Occurrences of every whitespace-delimited word in the corpus.

    Stores the counts in ``out_dir/counts`` and writes ``word TAB n`` in word order
    (UTF-8 bytes) to ``out_dir/text``; the folder must not exist.

    No line is malformed here, so ``strict`` changes nothing.
    """
    out = job_folder(spark, "word_count", out_dir)
    counts = store(word_count_of(prose(spark, data_dir)), f"{out}/counts")
    write_kv(counts, f"{out}/text", ["word", "n"], ["word"])
    return counts


def bigram_count_of(files: DataFrame) -> DataFrame:
    lines = split_lines(files, with_offsets=False)
    return text.count_bigrams(tokens.adjacent_pairs(lines))


def bigram_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Ordered pairs of neighbouring single-space tokens within each line, counted.

    Stores the counts in ``out_dir/counts`` and writes ``first TAB second TAB n`` ordered
    by first then second to ``out_dir/text``.

    No line is malformed here, so ``strict`` changes nothing.
    """
    out = job_folder(spark, "bigram_count", out_dir)
    counts = store(bigram_count_of(prose(spark, data_dir)), f"{out}/counts")
    write_kv(counts, f"{out}/text", ["first", "second", "n"], ["first", "second"])
    return counts


def word_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, word, n)``: word occurrences within each file."""
    return text.count_words_per_file(prose(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, by count descending then word ascending."""
    counts = word_count_of(prose(spark, data_dir))
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "n"
    )


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(length, occurrences, distinct_words)`` by word length in code points."""
    counts = word_count_of(prose(spark, data_dir))
    return counts.groupBy(F.char_length("word").alias("length")).agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_words")
    )


def sorted_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts rendered as ``word TAB n`` lines numbered in word order.

    Writes the lines to ``out_dir/text`` (part files concatenate in position order; the
    write fails if the folder exists) and returns ``(pos, text)``.
    """
    out = job_folder(spark, "sorted_text_export", out_dir)
    counts = word_count_of(prose(spark, data_dir))
    numbered = global_row_number(counts, ["word"])
    lines = numbered.select(
        "pos", F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string")).alias("text")
    )
    write_lines(lines, f"{out}/text", "text")
    return lines


# ---------------------------------------------------------------- lines and tokens


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line: path, base name, 1-based number, byte offset, text."""
    return split_lines(prose(spark, data_dir))


def wide_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, with byte offsets, of text files that are stored in blocks because of their size."""
    return block_lines(read_table(spark, data_dir, BLOCKS, "path", "block_start", "data"))


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence with its path, line number and place in the line."""
    lines = split_lines(prose(spark, data_dir), with_offsets=False)
    return tokens.whitespace_tokens(lines, keep=("path", "line_no"))


def adjacent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per neighbouring token pair with its path, line number and place."""
    lines = split_lines(prose(spark, data_dir), with_offsets=False)
    return tokens.adjacent_pairs(lines, keep=("path", "line_no"))


def offset_index_of(files: DataFrame) -> DataFrame:
    return text.offset_index(split_lines(files))


def offset_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """For each space token, ``file@byte_offset`` of every line holding it, once per occurrence.

    Line offsets are derived from the whole files.  Stores the index in
    ``out_dir/index`` and writes ``word TAB postings`` in word order to ``out_dir/text``.

    No line is malformed here, so ``strict`` changes nothing.
    """
    out = job_folder(spark, "offset_index", out_dir)
    index = store(offset_index_of(prose(spark, data_dir)), f"{out}/index")
    write_kv(index, f"{out}/text", ["word", "postings"], ["word"])
    return index


def offset_index_segments(spark: SparkSession, data_dir: str, per_segment: int = PER_SEGMENT) -> DataFrame:
    """``offset_index`` in rows of at most ``per_segment`` places: ``(word, segment, postings)``.

    A word's segments joined with ';' in order give its one-row list.
    """
    words = tokens.space_tokens(split_lines(prose(spark, data_dir)), keep=("path", "file", "byte_offset")).select(
        F.col("token").alias("word"),
        "path",
        "file",
        "byte_offset",
        F.concat("file", F.lit("@"), F.col("byte_offset").cast("string")).alias("place"),
    )
    return list_segments(words, "word", "place", ["file", "byte_offset"], ["path"], per_segment).select(
        "word", "segment", F.array_join("items", ";").alias("postings")
    )


def offset_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form offset index: one row per (word, path, line offset) with its occurrences."""
    return text.offset_postings(split_lines(prose(spark, data_dir)))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines seen at least twice, with total occurrences and distinct files."""
    lines = split_lines(prose(spark, data_dir), with_offsets=False).filter(F.length("line") > 0)
    per_file = lines.groupBy("line", "path").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("c").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("files"))
        .filter(F.col("occurrences") >= 2)
    )


# ---------------------------------------------------------------- next-word statistics


def next_word_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first token's followers that are the second token."""
    pairs = bigram_count_of(prose(spark, data_dir))
    totals = pairs.groupBy("first").agg(F.sum("n").cast("bigint").alias("first_total"))
    return pairs.join(totals, "first").select(
        "first", "second", "n", "first_total", (F.col("n") / F.col("first_total")).alias("p")
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often two tokens are neighbours than chance would have it.

    ``expected`` is the count that chance would give, ``pmi`` the base-2 logarithm of the true count
    over it.  The pair counts are stored once, since three sums and the result read them.
    """
    pairs = store(bigram_count_of(prose(spark, data_dir)), scratch_path(spark, "collocations"))
    firsts = pairs.groupBy("first").agg(F.sum("n").cast("double").alias("_first_n"))
    seconds = pairs.groupBy("second").agg(F.sum("n").cast("double").alias("_second_n"))
    total = pairs.agg(F.sum("n")).scalar()
    return (
        pairs.join(firsts, "first")
        .join(seconds, "second")
        .withColumn("expected", F.col("_first_n") * F.col("_second_n") / total)
        .select("first", "second", "n", "expected", F.log2(F.col("n") / F.col("expected")).alias("pmi"))
    )


def most_likely_next_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token, its most frequent follower (ties: smallest token) and follower count."""
    pairs = bigram_count_of(prose(spark, data_dir))
    best = pairs.groupBy("first").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("second"))).alias("_best"),
        F.count(F.lit(1)).alias("followers"),
    )
    return best.select(
        "first",
        F.col("_best.second").alias("next"),
        (-F.col("_best.neg_n")).alias("n"),
        "followers",
    )


def phrase_lines(
    spark: SparkSession, data_dir: str, first: str | None = None, second: str | None = None
) -> DataFrame:
    """Lines holding the two-token phrase ``first second`` as neighbours, with hit counts.

    Without a phrase, the corpus's most frequent pair is used (ties: smallest first,
    then second); it is found by an aggregate and joined as a one-row table.
    """
    files = prose(spark, data_dir)
    lines = split_lines(files)
    pairs = tokens.adjacent_pairs(lines, keep=("path", "file", "byte_offset"))
    if first is None or second is None:
        counts = text.count_bigrams(pairs.select("first", "second"))
        top = counts.agg(
            F.min(F.struct((-F.col("n")).alias("neg_n"), "first", "second")).alias("_t")
        ).select(F.col("_t.first").alias("_a"), F.col("_t.second").alias("_b"))
        hits = pairs.join(F.broadcast(top), (F.col("first") == F.col("_a")) & (F.col("second") == F.col("_b")))
    else:
        hits = pairs.filter((F.col("first") == F.lit(first)) & (F.col("second") == F.lit(second)))
    return hits.groupBy("path", "file", "byte_offset").agg(F.count(F.lit(1)).cast("int").alias("hits"))


# ---------------------------------------------------------------- file statistics


def _line_lengths(body: F.Column) -> F.Column:
    """Code-point lengths of the body's lines (terminators and a leading mark removed)."""
    pieces = F.regexp_extract_all(body, F.lit(LINE_PIECE_PATTERN), 0)
    return F.transform(
        pieces,
        lambda x, i: F.char_length(
            F.when(i == 0, strip_bom(strip_terminator(x))).otherwise(strip_terminator(x))
        ),
    )


def file_text_stats_of(files: DataFrame) -> DataFrame:
    body = F.col("body")
    stats = files.select("path", "body", _line_lengths(body).alias("_len"))
    return stats.select(
        "path",
        F.size("_len").cast("bigint").alias("lines"),
        F.size(F.filter("_len", lambda n: n == 0)).cast("bigint").alias("blank_lines"),
        F.size(whitespace_words(strip_bom(body))).cast("bigint").alias("words"),
        F.char_length(body).cast("bigint").alias("chars"),
        F.octet_length(body).cast("bigint").alias("bytes"),
        F.coalesce(F.array_max("_len"), F.lit(0)).cast("bigint").alias("longest_line"),
    )


def file_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, blank lines, words, characters, bytes and longest line."""
    return file_text_stats_of(prose(spark, data_dir))


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: files, lines, words, distinct words, bytes and empty files of the corpus."""
    files = prose(spark, data_dir)
    stats = file_text_stats_of(files)
    distinct_words = text.count_words(files).agg(F.count(F.lit(1))).scalar()
    return stats.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("words").cast("bigint").alias("words"),
        distinct_words.alias("distinct_words"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.sum(F.when(F.col("bytes") == 0, 1).otherwise(0)).cast("bigint").alias("empty_files"),
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose bodies are byte-identical to another file's, grouped by content.

    Files are grouped by a SHA-256 digest and byte length of the body, so only a short
    key moves through the shuffle, never the bodies themselves.
    """
    files = prose(spark, data_dir)
    keyed = files.select(
        "path", F.sha2(F.col("body"), 256).alias("_digest"), F.octet_length("body").alias("_len")
    )
    groups = (
        keyed.groupBy("_digest", "_len")
        .agg(F.min("path").alias("group_first"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
    return keyed.join(groups, ["_digest", "_len"]).select("path", "group_first", "copies")


# ---------------------------------------------------------------- approximate answers


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per folder, and for the whole corpus as folder ``'*'``."""
    # A folder without words has a row too: the outer explode gives its files a null, which isn't counted.
    words = prose(spark, data_dir).select(
        folder_of("path").alias("folder"), F.explode_outer(whitespace_words(strip_bom(F.col("body")))).alias("word")
    )
    return sketches.distinct_by_group(words, "folder", "word", total_label="*").withColumnRenamed(
        "estimate", "distinct_words"
    )


def heavy_hitter_words(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Words holding at least ``share`` of all word occurrences, with estimated counts."""
    words = text.body_words(prose(spark, data_dir))
    return sketches.heavy_hitters(words, "word", share).withColumnRenamed("item", "word")


# ---------------------------------------------------------------- stored table


def word_count_merge(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Word counts kept in the stored table at ``table_path``, each landing day (UTC) added once.

    ``last_day`` is the latest day a word occurred on.  Running the job again adds only days
    that the table doesn't have yet.
    """
    fold = incremental.fold_by_key(["word"], {"n": "sum", "last_day": "max"})
    return incremental.StoredTable(spark, table_path, fold).add_new(
        prose(spark, data_dir, "path", "body", "landed_at").withColumn("day", utc_day("landed_at")),
        "day",
        lambda new: text.body_words(new, keep=("day",))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), F.max("day").alias("last_day")),
    )


def likely_misspellings(spark: SparkSession, data_dir: str, times: int = 10) -> DataFrame:
    """Words one slip away from a word at least ``times`` as frequent, with the most frequent such word.

    Case is ignored, and only words of four or more characters, all letters, take part.
    """
    words = (
        text.body_words(prose(spark, data_dir))
        .select(F.lower("word").alias("word"))
        .where(F.col("word").rlike(r"\A\p{L}{4,}\z"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = store(words, scratch_path(spark, "spelling"))
    # Nothing rarer than ``times`` can be a suggestion.
    pairs = one_slip_apart(counts, counts.where(F.col("n") >= times))
    known = counts.select(F.col("word").alias("other"), F.col("n").alias("_n"))
    return (
        pairs.join(counts, "word")
        .join(known, "other")
        .where(F.col("_n") >= times * F.col("n"))
        .groupBy("word", "n")
        .agg(F.min(F.struct((-F.col("_n")).alias("_n"), "other")).alias("_best"))
        .select("word", "n", F.col("_best.other").alias("suggestion"), (-F.col("_best._n")).alias("suggestion_n"))
    )
