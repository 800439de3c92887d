"""Jobs over keyed document lines ``<doc_id> <word> <word> ...``.

Rows arrive as ``(src_file, byte_offset, line, landed_at)``; ``(src_file, byte_offset)``
identifies a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.text import space_split
from linemill.operators import incremental, text, tokens
from linemill.operators.quality import repeats_per_file
from linemill.operators.records import KEYED_DOC_DEFECTS, accepted, parse_keyed_docs as parse, require_well_formed, write_quarantine
from linemill.operators.segments import PER_SEGMENT, list_segments
from linemill.session import scratch_path
from linemill.sources.outputs import RejectCounter, job_folder, store
from linemill.sources.sinks import write_kv
from linemill.sources.tables import read_table

TABLE = "keyed_docs"
# Documents that ranked_search returns.
SEARCH_RESULTS = 20


def keyed_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    cols = columns or ("src_file", "byte_offset", "line")
    return read_table(spark, data_dir, TABLE, *cols)


def parsed_docs(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Well-formed lines as ``(src_file, byte_offset, extra..., doc_id, words)``."""
    lines = keyed_lines(spark, data_dir, "src_file", "byte_offset", "line", *extra)
    return accepted(parse(lines)).drop("line")


def parse_keyed_docs(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Each well-formed line as its id and word list.  Lines of only spaces are stored
    with their provenance and reason in ``quarantine_dir`` (default: a fresh folder under
    the checkpoint folder)."""
    write_quarantine(
        parse(keyed_lines(spark, data_dir)), quarantine_dir or scratch_path(spark, "keyed_docs_quarantine")
    )
    return parsed_docs(spark, data_dir).select("src_file", "byte_offset", "doc_id", "words")


def space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space token of every line, empty tokens included."""
    return tokens.space_tokens(keyed_lines(spark, data_dir), keep=("src_file", "byte_offset"))


def inverted_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Per word, the ids of all its occurrences sorted as strings and joined with ','.

    Stores the index in ``out_dir/index``, writes ``word TAB postings`` in word order to
    ``out_dir/text`` and the count of rejected lines (only spaces) to ``out_dir/rejected``.

    With ``strict``, a malformed line stops the job before it writes anything.
    """
    if strict:
        require_well_formed(parse(keyed_lines(spark, data_dir)))
    out = job_folder(spark, "inverted_index", out_dir)
    rejects = RejectCounter("inverted_index_rejects", KEYED_DOC_DEFECTS)
    docs = accepted(rejects.watch(parse(keyed_lines(spark, data_dir)))).drop("line")
    index = store(text.inverted_index(docs), f"{out}/index")
    rejects.write(spark, f"{out}/rejected")
    write_kv(index, f"{out}/text", ["word", "postings"], ["word"])
    return index


def inverted_index_segments(spark: SparkSession, data_dir: str, per_segment: int = PER_SEGMENT) -> DataFrame:
    """``inverted_index`` in rows of at most ``per_segment`` ids: ``(word, segment, postings)``.

    A word's segments joined with ',' in order give its one-row list.
    """
    words = text.doc_words(parsed_docs(spark, data_dir), keep=("src_file", "byte_offset"))
    return list_segments(words, "word", "doc_id", ["doc_id"], ["src_file", "byte_offset"], per_segment).select(
        "word", "segment", F.array_join("items", ",").alias("postings")
    )


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form index: one row per (word, doc_id) with its occurrence count."""
    return text.term_postings(parsed_docs(spark, data_dir))


def positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence with its document, line and 1-based position."""
    docs = parsed_docs(spark, data_dir)
    return docs.select(
        "doc_id", "src_file", "byte_offset", F.posexplode("words").alias("_pos", "word")
    ).select("word", "doc_id", "src_file", "byte_offset", (F.col("_pos") + 1).alias("position"))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the distinct document ids holding it and its total occurrences."""
    return text.document_frequency(parsed_docs(spark, data_dir))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency times ln(documents / documents holding the word), per (doc, word)."""
    return text.tf_idf(parsed_docs(spark, data_dir))


def doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document id: lines, words (empty tokens count) and distinct words."""
    docs = parsed_docs(spark, data_dir)
    per_doc = docs.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size("words")).cast("bigint").alias("words")
    )
    distinct = text.term_postings(docs).groupBy("doc_id").agg(F.count(F.lit(1)).alias("distinct_words"))
    return per_doc.join(distinct, "doc_id", "left").select(
        "doc_id", "lines", "words", F.coalesce("distinct_words", F.lit(0)).alias("distinct_words")
    )


def all_words_search(spark: SparkSession, data_dir: str, query: Sequence[str] | None = None) -> DataFrame:
    """Documents holding every query word, with the total occurrences of those words.

    Answered from the long-form index.  Without a query, the three words with the most
    postings are used (ties: smallest word), found by an aggregate and joined as a
    three-row table.
    """
    postings = text.term_postings(parsed_docs(spark, data_dir))
    if query is None:
        totals = postings.groupBy("word").agg(F.sum("tf").alias("_total"))
        wanted = totals.orderBy(F.col("_total").desc(), F.col("word").asc()).limit(3).select("word")
    else:
        words = sorted(set(query))
        if not words:
            return postings.select("doc_id", F.col("tf").alias("matches")).limit(0)
        wanted = spark.createDataFrame([(w,) for w in words], "word string")
    n_wanted = wanted.agg(F.count(F.lit(1))).scalar()
    hits = postings.join(F.broadcast(wanted), "word")
    return (
        hits.groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("_words"), F.sum("tf").cast("bigint").alias("matches"))
        .filter(F.col("_words") == n_wanted)
        .select("doc_id", "matches")
    )


def ranked_search(
    spark: SparkSession, data_dir: str, query: Sequence[str] | None = None, k: int = SEARCH_RESULTS
) -> DataFrame:
    """The ``k`` documents that best match the query words, by BM25: ``(rank, doc_id, score)``.

    A word counts more the rarer it is, and the more often it occurs for the document's length.
    Ties go to the smaller id.  Without a query, the words of the first document that has an id
    and words are looked up.
    """
    docs = parsed_docs(spark, data_dir)
    postings = text.term_postings(docs)
    lengths = docs.groupBy("doc_id").agg(F.sum(F.size("words")).alias("_len"))
    if query is None:
        first = lengths.where((F.col("doc_id") != "") & (F.col("_len") > 0)).agg(F.min("doc_id")).scalar()
        wanted = postings.where(F.col("doc_id") == first).select("word")
    else:
        wanted = spark.createDataFrame([(w,) for w in sorted(set(query))], "word string")
    hits = postings.join(wanted, "word", "left_semi")
    holding = hits.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    n_docs = lengths.agg(F.count(F.lit(1))).scalar()
    mean_length = lengths.agg(F.avg("_len")).scalar()
    rarity = F.log(1 + (n_docs - F.col("_df") + 0.5) / (F.col("_df") + 0.5))
    weight = 2.2 * F.col("tf") / (F.col("tf") + 1.2 * (0.25 + 0.75 * F.col("_len") / mean_length))
    best = (
        hits.join(holding, "word")
        .join(lengths, "doc_id")
        .groupBy("doc_id")
        .agg(F.round(F.sum(rarity * weight), 6).alias("score"))
        .orderBy(F.col("score").desc(), "doc_id")
        .limit(k)
    )
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), "doc_id"))
    return best.select(rank.alias("rank"), "doc_id", "score")


def keyed_doc_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, empty lines, only-space lines, empty ids, lines without words and
    lines whose id already appeared on an earlier line anywhere in the table.

    "Earlier" orders lines by (src_file, byte_offset).  Per id, only its first line is not
    a repeat, so the repeats in a file are its lines with that id minus one in the file
    holding the id's first line; no window over a possibly huge id group is needed.
    """
    lines = keyed_lines(spark, data_dir)
    tok = space_split("line")
    staged = lines.select(
        "src_file", "byte_offset", "line", tok.alias("_t")
    ).withColumn("_only_spaces", (F.length("line") > 0) & (F.size("_t") == 0))
    per_file = staged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.length("line") == 0, 1).otherwise(0)).cast("bigint").alias("empty"),
        F.sum(F.when(F.col("_only_spaces"), 1).otherwise(0)).cast("bigint").alias("only_spaces"),
        F.sum(F.when(F.col("line").startswith(" ") & ~F.col("_only_spaces"), 1).otherwise(0))
        .cast("bigint")
        .alias("empty_id"),
        F.sum(F.when((F.size("_t") == 1) & (F.get("_t", 0) != ""), 1).otherwise(0))
        .cast("bigint")
        .alias("no_words"),
    )
    ids = staged.filter(F.size("_t") > 0).select("src_file", "byte_offset", F.get("_t", 0).alias("doc_id"))
    repeats = repeats_per_file(ids, ["doc_id"]).withColumnRenamed("repeated", "repeated_ids")
    return per_file.join(repeats, "src_file", "left").select(
        "src_file", "lines", "empty", "only_spaces", "empty_id", "no_words",
        F.coalesce("repeated_ids", F.lit(0)).cast("bigint").alias("repeated_ids"),
    )


# ---------------------------------------------------------------- incremental tables


def latest_documents(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Each document id's most recently landed line (ties: greatest file, then offset), kept in
    the stored table at ``table_path``, to which each file is added once."""
    latest = incremental.latest_by_key(["doc_id"], ["landed_at", "src_file", "byte_offset"], ["words"])
    return (
        incremental.StoredTable(spark, table_path, latest)
        .add_new(parsed_docs(spark, data_dir, "landed_at"), "src_file", latest)
        .select("doc_id", "src_file", "byte_offset", "landed_at", "words")
    )


def inverted_index_merge(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Long-form index kept in the stored table at ``table_path``, each file added once.

    Lines are dealt to tasks before their words are counted.  Few words repeat with the same id, so a
    task that counted all the lines of a large block of input would hold nearly all of their words.
    """
    fold = incremental.fold_by_key(["word", "doc_id"], {"tf": "sum", "files": "sum"})
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(new: DataFrame) -> DataFrame:
        dealt = new.repartition(tasks, "src_file", "byte_offset")
        per_file = text.doc_words(dealt, keep=("src_file",)).groupBy("word", "doc_id", "src_file").agg(
            F.count(F.lit(1)).alias("_tf")
        )
        return per_file.groupBy("word", "doc_id").agg(F.sum("_tf").alias("tf"), F.count(F.lit(1)).alias("files"))

    return incremental.StoredTable(spark, table_path, fold).add_new(parsed_docs(spark, data_dir), "src_file", count)
