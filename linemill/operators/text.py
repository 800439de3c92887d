"""Word counts, pair counts and inverted indexes.

Every aggregate here has a grouping key, so Spark plans a partial aggregation before the
shuffle (the map-side combine) and a final one after it; a frequent word costs one
partial row per task, not one row per occurrence.

Posting lists are built from per-(word, document) counts, so a word's list holds one
entry per distinct document and is expanded to one id per occurrence only when the
final string is formed.  The joined-string form still puts a word's whole list into one
row; ``term_postings`` and ``offset_postings`` are the long forms for large corpora.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import space_split, strip_bom, whitespace_words


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- whole files


def body_words(files: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per whitespace-delimited word of each body (leading byte-order mark removed).

    Newlines are whitespace, so bodies need not be split into lines first.
    """
    return files.select(*keep, F.explode(whitespace_words(strip_bom(F.col(body_col)))).alias("word"))


def count_words(files: DataFrame, body_col: str = "body") -> DataFrame:
    """``(word, n)``: occurrences of every whitespace-delimited word over all bodies."""
    return _count(body_words(files, body_col), "word")


def count_words_per_file(files: DataFrame, path_col: str = "path", body_col: str = "body") -> DataFrame:
    """``(path, word, n)``: word occurrences within each file."""
    return _count(body_words(files, body_col, keep=(path_col,)), path_col, "word")


# ---------------------------------------------------------------- lines


def count_bigrams(pairs: DataFrame) -> DataFrame:
    """``(first, second, n)`` from rows of neighbouring token pairs."""
    return _count(pairs, "first", "second")


def offset_postings(lines: DataFrame) -> DataFrame:
    """``(word, path, file, byte_offset, occurrences)``: each space token per line position."""
    tokens = lines.select("path", "file", "byte_offset", F.explode(space_split("line")).alias("word"))
    return tokens.groupBy("word", "path", "file", "byte_offset").agg(
        F.count(F.lit(1)).cast("int").alias("occurrences")
    )


def offset_index(lines: DataFrame) -> DataFrame:
    """``(word, postings)``: ``file@offset`` of every occurrence, sorted, joined with ``;``."""
    tokens = lines.select("file", "byte_offset", F.explode(space_split("line")).alias("word"))
    per_line = tokens.groupBy("word", "file", "byte_offset").agg(F.count(F.lit(1)).alias("c"))
    grouped = per_line.groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct("file", "byte_offset", "c"))).alias("_p")
    )
    entries = F.flatten(
        F.transform(
            "_p",
            lambda x: F.array_repeat(
                F.concat(x["file"], F.lit("@"), x["byte_offset"].cast("string")), x["c"].cast("int")
            ),
        )
    )
    return grouped.select("word", F.array_join(entries, ";").alias("postings"))


# ---------------------------------------------------------------- keyed documents


def doc_words(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence of parsed keyed documents: ``doc_id, keep..., word``."""
    return docs.select("doc_id", *keep, F.explode("words").alias("word"))


def term_postings(docs: DataFrame) -> DataFrame:
    """``(word, doc_id, tf)``: occurrences of each word over all lines of each document id."""
    return doc_words(docs).groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def inverted_index(docs: DataFrame) -> DataFrame:
    """``(word, postings)``: the id of every occurrence, sorted as strings, joined with ``,``."""
    grouped = term_postings(docs).groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct("doc_id", "tf"))).alias("_p")
    )
    entries = F.flatten(F.transform("_p", lambda x: F.array_repeat(x["doc_id"], x["tf"].cast("int"))))
    return grouped.select("word", F.array_join(entries, ",").alias("postings"))


def document_frequency(docs: DataFrame) -> DataFrame:
    """``(word, docs, occurrences)``: distinct ids holding a word and its total occurrences."""
    return term_postings(docs).groupBy("word").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("tf").cast("bigint").alias("occurrences")
    )


def tf_idf(docs: DataFrame) -> DataFrame:
    """``(doc_id, word, tf, df, tf_idf)`` with ``tf * ln(D / df)``, D = distinct ids."""
    tp = term_postings(docs)
    df_ = tp.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # D is a scalar subquery: one number computed by a global aggregate.
    n_docs = docs.select("doc_id").distinct().agg(F.count(F.lit(1))).scalar()
    return tp.join(df_, "word").select(
        "doc_id",
        "word",
        "tf",
        "df",
        (F.col("tf") * F.log(n_docs / F.col("df"))).alias("tf_idf"),
    )
