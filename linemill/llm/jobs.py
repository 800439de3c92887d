"""The corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.embedding_join import link_vectors
from linemill.llm.html_extraction import extract_main_text
from linemill.llm.language_id import fit_language_model, label_languages
from linemill.llm.ngram_join import link_similar
from linemill.llm.packing import pack_documents
from linemill.llm.quality_rules import apply_quality_rules
from linemill.llm.secret_scan import BASE_KINDS, scan_secrets
from linemill.llm.sentencepiece_codec import decode_pieces, encode_pieces
from linemill.llm.toxicity import fit_toxicity_model, score_toxicity
from linemill.sources.tables import read_table


def word_tokenizer() -> str:
    """File of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(column: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id's decimal digits; nulls are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string")), F.lit(folds)), F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four of five folds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", fold("doc_id", 5) == 0
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return label_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_spans").alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return pack_documents(docs, word_tokenizer())


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int = 12_000
) -> DataFrame:
    """Texts of about ``max_rows`` labelled documents, spread evenly over the labels.

    The sample's ids are few whatever the size of the tables, so they are sent to the texts.
    """
    known = labels.where(F.col(label_col).isNotNull()).select("doc_id", label_col)
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.where(
        F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(1_000_000)) < int(1_000_000 * share)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    model = fit_toxicity_model(labelled_sample(docs, labels.where(fold("doc_id", 3) != 1), "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("toxic_pred").alias("predicted"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the basic kinds, and all spans."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = scan_secrets(docs)
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"].isin(BASE_KINDS))

    def listed(some: Column) -> Column:
        return F.array_join(
            F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is worth keeping, with the counts that it was judged by.

    Texts of under ten words, and those with more than a fifth of their words in repeated
    passages, fail before any rule is asked.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    counts = F.col("counts")
    failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
    return (
        apply_quality_rules(docs)
        .withColumn("base_failed", failed)
        .select(
            "doc_id",
            "counts.n_words",
            "counts.word_chars",
            "counts.n_symbols",
            "counts.n_dup_lines",
            "counts.n_repeat_words",
            "base_failed",
            (~F.col("base_failed") & F.col("kept")).alias("kept"),
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id",
        "url",
        F.col("main_text").alias("text"),
        F.char_length("main_text").cast("bigint").alias("n_chars"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text again."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by links of nine tenths likeness in runs of three words."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return link_similar(docs, size=3, percent=90)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every embedding by links of a cosine of 0.98 or more within its label."""
    return link_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
