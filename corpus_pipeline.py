"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as a table that it can read again.  All
but the last return the columns of the documents.  Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.jobs import labelled_sample, word_tokenizer
from linemill.llm.language_id import UNDETERMINED, fit_language_model, label_languages
from linemill.llm.ngram_join import link_similar
from linemill.llm.packing import pack_documents
from linemill.llm.secret_scan import mask_secrets, scan_secrets
from linemill.llm.storage import stored
from linemill.llm.toxicity import fit_toxicity_model, score_toxicity
from linemill.sources.tables import read_table

#: A text whose main language is less certain than this is rejected.
LEAST_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a known language, and note it.

    Null and empty texts go, as do those without letters.  If no document has a label to learn
    from, all stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    found = label_languages(docs, model).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    )
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the model learned from the labels calls toxic."""
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic")
    model = fit_toxicity_model(labelled_sample(docs, labels, "toxic"))
    return score_toxicity(docs, model).where("toxic_pred = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of alike ones.

    Rows without id stay, and so do rows that share the lowest id.
    """
    groups = link_similar(docs)
    copies = stored(groups.where("component_id <> doc_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    masked = scan_secrets(docs).withColumn("text", mask_secrets(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: every piece of every document with its token ids and its place."""
    return pack_documents(docs, word_tokenizer(), keep_ids=True)


STAGES = [
    ("language identification", identify_language),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing what each one keeps."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
