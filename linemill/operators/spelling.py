"""Words that are one slip apart, found through their deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _deletions(words: DataFrame) -> DataFrame:
    """``(key, at, letter)`` and the columns of ``words``: each word with one letter left out, and the
    whole word with ``at`` -1."""
    whole = F.struct(F.col("word").alias("key"), F.lit(-1).alias("at"), F.lit("").alias("letter"))
    without = F.transform(
        F.sequence(F.lit(0), F.length("word") - 1),
        lambda i: F.struct(
            F.concat(F.substring("word", F.lit(1), i), F.substring("word", i + 2, F.length("word"))).alias("key"),
            i.alias("at"),
            F.substring("word", i + 1, F.lit(1)).alias("letter"),
        ),
    )
    return words.select("*", F.inline(F.concat(F.array(whole), without)))


def one_slip_apart(words: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of different words ``(word, other)`` of which one comes from the other by inserting,
    deleting or replacing a letter or swapping two neighbours.

    Such words are equal once a letter is left out of one or both.  Where the letters stood tells a
    slip from two of them, so no pair is compared by itself.
    """
    a = _deletions(words.select("word"))
    b = _deletions(others.select("word")).select(
        "key", F.col("word").alias("other"), F.col("at").alias("_at"), F.col("letter").alias("_letter")
    )
    one_longer = (F.col("at") < 0) != (F.col("_at") < 0)
    replaced = F.col("at") == F.col("_at")
    swapped = (F.abs(F.col("at") - F.col("_at")) == 1) & (F.col("letter") == F.col("_letter"))
    return (
        a.join(b, "key")
        .where((F.col("word") != F.col("other")) & (one_longer | replaced | swapped))
        .select("word", "other")
        .distinct()
    )
