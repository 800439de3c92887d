"""Row generators: one row per word, token or neighbouring token pair.

None of them folds case, strips punctuation or drops stop words.  Other input columns
pass through.  Positions are 1-based and come from ``posexplode``, so no sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import space_split, whitespace_words


def whitespace_tokens(lines: DataFrame, keep: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """One row per whitespace-delimited word: ``keep..., word_no, word``."""
    return lines.select(
        *keep, F.posexplode(whitespace_words(line_col)).alias("_pos", "word")
    ).select(*keep, (F.col("_pos") + 1).alias("word_no"), "word")


def space_tokens(lines: DataFrame, keep: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """One row per single-space-separated token, empties included: ``keep..., token_no, token``."""
    return lines.select(
        *keep, F.posexplode(space_split(line_col)).alias("_pos", "token")
    ).select(*keep, (F.col("_pos") + 1).alias("token_no"), "token")


def adjacent_pairs(lines: DataFrame, keep: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """One row per pair of neighbouring space tokens in a line: ``keep..., pair_no, first, second``.

    Lines with fewer than two tokens give no rows; pairs never cross lines.
    """
    w = F.col("_w")
    m = F.greatest(F.size(w) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(w, 1, m).alias("first"), F.slice(w, 2, m).alias("second"))
    return (
        lines.select(*keep, space_split(line_col).alias("_w"))
        .select(*keep, F.posexplode(pairs).alias("_pos", "_pair"))
        .select(
            *keep,
            (F.col("_pos") + 1).alias("pair_no"),
            F.col("_pair.first").alias("first"),
            F.col("_pair.second").alias("second"),
        )
    )
