"""A cascade of quality rules that rejects poor documents as cheaply as it can.

A document is kept if no rule rejects it, so the order of the rules doesn't change the result,
only its cost.  Each rule is timed on a sample, along with the share that it rejects, and the
rules then run in falling order of rejections per second.  The first hit settles a document:
the rules behind it aren't evaluated.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrays import let, words
from linemill.llm.storage import stored

WINDOW = 5


def repeated_words(found: Column) -> Column:
    """Number of words in windows of five words that occur twice or more, first ones included."""

    def windows(hashes: Column) -> Column:
        return F.when(
            F.size(hashes) >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                lambda i: F.xxhash64(*(hashes[i + k] for k in range(WINDOW))),
            ),
        ).otherwise(F.array().cast("array<bigint>"))

    def places(hashes: Column) -> Column:
        """Start of every window whose hash occurs elsewhere, ascending."""
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            ordered,
            lambda o: F.filter(
                o,
                lambda w, k: F.coalesce(F.get(o, k + 1)["h"] == w["h"], F.lit(False))
                | F.coalesce(F.get(o, k - 1)["h"] == w["h"], F.lit(False)),
            ),
        )
        return F.sort_array(again["i"])

    def covered(starts: Column) -> Column:
        """Words in the windows; each adds those up to the next window's start."""
        return F.aggregate(
            F.transform(
                starts,
                lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))),
            ),
            F.lit(0).cast("bigint"),
            lambda total, n: total + n,
        )

    return let(
        let(F.transform(found, lambda word: F.xxhash64(word)), windows),
        lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")
        ).otherwise(let(places(hashes), covered)),
    )


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules share, as the struct column ``counts``.

    ``n_words``, ``word_chars``, ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` and
    ``n_dup_lines`` (lines with a word, and those equal to an earlier one) and ``n_repeat_words``.
    All are 0 for null, empty and blank texts.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    held = docs.withColumn("_words", words(text))
    found = F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return held.withColumn(
        "counts",
        F.struct(
            F.size(found).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(
                lines,
                lambda own: F.struct(
                    F.size(own).cast("bigint").alias("n"),
                    (F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("dup"),
                ),
            ).alias("lines"),
            repeated_words(found).alias("n_repeat_words"),
        ),
    ).withColumn(
        "counts",
        F.struct(
            "counts.n_words",
            "counts.word_chars",
            "counts.n_symbols",
            F.col("counts.lines.n").alias("n_lines"),
            F.col("counts.lines.dup").alias("n_dup_lines"),
            "counts.n_repeat_words",
        ),
    ).drop("_words")


@dataclass(frozen=True)
class Rule:
    """Rejects a document if ``rejects(text, counts)`` is true."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _share(text: Column, pattern: str, of: Column) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(of, F.lit(1))


RULES = [
    Rule("symbols", lambda t, c: c["n_symbols"] > 0.1 * c["n_words"]),
    Rule("word_length", lambda t, c: ~(c["word_chars"] / F.greatest(c["n_words"], F.lit(1))).between(2, 20)),
    Rule("repeated_lines", lambda t, c: (c["n_dup_lines"] > 3) & (10 * c["n_dup_lines"] > 3 * c["n_lines"])),
    Rule("capitals", lambda t, c: _share(t, r"\p{Lu}", c["word_chars"]) > 0.4),
    Rule("letters", lambda t, c: F.char_length(F.regexp_replace(t, r"\P{L}+", "")) < 0.5 * c["word_chars"]),
    Rule("digits", lambda t, c: _share(t, r"\p{Nd}", c["word_chars"]) > 0.3),
    Rule("bullets", lambda t, c: _share(t, r"(?m)^\s*[-*•]", c["n_lines"]) > 0.9),
    Rule("ellipses", lambda t, c: _share(t, r"(?m)(\.\.\.|…)\s*$", c["n_lines"]) > 0.3),
]


def by_rejections_per_cost(
    counted: DataFrame, rules: list[Rule], text_col: str = "text", max_rows: int = 1_000
) -> list[Rule]:
    """Order rules by the share that each rejects over the time that it takes on a sample.

    About ``max_rows`` rows, spread evenly, are stored once and read by each rule.
    """
    share = min(1.0, max_rows / max(1, counted.select(text_col).count()))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    drawn = counted.where(F.pmod(F.xxhash64(text, F.lit(31)), F.lit(1_000_000)) < int(1_000_000 * share))
    sample = stored(text_counts(drawn.select(text.alias("text"))), "rule-sample").coalesce(1)

    def rate(rule: Rule) -> float:
        hit = F.avg(rule.rejects(F.col("text"), F.col("counts")).cast("double"))
        took = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.agg(hit).first()[0] or 0.0
            took.append(time.perf_counter() - began)
        return rejected / min(took)

    rates = {rule.name: rate(rule) for rule in rules}
    return sorted(rules, key=lambda rule: (-rates[rule.name], rule.name))


def apply_quality_rules(
    docs: DataFrame, rules: list[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add ``counts`` (see ``text_counts``) and ``kept``, true if no rule rejects the document.

    Null, empty and blank texts are rejected.  Repeated rows get the same verdict; an empty table
    stays empty; other columns pass through, and columns named ``counts`` or ``kept`` are
    replaced.
    """
    text, counts = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.col("counts")
    verdict = F.when(counts["n_words"] == 0, False)
    for rule in by_rejections_per_cost(docs, rules, text_col):
        verdict = verdict.when(rule.rejects(text, counts), False)
    return text_counts(docs, text_col).withColumn("kept", verdict.otherwise(True))
