"""Language identification that labels the spans of mixed-language texts.

A word's script narrows the languages that it can belong to.  Within those, letter n-grams
score the word for each language.  A Viterbi pass over a text's words then finds the labelling
with the highest total score, where every change of language costs ``switch_penalty``, so a
stray foreign-looking word doesn't open a span of its own while a quoted passage does.
"""

from __future__ import annotations

import unicodedata
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.storage import stored
from linemill.llm.word_table import WordTable
from linemill.llm.worker_memory import memo, small_slices

UNDETERMINED = "und"

# First and last code point of the letters of common scripts.
SCRIPT_RANGES = [
    (0x0041, 0x024F, "latin"),
    (0x0370, 0x03FF, "greek"),
    (0x0400, 0x052F, "cyrillic"),
    (0x0530, 0x058F, "armenian"),
    (0x0590, 0x05FF, "hebrew"),
    (0x0600, 0x077F, "arabic"),
    (0x0900, 0x097F, "devanagari"),
    (0x0980, 0x09FF, "bengali"),
    (0x0B80, 0x0BFF, "tamil"),
    (0x0E00, 0x0E7F, "thai"),
    (0x10A0, 0x10FF, "georgian"),
    (0x1100, 0x11FF, "hangul"),
    (0x1E00, 0x1EFF, "latin"),
    (0x1F00, 0x1FFF, "greek"),
    (0x3040, 0x30FF, "kana"),
    (0x3400, 0x4DBF, "han"),
    (0x4E00, 0x9FFF, "han"),
    (0xAC00, 0xD7AF, "hangul"),
    (0x20000, 0x2FA1F, "han"),
]
_STARTS = np.array([first for first, _, _ in SCRIPT_RANGES])
_ENDS = np.array([last for _, last, _ in SCRIPT_RANGES])

GRAM_SIZES = (2, 3, 4)
#: Letter n-grams are told apart by a hash with so many values.
GRAM_BUCKETS = 1 << 18
#: Score taken from languages that aren't written in a word's script.
WRONG_SCRIPT = -20.0
#: A single word can speak this much for or against a language.
MOST_PER_WORD = 6.0

_MARK = 10  # a line feed parts words, so it never occurs within one


@cache
def _letter_table() -> np.ndarray:
    """Whether each code point is a letter or the mark between words."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    table[_MARK] = True
    return table


def script_numbers(codes: np.ndarray) -> np.ndarray:
    """Index into ``SCRIPT_RANGES`` of the range of each code point, or -1."""
    at = np.searchsorted(_STARTS, codes, side="right") - 1
    return np.where((at >= 0) & (codes <= _ENDS[at]), at, -1)


def word_letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words' letters in lower case, with marks around each word, and the
    position of the mark before each word."""
    joined = unicodedata.normalize("NFC", "\n".join(["", *words, ""]).lower())
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    codes = codes[_letter_table()[codes]]
    return codes, np.flatnonzero(codes == _MARK)


def gram_buckets(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the letter n-gram from each position on; 0 where it would span two words."""
    count = max(0, len(codes) - size + 1)
    hashed = np.zeros(count, np.uint64)
    within = np.ones(count, bool)
    for k in range(size):
        part = codes[k : k + count]
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + part + np.uint64(size)
        if 0 < k < size - 1:
            within &= part != _MARK
    if size == 2:
        within &= (codes[:count] != _MARK) | (codes[1 : 1 + count] != _MARK)
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    bucket = (hashed >> np.uint64(40)).astype(np.int64) % (GRAM_BUCKETS - 1) + 1
    return np.where(within, bucket, 0)


@dataclass
class LanguageModel:
    """Weights of letter n-grams for each language, and the scripts that each is written in."""

    languages: list[str]
    scripts: dict[str, np.ndarray]
    weights: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row for each word: its score for each language, then its number of letters."""
        codes, marks = word_letters(words)
        total = np.zeros((len(codes) + 1, len(self.languages)))
        for size in GRAM_SIZES:
            buckets = gram_buckets(codes, size)
            total[1 : 1 + len(buckets)] += self.weights[buckets]
        total = np.cumsum(total, axis=0)
        score = (total[marks[1:]] - total[marks[:-1]]) / len(GRAM_SIZES)
        score = np.clip(score, -MOST_PER_WORD, MOST_PER_WORD)
        size = np.diff(marks) - 1
        script = script_numbers(codes[marks[:-1] + 1])
        for number in np.unique(script[size > 0]):
            if (adjust := self.scripts.get(script_name(number))) is not None:
                score[(script == number) & (size > 0)] += adjust
        return np.column_stack([score, size])


def script_name(number: int) -> str:
    return SCRIPT_RANGES[number][2] if number >= 0 else "other"


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_rows: int = 2_000,
    max_grams: int = 50_000,
    seed: int = 17,
) -> LanguageModel:
    """Learn letter n-gram weights from labelled texts.

    Of each language, about ``max_rows`` rows are read in full, spread evenly over its labelled ones,
    and the ``max_grams`` n-grams with the highest counts are kept, so a rare language is learned
    like any other.  Rows without text or label are passed over.  Without any labelled row, the model
    knows no language and calls every text undetermined.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull()
    )
    # As a table, whose size is known before the join, it can go to the texts.
    sizes = stored(labelled.groupBy("lang").agg(F.count("*").alias("_n")), "languages")
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000_000)) * F.col("_n") < 1_000_000_000 * max_rows
    sample = labelled.where(F.col("text").isNotNull()).join(sizes, "lang").where(drawn)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                words[lang].update(text.split())
        for lang, counts in words.items():
            codes, marks = word_letters(list(counts))
            times = np.repeat(np.fromiter(counts.values(), np.int64), np.diff(marks))
            found = np.zeros(GRAM_BUCKETS, np.int64)
            for size in GRAM_SIZES:
                buckets = gram_buckets(codes, size)[: len(times)]
                found += np.bincount(
                    buckets, weights=times[: len(buckets)], minlength=GRAM_BUCKETS
                ).astype(np.int64)
            found[0] = 0
            letters = codes[: len(times)] != _MARK
            scripts: Counter = Counter()
            for number, n in zip(script_numbers(codes[: len(times)][letters]), times[letters]):
                scripts[script_name(number)] += int(n)
            grams = np.flatnonzero(found)
            for script, bucket, n in (
                ([None] * len(grams), grams, found[grams]),
                (list(scripts), [0] * len(scripts), list(scripts.values())),
            ):
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([lang] * len(n), pa.string()),
                        "script": pa.array(script, pa.string()),
                        "bucket": pa.array(bucket, pa.int64()),
                        "n": pa.array(n, pa.int64()),
                    }
                )

    # A language has at most one row per bucket.
    by_count = Window.partitionBy("lang", F.col("script").isNull()).orderBy(F.desc("n"), "bucket")
    rows = (
        sample.select("text", "lang")
        .mapInArrow(count, "lang string, script string, bucket long, n long")
        .groupBy("script", "bucket", "lang")
        .agg(F.sum("n").alias("n"))
        .withColumn("_rank", F.row_number().over(by_count))
        .where(F.col("script").isNotNull() | (F.col("_rank") <= max_grams))
        .collect()
    )
    return _model(rows)


def _model(rows: list) -> LanguageModel:
    """Log-odds of each n-gram between the languages, from its counts."""
    languages = sorted({r["lang"] for r in rows})
    at = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((GRAM_BUCKETS, len(languages)))
    written: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for r in rows:
        if r["script"] is None:
            counts[r["bucket"], at[r["lang"]]] = r["n"]
        else:
            written[r["script"]][at[r["lang"]]] = r["n"]
    weights = np.log((counts + 0.5) / (counts.sum(axis=0) + 1.0))
    weights -= weights.mean(axis=1, keepdims=True) if languages else 0.0
    weights[counts.sum(axis=1) == 0] = 0.0
    total = sum(written.values(), np.zeros(len(languages)))
    scripts = {
        script: np.where(n >= 0.02 * np.maximum(total, 1), 0.0, WRONG_SCRIPT)
        for script, n in written.items()
    }
    return LanguageModel(languages, scripts, weights.astype(np.float32))


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word on the labelling with the highest score less penalties."""
    rows = scores.tolist()
    best, came = rows[0], []
    for row in rows[1:]:
        top = max(best)
        at, switched = best.index(top), top - penalty
        came.append([k if b >= switched else at for k, b in enumerate(best)])
        best = [(b if b >= switched else switched) + s for b, s in zip(best, row)]
    path = [best.index(max(best))]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def label_words(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Same as ``best_path``, at array speed for texts in one language.

    Leaving the language with the highest total pays only if some run of words prefers another
    one by more than half the penalty.  The largest such preference is a maximum-sum run.
    """
    best = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, best : best + 1], axis=0)
    low = np.minimum.accumulate(np.vstack([np.zeros((1, gain.shape[1])), gain[:-1]]), axis=0)
    if (gain - low).max() <= penalty / 2:
        return np.full(len(scores), best)
    return best_path(scores, penalty)


def word_starts(text: str) -> list[int]:
    """Position of each whitespace-separated word."""
    starts, at = [], 0
    for word in text.split():
        at = text.index(word, at)
        starts.append(at)
        at += len(word)
    return starts


def _verdict(text: str, values: np.ndarray, model: LanguageModel, penalty: float) -> dict:
    """Language, score and spans of one text from its words' rows."""
    size = values[:, -1].astype(np.float64)
    if not size.any() or not model.languages:
        return {"lang": UNDETERMINED, "score": 0.0, "spans": []}
    scores = values[:, :-1].astype(np.float64)
    path = label_words(scores, penalty)
    share = np.bincount(path, weights=size, minlength=len(model.languages)) / size.sum()
    pick = int(share.argmax())
    own = scores[path == pick].sum(axis=0)
    sure = 1.0 / np.exp(np.minimum(own - own[pick], 50.0)).sum()
    changes = np.flatnonzero(np.diff(path)) + 1
    starts = word_starts(text) if len(changes) else []
    bounds = [0, *(starts[i] for i in changes), len(text)]
    labels = [int(path[0]), *(int(path[i]) for i in changes)]
    return {
        "lang": model.languages[pick],
        "score": float(share[pick] * sure),
        "spans": [
            {"start": a, "end": b, "lang": model.languages[k]}
            for a, b, k in zip(bounds, bounds[1:], labels)
        ],
    }


_RESULT = pa.struct(
    [
        ("lang", pa.string()),
        ("score", pa.float64()),
        (
            "spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])),
        ),
    ]
)


def label_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    switch_penalty: float = 25.0,
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` to every row.

    ``lang_pred`` is the language of most letters, ``lang_score`` (0 to 1) the share of letters
    in it times how clearly their words prefer it, and ``lang_spans`` the labelled character
    ranges, which cover the text.  A null text and one without letters (an empty one too) give
    ``und``, 0 and no spans.  Equal scores go to the language first in the alphabet.  Repeated
    rows are each labelled; other columns pass through, and columns that already have one of
    the three names are replaced.
    """

    @F.arrow_udf("struct<lang:string,score:double,spans:array<struct<start:bigint,end:bigint,lang:string>>>")
    def identify(column: pa.Array) -> pa.Array:
        table = memo(model.key, lambda: WordTable(model.word_scores, len(model.languages) + 1))
        out = []
        for texts in small_slices(column):
            for text, rows in zip(texts, table.rows(texts)):
                out.append(_verdict(text, table.values[rows], model, switch_penalty))
        return pa.array(out, type=_RESULT)

    found = identify.asNondeterministic()(F.col(text_col).cast("string"))
    return (
        docs.withColumn("_language", found)
        .withColumns(
            {
                "lang_pred": F.col("_language.lang"),
                "lang_score": F.col("_language.score"),
                "lang_spans": F.col("_language.spans"),
            }
        )
        .drop("_language")
    )
