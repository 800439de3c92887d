"""Toxicity scores from gradient-boosted trees over dense text features.

Labelled texts give a lexicon of words and word beginnings that mark toxic writing.  Each text
becomes a short row of densities: lexicon hits, hits close to a second-person word, capitals,
punctuation and obfuscated spelling.  Boosted trees rank the rows, and isotonic regression on
texts that the trees haven't seen turns their margins into probabilities.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.storage import stored
from linemill.llm.word_table import WordTable
from linemill.llm.worker_memory import memo, small_slices

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner euch euer ihr "
    "tu te toi ton ta tes vous votre vos tú ti tus tuyo usted ustedes vosotros".split()
)
FEATURES = [
    "hit_density",
    "hits",
    "hit_weight",
    "strongest_hit",
    "hits_near_second_person",
    "second_person_density",
    "capital_share",
    "shouted_share",
    "punctuation_share",
    "exclamation_density",
    "obfuscated_density",
    "words",
]
#: A hit counts as aimed at the reader within so many words of a second-person word.
NEAR = 5
BEGINNINGS = (4, 5)
#: What labelled texts are used for, in turn.
PARTS = ("lexicon", "trees", "lexicon", "calibration")

_LETTERS = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_][*@$#!0-9]+[^\W\d_]")


def word_keys(word: str) -> list[str]:
    """What the lexicon can know a word by: the word itself, and its beginnings."""
    plain = "".join(_LETTERS.findall(word.lower()))
    return [plain, *(plain[:n] + "-" for n in BEGINNINGS if len(plain) > n)] if plain else []


@dataclass
class WordFacts:
    """Describes words for the features; the lexicon gives keys their weight."""

    lexicon: dict[str, float]
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def describe(self, words: list[str]) -> np.ndarray:
        """Columns: weight, second person, letters, capitals, shouted, other marks, exclamation
        marks, obfuscated, characters."""
        rows = []
        weight_of = self.lexicon.get
        for word in words:
            keys = word_keys(word)
            letters = len(keys[0]) if keys else 0
            capitals = 0 if word.islower() else sum(map(str.isupper, word))
            rows.append(
                (
                    max((weight_of(k, 0.0) for k in keys), default=0.0),
                    bool(keys) and keys[0] in SECOND_PERSON,
                    letters,
                    capitals,
                    letters > 1 and capitals == letters,
                    0 if word.isalnum() else len(word) - letters - sum(map(str.isdigit, word)),
                    word.count("!"),
                    not word.isalpha() and _OBFUSCATED.search(word) is not None,
                    len(word),
                )
            )
        return np.array(rows, np.float32)


def text_features(facts: np.ndarray) -> list[float]:
    """The dense features of a text from its words' rows; all 0 for a text without words."""
    if not len(facts):
        return [0.0] * len(FEATURES)
    total = facts.sum(axis=0, dtype=np.float64)
    weight, _, letters, capitals, shouted, marks, exclamations, obfuscated, chars = total
    hits = np.flatnonzero(facts[:, 0])
    second = np.flatnonzero(facts[:, 1])
    near = 0
    if len(hits) and len(second):
        after = np.searchsorted(second, hits)
        gap = np.minimum(
            np.abs(hits - second[np.minimum(after, len(second) - 1)]),
            np.abs(hits - second[np.maximum(after - 1, 0)]),
        )
        near = int((gap <= NEAR).sum())
    n = len(facts)
    return [
        len(hits) / n,
        math.log1p(len(hits)),
        weight / n,
        float(facts[:, 0].max()),
        near / n,
        len(second) / n,
        capitals / max(letters, 1),
        shouted / n,
        marks / max(chars, 1),
        exclamations / n,
        obfuscated / n,
        math.log1p(n),
    ]


def with_features(docs: DataFrame, lexicon: dict[str, float], text_col: str = "text") -> DataFrame:
    """Add the column ``_features``, an array in the order of ``FEATURES``."""
    facts = WordFacts(lexicon)

    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        table = memo(facts.key, lambda: WordTable(facts.describe, 9))
        out = []
        for texts in small_slices(column):
            out += [text_features(table.values[rows]) for rows in table.rows(texts)]
        return pa.array(out, pa.list_(pa.float64()))

    return docs.withColumn(
        "_features", measure.asNondeterministic()(F.col(text_col).cast("string"))
    )


def learn_lexicon(
    labelled: DataFrame, least_odds: float = 1.5
) -> dict[str, float]:
    """Keys that mark texts labelled 1, with their log-odds less two standard errors.

    It has no more keys than the labelled texts, whose number the caller bounds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                own = found[int(label)]
                own.update({k for w in set(text.split()) for k in word_keys(w)})
                own[""] += 1  # counts the texts
        for label, counts in enumerate(found):
            yield pa.RecordBatch.from_pydict(
                {
                    "key": pa.array(counts.keys(), pa.string()),
                    "toxic": pa.array([label * n for n in counts.values()], pa.int64()),
                    "clean": pa.array([(1 - label) * n for n in counts.values()], pa.int64()),
                }
            )

    counts = stored(
        labelled.mapInArrow(count, "key string, toxic long, clean long")
        .groupBy("key")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "lexicon",
    )
    texts = counts.where("key = ''").first()
    if texts is None or not texts["toxic"] or not texts["clean"]:
        return {}
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / texts["toxic"]) - F.log(clean / texts["clean"])
    weight = odds - 2 * F.sqrt(1 / toxic + 1 / clean)
    rows = (
        counts.where("key <> '' and toxic >= 3")
        .select("key", weight.alias("weight"))
        .where(F.col("weight") >= least_odds)
        .collect()
    )
    return {r["key"]: r["weight"] for r in rows}


@dataclass
class ToxicityModel:
    """A lexicon with trees and their calibration, or only a base rate if there was too little
    to learn from."""

    lexicon: dict[str, float]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def margins(self, features: DataFrame) -> DataFrame:
        """Add ``_margin``, the trees' verdict before calibration."""
        scored = self.trees.transform(features.withColumn("_vector", array_to_vector("_features")))
        return scored.withColumn("_margin", vector_to_array("rawPrediction")[1])


def fit_toxicity_model(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", trees: int = 20
) -> ToxicityModel:
    """Learn from a table of texts with labels 0 and 1, which the caller keeps to a bounded size.

    Half of the texts with either label teach the lexicon, a quarter grows the trees, and another
    one, which neither has seen, calibrates.  Rows without text count as empty texts, rows without
    label are passed over.
    """
    mixed = Window.partitionBy("label").orderBy(F.xxhash64("text"))
    rows = stored(
        labelled.select(
            F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
            F.col(label_col).cast("double").alias("label"),
        )
        .where(F.col("label").isin(0.0, 1.0))
        .withColumn("_part", F.element_at(F.array(*map(F.lit, PARTS)), F.row_number().over(mixed) % 4 + 1)),
        "labelled",
    )
    lexicon = learn_lexicon(rows.where("_part = 'lexicon'"))
    known = stored(
        with_features(rows, lexicon).select("label", "_part", "_features"), "labelled-features"
    )
    seen = {(r["_part"], r["label"]): r["count"] for r in known.groupBy("_part", "label").count().collect()}
    rate = sum(n for (_, label), n in seen.items() if label) / max(1, sum(seen.values()))
    model = ToxicityModel(lexicon, rate)
    if len(seen) < 6:
        return model
    model.trees = GBTClassifier(
        featuresCol="_vector",
        labelCol="label",
        predictionCol="_class",
        maxIter=trees,
        maxDepth=3,
        stepSize=0.3,
        seed=1,
    ).fit(known.where("_part = 'trees'").withColumn("_vector", array_to_vector("_features")))
    model.calibration = IsotonicRegression(
        featuresCol="_margin", labelCol="label", predictionCol="_score"
    ).fit(model.margins(known.where("_part = 'calibration'")).select("_margin", "label"))
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Add ``toxicity``, the probability of label 1, and ``toxic_pred``, 1 from ``threshold`` on.

    Null and empty texts are scored as texts without words.  Repeated rows are each scored; other
    columns pass through, and columns that already have one of the two names are replaced.
    """
    if model.trees is None:
        scored = docs.withColumn("toxicity", F.lit(model.base_rate))
    else:
        held = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"))
        features = with_features(held, model.lexicon, "_text").drop("_text")
        scored = model.calibration.transform(model.margins(features)).select(
            "_row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_score")).alias("_toxicity")
        )
        scored = scored.withColumn("toxicity", F.col("_toxicity")).drop("_toxicity")
    return scored.withColumn("toxic_pred", (F.col("toxicity") >= threshold).cast("int"))
