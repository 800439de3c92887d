"""Language, toxicity and quality verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm.language_id import best_path, fit_language_model, label_languages, label_words
from linemill.llm.quality_rules import apply_quality_rules, text_counts
from linemill.llm.toxicity import fit_toxicity_model, score_toxicity

ENGLISH = "the house stands near the river and they were walking there with three other things".split()
GERMAN = "das haus steht nahe am fluss und sie gingen dort mit drei anderen dingen durch wald".split()
RUSSIAN = "дом стоит у реки и они шли там вместе".split()


def sentence(words, draw, n=30):
    return " ".join(draw.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def language_model(spark):
    draw = random.Random(1)
    rows = [(sentence(w, draw), lang) for _ in range(60) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"))]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_texts_and_spans(spark, language_model):
    draw = random.Random(2)
    mixed = sentence(ENGLISH, draw, 40) + " " + sentence(GERMAN, draw, 20)
    rows = [(sentence(ENGLISH, draw), "en"), (sentence(GERMAN, draw), "de"), (sentence(RUSSIAN, draw), "ru"), (mixed, "en")]
    got = label_languages(spark.createDataFrame(rows, "text string, want string"), language_model).collect()
    assert all(r["lang_pred"] == r["want"] and 0 <= r["lang_score"] <= 1 for r in got)
    spans = got[3]["lang_spans"]
    assert [s["lang"] for s in spans] == ["en", "de"]
    assert spans[0]["start"] == 0 and spans[0]["end"] == spans[1]["start"] and spans[1]["end"] == len(mixed)
    assert abs(spans[1]["start"] - mixed.rindex(" " + " ".join(mixed.split()[40:]))) < 25


def test_quick_labelling_is_the_best_path():
    draw = np.random.default_rng(3)
    for _ in range(300):
        scores = draw.normal(size=(draw.integers(1, 40), 3)).round(2) * draw.integers(1, 6)
        worth = lambda path: scores[np.arange(len(path)), path].sum() - 5 * (np.diff(path) != 0).sum()
        assert worth(label_words(scores, 5)) == pytest.approx(worth(best_path(scores, 5)))


def test_languages_of_odd_rows(odd_docs, empty_docs, language_model):
    got = {r["doc_id"]: r for r in label_languages(odd_docs, language_model).collect()}
    assert [got[i]["lang_pred"] for i in (0, 1, 2, 4)] == ["und"] * 4
    assert got[5]["lang_pred"] == got[6]["lang_pred"] != "old"
    assert label_languages(empty_docs, language_model).count() == 0
    assert fit_language_model(empty_docs).languages == []


def test_toxic_texts_are_found(spark, odd_docs, empty_docs):
    draw = random.Random(4)
    insult = lambda: draw.choice(["grimble", "grimblest", "snorkwit", "snorkwits"])

    def row(toxic):
        words = [draw.choice(ENGLISH) + str(draw.randrange(30)) for _ in range(25)]
        return (" ".join(words + ["you", insult()] * (2 * toxic)), toxic)

    known = spark.createDataFrame([row(i % 4 == 0) for i in range(400)], "text string, toxic boolean")
    model = fit_toxicity_model(known, trees=5)
    new = spark.createDataFrame([row(i % 2 == 0) for i in range(60)], "text string, toxic boolean")
    got = score_toxicity(new, model).collect()
    assert all(r["toxic_pred"] == int(r["toxic"]) and 0 <= r["toxicity"] <= 1 for r in got)
    assert score_toxicity(odd_docs, model).where("toxicity is not null").count() == odd_docs.count()
    assert score_toxicity(empty_docs, model).count() == 0
    untaught = fit_toxicity_model(empty_docs.select("text", F.lit(1).alias("toxic")))
    assert score_toxicity(odd_docs, untaught).agg(F.max("toxicity")).first()[0] == 0


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_counts(spark, odd_docs, empty_docs):
    draw = random.Random(6)
    texts = ["".join(draw.choice(["a ", "b ", "c\n", "#", "é ", "\t"]) for _ in range(draw.randrange(80))) for _ in range(200)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in text_counts(rows).collect():
        assert tuple(r["counts"]) == counts_by_hand(r["text"])
    assert {r["text"]: tuple(r["counts"]) for r in text_counts(odd_docs).collect()} == {
        r["text"]: counts_by_hand(r["text"]) for r in odd_docs.collect()
    }
    prose = "A plain line of words that says something.\nAnother one follows it, and ends here."
    junk = "buy** now%% cheap$$ pills## " * 5
    judged = apply_quality_rules(spark.createDataFrame([(prose,), (junk,), (None,)], "text string"))
    assert {r["text"]: r["kept"] for r in judged.collect()} == {prose: True, junk: False, None: False}
    assert apply_quality_rules(empty_docs).count() == 0
