"""The similarity join against all pairs compared one by one, on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from linemill.llm.ngram_join import _firsts, _meet_here, link_similar


def runs(text, size):
    words = (text or "").lower().split()
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def groups_by_hand(texts, size, percent):
    sets = {i: runs(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def made_up_texts():
    """Families of near copies, texts that quote one passage, exact copies and odd ones."""
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefgh") + str(draw.randrange(60))
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(6):
        base = [word() for _ in range(draw.randrange(20, 160))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(60)] + passage) for _ in range(20)]
    texts += ["One Two", "one two", "one", "one", "", None, "\n", "one  two\tthree"]
    draw.shuffle(texts)
    return dict(enumerate(texts))


def test_groups_are_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    for size, percent in ((3, 90), (5, 80), (1, 60)):
        got = {r[0]: (r[1], r[2]) for r in link_similar(docs, size=size, percent=percent).collect()}
        assert got == groups_by_hand(texts, size, percent)


def test_near_copies_are_paired_at_few_of_their_common_tokens(spark):
    draw = random.Random(3)
    base = [draw.randrange(10**9) for _ in range(60)]
    sets = [(i, draw.sample(base, 48)) for i in range(40)]
    rows = spark.createDataFrame(sets, "id long, tokens array<long>").select(
        "id", "tokens", *_firsts(F.col("tokens"))
    ).withColumn("token", F.explode("tokens"))
    common = rows.alias("x").join(rows.alias("y"), F.expr("x.token = y.token and x.id < y.id"))
    met = common.where(_meet_here("x", "y")).select("x.id", "y.id").toDF("a", "b")
    assert met.distinct().count() == 40 * 39 // 2
    assert 10 * met.count() < common.count()


def test_odd_rows_and_empty_table(odd_docs, empty_docs):
    got = {r["doc_id"]: r for r in link_similar(odd_docs).collect()}
    assert len(got) == odd_docs.count()
    assert got[0]["n_shingles"] == got[1]["n_shingles"] == 0
    assert got[6]["component_id"] == 5
    assert got[None]["component_id"] is None
    assert link_similar(empty_docs).count() == 0
