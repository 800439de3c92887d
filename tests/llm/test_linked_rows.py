"""Manifests, shared starts of conversations and links between embeddings, against plain versions.
All texts and turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm import embedding_join
from linemill.llm.embedding_join import link_vectors
from linemill.llm.manifest import build_manifest, verify_documents
from linemill.llm.prefix_tree import DoubleArray, shared_prefixes

COLUMNS = ["doc_id", "source", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, i):
    beside = ""
    for level in levels[:-1]:
        start = i // 16 * 16
        beside += "".join(level[start:i] + level[i + 1 : start + 16])
        i //= 16
    return beside


def test_manifest_against_a_plain_tree(spark):
    draw = random.Random(3)
    ids = [draw.getrandbits(63) - 2**62 for _ in range(40)] + list(range(600))
    sources = ["big"] * 300 + [None, "é", "a"] * 100 + ["b"] * 39 + ["lone"]
    rows = [(i, s, draw.choice([None, "", "Some Text", "é:1"])) for i, s in zip(draw.sample(ids, len(ids)), sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    got = {r["doc_id"]: r for r in verify_documents(build_manifest(docs, COLUMNS), changed).collect()}

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree_levels([leaf(r) for r in groups[name]]) for name in names}
    top = tree_levels([trees[name][-1][0] for name in names])
    for k, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            found = got[row[0]]
            assert (found["leaf"], found["group_root"], found["root"]) == (leaf(row), trees[name][-1][0], top[-1][0])
            assert found["proof_sha256"] == digest(siblings(trees[name], i) + siblings(top, k))
            assert found["verified"] == (row[0] % 7 != 0 or row[2] != "Some Text")
            assert found["verified"] == (found["folded_root"] == found["root"])


def test_manifest_of_odd_rows(spark, odd_docs, empty_docs):
    docs = odd_docs.withColumn("source", F.lit(None).cast("string"))
    manifest = build_manifest(docs, COLUMNS)
    found = verify_documents(manifest, docs.union(docs))
    assert found.count() == 2 * docs.count()
    assert found.where("verified <> (doc_id is not null)").count() == 0
    unlisted = verify_documents(manifest, spark.createDataFrame([(77, None, "new")], "doc_id long, source string, text string"))
    assert tuple(unlisted.first()) == (77, None, None, None, None, None, False)
    # Of rows with one id, the one with the smaller hash is listed.
    two = spark.createDataFrame([(1, "s", "a"), (1, "s", "b"), (2, "s", "c")], "doc_id long, source string, text string")
    assert verify_documents(build_manifest(two, COLUMNS), two).where("verified").count() == 2
    none = build_manifest(empty_docs.withColumn("source", F.lit("s")), COLUMNS)
    assert verify_documents(none, docs).where("verified").count() == 0


def plain_prefixes(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (
            min(members[node])[0],
            len(node),
            min(members[node[:-1]])[0] if node else -1,
            len(members[node]),
            len(children[node]),
            leaves[node],
            saved[node],
            digest(",".join(str(c) for c, n in sorted(members[node]) if n == len(node))),
        )
        for node in members
    )


@pytest.mark.parametrize("shard_turns", [200_000, 20])
def test_shared_prefixes_against_plain_sets(spark, shard_turns):
    draw = random.Random(4)
    turns = [("user", "hi"), ("user", "hi there  you"), ("assistant", "hi"), ("", ""), ("user", "é b c d")]
    conversations = [(i, tuple(draw.choice(turns[: draw.choice([1, 2, 5])]) for _ in range(draw.randrange(7)))) for i in range(-5, 250)]
    conversations += [(1_000 + i, tuple(turns[:3] * 4)) for i in range(30)]
    table = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role:string,text:string>>")
    found = shared_prefixes(table, shard_turns=shard_turns).fillna(-1, "parent_conv_id").collect()
    assert sorted(map(tuple, found)) == plain_prefixes(conversations)


def test_shared_prefixes_of_odd_rows(spark):
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    rows = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (None, [("a", "b")]), (5, [("u", "x " * 200_000)])]
    found = shared_prefixes(spark.createDataFrame(rows, schema)).orderBy("depth", "conv_id").collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"]) for r in found] == [(1, 0, 5), (3, 1, 2), (5, 1, 1)]
    assert shared_prefixes(spark.createDataFrame([], schema)).count() == 0


def test_double_array_finds_only_what_was_added():
    draw = random.Random(5)
    tree, edges, states = DoubleArray(), {}, [0]
    for _ in range(40):
        added = sorted((s, c) for s in states for c in draw.sample(range(300), draw.choice([0, 1, 1, 2, 9])))[:200]
        if not added:
            continue
        parents, labels = np.array(added).T
        tree.add(parents, labels)
        places = tree.child(parents, labels)
        edges.update(zip(added, places.tolist()))
        states = places.tolist()
    assert len(set(edges.values())) == len(edges)
    every = [0, *edges.values()]
    for label in range(300):
        found = tree.child(np.array(every), np.full(len(every), label)).tolist()
        assert found == [edges.get((s, label), -1) for s in every]


@pytest.mark.parametrize("part_rows", [8_000, 25])
def test_vector_links_against_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(embedding_join, "PART_ROWS", part_rows)
    draw = np.random.default_rng(6)
    centres = draw.standard_normal((30, 24))
    vectors = np.repeat(centres, 8, axis=0) + draw.standard_normal((240, 24)) * draw.choice([0, 0.05, 0.14, 0.3], (240, 1))
    labels = draw.integers(0, 2, 240)
    rows = [(i, [float(x) * 10.0 ** (i % 5) for x in v], int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    component = list(range(240))
    for _ in range(240):
        component = [min([component[i], *(component[j] for j in np.flatnonzero(near[i]))]) for i in range(240)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted(map(tuple, link_vectors(table).collect()))
    assert found == [(i, int(near[i].sum()), component[i], component[i] == i) for i in range(240)]


def test_vectors_that_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    good = [1.0, 2.0]
    odd = [(1, None, 0), (2, [], 0), (3, [0.0, 0.0], 0), (4, [1.0, None], 0), (5, [nan, 1.0], 0), (6, [inf, 1.0], 0), (7, good, None), (8, [1.0, 2.0, 0.0], 0), (9, [1e300, 2e300], 1)]
    linked = [(10, good, 0), (11, good, 0), (12, [1e-200, 2e-200], 0), (None, good, 0)]
    table = spark.createDataFrame(odd * 2 + linked, "vec_id long, embedding array<double>, label int").withColumn("kept", F.lit("x"))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(table).collect()}
    assert {i: found[i] for i in (1, 2, 3, 4, 5, 6, 7)} == {i: (0, i) for i in range(1, 8)}
    assert found[8] == (1, 8) and found[9] == (1, 9)  # their own repeats
    assert {i: found[i] for i in (10, 11, 12)} == {i: (2, 10) for i in (10, 11, 12)}
    assert link_vectors(table.limit(0)).count() == 0
