"""Families and strict runs against plain versions, on the small tables and on hand-made edges."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from datasets import data_root, table_sets
from linemill.operators.records import MalformedLineError, parse_edges, quarantine
from linemill.plans import family, strict
from linemill.run import run


def plain_sizes(pairs):
    parents, children = defaultdict(set), defaultdict(set)
    for child, parent in pairs:
        parents[child].add(parent)
        children[parent].add(child)
    families = defaultdict(set)
    for child, own in parents.items():
        families[tuple(sorted(own))].add(child)
    return {
        own: (len(members), len(set().union(*(children[p] for p in own)) - members)) for own, members in families.items()
    }


@pytest.mark.parametrize("name", table_sets())
def test_family_units_agree_with_siblings(spark, name):
    data_dir = os.path.join(data_root(), name)
    pairs = [(r["child"], r["parent"]) for r in family.edges(spark, data_dir).select("child", "parent").collect()]
    units = family.family_units(spark, data_dir).collect()
    assert {r["parents"]: (r["children"], r["half_siblings"]) for r in units} == {
        " ".join(own): size for own, size in plain_sizes(pairs).items()
    }
    siblings = family.siblings(spark, data_dir)
    assert sum(r["children"] * (r["children"] - 1 + r["half_siblings"]) for r in units) == 2 * siblings.count()


def test_strict_runs_name_a_malformed_line(spark, sf0001):
    ended = {r["job"]: r for r in strict.strict_runs(spark, sf0001).collect()}
    assert len(ended) == 10
    assert all(ended[job]["completed"] for job in ("word_count", "bigram_count", "offset_index"))
    rejected = quarantine(parse_edges(family.edge_lines(spark, sf0001))).select("src_file", "byte_offset").collect()
    named = ended["grandparents"]
    assert named["completed"] == (not rejected)
    assert not rejected or (named["src_file"], named["byte_offset"]) in set(map(tuple, rejected))


def test_a_strict_run_leaves_no_output(spark, tmp_path):
    (tmp_path / "in.txt").write_text("1\n2\nthree\n")
    with pytest.raises(MalformedLineError, match="three"):
        run(spark, "ranked_sort", [str(tmp_path / "in.txt")], str(tmp_path / "out"), strict=True)
    assert [p.name for p in tmp_path.iterdir()] == ["in.txt"]
    (tmp_path / "in.txt").write_text("2\n1\n")
    run(spark, "ranked_sort", [str(tmp_path / "in.txt")], str(tmp_path / "out"), strict=True)
    assert "1\t1\n2\t2\n" == "".join(p.read_text() for p in sorted((tmp_path / "out").glob("part-*")))
