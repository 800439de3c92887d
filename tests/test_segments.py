"""Long lists in rows of bounded length hold exactly what the one-row lists hold."""

from __future__ import annotations

from collections import defaultdict

import pytest

from linemill.operators import segments
from linemill.plans import integers, keyed, prose


@pytest.mark.parametrize(
    "whole,parts,mark",
    [(keyed.inverted_index, keyed.inverted_index_segments, ","), (prose.offset_index, prose.offset_index_segments, ";")],
)
def test_joined_segments_are_the_posting_list(spark, sf0001, whole, parts, mark):
    found = defaultdict(list)
    for r in sorted(parts(spark, sf0001, per_segment=50).collect(), key=lambda r: r.segment):
        assert r.segment == len(found[r.word]) + 1
        assert r.postings.count(mark) < 50
        found[r.word].append(r.postings)
    assert max(map(len, found.values())) > 2
    assert {w: mark.join(p) for w, p in found.items()} == {r.word: r.postings for r in whole(spark, sf0001).collect()}


def test_joined_segments_are_the_value_list(spark, sf0001):
    found = defaultdict(list)
    for r in sorted(integers.values_per_key_segments(spark, sf0001, per_segment=7).collect(), key=lambda r: r.segment):
        assert len(r.seconds) <= 7
        found[r.first] += r.seconds
    assert found == {r.first: r.seconds for r in integers.values_per_key(spark, sf0001).collect()}


def test_more_items_are_sorted_by_more_tasks(spark, monkeypatch):
    seen = []
    number = segments.global_row_number

    def watched(*args, **kwargs):
        seen.append(kwargs["tasks"])
        return number(*args, **kwargs)

    monkeypatch.setattr(segments, "global_row_number", watched)
    monkeypatch.setattr(segments, "PER_TASK", 10)
    rows = spark.range(400).selectExpr("'w' as word", "id as item")
    lists = segments.list_segments(rows, "word", "item", ["item"], ["item"], 50).orderBy("segment").collect()
    assert seen == [40]
    assert [i for r in lists for i in r["items"]] == list(range(400))
