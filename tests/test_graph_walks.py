"""Unbounded walks over the family graph against a plain breadth-first search.

The edge list is parsed in Python the same way the jobs parse it (single-space tokens,
trailing spaces dropped, at least two tokens), then walked node by node.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque

import duckdb
import pytest

from datasets import data_root, table_sets
from linemill.plans import family


def _tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    t = line.rstrip(" ")
    return t.split(" ") if t else []


@pytest.fixture(scope="module", params=table_sets())
def graph(request):
    d = os.path.join(data_root(), request.param)
    edges = set()
    for (line,) in duckdb.sql(f"SELECT line FROM '{d}/family_edges.parquet'").fetchall():
        t = _tokens(line)
        if len(t) >= 2:
            edges.add((t[0], t[1]))
    parents, neighbours, names = defaultdict(set), defaultdict(set), set()
    for c, p in edges:
        parents[c].add(p)
        neighbours[c].add(p)
        neighbours[p].add(c)
        names |= {c, p}
    closure = {}
    for x in names:
        dist, queue = {}, deque()
        for p in parents[x]:
            dist.setdefault(p, 1)
            queue.append(p)
        while queue:
            u = queue.popleft()
            for p in parents[u]:
                if p not in dist:
                    dist[p] = dist[u] + 1
                    queue.append(p)
        for y, h in dist.items():
            closure[(x, y)] = h
    return d, names, parents, neighbours, closure


def test_ancestors_is_the_closure_with_fewest_hops(spark, graph):
    d, _, _, _, closure = graph
    got = {(r.person, r.ancestor): r.hops for r in family.ancestors(spark, d).collect()}
    assert got == closure


def test_root_distance(spark, graph):
    d, names, parents, _, closure = graph
    roots = {n for n in names if not parents[n]}
    by_person = defaultdict(list)
    for (x, y), h in closure.items():
        by_person[x].append((y, h))
    want = {}
    for n in names:
        if n in roots:
            want[n] = (0, 1)
        else:
            hops = [h for y, h in by_person[n] if y in roots]
            want[n] = (min(hops) if hops else None, len(hops))
    got = {r.name: (r.distance, r.roots_reached) for r in family.root_distance(spark, d).collect()}
    assert got == want


def test_cycle_members(spark, graph):
    d, _, _, _, closure = graph
    by_person = defaultdict(list)
    for (x, y), h in closure.items():
        by_person[x].append(y)
    want = {}
    for (x, y), h in closure.items():
        if x == y:
            group = [z for z in by_person[x] if (z, x) in closure]
            want[x] = (h, min(group))
    got = {r.name: (r.shortest_cycle, r.cycle_group) for r in family.cycle_members(spark, d).collect()}
    assert got == want


def test_family_components(spark, graph):
    d, names, _, neighbours, _ = graph
    want = {}
    for n in sorted(names):
        if n in want:
            continue
        seen, queue = {n}, deque([n])
        while queue:
            for v in neighbours[queue.popleft()]:
                if v not in seen:
                    seen.add(v)
                    queue.append(v)
        for v in seen:
            want[v] = (min(seen), len(seen))
    got = {r.name: (r.component, r.size) for r in family.family_components(spark, d).collect()}
    assert got == want
