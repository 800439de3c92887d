"""Breaks in temperature series, loans open at once and likely misspellings, against plain versions."""

from __future__ import annotations

import itertools
import os
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from datasets import data_root, table_sets
from linemill.operators.records import accepted, parse_loans
from linemill.operators.spelling import one_slip_apart
from linemill.plans import loans, prose, weather
from linemill.sources import read_table


def slips(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b}
        | {a + c + b for a, b in cuts for c in letters}
        | {a + c + b[1:] for a, b in cuts if b for c in letters}
        | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    ) - {word}


def test_one_slip_apart_against_all_slips(spark):
    words = ["".join(w) for n in range(1, 5) for w in itertools.product("abé", repeat=n)]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    want = {(w, s) for w in words for s in slips(w, "abé") & set(words)}
    found = list(map(tuple, one_slip_apart(table, table).collect()))
    assert len(found) == len(want) and set(found) == want


@pytest.mark.parametrize("name", table_sets())
def test_likely_misspellings(spark, name):
    data_dir = os.path.join(data_root(), name)
    counts = Counter()
    for r in prose.word_count(spark, data_dir).collect():
        counts[r["word"].lower()] += r["n"]
    counts = {w: n for w, n in counts.items() if len(w) >= 4 and w.isalpha()}
    letters = set("".join(counts))
    want = set()
    for word, n in counts.items():
        near = [(-counts[s], s.encode(), s) for s in slips(word, letters) if counts.get(s, 0) >= 10 * n]
        if near:
            want.add((word, n, min(near)[2], -min(near)[0]))
    assert set(map(tuple, prose.likely_misspellings(spark, data_dir).collect())) == want


@pytest.mark.parametrize("name", table_sets())
def test_peak_loans_second_by_second(spark, name):
    data_dir = os.path.join(data_root(), name)
    lines = accepted(parse_loans(read_table(spark, data_dir, "item_log", "src_file", "byte_offset", "line")))
    rows = lines.select("student_no", "item", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"), "action").distinct().collect()
    out, spans = {}, defaultdict(list)
    for student, item, at, action in sorted(rows, key=lambda r: (r[2], r[3] != "RETURN")):
        if action == "BORROW" and (student, item) not in out:
            out[student, item] = at
        elif action == "RETURN" and (student, item) in out:
            spans[item].append((out.pop((student, item)), at))
    for (_, item), at in out.items():
        spans[item].append((at, "9"))
    spans[None] = [span for item in list(spans) for span in spans[item]]
    want = set()
    for item, own in spans.items():
        open_at = {at: sum(start <= at < end for start, end in own) for at, _ in own}
        peak = max(open_at.values())
        want.add((item, len(own), peak, min(at for at, n in open_at.items() if n == peak)))
    assert set(map(tuple, loans.peak_loans(spark, data_dir).collect())) == want


def test_station_breaks(spark, sf001):
    series = defaultdict(list)
    for r in weather.station_year_extremes(spark, sf001).collect():
        series[r["station"]].append((r["year"], r["mean_temperature"]))
    want = {}
    for station, years in series.items():
        values = [t for _, t in sorted(years)]
        n = len(values)
        if n < 20 or min(values) == max(values):
            continue
        mean, sd = statistics.fmean(values), statistics.stdev(values)
        splits = []
        for k in range(5, n - 4):
            b, a = statistics.fmean(values[:k]), statistics.fmean(values[k:])
            splits.append((k * ((b - mean) / sd) ** 2 + (n - k) * ((a - mean) / sd) ** 2, -k, a - b))
        score, k, shift = max(splits)
        want[station] = (sorted(years)[-k][0], pytest.approx(shift), pytest.approx(score), n)
    found = {r["station"]: tuple(r)[1:] for r in weather.station_breaks(spark, sf001).collect()}
    assert want and found == want
