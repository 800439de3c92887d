"""Jobs on a few made-up lines, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from linemill.plans import family, integers, keyed, loans, prose, rejects, weather

LANDED = dt.datetime(2020, 5, 1, 12)


def _table(spark, folder, name, lines, column="line"):
    rows = [(f"in1/{name}.txt", i * 100, line, LANDED) for i, line in enumerate(lines)]
    schema = f"src_file string, byte_offset bigint, {column} string, landed_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def _record(station, date, temperature, quality="1"):
    """A made-up weather record with its fields at their places."""
    return f"0000{station}00000{date}1200".ljust(87, "0") + temperature + quality


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_retention(spark, tmp_path):
    _table(spark, tmp_path, "borrow_log", [
        "S1,a,2020-01-05 10:00:00,BORROW,t", "S1,a,2020-01-05 10:00:00,BORROW,t", "S1,a,2020-03-31 10:00:00,RETURN,t",
        "S2,b,2020-01-31 23:59:59,RENEW,t", "S3,b,2020-03-01 00:00:00,BORROW,t", "S4,b,never,BORROW,t", ",,",
    ])
    january, march = dt.date(2020, 1, 1), dt.date(2020, 3, 1)
    assert _rows(loans.borrower_retention(spark, str(tmp_path)).select("cohort", "months_later", "active", "cohort_size", "share")) == [
        (january, 0, 2, 2, 1.0), (january, 2, 1, 2, 0.5), (march, 0, 1, 1, 1.0)]


def test_a_day_of_only_commas_has_no_keys(spark, tmp_path):
    _table(spark, tmp_path, "borrow_log", [",,"])
    assert {tuple(r) for r in loans.distinct_keys_approx(spark, str(tmp_path)).collect()} == {(LANDED.date(), 0), (None, 0)}


def test_search_and_weights(spark, tmp_path):
    _table(spark, tmp_path, "keyed_docs", ["d1 cat dog", "d2 cat cat cat", "d3 fish", "d3 cow", "d4"])
    # Four documents of 2, 3, 2 and 0 words.
    mean = 7 / 4

    def part(df, tf, length):
        return math.log(1 + (4 - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean))

    want = [(1, "d1", round(part(2, 1, 2) + part(1, 1, 2), 6)), (2, "d2", round(part(2, 3, 3), 6))]
    for query in (None, ["dog", "cat", "dog"]):
        assert _rows(keyed.ranked_search(spark, str(tmp_path), query)) == want
    weights = {(r.doc_id, r.word): (r.tf, r.df, r.tf_idf) for r in keyed.tf_idf(spark, str(tmp_path)).collect()}
    assert weights["d2", "cat"] == (3, 2, pytest.approx(3 * math.log(2)))
    assert weights["d3", "cow"] == (1, 1, pytest.approx(math.log(4)))


def test_collocations(spark, tmp_path):
    spark.createDataFrame([("a/b.txt", "x y x y\nx z"), ("c/d.txt", "")], "path string, body string").write.parquet(
        f"{tmp_path}/prose_files.parquet")
    got = {(r.first, r.second): (r.n, r.expected, r.pmi) for r in prose.collocations(spark, str(tmp_path)).collect()}
    assert got == {
        ("x", "y"): (2, 1.5, pytest.approx(math.log2(4 / 3))),
        ("y", "x"): (1, 0.25, pytest.approx(2)),
        ("x", "z"): (1, 0.75, pytest.approx(math.log2(4 / 3))),
    }
    assert _rows(prose.distinct_words_approx(spark, str(tmp_path))) == [("*", 3), ("a", 3), ("c", 0)]


def test_anomaly_and_records(spark, tmp_path):
    _table(spark, tmp_path, "weather_obs", [
        _record("AAAAAA", "19700101", "+0010"), _record("AAAAAA", "19710101", "+0030"), _record("AAAAAA", "20000101", "+0050"),
        _record("AAAAAA", "20000102", "+0070"), _record("AAAAAA", "20000201", "+0500"), _record("BBBBBB", "20000101", "+0500"),
        _record("AAAAAA", "20000103", "+9999"), "short",
    ], "record")
    got = weather.yearly_temperature_anomaly(spark, str(tmp_path), f"{tmp_path}/out")
    assert _rows(got) == [("1970", -10.0, 1, 1), ("1971", 10.0, 1, 1), ("2000", 40.0, 1, 1)]
    counts = {r.reason: r.lines for r in spark.read.parquet(f"{tmp_path}/out/rejected").collect()}
    assert counts == {"short_record": 1, "bad_temperature": 0, "bad_date": 0}


def test_family(spark, tmp_path):
    # kid's parents are cousins; p and q are each other's parent.
    _table(spark, tmp_path, "family_edges", [
        "kid mom", "kid dad", "mom ann", "dad bob", "ann top", "bob top", "p q", "q p", "p top", "alone",
    ])
    folder = str(tmp_path)
    # From q, the name top is two hops away, over p.
    assert _rows(family.related_parents(spark, folder)) == [("kid", "dad", "mom", 1, 4, "top"), ("p", "q", "top", 1, 2, "top")]
    paths = {(r.person, r.ancestor): r.paths for r in family.ancestor_paths_count(spark, folder).collect()}
    assert paths["kid", "top"] == 2 and paths["kid", "ann"] == 1 and paths["p", "top"] == 1
    assert not {("p", "q"), ("q", "p"), ("q", "top")} & set(paths)
    assert len(paths) == 12


def test_rejected_lines(spark, tmp_path):
    _table(spark, tmp_path, "keyed_docs", ["a b", "  "])
    _table(spark, tmp_path, "family_edges", ["a b", "a"])
    _table(spark, tmp_path, "int_values", ["1", "x", "99999999999"])
    _table(spark, tmp_path, "int_pairs", ["1 2", "1"])
    _table(spark, tmp_path, "weather_obs", [_record("AAAAAA", "19701399", "+0010"), "short"], "record")
    _table(spark, tmp_path, "borrow_log", ["", ",", "S1,a"])
    got = rejects.rejected_lines(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((r.input, r.line, r.copies) for r in got) == [
        ("borrow_log", ",", 1), ("family_edges", "a", 1), ("int_pairs", "1", 1), ("int_values", "99999999999", 1),
        ("int_values", "x", 1), ("keyed_docs", "  ", 1), ("weather_obs", "short", 1)]
    assert all(r.reason for r in got)
    assert {r.input: r.lines for r in spark.read.parquet(f"{tmp_path}/out/counts").collect()}["int_values"] == 2


def test_median_of_extremes(spark, tmp_path):
    _table(spark, tmp_path, "int_values", ["2147483647", "-2147483648", "-1", "65536", "x"])
    assert _rows(integers.value_median(spark, str(tmp_path))) == [(4, -2147483648, 2147483647, -1, 65536)]
