"""Approximate jobs stay within their stated error against exact answers from DuckDB."""

from __future__ import annotations

import bisect
import os

import pytest

import oracle
from datasets import data_root, table_sets
from linemill.plans import integers, integers_sql, loans, prose, weather


@pytest.fixture(scope="module", params=table_sets())
def tables(request):
    d = os.path.join(data_root(), request.param)
    return d, oracle.connect(d)


def _rank_window(sorted_values, v):
    """Ranks (1-based, inclusive) that value ``v`` occupies in ``sorted_values``."""
    return bisect.bisect_left(sorted_values, v) + 1, bisect.bisect_right(sorted_values, v)


def test_value_quantiles_rank_error(spark, tables):
    d, con = tables
    exact = sorted(r[0] for r in con.execute(integers_sql.VALUES_CTE + "SELECT value FROM vals").fetchall())
    n = len(exact)
    got = {r.q: r.value for r in integers.value_quantiles(spark, d).collect()}
    assert set(got) == set(integers.VALUE_QUANTILES)
    for q, v in got.items():
        lo, hi = _rank_window(exact, v)
        target = max(1, min(n, round(q * n)))
        # Greenwald-Khanna at accuracy 10000 keeps the rank within N / 10000 (plus one).
        assert lo - n / 10000 - 1 <= target <= hi + n / 10000 + 1, (q, v, lo, hi, target)


def test_temperature_quantiles_rank_error(spark, tables):
    d, con = tables
    rows = con.execute(
        __import__("linemill.plans.weather_sql", fromlist=["RECORDS_CTE"]).RECORDS_CTE
        + 'SELECT "year", temperature FROM valid'
    ).fetchall()
    by_year: dict[str, list[int]] = {}
    for y, t in rows:
        by_year.setdefault(y, []).append(t)
    for vals in by_year.values():
        vals.sort()
    got = weather.temperature_quantiles(spark, d).collect()
    assert {r.year for r in got} == set(by_year)
    for r in got:
        vals = by_year[r.year]
        n = len(vals)
        lo, hi = _rank_window(vals, r.value)
        target = max(1, min(n, round(r.q * n)))
        assert lo - n / 10000 - 1 <= target <= hi + n / 10000 + 1


def test_distinct_keys_within_two_percent(spark, tables):
    d, con = tables
    exact = dict(
        con.execute(
            "SELECT CAST(landed_at AS DATE), count(DISTINCT split_part(line, ',', 1)) FROM borrow_log "
            "WHERE NOT regexp_full_match(line, ',+') GROUP BY ROLLUP (1)"
        ).fetchall()
    )
    got = {r.day: r.keys_est for r in loans.distinct_keys_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for day, true in exact.items():
        if true < 100:
            assert got[day] == true
        else:
            assert abs(got[day] - true) <= 0.02 * true


def test_distinct_words_estimate(spark, tables):
    d, con = tables
    words = (
        "SELECT regexp_replace(path, '/[^/]*$', '') AS folder, "
        "unnest(regexp_extract_all(regexp_replace(body, '^\\x{FEFF}', ''), '[^ \\t\\n\\r\\f]+')) AS word "
        "FROM prose_files"
    )
    exact = dict(con.execute(f"SELECT folder, count(DISTINCT word) FROM ({words}) GROUP BY 1").fetchall())
    exact["*"] = con.execute(f"SELECT count(DISTINCT word) FROM ({words})").fetchone()[0]
    got = {r.folder: r.distinct_words for r in prose.distinct_words_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for k, true in exact.items():
        assert abs(got[k] - true) <= max(1, 0.02 * true), (k, got[k], true)


def test_heavy_hitter_words_bounds(spark, tables):
    d, con = tables
    share = 0.001
    counts = dict(
        con.execute(
            "SELECT word, count(*) FROM (SELECT unnest(regexp_extract_all(regexp_replace(body, '^\\x{FEFF}', ''), "
            "'[^ \\t\\n\\r\\f]+')) AS word FROM prose_files) GROUP BY 1"
        ).fetchall()
    )
    total = sum(counts.values())
    got = {r.word: r.n_est for r in prose.heavy_hitter_words(spark, d, share).collect()}
    for w, c in counts.items():
        if c >= share * total:
            assert w in got
    for w, est in got.items():
        assert est <= counts[w]
        assert counts[w] >= share * total / 2
        assert counts[w] - est <= share * total / 4 + 1
