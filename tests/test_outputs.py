"""What the jobs write: ordered text output, shard files and counts of rejected lines."""

from __future__ import annotations

import glob
import os

import oracle
from linemill.plans import family, integers, integers_sql, keyed, prose, weather


def _parts(folder):
    out = {}
    for part in glob.glob(os.path.join(folder, "part-*")):
        with open(part, encoding="utf-8", newline="\n") as fh:
            out[int(os.path.basename(part).split("-")[1])] = fh.read().split("\n")[:-1]
    return [out[k] for k in sorted(out)]


def _lines(folder):
    return [ln for part in _parts(folder) for ln in part]


def _rejected(spark, path):
    return {r.reason: r.lines for r in spark.read.parquet(path).collect() if r.lines}


def test_word_count_text_is_in_byte_order(spark, sf0001, tmp_path):
    out = str(tmp_path / "wc")
    counts = {r.word: r.n for r in prose.word_count(spark, sf0001, out).collect()}
    lines = _lines(os.path.join(out, "text"))
    words = [ln.rsplit("\t", 1)[0] for ln in lines]
    assert words == sorted(counts, key=lambda w: w.encode("utf-8"))
    assert {w: int(n) for w, n in (ln.rsplit("\t", 1) for ln in lines)} == counts


def test_max_temperature_writes_text_and_rejects(spark, sf0001, tmp_path):
    out = str(tmp_path / "mt")
    got = sorted((r.year, r.max_temperature) for r in weather.max_temperature(spark, sf0001, out).collect())
    assert _lines(os.path.join(out, "text")) == [f"{y}\t{t}" for y, t in got]
    con = oracle.connect(sf0001)
    want = con.execute(
        "SELECT count(*) FILTER (WHERE length(record) < 93), "
        "count(*) FILTER (WHERE length(record) >= 93 AND NOT regexp_full_match(substr(record, 88, 5), '[+-]?[0-9]+')) "
        "FROM weather_obs"
    ).fetchone()
    rejected = _rejected(spark, os.path.join(out, "rejected"))
    assert rejected.get("short_record", 0) == want[0]
    assert rejected.get("bad_temperature", 0) == want[1]


def test_secondary_sort_text_concatenates_in_order(spark, sf0001, tmp_path):
    out = str(tmp_path / "ss")
    result = sorted((r.pos, r.first, r.second) for r in integers.secondary_sort(spark, sf0001, out).collect())
    assert _lines(os.path.join(out, "text")) == [f"{a}\t{b}" for _, a, b in result]
    con = oracle.connect(sf0001)
    valid = con.execute(integers_sql.PAIRS_CTE + "SELECT count(*) FROM pairs").fetchone()[0]
    total = con.execute("SELECT count(*) FROM int_pairs").fetchone()[0]
    assert sum(_rejected(spark, os.path.join(out, "rejected")).values()) == total - valid


def test_ranked_sort_text_and_rejects(spark, sf0001, tmp_path):
    out = str(tmp_path / "rs")
    result = sorted((r.pos, r.value) for r in integers.ranked_sort(spark, sf0001, out).collect())
    assert _lines(os.path.join(out, "text")) == [f"{p}\t{v}" for p, v in result]
    total = oracle.connect(sf0001).execute("SELECT count(*) FROM int_values").fetchone()[0]
    assert sum(_rejected(spark, os.path.join(out, "rejected")).values()) == total - len(result)


def test_max_per_key_writes_three_shards(spark, sf0001, tmp_path):
    out = str(tmp_path / "mpk")
    best = {r.first: r.second for r in integers.max_per_key(spark, sf0001, out).collect()}
    parts = glob.glob(os.path.join(out, "text", "part-*"))
    assert len(parts) == 3
    for part in parts:
        shard = int(os.path.basename(part).split("-")[1])
        with open(part, encoding="utf-8") as fh:
            rows = [tuple(map(int, ln.split("\t"))) for ln in fh.read().split("\n")[:-1]]
        assert [k for k, _ in rows] == sorted(k for k, _ in rows)
        assert all((k & 0x7FFFFFFF) % 3 == shard and best[k] == v for k, v in rows)
    assert sum(1 for _ in _lines(os.path.join(out, "text"))) == len(best)


def test_grandparents_and_index_reject_counts(spark, sf0001, tmp_path):
    con = oracle.connect(sf0001)
    out = str(tmp_path / "gp")
    paths = family.grandparents(spark, sf0001, out).count()
    assert len(_lines(os.path.join(out, "text"))) == paths
    lines = _lines(os.path.join(out, "text"))
    assert lines == sorted(lines, key=lambda s: [p.encode("utf-8") for p in s.split("\t")])
    short = con.execute(
        "SELECT count(*) FROM family_edges WHERE line <> '' AND (rtrim(line, ' ') = '' "
        "OR len(string_split(rtrim(line, ' '), ' ')) < 2)"
    ).fetchone()[0]
    empty = con.execute("SELECT count(*) FROM family_edges WHERE line = ''").fetchone()[0]
    assert sum(_rejected(spark, os.path.join(out, "rejected")).values()) == short + empty
    out = str(tmp_path / "ii")
    keyed.inverted_index(spark, sf0001, out)
    spaces = con.execute(
        "SELECT count(*) FROM keyed_docs WHERE line <> '' AND rtrim(line, ' ') = ''"
    ).fetchone()[0]
    assert sum(_rejected(spark, os.path.join(out, "rejected")).values()) == spaces


def test_pair_shards_write_each_shard_in_order(spark, sf0001, tmp_path):
    out = str(tmp_path / "ps")
    rows = integers.pair_shards(spark, sf0001, out).collect()
    for k in range(3):
        want = [f"{r.first}\t{r.second}" for r in sorted((r for r in rows if r.shard == k), key=lambda r: r.pos)]
        assert _lines(os.path.join(out, "text", f"shard={k}")) == want
