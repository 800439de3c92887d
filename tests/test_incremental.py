"""Stored-table merges, streaming restarts and text sinks."""

from __future__ import annotations

import glob
import os
from datetime import datetime

from pyspark.sql import functions as F

import oracle
import pytest
from linemill.operators import text
from linemill.plans import keyed, keyed_sql, loans, loans_sql, prose, prose_sql, weather, weather_sql
from linemill.streaming import jobs


def _rows(df):
    return oracle.spark_rows(df)


MERGES = [
    (loans.count_by_key_merge, "borrow_log", loans_sql.COUNT_BY_KEY_MERGE_SQL),
    (prose.word_count_merge, "prose_files", prose_sql.WORD_COUNT_MERGE_SQL),
    (keyed.latest_documents, "keyed_docs", keyed_sql.LATEST_DOCUMENTS_SQL),
    (keyed.inverted_index_merge, "keyed_docs", keyed_sql.INVERTED_INDEX_MERGE_SQL),
    (weather.max_temperature_merge, "weather_obs", weather_sql.MAX_TEMPERATURE_MERGE_SQL),
]


@pytest.mark.parametrize("job,name,sql", MERGES, ids=[m[0].__name__ for m in MERGES])
def test_a_stored_table_takes_each_source_once(spark, sf0001, tmp_path, job, name, sql):
    whole = spark.read.parquet(f"{sf0001}/{name}.parquet")
    days = [r[0] for r in whole.select(F.to_date("landed_at")).distinct().sort("to_date(landed_at)").collect()]
    early = F.to_date("landed_at") <= days[len(days) // 2]
    data, table = str(tmp_path), str(tmp_path / "table")
    whole.where(early).write.parquet(f"{data}/{name}.parquet")
    first = _rows(job(spark, data, table))
    assert _rows(job(spark, data, table)) == first
    whole.where(~early).write.mode("append").parquet(f"{data}/{name}.parquet")
    oracle.assert_same(job(spark, data, table), oracle.connect(sf0001), sql)


def test_only_new_files_are_added(spark, tmp_path):
    # Made-up loan lines.  The line added to a known file is left out, as that file was taken.
    data, table = str(tmp_path), str(tmp_path / "table")

    def land(*rows):
        lines = spark.createDataFrame(
            [(f, i, t, datetime(2026, 1, day)) for f, i, t, day in rows],
            "src_file string, byte_offset long, line string, landed_at timestamp",
        )
        lines.write.mode("append").parquet(f"{data}/borrow_log.parquet")
        counts = loans.count_by_key_merge(spark, data, table).collect()
        return {r.key: (r.n, r.first_landed.day) for r in counts}

    assert land(("a", 0, "S1,x", 3), ("a", 5, "S1,y", 3), ("a", 10, "S2,x", 3)) == {"S1": (2, 3), "S2": (1, 3)}
    assert land(("a", 15, "S9,x", 3), ("b", 0, "S1,z", 2)) == {"S1": (3, 2), "S2": (1, 3)}


def test_count_by_key_writes_sorted_text(spark, sf0001, tmp_path):
    out = str(tmp_path / "job")
    counts = {r.key: r.n for r in loans.count_by_key(spark, sf0001, out).collect()}
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "text", "part-*"))):
        with open(part, encoding="utf-8", newline="\n") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    pairs = [ln.rsplit("\t", 1) for ln in lines]
    keys = [k for k, _ in pairs]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert {k: int(n) for k, n in pairs} == counts
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    want = oracle.connect(sf0001).execute(
        "SELECT count(*) FROM borrow_log WHERE regexp_full_match(line, ',+')"
    ).fetchone()[0]
    assert sum(r.lines for r in rejected) == want


def _land(spark, rows, landing):
    spark.createDataFrame(rows, "path string, body string").write.mode("append").parquet(landing)


def test_word_count_stream_survives_restarts(spark, tmp_path):
    # Made-up file bodies with odd spacing, terminators and a byte-order mark.
    files = [
        (f"corpus/a/{i}.txt", body)
        for i, body in enumerate(
            ["a b  c\r\nb", "﻿a\ta\n\n", "", "c c c", "d\x0bx e", "a\r\rb\n", "z", " y y "]
        )
    ]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, files[:3], landing)
    jobs.word_counts(spark, landing, state, files_per_batch=1)
    _land(spark, files[3:6], landing)
    jobs.word_counts(spark, landing, state, files_per_batch=2)
    _land(spark, files[6:], landing)
    jobs.word_counts(spark, landing, state, files_per_batch=1)
    final = jobs.word_counts(spark, landing, state, files_per_batch=1)
    batch = text.count_words(spark.createDataFrame(files, "path string, body string"))
    assert _rows(final.select("word", "n")) == _rows(batch)


def test_key_count_stream_quarantines_only_commas(spark, tmp_path):
    # Made-up loan lines.
    rows = [("loans/a.csv", i, t) for i, t in enumerate(["S1,a", ",,", "S1,b", "", "s1,c", ","])]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    spark.createDataFrame(rows, "src_file string, byte_offset bigint, line string").write.parquet(landing)
    got = jobs.key_counts(spark, landing, state)
    assert sorted(map(tuple, got.select("key", "n").collect())) == [("", 1), ("S1", 2), ("s1", 1)]
    q = jobs.rejected(spark, state).collect()
    assert sorted(r.line for r in q) == [",", ",,"]


def _weather_record(year: str, temp: str) -> str:
    # A made-up fixed-width record: date at [15,23), temperature at [87,92), quality 1.
    r = list("0" * 93)
    r[15:23] = year + "0101"
    r[87:92] = temp
    r[92] = "1"
    return "".join(r)


@pytest.mark.parametrize("files_per_batch", [1, 8])
def test_late_weather_files_count_and_are_listed(spark, tmp_path, files_per_batch):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    schema = "src_file string, byte_offset bigint, record string, landed_at timestamp"

    def land(name, day, *records):
        rows = [(name, i, r, datetime(2026, 1, day)) for i, r in enumerate(records)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)

    land("new", 2, _weather_record("2000", "+0100"), _weather_record("2000", "+0150"), "short")
    land("first", 1, _weather_record("1980", "-0100"))
    land("late", 3, _weather_record("1990", "+0300"), _weather_record("1990", "+9999"))
    jobs.yearly_max_temperature(spark, landing, state, files_per_batch)
    land("same day", 2, _weather_record("1985", "+0010"))
    final = jobs.yearly_max_temperature(spark, landing, state, files_per_batch)
    assert {r.year: r.max_temperature for r in final.collect()} == {"1980": -100, "1985": 10, "1990": 300, "2000": 150}
    assert [(r.src_file, r.year, r.newest_year) for r in jobs.landed_late(spark, state).collect()] == [
        ("late", "1990", "2000")
    ]
    assert [r.line for r in jobs.rejected(spark, state).collect()] == ["short"]


def test_daily_maxima_leave_out_records_without_a_date(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    rows = [("f", i, _weather_record(y, t), None) for i, (y, t) in enumerate([("2000", "+0100"), ("20x0", "+0200")])]
    spark.createDataFrame(rows, "src_file string, byte_offset bigint, record string, landed_at timestamp").write.parquet(landing)
    got = jobs.daily_station_max(spark, landing, state).collect()
    assert [(str(r.day), r.max_temperature, r.readings) for r in got] == [("2000-01-01", 100, 1)]
    assert [r.reason for r in jobs.rejected(spark, state).collect()] == ["bad_date"]


def test_bigram_stream_counts_pairs_within_lines(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, [("a", "x y x\ny x"), ("b", "y x")], landing)
    got = jobs.bigram_counts(spark, landing, state, files_per_batch=1).collect()
    assert {(r.first, r.second): r.n for r in got} == {("x", "y"): 1, ("y", "x"): 3}


def test_index_merge_deals_lines_to_tasks_before_counting(spark, sf0001, monkeypatch):
    dealt = []
    doc_words = text.doc_words
    monkeypatch.setattr(text, "doc_words", lambda docs, keep=(): dealt.append(docs) or doc_words(docs, keep))
    merged = keyed.inverted_index_merge(spark, sf0001)
    assert [docs.rdd.getNumPartitions() for docs in dealt] == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
    whole = keyed.term_postings(spark, sf0001)
    assert sorted(merged.select("word", "doc_id", "tf").collect()) == sorted(whole.collect())
