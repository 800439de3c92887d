"""Parsers on small hand-built lines, odd ones included.

All lines here are made up for the test.
"""

from __future__ import annotations

from linemill.operators import records
from linemill.operators.records import (
    first_field,
    parse_edges,
    parse_int_pairs,
    parse_ints,
    parse_loans,
    parse_weather,
)

LINES = "src_file string, byte_offset bigint, line string"


def _lines(spark, texts, src="f.txt"):
    return spark.createDataFrame([(src, i, t) for i, t in enumerate(texts)], LINES)


def test_first_field_keeps_text_and_rejects_only_commas(spark):
    texts = ["S1,B1", " S1,B1", "s1,x", '"S1,x', "", ",B1", ",,,", ",", "﻿student_no,item", "S9"]
    rows = {r.byte_offset: (r.key, r.reason) for r in first_field(_lines(spark, texts)).collect()}
    assert rows == {
        0: ("S1", None),
        1: (" S1", None),
        2: ("s1", None),
        3: ('"S1', None),
        4: ("", None),
        5: ("", None),
        6: ("", "only_commas"),
        7: ("", "only_commas"),
        8: ("﻿student_no", None),
        9: ("S9", None),
    }


def test_parse_ints_accepts_only_plain_32_bit_integers(spark):
    texts = ["0", "-7", "+007", "2147483647", "-2147483648", "2147483648", " 7", "7 ", "", "1.5",
             "1e3", "0x1F", "７", "٧", "--1"]
    got = {r.line: (r.value, r.reason) for r in parse_ints(_lines(spark, texts, "in1/a.txt")).collect()}
    assert got["0"] == (0, None)
    assert got["-7"] == (-7, None)
    assert got["+007"] == (7, None)
    assert got["2147483647"] == (2147483647, None)
    assert got["-2147483648"] == (-2147483648, None)
    assert got["2147483648"] == (None, "out_of_range")
    assert got[""] == (None, "empty")
    for bad in [" 7", "7 ", "1.5", "1e3", "0x1F", "７", "٧", "--1"]:
        assert got[bad] == (None, "not_integer"), bad


def test_parse_int_pairs_uses_first_two_single_space_tokens(spark):
    texts = ["50 3 ", "50 3 9", "-1 -2", "50  3", " 50 3", "50\t3", "50,3", "50", "50 3.0"]
    got = {r.line: (r.first, r.second, r.reason is None) for r in parse_int_pairs(_lines(spark, texts)).collect()}
    assert got["50 3 "] == (50, 3, True)
    assert got["50 3 9"] == (50, 3, True)
    assert got["-1 -2"] == (-1, -2, True)
    for bad in ["50  3", " 50 3", "50\t3", "50,3", "50", "50 3.0"]:
        assert not got[bad][2], bad


def test_parse_edges_sets_aside_short_lines(spark):
    texts = ["kid mom", "kid mom extra", "kid  mom", " kid mom", "kid", "", "child parent", "A\tB"]
    got = {r.byte_offset: (r.child, r.parent, r.reason) for r in parse_edges(_lines(spark, texts)).collect()}
    assert got[0] == ("kid", "mom", None)
    assert got[1] == ("kid", "mom", None)
    assert got[2] == ("kid", "", None)
    assert got[3] == ("", "kid", None)
    assert got[4][2] is not None
    assert got[5][2] is not None
    assert got[6] == ("child", "parent", None)
    assert got[7][2] is not None


def _record(temp: str, quality: str, station="ABC123", date="19990704", extra=""):
    # A made-up fixed-width record: fields at the documented positions, blanks elsewhere.
    r = list(" " * 93)
    r[0:4] = "0000"
    r[4:10] = station
    r[15:23] = date
    r[23:27] = "1200"
    r[87:92] = temp
    r[92] = quality
    return "".join(r) + extra


def test_parse_weather_cuts_fields_and_quarantines(spark):
    texts = [_record("+0123", "1"), _record("-0050", "9", extra="x" * 500), _record("+9999", "1"),
             _record("+0A11", "1"), _record("+0123", "1")[:92], "", _record("-9999", "0"),
             _record("+0100", "1", date="19990231")]
    df = spark.createDataFrame([("obs/1999/a.txt", i, t) for i, t in enumerate(texts)],
                               "src_file string, byte_offset bigint, record string")
    got = {r.byte_offset: r for r in parse_weather(df).collect()}
    assert (got[0].station, got[0].year, got[0].temperature, got[0].quality, got[0].reason) == (
        "ABC123", "1999", 123, "1", None)
    assert got[1].temperature == -50 and got[1].reason is None
    assert got[2].temperature == 9999 and got[2].reason is None
    assert got[3].reason == "bad_temperature"
    assert got[4].reason == "short_record"
    assert got[5].reason == "short_record"
    assert got[6].temperature == -9999 and got[6].reason is None
    assert got[7].reason == "bad_date"


def test_parse_loans_classifies_lines(spark):
    texts = [
        "S1,B1,2026-01-02 03:04:05,BORROW,Title",
        'S1,B2,2026-01-02 03:04:05,RETURN,"A, b"',
        "S1,B1,2026-01-02 03:04:05,borrow,x",
        "S1,B1,2026-02-30 03:04:05,RENEW,x",
        '"S1",B1,2026-01-02 03:04:05,RENEW,x',
        ",B1,2026-01-02 03:04:05,RENEW,x",
        "﻿student_no,item,borrowed_at,action,title",
        "",
        "S1",
    ]
    got = {r.byte_offset: (r.student_no, r.action, r.reason) for r in parse_loans(_lines(spark, texts)).collect()}
    assert got[0] == ("S1", "BORROW", None)
    assert got[1] == ("S1", "RETURN", None)
    assert got[2][2] == "malformed"
    assert got[3][2] == "malformed"
    assert got[4][2] == "malformed"
    assert got[5][2] == "malformed"
    assert got[6][2] == "header"
    assert got[7][2] == "empty"
    assert got[8][2] == "malformed"


def test_a_lone_number_beyond_32_bits_is_out_of_range(spark):
    lines = [("f", 0, "99999999999"), ("f", 12, "5"), ("f", 14, "5 99999999999"), ("f", 28, "x 99999999999")]
    parsed = records.parse_int_pairs(spark.createDataFrame(lines, "src_file string, byte_offset long, line string"))
    assert {r["line"]: r["reason"] for r in parsed.collect()} == {
        "99999999999": "out_of_range",
        "5": "other",
        "5 99999999999": "out_of_range",
        "x 99999999999": "not_integer",
    }
