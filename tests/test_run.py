"""The ten file-to-file jobs on small made-up text files, checked against plain Python."""

from __future__ import annotations

import glob
import os
from collections import Counter

from linemill import run


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def _out(folder):
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="\n") as fh:
            rows.append(fh.read().split("\n")[:-1])
    return rows


def _flat(folder):
    return [ln for part in _out(folder) for ln in part]


def test_word_and_pair_counts(spark, tmp_path):
    # Made-up prose with double spaces, tabs and a trailing space.
    src = str(tmp_path / "in")
    _write(src, "a.txt", ["the cat  sat", "the\tcat", "sat on the mat "])
    run.run(spark, "word_count", [src], str(tmp_path / "wc"))
    want = Counter("the cat sat the cat sat on the mat".split())
    assert _flat(str(tmp_path / "wc")) == [f"{w}\t{n}" for w, n in sorted(want.items())]
    run.run(spark, "bigram_count", [src], str(tmp_path / "bc"))
    pairs = Counter()
    for line in ["the cat  sat", "the\tcat", "sat on the mat"]:
        toks = line.split(" ")
        pairs.update(zip(toks, toks[1:]))
    got = [ln.split("\t") for ln in _flat(str(tmp_path / "bc"))]
    assert {(a, b): int(n) for a, b, n in got} == dict(pairs)
    assert [(a, b) for a, b, _ in got] == sorted((a, b) for a, b, _ in got)


def test_indexes(spark, tmp_path):
    # Made-up keyed documents and prose.
    docs = str(tmp_path / "docs")
    _write(docs, "d.txt", ["d2 x y", "d1 y y", "d10 x"])
    run.run(spark, "inverted_index", [docs], str(tmp_path / "ii"))
    assert _flat(str(tmp_path / "ii")) == ["x\td10,d2", "y\td1,d1,d2"]
    prose = str(tmp_path / "prose")
    _write(prose, "p.txt", ["ab cd", "cd"])
    run.run(spark, "offset_index", [prose], str(tmp_path / "oi"))
    assert _flat(str(tmp_path / "oi")) == ["ab\tp.txt@0", "cd\tp.txt@0;p.txt@6"]


def test_grandparents_and_counts(spark, tmp_path):
    # Made-up edges and loan lines.
    edges = str(tmp_path / "edges")
    _write(edges, "e.txt", ["kid mom", "mom gran", "mom gramps", "kid dad", "dad gran", "solo"])
    run.run(spark, "grandparents", [edges], str(tmp_path / "gp"))
    assert sorted(_flat(str(tmp_path / "gp"))) == ["kid\tgramps", "kid\tgran", "kid\tgran"]
    loans = str(tmp_path / "loans")
    _write(loans, "l.csv", ["S1,a", "S1,b", "s1,c", ",,", "", "S2"])
    run.run(spark, "count_by_key", [loans], str(tmp_path / "cbk"))
    assert _flat(str(tmp_path / "cbk")) == ["\t1", "S1\t2", "S2\t1", "s1\t1"]


def test_integer_jobs(spark, tmp_path):
    # Made-up integer inputs, one folder per input, with malformed lines.
    for i, vals in enumerate([["5", "-3", "x"], ["5", "+0"], ["2147483648", "7"]], 1):
        _write(str(tmp_path / f"in{i}"), "v.txt", vals)
    run.run(spark, "ranked_sort", [str(tmp_path / f"in{i}") for i in (1, 2, 3)], str(tmp_path / "rs"))
    assert _flat(str(tmp_path / "rs")) == ["1\t-3", "2\t0", "3\t5", "4\t5", "5\t7"]
    pairs = str(tmp_path / "pairs")
    _write(pairs, "p.txt", ["3 1 ", "1 9", "3 7", "-2 4", "3 7", "bad", "1  2"])
    run.run(spark, "secondary_sort", [pairs], str(tmp_path / "ss"))
    assert _flat(str(tmp_path / "ss")) == ["-2\t4", "1\t9", "3\t1", "3\t7", "3\t7"]
    run.run(spark, "max_per_key", [pairs], str(tmp_path / "mpk"))
    shards = {}
    for part in glob.glob(os.path.join(str(tmp_path / "mpk"), "part-*")):
        with open(part, encoding="utf-8") as fh:
            shards[int(os.path.basename(part).split("-")[1])] = fh.read().split("\n")[:-1]
    # (k & 0x7fffffff) % 3: 3 and -2 go to shard 0, 1 to shard 1; shard 2 is empty.
    assert shards == {0: ["-2\t4", "3\t7"], 1: ["1\t9"], 2: []}


def test_max_temperature(spark, tmp_path):
    def rec(year, temp, q):
        # A made-up fixed-width record with the fields at their documented positions.
        r = list("0" * 93)
        r[15:19] = year
        r[87:92] = temp
        r[92] = q
        return "".join(r)

    src = str(tmp_path / "obs")
    _write(src, "w.txt", [rec("1950", "+0022", "1"), rec("1950", "+0111", "2"), rec("1950", "-0011", "0"),
                          rec("1949", "+9999", "1"), rec("1949", "+0078", "1"), "short"])
    run.run(spark, "max_temperature", [src], str(tmp_path / "mt"))
    assert _flat(str(tmp_path / "mt")) == ["1949\t78", "1950\t22"]


def test_rejected_lines_are_stored_and_counted(spark, tmp_path):
    # Made-up integer lines, two of them malformed.
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write(src, "v.txt", ["7", "x", "-2", "", "7"])
    run.run(spark, "ranked_sort", [src], out)
    assert _flat(out) == ["1\t-2", "2\t7", "3\t7"]
    lines = spark.read.parquet(f"{out}-rejected/lines").collect()
    assert sorted((r.line, r.reason) for r in lines) == [("", "empty"), ("x", "not_integer")]
    counts = spark.read.parquet(f"{out}-rejected/counts").collect()
    assert sorted(map(tuple, counts)) == [("empty", 1), ("not_integer", 1)]


def test_a_file_split_over_tasks_gives_the_same_counts(spark, tmp_path):
    # Made-up text with all three line ends and a byte-order mark.
    src = str(tmp_path / "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿a b\r\nb a\ra b\n" * 50)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        run.run(spark, "word_count", [src], str(tmp_path / "wc"))
        run.run(spark, "bigram_count", [src], str(tmp_path / "bc"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert _flat(str(tmp_path / "wc")) == ["a\t101", "b\t150", "﻿a\t49"]
    assert _flat(str(tmp_path / "bc")) == ["a\tb\t51", "b\ta\t50", "﻿a\tb\t49"]
