"""Text-file sources and text sinks on small files the test writes itself."""

from __future__ import annotations

import glob
import os
import random

from linemill.operators.lines import file_lines
from linemill.plans import prose
from linemill.sources import read_lines, read_lines_with_offsets, read_whole_files


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def _parts(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="\n") as fh:
            out.append(fh.read().split("\n")[:-1])
    return out


def test_offsets_and_names_survive_odd_files(spark, tmp_path):
    # Made-up files: a name with a space and '+', a byte-order mark, mixed terminators,
    # non-ASCII text and no final newline.
    root = tmp_path / "corpus"
    files = {
        "a/doc 1+x.txt": "﻿hello world\r\nsecond  line\rthird\n\nvierte Zeile ü",
        "b/doc 1+x.txt": "one\ntwo\n",
        "b/empty.txt": "",
    }
    for name, body in files.items():
        _write(str(root / name), body.encode("utf-8"))
    got = {(r.path.split("corpus/")[1], r.byte_offset): r.line for r in read_lines_with_offsets(spark, str(root) + "/*/*")
           .collect()}
    want = {}
    for name, body in files.items():
        raw = body.encode("utf-8")
        pos, i = 0, 0
        pieces = []
        while pos < len(raw):
            j = pos
            while j < len(raw) and raw[j:j + 1] not in (b"\r", b"\n"):
                j += 1
            end = j + (2 if raw[j:j + 2] == b"\r\n" else 1 if j < len(raw) else 0)
            pieces.append((pos, raw[pos:j].decode("utf-8")))
            pos = end
        for k, (off, line) in enumerate(pieces):
            want[(name, off)] = line.lstrip("﻿") if k == 0 else line
    assert got == want
    whole = read_whole_files(spark, str(root) + "/*/*")
    # The empty file has no row: Spark's file scan skips zero-length files.
    assert whole.count() == 2
    lines = read_lines(spark, str(root / "b"))
    assert sorted(r.line for r in lines.collect()) == ["one", "two"]
    counts = {r.word: r.n for r in prose.word_count_of(whole).collect()}
    assert counts["hello"] == 1 and counts["Zeile"] == 1 and "﻿hello" not in counts


def test_lines_of_split_files_are_those_of_whole_ones(spark, tmp_path):
    # Made-up files, much longer than a split here.
    draw = random.Random(2)
    parts = ["word", "é", " ", "\t", "你好", "x" * 40, "\n", "\n", "\r\n", "\r\n", "\r"]
    for name in range(12):
        body = "".join(draw.choice(parts) for _ in range(draw.choice([1, 40, 2_000])))
        _write(str(tmp_path / f"in/{name}.txt"), ("\ufeff" * (name % 3 == 0) + "a" + body + "\n" * (name % 2)).encode())
    _write(str(tmp_path / "in/cr.txt"), b"one\rtwo\r\rfour")
    folder = str(tmp_path / "in")
    settings = {"spark.sql.files.maxPartitionBytes": "900", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert spark.read.text(folder).rdd.getNumPartitions() > 20
        got = read_lines_with_offsets(spark, folder).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = file_lines(read_whole_files(spark, folder)).select("path", "file", "line_no", "byte_offset", "line").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
