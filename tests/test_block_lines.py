"""Lines of files stored in blocks, however the blocks are cut."""

from __future__ import annotations

import os

import duckdb
import pytest

from datasets import data_root, table_sets
from linemill.operators.block_lines import block_lines
from linemill.plans import prose

SCHEMA = "path string, block_start bigint, data binary"
# Made-up files with every line end, blank lines, a byte-order mark and characters of several bytes.
FILES = {
    "d/mixed.txt": "﻿ä b\r\n\r\nlong line € over blocks\rx\n\n\r\rend".encode(),
    "d/ends.txt": b"one\r\ntwo\r\n",
    "mark.txt": b"\xef\xbb\xbf",
    "blank.txt": b"\xef\xbb\xbf\n\n",
    "lone.txt": b"\r\n",
}


def _expected(path: str, data: bytes, base: int = 0) -> list[tuple]:
    out, at = [], 0
    while at < len(data):
        end = at
        while end < len(data) and data[end] not in b"\r\n":
            end += 1
        after = end + (2 if data[end : end + 2] == b"\r\n" else 1)
        line = data[at:end]
        if base + at == 0 and line.startswith(b"\xef\xbb\xbf"):
            line = line[3:]
            if not line and end == len(data):
                break
        out.append((path, path.rsplit("/", 1)[-1], base + at, line.decode()))
        at = after
    return out


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100])
def test_any_cut_gives_the_same_lines(spark, size):
    blocks = [(p, i, data[i : i + size]) for p, data in FILES.items() for i in range(0, len(data), size)]
    blocks += blocks[:3] + [("none.txt", 0, b"")]
    want = sorted(row for p, data in FILES.items() for row in _expected(p, data))
    assert _rows(block_lines(spark.createDataFrame(blocks, SCHEMA))) == want


def test_a_gap_ends_the_line(spark):
    blocks = spark.createDataFrame([("a", 0, b"ab\ncd"), ("a", 9, b"ef\ngh"), ("a", 14, b"i")], SCHEMA)
    assert [r[2:] for r in _rows(block_lines(blocks))] == [(0, "ab"), (3, "cd"), (9, "ef"), (12, "ghi")]


@pytest.mark.parametrize("name", table_sets())
def test_stored_files(spark, name):
    folder = os.path.join(data_root(), name)
    blocks = duckdb.sql(f"SELECT DISTINCT path, block_start, data FROM '{folder}/file_blocks.parquet' ORDER BY 1, 2")
    runs: list[list] = []
    for path, start, data in blocks.fetchall():
        if runs and runs[-1][0] == path and runs[-1][1] + len(runs[-1][2]) == start:
            runs[-1][2] += data
        else:
            runs.append([path, start, bytearray(data)])
    want = sorted(row for path, start, data in runs for row in _expected(path, bytes(data), start))
    assert _rows(prose.wide_file_lines(spark, folder)) == want
