"""Global numbering gives every row one place in the stated order."""

from __future__ import annotations

import os

import pytest

import oracle
from datasets import data_root, table_sets
from pyspark.sql import functions as F

from linemill.operators.ordering import global_row_number
from linemill.plans import weather, weather_sql


@pytest.fixture(scope="module", params=table_sets())
def tables(request):
    d = os.path.join(data_root(), request.param)
    return d, oracle.connect(d)


def test_weather_global_row_number_positions(spark, tables):
    d, con = tables
    got = weather.global_row_number(spark, d)
    oracle.assert_same(got.select("pos", "temperature"), con, weather_sql.GLOBAL_ROW_NUMBER_POSITIONS_SQL)
    # Every usable reading appears once, with its own provenance.
    oracle.assert_same(
        got.select("src_file", "byte_offset", "station", "temperature"),
        con,
        weather_sql.RECORDS_CTE + "SELECT src_file, byte_offset, station, temperature FROM valid",
    )


def test_global_row_number_splits_a_hot_key(spark):
    # Made-up rows: one value holds most rows, so ties must spread over many partitions.
    df = spark.range(5000).selectExpr("CAST(IF(id % 10 < 8, 7, id) AS INT) AS k", "id")
    rows = global_row_number(df.repartition(8), ["k"], tie_breakers=["id"]).collect()
    assert sorted(r.pos for r in rows) == list(range(1, 5001))
    by_pos = sorted(rows, key=lambda r: r.pos)
    assert all(a.k <= b.k for a, b in zip(by_pos, by_pos[1:]))
    # The rows come in order, and the hot value is shared among partitions, unless Spark joins small ones.
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        numbered = global_row_number(df.repartition(8), ["k"], tie_breakers=["id"], keep=["k"])
    finally:
        spark.conf.set(coalesce, "true")
    assert [r.pos for r in numbered.collect()] == list(range(1, 5001))
    assert numbered.where("k = 7").select(F.spark_partition_id()).distinct().count() > 2
