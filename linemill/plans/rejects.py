"""The lines that the jobs reject, over all line tables, so that deliveries can be mended."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import records
from linemill.plans import family, integers, keyed, loans, weather
from linemill.sources.outputs import job_folder, store


def rejected_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per rejected place: ``input, src_file, byte_offset, line, copies, reason``.

    ``copies`` is the number of table rows at that place.  The lines are stored in ``out_dir/lines``
    and their number per input, zeros included, in ``out_dir/counts``.
    """
    out = job_folder(spark, "rejected_lines", out_dir)
    rejects = {
        keyed.TABLE: records.quarantine(records.parse_keyed_docs(keyed.keyed_lines(spark, data_dir))),
        family.TABLE: records.quarantine(records.parse_edges(family.edge_lines(spark, data_dir))),
        integers.VALUES: records.quarantine(records.parse_ints(integers.lines(spark, data_dir, integers.VALUES))),
        integers.PAIRS: records.quarantine(records.parse_int_pairs(integers.lines(spark, data_dir, integers.PAIRS))),
        # A record with a bad date still has a usable year and temperature.
        weather.TABLE: records.quarantine(
            records.parse_weather(weather.records(spark, data_dir), check_date=False), "record"
        ),
        loans.TABLE: records.quarantine(loans.keyed_lines(spark, data_dir)),
    }
    named = [df.withColumn("input", F.lit(name)) for name, df in rejects.items()]
    places = reduce(DataFrame.unionByName, named).groupBy("input", "src_file", "byte_offset").agg(
        F.min("line").alias("line"), F.count(F.lit(1)).alias("copies"), F.min("reason").alias("reason")
    )
    lines = store(places, f"{out}/lines")
    inputs = spark.createDataFrame([(name,) for name in rejects], "input string")
    inputs.join(lines, "input", "left").groupBy("input").agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("lines")
    ).write.parquet(f"{out}/counts")
    return lines
