"""Strict runs of the ten classic jobs: do all of their inputs parse?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators.records import MalformedLineError
from linemill.plans import family, integers, keyed, loans, prose, weather

JOBS = [
    prose.word_count,
    prose.bigram_count,
    keyed.inverted_index,
    prose.offset_index,
    family.grandparents,
    integers.ranked_sort,
    weather.max_temperature,
    integers.max_per_key,
    integers.secondary_sort,
    loans.count_by_key,
]


def strict_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each job so that a malformed line stops it: ``(job, completed, src_file, byte_offset)``.

    The last two name the line that stopped the job.
    """
    ended = []
    for job in JOBS:
        try:
            job(spark, data_dir, strict=True)
            ended.append((job.__name__, True, None, None))
        except MalformedLineError as error:
            ended.append((job.__name__, False, error.src_file, error.byte_offset))
    return spark.createDataFrame(ended, "job string, completed boolean, src_file string, byte_offset bigint")
