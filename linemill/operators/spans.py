"""How many spans of time are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def most_open(changes: DataFrame, key: str) -> DataFrame:
    """``(key, peak, peak_second)``: the most spans open at one second, and the first such second.

    ``changes`` has a row per start (``step`` 1) and end (-1) with its ``second``; an end counts from its
    second on.  Running sums are taken within days, then over the days, so a key with most of the spans
    is spread over its days.  A null key is a key.
    """
    moments = changes.groupBy(key, "second").agg(F.sum("step").alias("step"))
    day = F.floor(F.col("second") / DAY)
    within = Window.partitionBy(key, "_day").orderBy("second")
    days = (
        moments.withColumn("_day", day)
        .withColumn("_open", F.sum("step").over(within))
        .groupBy(key, "_day")
        .agg(F.sum("step").alias("_change"), F.max(F.struct("_open", (-F.col("second")).alias("_s"))).alias("_top"))
    )
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum("_change").over(earlier), F.lit(0))
    return (
        days.select(key, F.struct((open_before + F.col("_top._open")).alias("peak"), "_top._s").alias("_top"))
        .groupBy(key)
        .agg(F.max("_top").alias("_top"))
        .select(key, F.col("_top.peak").alias("peak"), (-F.col("_top._s")).alias("peak_second"))
    )
