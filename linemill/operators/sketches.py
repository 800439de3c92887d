"""Approximate answers with bounded memory per task: distinct counts, heavy hitters,
quantiles.

* Distinct counts use Spark's mergeable HLL sketches (``hll_sketch_agg``): each task
  builds one small sketch per group before the shuffle, and the whole-table figure is
  the union of the group sketches rather than a second pass.  At ``lg_k = 16`` the
  relative standard error is about 0.4 %; small groups stay in the sketch's exact
  coupon mode.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``): every task keeps a fixed
  number of counters, and only those are shuffled.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna), whose rank error is at most
  ``N / accuracy``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_group(
    df: DataFrame,
    group_col: str,
    item_col: str,
    total_label: object = None,
    lg_k: int = 16,
) -> DataFrame:
    """``(group_col, estimate)`` per group plus one whole-table row labelled ``total_label``."""
    # The sketch ignores empty strings; a fixed one-character prefix makes '' an item
    # like any other while NULL stays ignored.
    item = F.concat(F.lit("#"), F.col(item_col).cast("string"))
    sketches = df.groupBy(group_col).agg(F.hll_sketch_agg(item, lg_k).alias("_sk"))
    per_group = sketches.select(group_col, F.hll_sketch_estimate("_sk").alias("estimate"))
    group_type = df.schema[group_col].dataType
    whole = sketches.agg(F.hll_union_agg("_sk").alias("_sk")).select(
        F.lit(total_label).cast(group_type).alias(group_col),
        F.hll_sketch_estimate("_sk").alias("estimate"),
    )
    return per_group.unionByName(whole)


def heavy_hitters(df: DataFrame, item_col: str, share: float) -> DataFrame:
    """Items whose share of all rows is at least ``share``: ``(item, n_est)``.

    Every item with a true count of at least ``share * T`` is reported, and none below
    ``share * T / 2``; ``n_est`` is within ``share * T / 4`` of the true count.  Nulls are no items.
    """
    # A sketch of m counters is off by at most 3.5 T / m.
    counters = 2 ** math.ceil(math.log2(14 / share))
    top = df.where(F.col(item_col).isNotNull()).agg(
        F.expr(f"approx_top_k({item_col}, {math.ceil(2 / share)}, {counters})").alias("_top"),
        F.count(F.lit(1)).alias("_total"),
    )
    return (
        top.select("_total", F.explode("_top").alias("_t"))
        .where(F.col("_t.count") >= F.col("_total") * F.lit(0.75 * share))
        .select("_t.item", F.col("_t.count").alias("n_est"))
    )


def quantiles(
    df: DataFrame,
    value_col: str,
    qs: Sequence[float],
    group_by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """``(group..., q, value)``: approximate ``q``-quantiles within ``N / accuracy`` ranks."""
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    est = F.percentile_approx(F.col(value_col), q_array, accuracy)
    agg = (df.groupBy(*group_by) if group_by else df).agg(est.alias("_v"))
    return agg.select(
        *group_by,
        F.posexplode("_v").alias("_i", "value"),
    ).select(*group_by, F.get(q_array, F.col("_i")).alias("q"), "value")
