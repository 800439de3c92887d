"""Global numbering of sorted rows without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.  Instead:

1. sort with Spark's range-partitioned ``orderBy`` (a tie-breaking hash spreads a very
   frequent key over several partitions) and tag each row with
   ``monotonically_increasing_id`` -- partition index in the high bits, place within the
   partition in the low 33 bits;
2. checkpoint that sorted table into the session's checkpoint folder, so both uses
   below read the very same partitions and lineage is cut;
3. count the rows of each partition (one tiny row per partition), take prefix sums of
   those counts, and add them back through a broadcast whose size is the number of
   partitions.

The result has ``pos`` = 1..N in the requested order.  Rows with equal keys take
consecutive positions in an unspecified order, as in a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    tie_breakers: Sequence[Column | str] = (),
    pos_col: str = "pos",
    keep: Sequence[str] | None = None,
    tasks: int = 0,
) -> DataFrame:
    """``df`` plus ``pos_col`` = 1..N in ``order_by`` order (ties broken by ``tie_breakers``).

    ``tie_breakers`` only decide which of several equal rows comes first; hashing them
    lets the range partitioner split a key that holds a large share of all rows.  ``keep`` names
    the columns to return (default: all); others end with the sort.  With ``tasks``, that many tasks
    sort the rows instead of the session's usual number.

    The rows come in order of position, from one partition to the next, so a sink can write them
    as they are.
    """
    checkpoint_dir(df.sparkSession)
    keys = list(order_by)
    if tie_breakers:
        keys.append(F.xxhash64(*tie_breakers))
    in_order = df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys) if tasks else df.orderBy(*keys)
    sorted_rows = in_order.select(*(keep or df.columns), F.monotonically_increasing_id().alias("_rid"))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), 33).alias("_part")
    counts = sorted_rows.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted table: a size bounded by the partition count.
    before = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    numbered = sorted_rows.join(F.broadcast(before), F.shiftright(F.col("_rid"), 33) == F.col("_part"))
    return numbered.withColumn(
        pos_col, (F.col("_before") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint")
    ).drop("_rid", "_part", "_before")


def row_number_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    tie_breakers: Sequence[Column | str] = (),
    pos_col: str = "pos",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Position 1..n of each row within its group, for a short list of groups of any size.

    The rows are numbered globally in (group, order) order; a group's first global
    position, found by an aggregation, is then subtracted.  Those first positions, one row per
    group, are sent to every task, so the rows stay where the sort put them and a group holding
    most of the data is spread over many tasks.
    """
    numbered = global_row_number(df, [*group_by, *order_by], tie_breakers, pos_col="_gpos", keep=keep)
    firsts = F.broadcast(numbered.groupBy(*group_by).agg(F.min("_gpos").alias("_first")))
    return (
        numbered.join(firsts, list(group_by))
        .withColumn(pos_col, F.col("_gpos") - F.col("_first") + 1)
        .drop("_gpos", "_first")
    )
