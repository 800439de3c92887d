"""Long lists cut into rows of bounded length.

A frequent word's posting list, or a frequent key's values, can be too long for one row.  Here the
items are sorted and numbered over the whole table, and each run of ``per_segment`` positions
becomes a group of its own.  No row or task then holds more than that many items of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.ordering import global_row_number

#: Items that one row holds at most.
PER_SEGMENT = 10_000
#: Items that a task sorts or puts into lists, on average.
PER_TASK = 1_000_000


def list_segments(
    rows: DataFrame, key: str, item: str, order_by: Sequence[str], tie_breakers: Sequence[str], per_segment: int
) -> DataFrame:
    """``(key, segment, items)``: each key's items in order, at most ``per_segment`` a row.

    Segments are numbered from 1.  Taken in that order, they hold every item of the key once.  The
    number of tasks follows that of the items, so that a task needs no more memory for more of them.
    """
    tasks = max(rows.count() // PER_TASK, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    numbered = global_row_number(rows, [key, *order_by], tie_breakers, pos_col="_at", keep=[key, item], tasks=tasks)
    run = F.floor(F.col("_at") / per_segment)
    firsts = numbered.groupBy(key).agg(F.min(run).alias("_first"))
    return (
        numbered.withColumn("_run", run)
        .repartition(tasks, key, "_run")
        .groupBy(key, "_run")
        .agg(F.array_sort(F.collect_list(F.struct("_at", item))).alias("_items"))
        .join(firsts, key)
        .select(key, (F.col("_run") - F.col("_first") + 1).alias("segment"), F.col(f"_items.{item}").alias("items"))
    )
