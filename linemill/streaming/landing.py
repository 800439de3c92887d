"""Reading a landing folder as a stream and adding every micro-batch to stored tables.

Files land in a folder as they arrive.  ``landed_stream`` reads that folder with Spark's
file source, oldest file first, at most ``files_per_batch`` files per micro-batch; the
query's checkpoint folder records which files each batch took, so a restarted query
continues with the first file it had not committed.

``merge_stream`` turns each micro-batch into a small aggregate and adds that to a
``StoredTable`` under the batch's number.  Spark re-runs an uncommitted batch with the same
number and the same files after a restart, and the table skips a number that it has, so every
file counts exactly once whatever the batch sizes and however often the job stops.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linemill.operators.incremental import Step, StoredTable


def landed_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    files_per_batch: int = 8,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``landing_dir`` and its folders,
    oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def merge_stream(
    stream: DataFrame,
    checkpoint: str,
    outputs: Sequence[tuple[StoredTable, Step]],
) -> StreamingQuery:
    """Start a query that adds ``step(batch)`` to ``table``, for each of ``outputs``, once per
    micro-batch.

    The query processes what has landed and stops (``availableNow``); running it again with the
    same ``checkpoint`` picks up files that landed since.  A table that holds batches is refused
    without the checkpoint that they came by: batch numbers would start anew, and new files would
    be taken for known ones.

    Every step reads the batch's files itself, and only the columns that it needs: that costs less
    than keeping whole rows in memory for the next one.  The steps run side by side.
    """
    for table, _ in outputs:
        if table.started() and not table.exists(checkpoint):
            raise RuntimeError(f"{table.path} was filled by a stream whose checkpoint isn't at {checkpoint}")

    def write(batch: DataFrame, n: int) -> None:
        with ThreadPoolExecutor(len(outputs)) as pool:
            added = [pool.submit(table.add, f"batch-{n}", step(batch)) for table, step in outputs]
        for one in added:
            one.result()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def run_until_idle(query: StreamingQuery, timeout_sec: float | None = None) -> None:
    """Wait until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination(timeout_sec)
    err = query.exception()
    if err is not None:
        raise err
