"""Where a job puts what it delivers: a folder with its stored result, its text output and
the count of lines it rejected.

``store`` writes a result once as Parquet and returns it read back, so the text output
and the returned DataFrame come from the same rows without running the job again.

Rejected lines are counted in one of two ways.  ``RejectCounter`` rides on the job's own
write as an ``Observation`` (no second scan); it is exact only when the parsed rows are
read once by that write, as in an aggregate.  Jobs that read their parsed rows more
than once (a range-partitioned sort samples its input first; a self-join reads it on
both sides) count with ``reject_counts`` in a grouped pass of their own instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linemill.operators.records import reject_counts
from linemill.session import scratch_path


def job_folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """``out_dir``, or a fresh folder under the checkpoint folder named after the job."""
    return (out_dir or scratch_path(spark, name)).rstrip("/")


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_rejects(spark: SparkSession, counts: Sequence[tuple[str, int]], path: str) -> None:
    """Store ``(reason, lines)`` rows; at most one row per defect class."""
    spark.createDataFrame(list(counts), "reason string, lines bigint").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(path)


def store_reject_counts(parsed: DataFrame, path: str) -> None:
    """Count the rejected rows of ``parsed`` per reason in a pass of their own."""
    reject_counts(parsed).write.mode("errorifexists").parquet(path)


class RejectCounter:
    """Counts rejected rows per reason while another write reads them."""

    def __init__(self, name: str, reasons: Sequence[str]):
        self.reasons = list(reasons)
        self.observation = Observation(name)

    def watch(self, parsed: DataFrame) -> DataFrame:
        """``parsed`` with the count attached; use it in exactly one aggregate write."""
        return parsed.observe(
            self.observation,
            *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in self.reasons],
        )

    def counts(self) -> list[tuple[str, int]]:
        got = self.observation.get
        return [(r, int(got[r])) for r in self.reasons]

    def write(self, spark: SparkSession, path: str) -> None:
        write_rejects(spark, self.counts(), path)
