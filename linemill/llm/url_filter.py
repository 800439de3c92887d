"""Filtering web captures by block lists as they stood when each page was fetched.

A list is a history of dated entries: a host, or a host with the start of a path, is added or
removed.  Each entry's history becomes intervals in which it was active, and an as-of join holds
every capture against the intervals that contain its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.arrays import let


def host_and_path(url: Column) -> Column:
    """What URLs and entries are compared by: the host in lower case, and the parts of the path.

    Scheme, user, port, a leading ``www.``, empty parts, query and fragment play no part.
    """
    plain = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/]*", 0)), r"^.*@|:\d*$|\.$", "")
    return F.struct(
        F.regexp_replace(host, r"^www\.", "").alias("host"),
        F.array_remove(F.split(F.regexp_extract(plain, r"/(.*)$", 1), "/"), "").alias("path"),
    )


def active_intervals(history: DataFrame) -> DataFrame:
    """Intervals (``entry``, ``since``, ``until``) from rows (``entry``, ``at``, ``active``).

    An entry holds from its addition until its next removal, which is null if it still holds.
    Entries are written as URLs are compared.  Rows without entry, time or state are passed over.  Of changes at the same moment, an
    addition counts; repeated rows change nothing.
    """
    by_entry = Window.partitionBy("entry").orderBy("at")
    named = let(host_and_path(F.col("entry")), lambda e: F.when(e["host"] != "", F.concat_ws("/", e["host"], e["path"])))
    return (
        history.select(named.alias("entry"), "at", F.col("active").cast("boolean").alias("active"))
        .dropna()
        .groupBy("entry", "at")
        .agg(F.bool_or("active").alias("active"))
        .withColumn("until", F.lead("at").over(by_entry))
        .where("active")
        .select("entry", F.col("at").alias("since"), "until")
    )


def url_keys(url: Column, path_parts: int) -> Column:
    """What entries can name a URL by: its host, the domains above, and its host with each start
    of its path, up to the number of parts that the longest entry has."""
    named = host_and_path(url)
    bare, path = named["host"], named["path"]

    def domains(labels: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
            lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
        )

    def starts(parts: Column) -> Column:
        return F.when(
            (F.size(parts) > 0) & F.lit(path_parts > 0),
            F.transform(
                F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(path_parts, 1)))),
                lambda n: F.concat_ws("/", bare, F.slice(parts, F.lit(1), n)),
            ),
        ).otherwise(F.array().cast("array<string>"))

    return F.when(
        bare != "", F.array_distinct(F.concat(let(F.split(bare, r"\."), domains), let(path, starts)))
    )


def filter_urls(
    captures: DataFrame, history: DataFrame, url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """Add ``blocked_by`` (the longest active entry, null if none) and ``blocked`` to captures.

    Distinct pairs of URL and time are matched once, so repeated captures cost nothing extra.
    Captures without URL or time aren't blocked.  Other columns pass through; columns that have
    one of the two names are replaced.
    """
    path_parts = history.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    asked = (
        captures.select(F.col(url_col).alias("_url"), F.col(time_col).alias("_at"))
        .dropna()
        .distinct()
        .withColumn("_key", F.explode(url_keys(F.col("_url"), path_parts)))
    )
    held = active_intervals(history)
    hits = (
        asked.join(
            held,
            (F.col("_key") == F.col("entry"))
            & (F.col("_at") >= F.col("since"))
            & (F.col("until").isNull() | (F.col("_at") < F.col("until"))),
        )
        .groupBy("_url", "_at")
        .agg(F.max(F.struct(F.length("entry").alias("size"), "entry")).alias("_hit"))
    )
    rows = captures.select(F.struct("*").alias("_row"), F.col(url_col).alias("_u"), F.col(time_col).alias("_t"))
    return (
        rows.join(hits, (F.col("_u") == F.col("_url")) & (F.col("_t") == F.col("_at")), "left")
        .select("_row.*", F.col("_hit.entry").alias("_entry"))
        .withColumn("blocked_by", F.col("_entry"))
        .withColumn("blocked", F.col("_entry").isNotNull())
        .drop("_entry")
    )
