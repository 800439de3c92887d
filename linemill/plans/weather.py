"""Jobs over fixed-width weather observation records.

Fields are zero-based code-point ranges: station [4,10), year [15,19), date [15,23),
time [23,27), temperature [87,92) in tenths of a degree, quality [92].  A reading is
usable when its temperature is not the missing marker 9999 and its quality code is 0,
1, 4, 5 or 9; -9999 is an ordinary value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.dates import utc_day
from linemill.operators import incremental, sketches
from linemill.operators.lateness import file_years, late_files
from linemill.operators.ordering import global_row_number as number_rows
from linemill.operators.records import (
    require_well_formed,
    ACCEPTED_QUALITY_CODES,
    MISSING_TEMPERATURE,
    WEATHER_DEFECTS,
    accepted,
    is_valid_reading,
    parse_weather as parse,
    valid_readings as usable,
    write_quarantine,
)
from linemill.session import scratch_path
from linemill.sources.outputs import RejectCounter, job_folder, store
from linemill.sources.sinks import write_kv
from linemill.sources.tables import read_table

TABLE = "weather_obs"
# Quantiles reported per year by temperature_quantiles.
TEMPERATURE_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
# Fewest distinct years a station needs before a trend line is fitted.
TREND_MIN_YEARS = 10
# Fewest yearly means for a break to be looked for, and on each side of it.
BREAK_MIN_YEARS = 20
BREAK_MIN_SIDE = 5
# First and last year of the climate normals.
NORMAL_YEARS = ("1961", "1990")


def records(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE, "src_file", "byte_offset", "record", *extra)


def readings(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Usable readings with their provenance and parsed fields (repeats kept)."""
    return usable(records(spark, data_dir, *extra))


def _distinct_records(df: DataFrame, *extra: Column) -> DataFrame:
    """One row per (src_file, byte_offset): rows equal in both are copies of one record.

    Only the fields that the climate jobs use are kept, so the raw record isn't shuffled.
    """
    return df.select("src_file", "byte_offset", "station", "year", "temperature", *extra).distinct()


def parse_weather(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Well-formed records cut into fields.  Malformed records are stored with their
    provenance and reason in ``quarantine_dir`` (default: a fresh folder under the
    checkpoint folder)."""
    write_quarantine(
        parse(records(spark, data_dir)), quarantine_dir or scratch_path(spark, "weather_quarantine"), "record"
    )
    return accepted(parse(records(spark, data_dir))).select(
        "src_file", "byte_offset", "station", "year", "obs_date", "temperature", "quality"
    )


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable readings only."""
    return readings(spark, data_dir).select("src_file", "byte_offset", "station", "year", "temperature", "quality")


def yearly_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(year, max_temperature)``: highest usable temperature per observation year."""
    return readings(spark, data_dir).groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def max_temperature(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Highest usable temperature per observation year.

    Stores the maxima in ``out_dir/maxima``, writes ``year TAB max_temperature`` in year
    order to ``out_dir/text`` and the count of malformed records per reason to
    ``out_dir/rejected``, counted during the same scan.

    With ``strict``, a malformed line stops the job before it writes anything.
    """
    if strict:
        require_well_formed(parse(records(spark, data_dir), check_date=False), "record")
    out = job_folder(spark, "max_temperature", out_dir)
    rejects = RejectCounter("max_temperature_rejects", WEATHER_DEFECTS)
    parsed = rejects.watch(parse(records(spark, data_dir), check_date=False))
    yearly = accepted(parsed).filter(is_valid_reading()).groupBy("year").agg(
        F.max("temperature").alias("max_temperature")
    )
    maxima = store(yearly, f"{out}/maxima")
    rejects.write(spark, f"{out}/rejected")
    write_kv(maxima, f"{out}/text", ["year", "max_temperature"], ["year"])
    return maxima


def min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest usable temperature per year and the number of usable readings."""
    return readings(spark, data_dir).groupBy("year").agg(
        F.min("temperature").alias("min_temperature"), F.count(F.lit(1)).alias("readings")
    )


def _station_year(df: DataFrame) -> DataFrame:
    return df.groupBy("station", "year").agg(
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.count(F.lit(1)).alias("readings"),
    )


def station_year_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum, minimum and mean usable temperature per station and year (copies of one
    record counted once)."""
    return _station_year(_distinct_records(readings(spark, data_dir)))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month: mean and sample spread over all years."""
    month = F.substring("record", 20, 2).try_cast("int").alias("month")
    r = _distinct_records(readings(spark, data_dir), month).where(F.col("month").between(1, 12))
    return r.groupBy("station", "month").agg(
        F.avg("temperature").alias("mean_temperature"),
        F.stddev_samp("temperature").alias("stddev_temperature"),
        F.count_distinct("year").alias("years"),
        F.count(F.lit(1)).alias("readings"),
    )


def temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and percentiles of usable temperatures per year."""
    return sketches.quantiles(readings(spark, data_dir), "temperature", TEMPERATURE_QUANTILES, group_by=["year"])


def record_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, every station whose usable reading equals the year's maximum, with the
    number of distinct observation times at which it did."""
    time = F.substring("record", 16, 12).alias("time")
    r = readings(spark, data_dir).select("year", "station", "temperature", time).distinct()
    yearly = r.groupBy("year").agg(F.max("temperature").alias("max_temperature"))
    at_max = r.join(yearly, "year").filter(F.col("temperature") == F.col("max_temperature"))
    return at_max.groupBy("year", "station", "max_temperature").agg(F.count("time").alias("times")).select("year", "station", "max_temperature", "times")


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: records, malformed, missing, rejected-quality and usable readings, and the
    observation year when all of the file's parsed records agree on it."""
    parsed = parse(records(spark, data_dir), check_date=False)
    ok = F.col("reason").isNull()
    missing = ok & (F.col("temperature") == MISSING_TEMPERATURE)
    bad_quality = ok & (F.col("temperature") != MISSING_TEMPERATURE) & ~F.col("quality").isin(*ACCEPTED_QUALITY_CODES)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    per = parsed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("records"),
        count_if(~ok).alias("malformed"),
        count_if(missing).alias("missing"),
        count_if(bad_quality).alias("bad_quality"),
        count_if(ok & ~missing & ~bad_quality).alias("valid"),
        F.min(F.when(ok, F.col("year"))).alias("_y0"),
        F.max(F.when(ok, F.col("year"))).alias("_y1"),
    )
    return per.select(
        "src_file",
        F.when(F.col("_y0") == F.col("_y1"), F.col("_y0")).alias("year"),
        "records", "malformed", "missing", "bad_quality", "valid",
    )


def distinct_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per observation identity (station, sub-station, date, time), taken from
    the latest delivery, with the number of rows carrying that identity.

    The result is stored as a Parquet table keyed by ``obs_key`` in ``out_dir/table``
    and returned from there.
    """
    out = job_folder(spark, "distinct_observations", out_dir)
    return store(_latest_observations(parse(records(spark, data_dir, "landed_at"))), f"{out}/table")


def _latest_observations(parsed: DataFrame) -> DataFrame:
    keyed = accepted(parsed).withColumn("obs_key", F.substring("record", 5, 23))
    best = keyed.groupBy("obs_key").agg(
        F.max(F.struct("landed_at", "src_file", "byte_offset", "station", "temperature", "quality")).alias("_b"),
        F.count(F.lit(1)).alias("copies"),
    )
    return best.select(
        "obs_key",
        F.col("_b.station").alias("station"),
        F.col("_b.temperature").alias("temperature"),
        F.col("_b.quality").alias("quality"),
        F.col("_b.src_file").alias("src_file"),
        "copies",
    )


def yearly_temperature_anomaly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much warmer each year was than the 1961-1990 normal of its stations, in tenths of a degree.

    A station's mean of a month is compared with its normal of that calendar month, and a year's
    anomaly is the plain mean of these differences.  Stores the observations in
    ``out_dir/observations`` and the count of malformed records per reason in ``out_dir/rejected``.
    """
    out = job_folder(spark, "yearly_temperature_anomaly", out_dir)
    rejects = RejectCounter("anomaly_rejects", WEATHER_DEFECTS)
    parsed = rejects.watch(parse(records(spark, data_dir, "landed_at")))
    observations = store(_latest_observations(parsed), f"{out}/observations")
    rejects.write(spark, f"{out}/rejected")
    # The key holds the station, the sub-station, the date and the time.
    means = (
        observations.where(is_valid_reading())
        .groupBy("station", F.substring("obs_key", 12, 4).alias("year"), F.substring("obs_key", 16, 2).alias("_month"))
        .agg(F.avg("temperature").alias("_mean"))
    )
    normals = (
        means.where(F.col("year").between(*NORMAL_YEARS)).groupBy("station", "_month").agg(F.avg("_mean").alias("_normal"))
    )
    return (
        means.join(normals, ["station", "_month"])
        .groupBy("year")
        .agg(
            F.avg(F.col("_mean") - F.col("_normal")).alias("anomaly"),
            F.count(F.lit(1)).alias("station_months"),
            F.count_distinct("station").alias("stations"),
        )
    )


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable readings numbered 1..N in ascending temperature order."""
    r = readings(spark, data_dir).select("temperature", "station", "src_file", "byte_offset")
    numbered = number_rows(r, ["temperature"], tie_breakers=["src_file", "byte_offset"])
    return numbered.select("pos", "temperature", "station", "src_file", "byte_offset")


def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares warming trend per station through its yearly mean temperatures."""
    yearly = _station_year(_distinct_records(readings(spark, data_dir)))
    x = F.col("year").cast("double")
    y = F.col("mean_temperature")
    fit = yearly.groupBy("station").agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.count(F.lit(1)).alias("years"),
        F.regr_r2(y, x).alias("r2"),
    )
    return fit.filter(F.col("years") >= TREND_MIN_YEARS)


def max_temperature_merge(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Yearly maxima kept in the stored table at ``table_path``, each weather file added once."""
    fold = incremental.fold_by_key(["year"], {"max_temperature": "max", "files": "sum"})
    return incremental.StoredTable(spark, table_path, fold).add_new(
        readings(spark, data_dir),
        "src_file",
        lambda new: new.groupBy("year").agg(
            F.max("temperature").alias("max_temperature"), F.count_distinct("src_file").alias("files")
        ),
    )


def late_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files older in observation year than some file that had landed before them."""
    files = file_years(accepted(parse(records(spark, data_dir, "landed_at"))))
    return late_files(files).select(utc_day("landed_at").alias("landing_day"), "src_file", "year", "newest_year")


def station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year in which each station's yearly means most clearly jump to another level.

    Every split of a station's years into two stretches is scored by how far the means of the two lie
    from that of all years, in standard deviations.  A steady station has a row too, with a low score.
    """
    years = station_year_extremes(spark, data_dir).select("station", "year", F.col("mean_temperature").alias("t"))
    station = Window.partitionBy("station")
    so_far = station.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    k, n = F.col("k"), F.col("n")
    before, after = F.col("_sum") / k, (F.col("_all") - F.col("_sum")) / (n - k)
    splits = years.select(
        "station",
        "year",
        F.count("t").over(so_far).alias("k"),
        F.sum("t").over(so_far).alias("_sum"),
        F.count("t").over(station).alias("n"),
        F.sum("t").over(station).alias("_all"),
        F.stddev_samp("t").over(station).alias("_sd"),
        (F.min("t").over(station) < F.max("t").over(station)).alias("_varies"),
    ).where((n >= BREAK_MIN_YEARS) & (k >= BREAK_MIN_SIDE) & (n - k >= BREAK_MIN_SIDE) & F.col("_varies"))
    mean = F.col("_all") / n
    score = (k * (before - mean) ** 2 + (n - k) * (after - mean) ** 2) / F.col("_sd") ** 2
    return (
        splits.select("station", "year", "n", score.alias("score"), (after - before).alias("shift"))
        .groupBy("station")
        .agg(F.min(F.struct((-F.col("score")).alias("_s"), "year", "shift", "n")).alias("b"))
        .select(
            "station", F.col("b.year").alias("break_year"), "b.shift", (-F.col("b._s")).alias("score"), F.col("b.n").alias("years")
        )
    )
