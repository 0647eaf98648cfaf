"""Counts and distinct values over the for-hire and high-volume for-hire trips.

Base numbers are compared exactly as stored (no trimming or case folding); distinct counts use
Spark's two-phase aggregation, so a base holding a large share of rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabgrid.functions.columns import base_id, calendar_date, date_between, month_text
from cabgrid.sources import tables

THREE_BASES = ("B00987", "B02060", "B02279")


def fhv_table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows of the for-hire trip table."""
    return tables.fhv(spark, data_dir).agg(F.count(F.lit(1)).alias("trips"))


FHV_TABLE_COUNT_SQL = "SELECT count(*) AS trips FROM fhv_trips"


def fhv_count_year(
    spark: SparkSession, data_dir: str, start: str = "2019-01-01", end: str = "2019-12-31"
) -> DataFrame:
    """For-hire trips whose pickup date lies in [start, end]."""
    return (
        tables.fhv(spark, data_dir)
        .filter(date_between("pickup_datetime", start, end))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


FHV_COUNT_YEAR_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
"""


def fhv_distinct_base_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-null base texts."""
    return tables.fhv(spark, data_dir).agg(F.count_distinct("dispatching_base_num").alias("bases"))


FHV_DISTINCT_BASE_COUNT_SQL = "SELECT count(DISTINCT dispatching_base_num) AS bases FROM fhv_trips"


def fhv_distinct_base_count_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct base texts per pickup month (fixed-size sketch per group)."""
    return (
        tables.fhv(spark, data_dir)
        .groupBy(month_text("pickup_datetime").alias("month"))
        .agg(F.approx_count_distinct("dispatching_base_num", rsd).alias("bases"))
    )


def fhv_count_bases_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-01-01",
    end: str = "2019-03-31",
    bases: tuple[str, ...] = THREE_BASES,
) -> DataFrame:
    """Trips from a list of bases (exact text) picked up in a date range."""
    return (
        tables.fhv(spark, data_dir)
        .filter(date_between("pickup_datetime", start, end) & F.col("dispatching_base_num").isin(*bases))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


FHV_COUNT_BASES_RANGE_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
  AND dispatching_base_num IN ('B00987', 'B02060', 'B02279')
"""


def fhv_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct base text, null as a value of its own."""
    return tables.fhv(spark, data_dir).select("dispatching_base_num").distinct()


FHV_DISTINCT_BASES_SQL = "SELECT DISTINCT dispatching_base_num FROM fhv_trips"


def fhv_distinct_sr_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct shared-ride flag, null included."""
    return tables.fhv(spark, data_dir).select("SR_Flag").distinct()


FHV_DISTINCT_SR_FLAG_SQL = "SELECT DISTINCT SR_Flag FROM fhv_trips"


def fhv_trips_per_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (base, shared-ride flag): the cardinalities that decide partition vs cluster columns."""
    return (
        tables.fhv(spark, data_dir)
        .groupBy("dispatching_base_num", "SR_Flag")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.desc("trips"), F.asc_nulls_first("dispatching_base_num"), F.asc_nulls_first("SR_Flag"))
    )


FHV_TRIPS_PER_BASE_SQL = """
SELECT dispatching_base_num, SR_Flag, count(*) AS trips FROM fhv_trips GROUP BY 1, 2
ORDER BY trips DESC, dispatching_base_num ASC NULLS FIRST, SR_Flag ASC NULLS FIRST
"""


def fhvhv_license_trips(spark: SparkSession, data_dir: str, license: str = "HV0003") -> DataFrame:
    """Times and zones of one licence's trips; the licence filter reaches the Parquet scan."""
    return (
        tables.fhvhv(spark, data_dir)
        .filter(F.col("hvfhs_license_num") == license)
        .select(
            "pickup_datetime",
            F.col("pickup_datetime").alias("pickup_again"),
            "dropoff_datetime",
            "PULocationID",
            "DOLocationID",
        )
    )


FHVHV_LICENSE_TRIPS_SQL = """
SELECT pickup_datetime, pickup_datetime AS pickup_again, dropoff_datetime, PULocationID, DOLocationID
FROM fhvhv_trips WHERE hvfhs_license_num = 'HV0003'
"""


def fhvhv_trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff calendar dates of each high-volume trip with its zones."""
    return tables.fhvhv(spark, data_dir).select(
        calendar_date("pickup_datetime").alias("pickup_date"),
        calendar_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID",
        "DOLocationID",
    )


FHVHV_TRIP_DATES_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID FROM fhvhv_trips
"""


def base_id_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded id of each high-volume trip's base, computed with native expressions (no Python UDF)."""
    return tables.fhvhv(spark, data_dir).select(
        "dispatching_base_num",
        base_id("dispatching_base_num").alias("base_id"),
        calendar_date("pickup_datetime").alias("pickup_date"),
        "PULocationID",
        "DOLocationID",
    )


BASE_ID_CODE_SQL = """
SELECT dispatching_base_num,
  CASE WHEN n IS NULL THEN NULL
       WHEN n % 7 = 0 THEN 's/' || printf('%03x', n)
       WHEN n % 3 = 0 THEN 'a/' || printf('%03x', n)
       ELSE 'e/' || printf('%03x', n) END AS base_id,
  pickup_date, PULocationID, DOLocationID
FROM (SELECT dispatching_base_num, CAST(pickup_datetime AS DATE) AS pickup_date, PULocationID, DOLocationID,
             CASE WHEN regexp_full_match(substr(dispatching_base_num, 2), '[0-9]+')
                  THEN TRY_CAST(substr(dispatching_base_num, 2) AS BIGINT) END AS n
      FROM fhvhv_trips)
"""


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most high-volume trips under way at once per licence and day, and the earliest moment with that number.

    A trip counts from its pickup to before its dropoff, on every day it touches. Starts and ends of one
    moment are netted before the running sum, which so sees a row per moment of a day, however many trips there are.
    """
    trips = tables.fhvhv(spark, data_dir).where("dropoff_datetime > pickup_datetime")
    days = F.expr("explode(sequence(CAST(pickup_datetime AS DATE), CAST(dropoff_datetime - INTERVAL '0.000001' SECOND AS DATE)))")
    parts = trips.select("hvfhs_license_num", "pickup_datetime", "dropoff_datetime", days.alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    start = F.struct(F.greatest("pickup_datetime", midnight).alias("moment"), F.lit(1).alias("change"))
    end = F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change"))
    events = parts.select("hvfhs_license_num", "day", F.inline(F.array(start, end))).where(F.col("moment").cast("date") == F.col("day"))
    moments = events.groupBy("hvfhs_license_num", "day", "moment").agg(F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("hvfhs_license_num", "day").orderBy("moment"))
    running = moments.withColumn("trips", so_far)
    return running.groupBy("hvfhs_license_num", "day").agg(F.max("trips").alias("peak_trips"), F.expr("min_by(moment, struct(-trips, moment))").alias("peak_at"))


PEAK_TRIPS_UNDER_WAY_SQL = """
WITH parts AS (
  SELECT hvfhs_license_num, pickup_datetime AS begins, dropoff_datetime AS ends,
         unnest(generate_series(date_trunc('day', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM fhvhv_trips WHERE dropoff_datetime > pickup_datetime),
starts AS (SELECT DISTINCT hvfhs_license_num, day, greatest(begins, day) AS moment FROM parts),
under_way AS (
  SELECT s.hvfhs_license_num, s.day, s.moment, count(*) AS trips
  FROM starts s JOIN parts p ON p.hvfhs_license_num IS NOT DISTINCT FROM s.hvfhs_license_num AND p.day = s.day AND p.begins <= s.moment AND p.ends > s.moment
  GROUP BY ALL)
SELECT hvfhs_license_num, day::DATE AS day, max(trips) AS peak_trips, arg_min(moment, (-trips, moment)) AS peak_at
FROM under_way GROUP BY ALL
"""
