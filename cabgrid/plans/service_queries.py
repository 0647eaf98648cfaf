"""Queries across the four trip services (yellow, green, fhvhv, fhv)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid import schemas
from cabgrid.functions.columns import file_month_of_name, month_text
from cabgrid.operators.dimension import checked_broadcast, with_zone
from cabgrid.operators.unify import SERVICES, unified_trips
from cabgrid.sources import tables

__all__ = ["unified_trips", "trips_per_month", "borough_monthly_trips", "late_trip_rows", "duplicate_trip_rows", "zone_travel_times"]


def _unified_sql() -> str:
    parts = []
    for service in SERVICES:
        cols = dict(schemas.SERVICE_COLUMNS[service])
        pick = schemas.PICKUP_COLUMN[service]
        drop = schemas.DROPOFF_COLUMN[service]
        vendor = "VendorID" if "VendorID" in cols else "CAST(NULL AS INTEGER)"
        base = "dispatching_base_num" if "dispatching_base_num" in cols else "CAST(NULL AS VARCHAR)"
        amount = "total_amount" if "total_amount" in cols else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{service}' AS service, {vendor} AS VendorID, {base} AS dispatching_base_num, "
            f"{pick} AS pickup_datetime, {drop} AS dropoff_datetime, PULocationID, DOLocationID, "
            f"{amount} AS total_amount, source_file FROM {schemas.SERVICE_TABLES[service]}"
        )
    return "\nUNION ALL\n".join(parts)


UNIFIED_TRIPS_SQL = _unified_sql()


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service and pickup month ('YYYY-MM'); odd years are their own months."""
    return (
        unified_trips(spark, data_dir)
        .groupBy("service", month_text("pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


TRIPS_PER_MONTH_SQL = f"""
SELECT service, strftime(pickup_datetime, '%Y-%m') AS month, count(*) AS trips
FROM ({UNIFIED_TRIPS_SQL}) u GROUP BY 1, 2
"""


def borough_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per service, pickup month and pickup borough (known zones only)."""
    zones = checked_broadcast(tables.zones(spark, data_dir))
    trips = unified_trips(spark, data_dir).select("service", "pickup_datetime", "PULocationID", "total_amount")
    joined = with_zone(trips, zones, "PULocationID", "pu", columns=("Borough",))
    return joined.groupBy(
        "service", month_text("pickup_datetime").alias("month"), F.col("pu_Borough").alias("borough")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))


BOROUGH_MONTHLY_TRIPS_SQL = f"""
SELECT u.service, strftime(u.pickup_datetime, '%Y-%m') AS month, z.Borough AS borough,
       count(*) AS trips, sum(u.total_amount) AS revenue
FROM ({UNIFIED_TRIPS_SQL}) u JOIN taxi_zones z ON u.PULocationID = z.LocationID GROUP BY 1, 2, 3
"""


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per service and file month, with how many picked up before (late) or after (early) it."""
    trips = unified_trips(spark, data_dir).select(
        "service",
        file_month_of_name("source_file").alias("file_month"),
        month_text("pickup_datetime").alias("pickup_month"),
    )
    return trips.groupBy("service", "file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pickup_month") < F.col("file_month")).alias("late"),
        F.count_if(F.col("pickup_month") > F.col("file_month")).alias("early"),
    )


LATE_TRIP_ROWS_SQL = f"""
SELECT service, file_month, count(*) AS rows,
       count(*) FILTER (WHERE pickup_month < file_month) AS late,
       count(*) FILTER (WHERE pickup_month > file_month) AS early
FROM (SELECT service, regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1) AS file_month,
             strftime(pickup_datetime, '%Y-%m') AS pickup_month FROM ({UNIFIED_TRIPS_SQL}) u) t
GROUP BY 1, 2
"""


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and extra copies per service and source file.

    Rows are first grouped on all their columns (hash-distributed on the whole row, nulls equal),
    then rolled up per file with partial aggregation, so a large file is spread over many tasks.
    """
    frames = []
    for service in SERVICES:
        df = tables.read_trips(spark, data_dir, service)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        frames.append(
            copies.groupBy("source_file").agg(
                F.lit(service).alias("service"),
                F.sum("_copies").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select(
        "service", "source_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies")
    )


DUPLICATE_TRIP_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS service, source_file, sum(c) AS rows, count(*) AS distinct_rows,
       sum(c) - count(*) AS extra_copies
FROM (SELECT *, count(*) AS c FROM {schemas.SERVICE_TABLES[s]} GROUP BY ALL) GROUP BY source_file"""
    for s in SERVICES
)


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of the travel seconds between every two zones, over all services.

    Trips that don't end after they begin, or lack a known zone at either end, are left out. Equal travel
    times of a pair are counted first, so a busy pair reaches the exact percentiles as few rows.
    """
    trips = unified_trips(spark, data_dir).where("dropoff_datetime > pickup_datetime")
    seconds = F.expr("CAST(CAST(dropoff_datetime - pickup_datetime AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    times = trips.groupBy("PULocationID", "DOLocationID", seconds.alias("seconds")).agg(F.count("*").alias("trips"))
    pairs = times.groupBy("PULocationID", "DOLocationID").agg(
        F.sum("trips").alias("trips"), F.percentile("seconds", [0.5, 0.9], F.col("trips")).alias("at")
    )
    zones = checked_broadcast(tables.zones(spark, data_dir))
    named = with_zone(with_zone(pairs, zones, "PULocationID", "pu", columns=("Zone",)), zones, "DOLocationID", "do", columns=("Zone",))
    return named.select(
        "PULocationID", "DOLocationID", F.col("pu_Zone").alias("pickup_zone"), F.col("do_Zone").alias("dropoff_zone"),
        "trips", F.col("at")[0].alias("median_seconds"), F.col("at")[1].alias("p90_seconds"),
    )


ZONE_TRAVEL_TIMES_SQL = f"""
SELECT PULocationID, DOLocationID, any_value(p.Zone) AS pickup_zone, any_value(d.Zone) AS dropoff_zone, count(*) AS trips,
       quantile_cont(epoch_us(dropoff_datetime) / 1e6 - epoch_us(pickup_datetime) / 1e6, 0.5) AS median_seconds,
       quantile_cont(epoch_us(dropoff_datetime) / 1e6 - epoch_us(pickup_datetime) / 1e6, 0.9) AS p90_seconds
FROM ({UNIFIED_TRIPS_SQL}) u JOIN taxi_zones p ON p.LocationID = PULocationID JOIN taxi_zones d ON d.LocationID = DOLocationID
WHERE dropoff_datetime > pickup_datetime GROUP BY 1, 2
"""
