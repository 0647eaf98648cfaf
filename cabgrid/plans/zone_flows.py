"""How trips connect zones: waits for the next pickup, importance of zones, and samples that give each zone its share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabgrid.operators.dimension import checked_broadcast, known_zone, with_zone
from cabgrid.operators.unify import unified_trips
from cabgrid.sources import tables

MOST_ZONES = 5000  # a matrix of their flows still fits in the driver


def next_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``service``, ``zone``, ``at`` and ``next_at`` of every dropoff in a known zone: the zone's next pickup, or null.

    Pickups and dropoffs pass by once in falling order of time. A busy zone is split by day; dropoffs after the last
    pickup of a day take the first one of a later day.
    """
    pickups = trips.select("service", F.col("PULocationID").alias("zone"), F.col("pickup_datetime").alias("at"), F.col("pickup_datetime").alias("pickup"))
    dropoffs = known_zone(trips, zones, "DOLocationID").select("service", F.col("DOLocationID").alias("zone"), F.col("dropoff_datetime").alias("at"))
    events = pickups.where("zone IS NOT NULL").unionByName(dropoffs, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    place = ["service", "zone", "day"]
    seen = Window.partitionBy(*place).orderBy(F.desc("at"), F.col("pickup").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = events.withColumn("next_at", F.min("pickup").over(seen)).where("pickup IS NULL")
    later = Window.partitionBy("service", "zone").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*place).agg(F.min("pickup").alias("first")).select(*place, F.min("first").over(later).alias("later"))
    found = same_day.join(checked_broadcast(days), place)
    return found.select("service", "zone", "at", F.coalesce("next_at", "later").alias("next_at"))


def zone_idle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median wait for the next pickup in the zone of a dropoff, per service, zone and hour of the dropoff."""
    zones = checked_broadcast(tables.zones(spark, data_dir))
    trips = unified_trips(spark, data_dir, ("yellow", "green")).where("dropoff_datetime > pickup_datetime")
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("next_at", "at")]
    waits = next_pickups(trips, zones).groupBy("service", "zone", F.hour("at").alias("hour"), ((micros[0] - micros[1]) / 1e6).alias("wait")).count()
    hours = waits.groupBy("service", "zone", "hour").agg(
        F.sum("count").alias("dropoffs"),
        F.coalesce(F.sum(F.when(F.col("wait").isNull(), F.col("count"))), F.lit(0)).alias("without_pickup"),
        F.percentile("wait", 0.5, F.col("count")).alias("median_wait_seconds"),
    )
    named = with_zone(hours, zones, "zone", "at", columns=("Zone",))
    return named.select("service", F.col("zone").alias("LocationID"), "hour", F.col("at_Zone").alias("zone"), "dropoffs", "without_pickup", "median_wait_seconds")


ZONE_IDLE_TIMES_SQL = """
WITH trips AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS up, tpep_dropoff_datetime AS down, PULocationID AS pu, DOLocationID AS at_zone FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID FROM green_trips),
sound AS (SELECT * FROM trips WHERE down > up),
waits AS (
  SELECT d.service, d.at_zone, hour(d.down) AS hour, epoch_us(p.up) / 1e6 - epoch_us(d.down) / 1e6 AS wait
  FROM sound d ASOF LEFT JOIN (SELECT service, pu, up FROM sound) p ON d.service = p.service AND d.at_zone = p.pu AND d.down <= p.up)
SELECT service, LocationID, hour, any_value(Zone) AS zone, count(*) AS dropoffs, count(*) - count(wait) AS without_pickup,
       quantile_cont(wait, 0.5) AS median_wait_seconds
FROM waits JOIN taxi_zones ON at_zone = LocationID GROUP BY 1, 2, 3
"""


def steady_shares(counts: np.ndarray, follow: float) -> np.ndarray:
    """Share of steps that a traveller spends in each zone, given the trips from zone (row) to zone (column).

    With probability ``follow`` they take one of the zone's trips, else, or where none starts, they go anywhere.
    """
    size, out = len(counts), counts.sum(axis=1, keepdims=True)
    moves = np.where(out > 0, counts / np.maximum(out, 1), 1 / size)
    shares = np.linalg.solve(np.eye(size) - follow * moves.T, np.full(size, (1 - follow) / size))
    return shares / shares.sum()


def zone_importance(spark: SparkSession, data_dir: str, follow: float = 0.85) -> DataFrame:
    """Every zone with the share of the city's traffic that flows through it, trips from busy zones counting more.

    Trips are counted on Spark; the driver solves for the shares, from at most a number for every two zones.
    """
    zones = tables.zones(spark, data_dir)
    names = zones.orderBy("LocationID").select("LocationID", F.col("Zone").alias("zone")).head(MOST_ZONES + 1)
    if len(names) > MOST_ZONES:
        raise ValueError(f"more than {MOST_ZONES} zones")
    place = {r["LocationID"]: i for i, r in enumerate(names)}
    trips = unified_trips(spark, data_dir)
    for end in ("PULocationID", "DOLocationID"):
        trips = known_zone(trips, F.broadcast(zones), end)
    counts = np.zeros((len(names), len(names)))
    for start, end, number in trips.groupBy("PULocationID", "DOLocationID").count().collect():
        counts[place[start], place[end]] = number
    shares = steady_shares(counts, follow) if names else []
    return spark.createDataFrame([(*r, float(s)) for r, s in zip(names, shares)], "LocationID int, zone string, importance double")


def zone_balanced_sample(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    """Up to ``n`` yellow trips of every pickup zone, each of a zone's rows being equally likely; null is a zone as well.

    Rows are drawn by a hash of the seed and their place in their file, so reruns on the same files agree. Every task
    keeps its first ``n`` rows of a zone before any are sent on, so a busy zone costs no more than a quiet one.
    """
    columns = ["VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount"]
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    rank = F.row_number().over(Window.partitionBy("PULocationID").orderBy("draw"))
    drawn = tables.yellow(spark, data_dir).select(*columns, draw.alias("draw"))
    return drawn.withColumn("rank", rank).where(F.col("rank") <= n).select(columns)
