"""How long a trip takes, learned from earlier trips.

The model is made of medians, which odd trips hardly move. A curve gives the usual duration by distance. Factors
tell how much slower or faster trips are in an hour of the week, and then between two zones. A factor is drawn
towards that of the wider group where few trips support it: zone pairs towards their pickup zone, and pickup
zones, like hours, towards 1. So ids that are null or were never seen are forecast as well.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.operators.dimension import checked_broadcast
from cabgrid.session import lake_path
from cabgrid.sources import tables

STEPS = 12  # points of the curve while the distance (plus one mile) grows e-fold
LONGEST = 1000.0  # miles; beyond, the curve is flat
PAIR = ["PULocationID", "DOLocationID"]


def seconds_taken() -> Column:
    """Dropoff minus pickup."""
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("tpep_dropoff_datetime", "tpep_pickup_datetime")]
    return (micros[0] - micros[1]) / 1e6


def curve_place() -> Column:
    """Where the trip's distance lies on the curve; missing and odd distances count as none."""
    miles = F.when(F.col("trip_distance").between(0, LONGEST), F.col("trip_distance")).when(F.col("trip_distance") > LONGEST, LONGEST)
    return F.log1p(F.coalesce(F.nanvl(miles, F.lit(0.0)), F.lit(0.0))) * STEPS


def hour_of_week() -> Column:
    return F.weekday("tpep_pickup_datetime") * 24 + F.hour("tpep_pickup_datetime")


@dataclass
class DurationModel:
    """Seconds at each point of the curve, and tables of factors by hour of the week and by zones."""

    curve: list[float]
    hours: DataFrame
    pickups: DataFrame
    pairs: DataFrame

    def usual(self) -> Column:
        """Seconds by distance alone, between the two nearest points of the curve."""
        curve = F.array(*map(F.lit, self.curve))
        low = F.floor(curve_place()).cast("int")
        before, after = F.get(curve, low), F.get(curve, low + 1)
        return before + (after - before) * (curve_place() - low)


def _filled(medians: dict[int, float]) -> list[float]:
    """The curve without gaps: a missing point takes the nearest known one, the lower of two."""
    points = range(math.ceil(math.log1p(LONGEST) * STEPS) + 2)
    return [medians[min(medians, key=lambda k: (abs(k - p), k))] if medians else 0.0 for p in points]


def _factors(rows: DataFrame, keys: list[str], prior: Column, support: int) -> DataFrame:
    """Median of ``ratio`` per group, weighed against ``prior`` as if that came from ``support`` trips.

    Ratios are cut to hundredths, so a group's median needs no more memory than it has different ones.
    """
    grouped = rows.groupBy(*keys).agg(F.median(F.round("ratio", 2)).alias("own"), F.count("*").alias("trips"), F.first("prior").alias("prior"))
    factor = (F.col("own") * F.col("trips") + prior * support) / (F.col("trips") + support)
    return grouped.select(*keys, factor.alias("factor"))


def learn_durations(trips: DataFrame, folder: str, support: int = 50) -> DurationModel:
    """Fit the model to ``trips``; those whose dropoff is not after their pickup teach nothing.

    Its tables replace those in ``folder``, so that each is worked out once. The driver sees the curve only, which
    has a fixed number of points.
    """

    def stored(factors: DataFrame, name: str) -> DataFrame:
        factors.write.mode("overwrite").parquet(f"{folder}/{name}")
        return trips.sparkSession.read.parquet(f"{folder}/{name}")

    known = trips.withColumn("seconds", F.round(seconds_taken())).where("seconds > 0")
    points = known.groupBy(F.round(curve_place()).cast("int").alias("point")).agg(F.median("seconds").alias("seconds"))
    model = DurationModel(_filled({r["point"]: r["seconds"] for r in points.collect()}), *[trips.limit(0)] * 3)
    ratios = known.select(*PAIR, hour_of_week().alias("hour"), (F.col("seconds") / model.usual()).alias("ratio"), F.lit(1.0).alias("prior"))
    one = F.lit(1.0)
    model.hours = stored(_factors(ratios, ["hour"], one, support), "hours")
    timed = ratios.join(F.broadcast(model.hours), "hour").withColumn("ratio", F.col("ratio") / F.col("factor")).drop("factor")
    model.pickups = stored(_factors(timed, PAIR[:1], one, support), "pickups")
    zoned = timed.where(" AND ".join(f"{c} IS NOT NULL" for c in PAIR)).drop("prior")
    zoned = zoned.join(checked_broadcast(model.pickups).withColumnRenamed("factor", "prior"), PAIR[:1])
    model.pairs = stored(_factors(zoned, PAIR, F.col("prior"), support), "pairs")
    return model


def forecast_durations(trips: DataFrame, model: DurationModel) -> DataFrame:
    """``trips`` with ``predicted_seconds``, which depends on pickup time, zones and distance only."""
    steps = [(model.hours, ["hour"], "by_hour"), (model.pickups, PAIR[:1], "by_pickup"), (model.pairs, PAIR, "by_pair")]
    out = trips.withColumn("hour", hour_of_week())
    for factors, keys, name in steps:
        out = out.join(checked_broadcast(factors).withColumnRenamed("factor", name), keys, "left")
    factor = F.coalesce("by_hour", F.lit(1.0)) * F.coalesce("by_pair", "by_pickup", F.lit(1.0))
    return out.select(*trips.columns, (model.usual() * factor).alias("predicted_seconds"))


def trip_duration_forecast(spark: SparkSession, data_dir: str, since: str = "2020-01-01", until: str = "2021-01-01") -> DataFrame:
    """Forecast the yellow trips picked up from ``since`` to before ``until`` by those picked up before ``since``."""
    trips, pickup = tables.yellow(spark, data_dir), F.col("tpep_pickup_datetime")
    start, end = (F.lit(d).cast("timestamp_ntz") for d in (since, until))
    asked = trips.where((pickup >= start) & (pickup < end)).withColumn("actual_seconds", seconds_taken()).where("actual_seconds > 0")
    columns = ["tpep_pickup_datetime", *PAIR, "trip_distance", "actual_seconds"]
    model = learn_durations(trips.where(pickup < start), lake_path(spark, data_dir, "duration_model", since))
    return forecast_durations(asked.select(columns), model).select(*columns, "predicted_seconds")
