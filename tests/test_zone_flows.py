"""Zone importance, balanced samples and duration forecasts against brute force and the laws they keep."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabgrid.operators.unify import unified_trips
from cabgrid.plans import forecast, zone_flows
from cabgrid.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_importance_is_what_a_long_walk_gives(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = zone_flows.zone_importance(spark, data_dir).toPandas().set_index("LocationID")["importance"]
    zones = sorted(r.LocationID for r in tables.zones(spark, data_dir).collect())
    trips = unified_trips(spark, data_dir).select("PULocationID", "DOLocationID").toPandas()
    trips = trips[trips.PULocationID.isin(zones) & trips.DOLocationID.isin(zones)]
    flows, starts = Counter(zip(trips.PULocationID, trips.DOLocationID)), Counter(trips.PULocationID)
    shares = dict.fromkeys(zones, 1 / len(zones))
    for _ in range(150):
        anywhere = sum(s * (0.15 if z in starts else 1) for z, s in shares.items()) / len(zones)
        ahead = dict.fromkeys(zones, anywhere)
        for (a, b), n in flows.items():
            ahead[b] += 0.85 * shares[a] * n / starts[a]
        shares = ahead
    assert sorted(got.index) == zones and abs(got.sum() - 1) < 1e-9
    assert all(abs(got[z] / shares[z] - 1) < 1e-6 for z in zones)


def test_zones_without_trips_share_what_is_left():
    shares = zone_flows.steady_shares(np.array([[0, 3, 0], [0, 0, 0], [0, 0, 0]]), 0.85)
    assert np.isclose(shares.sum(), 1) and shares[1] > shares[0] and np.isclose(shares[0], shares[2])


def test_sample_has_its_size_and_repeats_by_seed(spark, sf001):
    held = dict(map(tuple, tables.yellow(spark, sf001).groupBy("PULocationID").count().collect()))
    first, again, other = (sorted(map(str, zone_flows.zone_balanced_sample(spark, sf001, seed=s).collect())) for s in (1, 1, 2))
    assert first == again != other
    got = dict(map(tuple, zone_flows.zone_balanced_sample(spark, sf001).groupBy("PULocationID").count().collect()))
    assert got == {z: min(20, n) for z, n in held.items()} and None in got


def test_every_row_is_equally_likely(spark, scratch):
    """One zone of 40 made-up rows, 10 of them drawn by each of 120 seeds: about 30 times each."""
    columns = {f.name: F.lit(None).cast(f.dataType) for f in tables.schemas.trip_table_schema("yellow").fields}
    rows = spark.range(0, 40, 1, 4).withColumns(columns | {"VendorID": F.col("id").cast("int")}).drop("id")
    rows.write.parquet(f"{scratch}/yellow_trips.parquet")
    drawn = Counter(r.VendorID for seed in range(120) for r in zone_flows.zone_balanced_sample(spark, scratch, 10, seed).collect())
    assert sum(drawn.values()) == 1200 and len(drawn) == 40
    assert sum((n - 30) ** 2 / 30 for n in drawn.values()) < 73  # chi-squared, 39 degrees of freedom


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_forecast_halves_the_error_of_a_constant(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = forecast.trip_duration_forecast(spark, data_dir).toPandas()
    trips = tables.yellow(spark, data_dir).select("tpep_pickup_datetime", forecast.seconds_taken().alias("seconds")).toPandas()
    trips = trips[trips.seconds > 0]
    year = trips.tpep_pickup_datetime.dt.year
    middle = trips.seconds[year < 2020].median()
    assert sorted(got.actual_seconds) == sorted(trips.seconds[year == 2020])
    assert got.predicted_seconds.notna().all() and (got.predicted_seconds >= 0).all()
    assert (got.predicted_seconds - got.actual_seconds).abs().mean() <= 0.5 * (middle - got.actual_seconds).abs().mean()


def test_forecast_ignores_what_it_is_to_predict(spark, sf0001, scratch):
    """Other dropoffs and amounts in 2020 change no prediction; unseen, null and odd values get one too."""
    trips = tables.yellow(spark, sf0001)
    late = F.col("tpep_pickup_datetime") >= "2020-01-01"
    moved = trips.withColumn("tpep_dropoff_datetime", F.when(late, F.col("tpep_pickup_datetime") + F.expr("INTERVAL 9 HOURS")).otherwise(F.col("tpep_dropoff_datetime")))
    moved = moved.withColumn("total_amount", F.when(late, 0.0).otherwise(F.col("total_amount")))
    odd = trips.where(late).limit(1).withColumns({"PULocationID": F.lit(None).cast("int"), "DOLocationID": F.lit(12345)})
    odd = odd.withColumn("trip_distance", F.explode(F.array(*map(F.lit, (None, -1.0, 1e9, float("nan"))))))
    moved.unionByName(odd).write.parquet(f"{scratch}/yellow_trips.parquet")
    columns = ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "predicted_seconds"]
    plain, changed = (forecast.trip_duration_forecast(spark, d).select(columns).toPandas() for d in (sf0001, scratch))
    assert changed.predicted_seconds.notna().all()
    known = dict(zip(map(str, plain[columns[:4]].values.tolist()), plain.predicted_seconds))
    found = dict(zip(map(str, changed[columns[:4]].values.tolist()), changed.predicted_seconds))
    assert known.items() <= found.items()


def test_without_earlier_trips_a_forecast_is_zero(spark, sf0001):
    got = forecast.trip_duration_forecast(spark, sf0001, since="1990-01-01", until="2100-01-01")
    assert [tuple(r) for r in got.select("predicted_seconds").distinct().collect()] == [(0.0,)]
