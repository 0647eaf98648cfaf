"""Reports over a few made-up trips, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cabgrid import schemas
from cabgrid.plans import service_queries

ZONES = [(1, "North", "Pier", "x"), (2, "South", "Hill", "x")]
# Pickup day, pickup id, dropoff id, total amount: a repeat, null and unknown ids, a tie between pairs.
TRIPS = [(1, 1, 2, 10.0), (1, 1, 2, 10.0), (1, 1, 2, 4.0), (2, 2, 1, 8.0), (2, None, 1, 5.0), (2, 9, 2, 3.0), (2, 2, None, 1.0)]


@pytest.fixture
def trips_dir(spark, tmp_path):
    spark.createDataFrame(ZONES, "LocationID int, Borough string, Zone string, service_zone string").write.parquet(f"{tmp_path}/taxi_zones.parquet")
    for service, table in schemas.SERVICE_TABLES.items():
        fields = schemas.trip_table_schema(service)
        rows = []
        for day, pickup, dropoff, total in TRIPS if service == "yellow" else []:
            row = dict.fromkeys(fields.names)
            row |= {"tpep_pickup_datetime": dt.datetime(2019, 5, day, 9), "PULocationID": pickup, "DOLocationID": dropoff, "total_amount": total}
            row["source_file"] = "yellow_tripdata_2019-05.csv" if day == 1 else "yellow_tripdata_2019-06.csv"
            rows.append(tuple(row[n] for n in fields.names))
        spark.createDataFrame(rows, fields).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def rows_of(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_late_and_repeated_rows(spark, trips_dir):
    late = {r.file_month: r.late for r in service_queries.late_trip_rows(spark, trips_dir).collect()}
    assert sorted(late.values()) == [0, 4]
    repeats = rows_of(service_queries.duplicate_trip_rows(spark, trips_dir), "*")
    assert sorted(r[-3:] for r in repeats) == [(3, 2, 1), (4, 4, 0)]


def test_borough_months(spark, trips_dir):
    got = rows_of(service_queries.borough_monthly_trips(spark, trips_dir), "*")
    assert sorted(r[2:4] for r in got) == [("North", 3), ("South", 2)]
