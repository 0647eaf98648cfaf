"""Yellow and green trips of all landed files, trips and refunds alike, with one set of columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid import schemas
from cabgrid.sources import landed_csv, tables

SERVICES = ("yellow", "green")
TIMES = ["pickup_datetime", "dropoff_datetime"]
MONEY = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]
_NAMED = {name: kind for s in SERVICES for name, kind in schemas.SERVICE_COLUMNS[s] if "datetime" not in name}
TRIP_COLUMNS = [(t, schemas.TIMESTAMP) for t in TIMES] + list(_NAMED.items())
TRIP = [name for name, _ in TRIP_COLUMNS]


def delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both deliveries, yellow and green files only."""
    files = tables.trip_files(spark, data_dir).unionByName(tables.read_table(spark, data_dir, "refund_files"))
    return files.where(" OR ".join(f"startswith(file_path, 'raw/{s}/')" for s in SERVICES))


def typed_lines(files: DataFrame, version: str = "latest") -> DataFrame:
    """Every data line with ``service``, the trip columns of both services (null where one lacks them) and ``reason``."""
    frames = []
    for service in SERVICES:
        times = dict(zip((schemas.PICKUP_COLUMN[service], schemas.DROPOFF_COLUMN[service]), TIMES))
        parsed = landed_csv.parse_service_lines(files, service, version).withColumnsRenamed(times)
        frames.append(parsed.withColumn("service", F.lit(service)))
    both = frames[0].unionByName(frames[1], allowMissingColumns=True)
    return both.select("service", "file_path", "landed_at", "line_no", "line", "reason", *TRIP)


def accepted(lines: DataFrame) -> DataFrame:
    return lines.where("reason IS NULL").drop("reason", "line")
