"""One schema over the four trip services, matched by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid import schemas
from cabgrid.sources import tables

UNIFIED_COLUMNS = [
    ("VendorID", "int"),
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("total_amount", "double"),
    ("source_file", "string"),
]

SERVICES = ("yellow", "green", "fhvhv", "fhv")


def service_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Trips of one service in the unified schema; columns the service lacks are typed nulls."""
    df = tables.read_trips(spark, data_dir, service)
    renames = {
        schemas.PICKUP_COLUMN[service]: "pickup_datetime",
        schemas.DROPOFF_COLUMN[service]: "dropoff_datetime",
    }
    present = {renames.get(c, c): c for c in df.columns}
    cols = [F.lit(service).alias("service")]
    for name, kind in UNIFIED_COLUMNS:
        source = present.get(name)
        cols.append((F.col(source) if source else F.lit(None)).cast(kind).alias(name))
    return df.select(cols)


def unified_trips(spark: SparkSession, data_dir: str, services: tuple[str, ...] = SERVICES) -> DataFrame:
    """Union (by name) of the services' trips with a ``service`` column; no shuffle."""
    frames = [service_trips(spark, data_dir, s) for s in services]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
