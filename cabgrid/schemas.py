"""Fixed schemas of the trip services and the zone dimension, and the standard CSV header orders."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = "int"
DOUBLE = "double"
TIMESTAMP = "timestamp"
STRING = "string"

# Column names and kinds of each trip service, in the order of the monthly files.
YELLOW_COLUMNS = [
    ("VendorID", INT),
    ("tpep_pickup_datetime", TIMESTAMP),
    ("tpep_dropoff_datetime", TIMESTAMP),
    ("passenger_count", INT),
    ("trip_distance", DOUBLE),
    ("RatecodeID", INT),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("payment_type", INT),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("congestion_surcharge", DOUBLE),
]

GREEN_COLUMNS = [
    ("VendorID", INT),
    ("lpep_pickup_datetime", TIMESTAMP),
    ("lpep_dropoff_datetime", TIMESTAMP),
    ("store_and_fwd_flag", STRING),
    ("RatecodeID", INT),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("passenger_count", INT),
    ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("ehail_fee", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("payment_type", INT),
    ("trip_type", INT),
    ("congestion_surcharge", DOUBLE),
]

FHV_COLUMNS = [
    ("dispatching_base_num", STRING),
    ("pickup_datetime", TIMESTAMP),
    ("dropoff_datetime", TIMESTAMP),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("SR_Flag", INT),
    ("Affiliated_base_number", STRING),
]

FHVHV_COLUMNS = [
    ("hvfhs_license_num", STRING),
    ("dispatching_base_num", STRING),
    ("pickup_datetime", TIMESTAMP),
    ("dropoff_datetime", TIMESTAMP),
    ("PULocationID", INT),
    ("DOLocationID", INT),
    ("SR_Flag", STRING),
]

SERVICE_COLUMNS = {
    "yellow": YELLOW_COLUMNS,
    "green": GREEN_COLUMNS,
    "fhv": FHV_COLUMNS,
    "fhvhv": FHVHV_COLUMNS,
}

# Header of the landed for-hire files, in the standard order (its spelling differs from the table's).
FHV_FILE_HEADER = [
    "dispatching_base_num",
    "pickup_datetime",
    "dropOff_datetime",
    "PUlocationID",
    "DOlocationID",
    "SR_Flag",
    "Affiliated_base_number",
]

STANDARD_HEADERS = {
    "yellow": [name for name, _ in YELLOW_COLUMNS],
    "green": [name for name, _ in GREEN_COLUMNS],
    "fhv": FHV_FILE_HEADER,
}

# Pickup / dropoff time columns per service.
PICKUP_COLUMN = {
    "yellow": "tpep_pickup_datetime",
    "green": "lpep_pickup_datetime",
    "fhvhv": "pickup_datetime",
    "fhv": "pickup_datetime",
}
DROPOFF_COLUMN = {
    "yellow": "tpep_dropoff_datetime",
    "green": "lpep_dropoff_datetime",
    "fhvhv": "dropoff_datetime",
    "fhv": "dropoff_datetime",
}

SERVICE_TABLES = {
    "yellow": "yellow_trips",
    "green": "green_trips",
    "fhvhv": "fhvhv_trips",
    "fhv": "fhv_trips",
}

_SPARK_TYPES = {
    INT: IntegerType(),
    DOUBLE: DoubleType(),
    TIMESTAMP: TimestampNTZType(),
    STRING: StringType(),
}


def struct_of(columns: list[tuple[str, str]], extra: list[StructField] | None = None) -> StructType:
    """StructType of (name, kind) pairs; every field nullable."""
    fields = [StructField(name, _SPARK_TYPES[kind], True) for name, kind in columns]
    return StructType(fields + list(extra or []))


def trip_table_schema(service: str) -> StructType:
    """Schema of a typed trip table: the service's columns plus the name of its source file."""
    return struct_of(SERVICE_COLUMNS[service], [StructField("source_file", StringType(), True)])


ZONES_SCHEMA = StructType(
    [
        StructField("LocationID", IntegerType(), True),
        StructField("Borough", StringType(), True),
        StructField("Zone", StringType(), True),
        StructField("service_zone", StringType(), True),
    ]
)

TRIP_FILES_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), True),
        StructField("landed_at", TimestampNTZType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

LAUNCH_DOCS_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType(), True),
        StructField("fetched_at", TimestampNTZType(), True),
        StructField("source_url", StringType(), True),
        StructField("body", StringType(), True),
    ]
)
