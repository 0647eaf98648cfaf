"""One catalog table per yellow file month, each file loaded once.

A load takes the earliest version of every yellow path not yet in the load log, parses it, and
writes the accepted rows, with all columns of the file, to a partition of its own in each month table.
Then the log records the loaded files, and only then the partitions are added to the tables. So a
load interrupted before its log entry is in no table, and the next run does it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField
from pyspark.sql.utils import AnalysisException

from cabgrid import schemas
from cabgrid.session import ensure_database, lake_path, table_name
from cabgrid.operators.dimension import checked_broadcast
from cabgrid.sinks.files import rebalance
from cabgrid.sources import landed_csv, tables

COLUMNS = [name for name, _ in schemas.YELLOW_COLUMNS]
OUTPUT = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"]


def month_table_name(path_col: str = "file_path"):
    """'yellow_taxi_' + year + '_' + month of the file's path."""
    parts = F.split(F.col(path_col), "/")
    return F.concat(F.lit("yellow_taxi_"), F.element_at(parts, 3), F.lit("_"), F.element_at(parts, 4))


def load_new_files(spark: SparkSession, files: DataFrame, root: str) -> dict[str, list[str]]:
    """Load files not yet in the log; returns the logged loads of each month table."""
    yellow = landed_csv.service_files(files, "yellow")
    earliest = yellow.filter(F.col("line_no") == 1).groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    try:
        log = spark.read.parquet(f"{root}/log")
        earliest = earliest.join(log.select("file_path"), "file_path", "left_anti")
    except AnalysisException:
        log = None
    load_id = uuid.uuid4().hex
    lines = yellow.join(checked_broadcast(earliest, landed_csv.HEADER_BROADCAST_ROWS), ["file_path", "landed_at"], "left_semi")
    parsed = landed_csv.parse_service_lines(lines, "yellow", version="earliest")
    rows = landed_csv.accepted_rows(parsed, "yellow").select(
        month_table_name().alias("table_name"), "file_path", "line_no", *COLUMNS, F.lit(load_id).alias("load_id")
    )
    rebalance(rows, ["table_name"]).write.mode("append").partitionBy("table_name", "load_id").parquet(f"{root}/tables")
    earliest.select("file_path", "landed_at", F.lit(load_id).alias("load_id")).write.mode("append").parquet(f"{root}/log")
    loads: dict[str, list[str]] = {}
    for row in spark.read.parquet(f"{root}/log").select(month_table_name().alias("table_name"), "load_id").distinct().collect():
        loads.setdefault(row["table_name"], []).append(row["load_id"])
    return loads


def register_month_tables(spark: SparkSession, root: str, loads: dict[str, list[str]], suffix: str) -> None:
    """Make each month folder a catalog table with the columns of the file, and add its logged loads."""
    ensure_database(spark)
    cols = dict(schemas.YELLOW_COLUMNS)
    ddl = ", ".join(
        ["file_path string", "line_no bigint"]
        + [f"{c} {'timestamp_ntz' if cols[c] == schemas.TIMESTAMP else cols[c]}" for c in COLUMNS]
        + ["load_id string"]
    )
    for name, load_ids in loads.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS cabgrid.{name}_{suffix} ({ddl}) USING parquet PARTITIONED BY (load_id) "
            f"LOCATION '{root}/tables/table_name={name}'"
        )
        added = " ".join(f"PARTITION (load_id = '{i}')" for i in load_ids)
        spark.sql(f"ALTER TABLE cabgrid.{name}_{suffix} ADD IF NOT EXISTS {added}")
        spark.catalog.refreshTable(f"cabgrid.{name}_{suffix}")


def loaded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new files into the month tables; the rows of all tables, with the table's name and all columns."""
    root = lake_path(spark, data_dir, "month_tables")
    loads = load_new_files(spark, tables.trip_files(spark, data_dir), root)
    suffix = table_name(data_dir, "x").split(".", 1)[1][2:]
    register_month_tables(spark, root, loads, suffix)
    committed = spark.read.parquet(f"{root}/log").select("file_path", "load_id")
    texts = [StructField(c, StringType()) for c in ("file_path", "table_name", "load_id")]
    schema = schemas.struct_of(schemas.YELLOW_COLUMNS, [*texts, StructField("line_no", LongType())])
    return spark.read.schema(schema).parquet(f"{root}/tables").join(committed, ["file_path", "load_id"], "left_semi")


def month_table_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fares, tips, tolls and totals per month table and payment type (null is a type of its own)."""
    sums = [F.round(F.sum(c), 2).alias(c) for c in ("fare_amount", "tip_amount", "tolls_amount", "total_amount")]
    return loaded_trips(spark, data_dir).groupBy("table_name", "payment_type").agg(F.count("*").alias("trips"), *sums)


def monthly_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each yellow file month into its own table (files loaded once) and return their union."""
    return loaded_trips(spark, data_dir).select("table_name", "file_path", "line_no", *OUTPUT)
