"""Typed Parquet tables of one input folder (``{data_dir}/{name}.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet table by name; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Trip table of one service with its fixed schema, columns selected by name (never by position)."""
    df = read_table(spark, data_dir, schemas.SERVICE_TABLES[service])
    schema = schemas.trip_table_schema(service)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, data_dir, "yellow")


def green(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, data_dir, "green")


def fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, data_dir, "fhv")


def fhvhv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, data_dir, "fhvhv")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension with its fixed schema; the texts NA, NV and N/A stay text."""
    df = read_table(spark, data_dir, "taxi_zones")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ZONES_SCHEMA.fields])


def trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed monthly CSV files, one row per physical line."""
    return read_table(spark, data_dir, "trip_files")


def launch_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched launch API documents, one JSON body per row."""
    return read_table(spark, data_dir, "launch_docs")
