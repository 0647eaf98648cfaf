"""Ingestion of landed monthly CSV files into typed Parquet trip tables.

``ingest_service`` is the job: it parses the current version of every file of a service once and
writes every line under ``trips/service=/year=/month=`` (year and month of the file) with a
``status`` column: ``accepted`` rows are the typed trips, ``rejected`` rows the quarantined lines
with their text and reason. One pass over the raw lines feeds both; status is a column, not a
folder level, so a rewrite of a month replaces its accepted and rejected rows together (dynamic
partition overwrite touches only the months present in the write). Rows are sorted by status
within each file, so a status filter skips row groups.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField

from cabgrid import schemas
from cabgrid.session import lake_path
from cabgrid.sinks.files import rebalance, write_partitioned
from cabgrid.sources import landed_csv, tables

SERVICES = ("yellow", "green", "fhv")


def _with_file_month(df: DataFrame, service: str) -> DataFrame:
    return df.select(
        "*",
        F.lit(service).alias("service"),
        landed_csv.path_year("file_path").alias("year"),
        landed_csv.path_month("file_path").alias("month"),
    )


def trips_root(spark: SparkSession, data_dir: str) -> str:
    return lake_path(spark, data_dir, "trips")


ACCEPTED = "accepted"
REJECTED = "rejected"
LOADED = "loaded"


def lake_rows(parsed: DataFrame, service: str) -> DataFrame:
    """Parsed lines shaped for the lake table: typed columns, the line text only for rejected
    lines, the reason and status, and the partition columns service, year, month."""
    names = [name for name, _ in schemas.SERVICE_COLUMNS[service]]
    rejected = F.col("reason").isNotNull()
    return _with_file_month(
        parsed.select(
            *names,
            "file_path",
            "line_no",
            F.when(rejected, F.col("line")).alias("line"),
            "reason",
            F.when(rejected, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("status"),
        ),
        service,
    )


def with_loaded_files(rows: DataFrame, files: DataFrame, service: str) -> DataFrame:
    """Add one row of status ``loaded`` per current file of the service.

    So each file's month is in the write, and its old rows go, even if the new version has no data lines.
    """
    current = landed_csv.file_headers(landed_csv.service_files(files, service)).select("file_path")
    loaded = current.select("file_path", F.lit(1).cast("long").alias("line_no"), F.lit(LOADED).alias("status"))
    return rows.unionByName(_with_file_month(loaded, service), allowMissingColumns=True)


def ingest_service(spark: SparkSession, files: DataFrame, service: str, trips_path: str) -> None:
    """Parse once; write accepted and rejected lines by service/year/month in one job."""
    rows = lake_rows(landed_csv.parse_service_lines(files, service), service)
    write_partitioned(with_loaded_files(rows, files, service), trips_path, ["service", "year", "month"], sort_cols=["status"])


def read_service(spark: SparkSession, trips_path: str, service: str) -> DataFrame:
    """One service's rows of the lake table, with its year and month; none if no file of it has landed."""
    texts = [StructField(c, StringType()) for c in ("file_path", "line", "reason", "status", "service")]
    numbers = [StructField("line_no", LongType()), StructField("year", IntegerType()), StructField("month", IntegerType())]
    schema = schemas.struct_of(schemas.SERVICE_COLUMNS[service], texts + numbers)
    return spark.read.schema(schema).parquet(trips_path).where(F.col("service") == service)


def read_trips_table(spark: SparkSession, trips_path: str, service: str) -> DataFrame:
    """Typed accepted rows of one service from the lake table (status filter pushed to the scan)."""
    names = [name for name, _ in schemas.SERVICE_COLUMNS[service]]
    df = read_service(spark, trips_path, service).filter(F.col("status") == ACCEPTED)
    return df.select(*names, "file_path", "line_no")


def read_quarantine(spark: SparkSession, trips_path: str, service: str) -> DataFrame:
    """Rejected lines of one service with their reason."""
    df = read_service(spark, trips_path, service).filter(F.col("status") == REJECTED)
    return df.select("file_path", "line_no", "line", "reason")


def _ingest(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    files = tables.trip_files(spark, data_dir)
    path = trips_root(spark, data_dir)
    ingest_service(spark, files, service, path)
    return read_trips_table(spark, path, service)


def ingest_yellow_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed yellow trips from the landed yellow files."""
    return _ingest(spark, data_dir, "yellow")


def ingest_green_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed green trips from the landed green files."""
    return _ingest(spark, data_dir, "green")


def ingest_fhv_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed for-hire trips from the landed for-hire files."""
    return _ingest(spark, data_dir, "fhv")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files of the known services."""
    return tables.trip_files(spark, data_dir).where(landed_csv.service_of("file_path").isin(*SERVICES))


def rejected_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected data line of the current files of all services, with its reason."""
    return landed_csv.rejected_lines(landed_csv.checked_lines(landed_lines(spark, data_dir)))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per current file: versions landed, data lines, accepted and rejected lines.

    The rows are also appended (with the run time) to the audit table of the lake.
    """
    files = tables.trip_files(spark, data_dir)
    counts = landed_csv.checked_lines(landed_lines(spark, data_dir)).groupBy("file_path", "landed_at").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    versions = (
        files.where("line_no = 1")
        .select("file_path", "landed_at")
        .distinct()
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    current = landed_csv.file_headers(files).select("file_path", "landed_at")
    audit = (
        current.join(versions, "file_path", "left")
        .join(counts, ["file_path", "landed_at"], "left")
        .select(
            "file_path",
            landed_csv.service_of("file_path").alias("service"),
            "landed_at",
            "versions",
            F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
            F.coalesce("accepted", F.lit(0)).alias("accepted"),
            F.coalesce("rejected", F.lit(0)).alias("rejected"),
        )
    )
    run_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    path = lake_path(spark, data_dir, "audit")
    audit.withColumn("run_at", F.lit(run_at).cast("timestamp_ntz")).write.mode("append").parquet(path)
    return spark.read.parquet(path).filter(F.col("run_at") == F.lit(run_at).cast("timestamp_ntz")).drop("run_at")


def _month_index(text: str) -> int:
    year, month = text.split("-")
    return int(year) * 12 + int(month) - 1


def month_span(start: str, end: str) -> list[tuple[int, int]]:
    """(year, month) pairs from 'YYYY-MM' start to end inclusive."""
    return [(i // 12, i % 12 + 1) for i in range(_month_index(start), _month_index(end) + 1)]


def _in_span(start: str, end: str):
    index = F.col("year") * 12 + F.col("month") - 1
    return index.between(_month_index(start), _month_index(end))


def backfill(
    spark: SparkSession,
    files: DataFrame,
    service: str,
    start: str,
    end: str,
    trips_path: str,
) -> None:
    """Rewrite the months ``start``..``end`` (file months) of one service in one partitioned write.

    Dynamic partition overwrite replaces exactly the months that have a file in the span; months outside
    it are never touched, and a rerun writes the same rows again.
    """
    own = service_files_in_span(files, service, start, end)
    rows = with_loaded_files(lake_rows(landed_csv.parse_service_lines(own, service), service), own, service)
    write_partitioned(rows, trips_path, ["service", "year", "month"], sort_cols=["status"])


def service_files_in_span(files: DataFrame, service: str, start: str, end: str) -> DataFrame:
    """Lines of a service's files whose path month lies in the span; the range of paths reaches the scan."""
    first, past = _month_index(start), _month_index(end) + 1
    low, high = (f"raw/{service}/{i // 12:04d}/{i % 12 + 1:02d}/" for i in (first, past))
    with_month = files.filter((F.col("file_path") >= low) & (F.col("file_path") < high)).select(
        "*", landed_csv.path_year("file_path").alias("year"), landed_csv.path_month("file_path").alias("month")
    )
    return with_month.filter(_in_span(start, end)).drop("year", "month")


BACKFILL_COLUMNS = {
    "yellow": ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"],
    "green": ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"],
    "fhv": [name for name, _ in schemas.FHV_COLUMNS],
}


def monthly_backfill(
    spark: SparkSession, data_dir: str, service: str = "yellow", start: str = "2019-06", end: str = "2020-12"
) -> DataFrame:
    """Backfill typed trips of one service for a span of file months and return the span's rows."""
    path = trips_root(spark, data_dir)
    backfill(spark, tables.trip_files(spark, data_dir), service, start, end, path)
    df = read_service(spark, path, service).filter(_in_span(start, end) & (F.col("status") == ACCEPTED))
    return df.select("year", "month", "file_path", "line_no", *BACKFILL_COLUMNS[service])


def run_month(spark: SparkSession, files: DataFrame, service: str, year: int, month: int, trips_path: str) -> None:
    """One scheduled run: parse the month's current files and replace that month's folder only."""
    tag = f"{year:04d}-{month:02d}"
    parsed = landed_csv.parse_service_lines(service_files_in_span(files, service, tag, tag), service)
    rows = lake_rows(parsed, service).drop("service", "year", "month")
    folder = f"{trips_path}/service={service}/year={year}/month={month}"
    rebalance(rows, []).sortWithinPartitions("status").write.mode("overwrite").parquet(folder)


def scheduled_months(
    spark: SparkSession,
    files: DataFrame,
    service: str,
    start: str,
    end: str,
    trips_path: str,
    max_active_runs: int = 3,
) -> list[tuple[int, int]]:
    """Catch up every month of the span, one independent run per month, at most
    ``max_active_runs`` at once (each run is a distributed Spark job)."""
    months = month_span(start, end)
    with ThreadPoolExecutor(max_workers=max_active_runs) as pool:
        list(pool.map(lambda ym: run_month(spark, files, service, ym[0], ym[1], trips_path), months))
    return months


def fhv_monthly_backfill(
    spark: SparkSession, data_dir: str, start: str = "2019-01", end: str = "2019-12"
) -> DataFrame:
    """Monthly catch-up load of the for-hire files into the lake by year and month."""
    path = trips_root(spark, data_dir)
    scheduled_months(spark, tables.trip_files(spark, data_dir), "fhv", start, end, path)
    df = read_service(spark, path, "fhv").filter(_in_span(start, end) & (F.col("status") == ACCEPTED))
    names = [name for name, _ in schemas.FHV_COLUMNS]
    return df.select("year", "month", "file_path", "line_no", *names)


REFUND_SPANS = {"green": ("2020-01", "2020-12"), "fhv": ("2019-01", "2019-12")}


def backfill_with_refunds(spark: SparkSession, data_dir: str, spans: dict[str, tuple[str, str]] = REFUND_SPANS) -> DataFrame:
    """Backfill a span of months per service from the trip and the refund files; the spans' accepted rows.

    The services' columns are brought together by name; those that a service lacks are null.
    """
    files = tables.trip_files(spark, data_dir).unionByName(tables.read_table(spark, data_dir, "refund_files"))
    path, frames = lake_path(spark, data_dir, "trips_with_refunds"), []
    for service, (start, end) in spans.items():
        backfill(spark, files, service, start, end, path)
        rows = read_service(spark, path, service).where(_in_span(start, end) & (F.col("status") == ACCEPTED))
        names = [name for name, _ in schemas.SERVICE_COLUMNS[service]]
        frames.append(rows.select(F.lit(service).alias("service"), "year", "month", "file_path", "line_no", *names))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
