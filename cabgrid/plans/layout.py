"""Table layouts: managed copies, date-partitioned and clustered trip tables, external tables
over monthly files, partition statistics and a scan-cost comparison between layouts."""

from __future__ import annotations

import datetime
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.functions.columns import calendar_date
from cabgrid.session import lake_path, table_name
from cabgrid.sinks.curve import files_to_read, save_along_curve
from cabgrid.sinks.files import write_partitioned
from cabgrid.sinks.tables import register_external, save_managed, save_partitioned
from cabgrid.sources import tables

NULL_TOKENS = ("NA", "N/A")
BRIEF = ["pickup_date", "VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount"]
FHV_ORDER = [
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "SR_Flag",
    "Affiliated_base_number",
    "source_file",
]


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension as a catalog table with its fixed schema; NA, NV and N/A stay text."""
    return save_managed(spark, tables.zones(spark, data_dir), table_name(data_dir, "zones"))


ZONE_LOOKUP_LOAD_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"


def with_null_tokens(df: DataFrame, columns: list[str], tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read exact placeholder texts in ``columns`` as null (CSV ``nullValue`` takes one token only)."""
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens) | F.col(c).isNull(), F.col(c)) for c in columns})


def zone_lookup_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension with 'NA' and 'N/A' read as missing values."""
    return with_null_tokens(tables.zones(spark, data_dir), ["Borough", "Zone", "service_zone"])


ZONE_LOOKUP_NULL_TOKENS_SQL = """
SELECT LocationID,
  CASE WHEN Borough IN ('NA', 'N/A') THEN NULL ELSE Borough END AS Borough,
  CASE WHEN Zone IN ('NA', 'N/A') THEN NULL ELSE Zone END AS Zone,
  CASE WHEN service_zone IN ('NA', 'N/A') THEN NULL ELSE service_zone END AS service_zone
FROM taxi_zones
"""


def fhv_table_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the file-backed for-hire table into a managed table (replaced on rerun)."""
    return save_managed(spark, tables.fhv(spark, data_dir), table_name(data_dir, "fhv_trips_managed"))


FHV_TABLE_CTAS_SQL = f"SELECT {', '.join(FHV_ORDER)} FROM fhv_trips"


def fhv_flag_partitioned_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips partitioned by SR_Flag (nulls their own partition), each file sorted by base."""
    table = save_partitioned(
        spark,
        tables.fhv(spark, data_dir),
        table_name(data_dir, "fhv_trips_by_flag"),
        ["SR_Flag"],
        ["dispatching_base_num"],
    )
    return table.select(FHV_ORDER)


FHV_FLAG_PARTITIONED_CLUSTERED_SQL = FHV_TABLE_CTAS_SQL


def rewrite_parquet(df: DataFrame, path: str, files: int = 24, overwrite: bool = False) -> None:
    """Write ``df`` as exactly ``files`` Parquet files (round-robin repartition); an existing
    target is an error unless ``overwrite``."""
    df.repartition(files).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def fhvhv_parquet_rewrite(spark: SparkSession, data_dir: str, files: int = 24) -> DataFrame:
    """High-volume trips rewritten as a fixed number of Parquet files, then read back."""
    path = lake_path(spark, data_dir, "fhvhv_rewrite")
    df = tables.fhvhv(spark, data_dir).drop("source_file")
    rewrite_parquet(df, path, files, overwrite=True)
    return spark.read.parquet(path)


FHVHV_PARQUET_REWRITE_SQL = """
SELECT hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, SR_Flag
FROM fhvhv_trips
"""


def _yellow_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.yellow(spark, data_dir)
    return df.withColumn("pickup_date", calendar_date("tpep_pickup_datetime"))


def build_partitioned(spark: SparkSession, data_dir: str, clustered: bool = False) -> str:
    """Write yellow trips partitioned by pickup date (optionally clustered by VendorID)."""
    name = table_name(data_dir, "yellow_by_date_vendor" if clustered else "yellow_by_date")
    save_partitioned(
        spark, _yellow_by_date(spark, data_dir), name, ["pickup_date"], ["VendorID"] if clustered else None
    )
    return name


def build_monthly_clustered(spark: SparkSession, data_dir: str) -> str:
    """Yellow trips partitioned by pickup month and sorted by VendorID then pickup date: fewer,
    larger files than day folders when a day holds little data."""
    name = table_name(data_dir, "yellow_by_month_vendor")
    df = _yellow_by_date(spark, data_dir).withColumn("pickup_month", F.date_format("pickup_date", "yyyy-MM"))
    save_partitioned(spark, df, name, ["pickup_month"], ["VendorID", "pickup_date"])
    return name


def trips_partitioned_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips as a table partitioned by pickup date; date filters prune partitions."""
    return spark.table(build_partitioned(spark, data_dir)).select(BRIEF)


TRIPS_PARTITIONED_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, VendorID, tpep_pickup_datetime, PULocationID,
       DOLocationID, total_amount FROM yellow_trips
"""


def trips_partitioned_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips partitioned by pickup date, each file sorted by VendorID (nulls first)."""
    return spark.table(build_partitioned(spark, data_dir, clustered=True)).select(BRIEF)


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per pickup-date partition of the partitioned table, largest first (no data columns read)."""
    return (
        spark.table(build_partitioned(spark, data_dir))
        .groupBy(F.col("pickup_date").alias("partition_date"))
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .orderBy(F.desc("total_rows"), F.asc("partition_date"))
    )


PARTITION_STATS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS partition_date, count(*) AS total_rows FROM yellow_trips
GROUP BY 1 ORDER BY total_rows DESC, partition_date ASC
"""


def partition_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, data files and their bytes per pickup-date partition, largest first, to spot small files."""
    table = spark.table(build_partitioned(spark, data_dir))
    file = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    per_file = table.select("pickup_date", *file).groupBy("pickup_date", "file").agg(F.count("*").alias("rows"), F.max("size").alias("size"))
    return (
        per_file.groupBy(F.col("pickup_date").alias("partition_date"))
        .agg(F.sum("rows").alias("total_rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))
        .orderBy(F.desc("total_rows"), F.asc("partition_date"))
    )


def external_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table registered over the monthly yellow Parquet files of 2019 and 2020.

    The monthly files are the lake layout of yellow trips, one folder per source file, written anew
    on each run; the table is declared over that folder (nothing copied), its partitions
    repaired, and the two years selected by file name, which prunes the other folders.
    """
    folder = lake_path(spark, data_dir, "yellow_monthly")
    yellow = tables.yellow(spark, data_dir)
    write_partitioned(yellow, folder, ["source_file"], dynamic=False)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in yellow.schema.fields)
    table = register_external(spark, table_name(data_dir, "yellow_monthly_files"), folder, ddl, ["source_file"])
    wanted = F.col("source_file").like("yellow_tripdata_2019-%") | F.col("source_file").like("yellow_tripdata_2020-%")
    return table.filter(wanted).select(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount", "source_file"
    )


EXTERNAL_TRIP_TABLE_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount, source_file
FROM yellow_trips WHERE source_file LIKE 'yellow_tripdata_2019-%' OR source_file LIKE 'yellow_tripdata_2020-%'
"""


def date_range(df: DataFrame, ts: str, start: str, end: str, partition_col: str | None = None) -> Column:
    """Inclusive calendar-date range on ``ts``; when the table is partitioned by the date, the same
    range on the partition column is added so that the scan prunes partitions."""
    pred = calendar_date(ts).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if partition_col:
        pred = pred & F.col(partition_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return pred


SCAN_QUERIES = {
    "distinct_vendor_2019_06": ("2019-06-01", "2019-06-30", None),
    "count_vendor1_2019_06_to_2020_12": ("2019-06-01", "2020-12-31", 1),
}


def _files_scanned(spark: SparkSession, df: DataFrame, partition_pred: Column | None) -> tuple[int, int]:
    scoped = df.filter(partition_pred) if partition_pred is not None else df
    files = scoped.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")).distinct()
    row = files.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("s"), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def build_layouts(spark: SparkSession, data_dir: str) -> dict[str, tuple[str, str | None]]:
    """Write the four yellow layouts; returns layout name -> (table, partition column)."""
    plain = table_name(data_dir, "yellow_plain")
    save_managed(spark, _yellow_by_date(spark, data_dir), plain)
    return {
        "plain": (plain, None),
        "partitioned": (build_partitioned(spark, data_dir), "pickup_date"),
        "partitioned_clustered": (build_partitioned(spark, data_dir, clustered=True), "pickup_date"),
        "monthly_clustered": (build_monthly_clustered(spark, data_dir), "pickup_month"),
    }


def _partition_range(part: str | None, start: str, end: str) -> Column | None:
    if part == "pickup_month":
        return F.col(part).between(start[:7], end[:7])
    if part:
        return F.col(part).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return None


def scan_query(spark: SparkSession, name: str, part: str | None, query: str) -> DataFrame:
    """One of the two comparison queries on a layout, with the partition range added."""
    start, end, vendor = SCAN_QUERIES[query]
    table = spark.table(name)
    pred = date_range(table, "tpep_pickup_datetime", start, end)
    part_pred = _partition_range(part, start, end)
    if part_pred is not None:
        pred = pred & part_pred
    if vendor is None:
        return table.filter(pred).select("VendorID").distinct()
    return table.filter(pred & (F.col("VendorID") == vendor)).agg(F.count(F.lit(1)).alias("trips"))


def scan_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and files each layout's scan touches for two date-range queries, with wall time.

    Layouts: plain (unpartitioned), partitioned by pickup date, partitioned and sorted by VendorID,
    and partitioned by pickup month with files sorted by VendorID.
    Files touched are those surviving partition pruning (computed from the ``_metadata`` column);
    the plain table always touches every file.
    """
    rows = []
    for layout, (name, part) in build_layouts(spark, data_dir).items():
        table = spark.table(name)
        total_files, total_bytes = _files_scanned(spark, table, None)
        for query, (start, end, _) in SCAN_QUERIES.items():
            q = scan_query(spark, name, part, query)
            began = time.perf_counter()
            result_rows = len(q.collect())
            seconds = time.perf_counter() - began
            files, bytes_ = _files_scanned(spark, table, _partition_range(part, start, end))
            rows.append((layout, query, total_files, total_bytes, files, bytes_, result_rows, round(seconds, 4)))
    schema = (
        "layout string, query string, table_files bigint, table_bytes bigint, files_scanned bigint, "
        "bytes_scanned bigint, result_rows bigint, seconds double"
    )
    return spark.createDataFrame(rows, schema)


def zone_time_files(spark: SparkSession, data_dir: str, zone: int = 132, start: str = "2019-06-01", end: str = "2019-07-01") -> DataFrame:
    """Files that a filter on a pickup zone and one on a span of time read, where trips lie by day and where by zone and time.

    Day folders serve the span alone; files along a curve through zone and time serve both filters.
    """
    yellow = tables.yellow(spark, data_dir)
    curved = save_along_curve(spark, yellow, table_name(data_dir, "yellow_by_zone_and_time"), ["PULocationID", "tpep_pickup_datetime"])
    span = datetime.datetime.fromisoformat(start), datetime.datetime.fromisoformat(end) - datetime.timedelta(microseconds=1)
    ranges = {"zone": ("PULocationID", zone, zone), "time": ("tpep_pickup_datetime", *span)}
    layouts = {"day": spark.table(build_partitioned(spark, data_dir)), "zone_and_time": curved}
    first, second = (files_to_read(table, ranges).select(F.lit(name).alias("layout"), "*") for name, table in layouts.items())
    return first.unionByName(second)
