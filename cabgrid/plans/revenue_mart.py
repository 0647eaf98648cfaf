"""Monthly revenue per pickup zone, kept in step with the files that land.

Lines of a file version are parsed once and stored with the number of their load. A table of versions tells which
loads are complete, so an interrupted load counts for nothing and is repeated by the next run. Each run takes the
latest version of every path from the store, counts equal trips once, labels them with their zone, and publishes
the report only if its key holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cabgrid import schemas
from cabgrid.functions.columns import month_text, zone_label
from cabgrid.operators.dimension import checked_broadcast
from cabgrid.operators.quality import require_key
from cabgrid.session import lake_path, table_name
from cabgrid.sinks.files import rebalance, write_partitioned
from cabgrid.sinks.tables import save_managed
from cabgrid.sources import landed_csv, tables
from cabgrid.sources.deliveries import TRIP, TRIP_COLUMNS, accepted, delivered_files, typed_lines

VERSION = ["file_path", "landed_at"]
VERSIONS = StructType([StructField("file_path", StringType()), StructField("landed_at", TimestampNTZType()), StructField("load_id", StringType())])
_LINES = [StructField("landed_at", TimestampNTZType()), StructField("line_no", LongType())]
LINES = schemas.struct_of(TRIP_COLUMNS, [*_LINES, *[StructField(c, StringType()) for c in ("service", "file_path", "line", "reason", "load_id")]])
KEY = ["service", "month", "LocationID"]


def _stored(spark: SparkSession, path: str, schema: StructType, *partitions: str) -> DataFrame:
    """The table at ``path``, which is created empty if it is missing."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions).parquet(path)
    return spark.read.schema(schema).parquet(path)


def load_new_versions(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Parse and store versions that are not stored yet; lines of the latest version of every path in ``files``."""
    latest = landed_csv.file_headers(files).select(VERSION)
    load_id = uuid.uuid4().hex
    picked = f"{root}/picked/{load_id}"
    latest.join(_stored(spark, f"{root}/versions", VERSIONS), VERSION, "left_anti").write.parquet(picked)
    new = spark.read.parquet(picked)
    if not new.isEmpty():
        lines = files.join(checked_broadcast(new, landed_csv.HEADER_BROADCAST_ROWS), VERSION, "left_semi")
        rows = typed_lines(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        rebalance(rows.withColumn("load_id", F.lit(load_id)), []).write.mode("append").partitionBy("load_id").parquet(f"{root}/lines")
        new.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(f"{root}/versions")
    versions = spark.read.schema(VERSIONS).parquet(f"{root}/versions").join(latest, VERSION, "left_semi")
    return _stored(spark, f"{root}/lines", LINES, "load_id").join(checked_broadcast(versions, landed_csv.HEADER_BROADCAST_ROWS), [*VERSION, "load_id"], "left_semi")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines set aside because they can't be read, with the reason."""
    return lines.where("reason IS NOT NULL").select("service", "file_path", "line_no", "line", "reason")


def labelled_trips(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Accepted trips, equal ones once, with month and zone label; ``set_aside`` says why one has no place in the report."""
    labels = zones.select(F.col("LocationID").alias("PULocationID"), zone_label("Borough", "Zone").alias("zone_label"))
    trips = accepted(lines).select("service", *TRIP).distinct().join(checked_broadcast(labels), "PULocationID", "left")
    why = F.when(F.col("zone_label").isNull(), "no known pickup zone").when(F.col("pickup_datetime").isNull(), "no pickup time")
    return trips.withColumn("month", month_text("pickup_datetime")).withColumn("set_aside", F.coalesce(why, F.lit("no")))


def zone_revenue(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per service, month and pickup zone; refunds lower the revenue, not the trips."""
    ride = F.coalesce(F.col("total_amount") >= 0, F.lit(True))
    return trips.groupBy("service", "month", F.col("PULocationID").alias("LocationID"), "zone_label").agg(
        F.count_if(ride).alias("trips"),
        *[F.round(F.sum(c), 2).alias(c) for c in ("fare_amount", "tip_amount", "total_amount")],
        F.avg(F.when(ride, F.col("trip_distance"))).alias("avg_distance"),
    )


def zone_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the mart up to date with the landed yellow and green files; its report per service, month and pickup zone.

    Beside the report, the mart keeps the fact table of labelled trips with those set aside, and the rejected lines.
    """
    root = lake_path(spark, data_dir, "revenue_mart")
    lines = load_new_versions(spark, delivered_files(spark, data_dir), root)
    write_partitioned(labelled_trips(lines, tables.zones(spark, data_dir)), f"{root}/trips", ["set_aside", "service"], dynamic=False)
    facts = StructType([*schemas.struct_of(TRIP_COLUMNS).fields, *[StructField(c, StringType()) for c in ("zone_label", "month", "set_aside", "service")]])
    trips = spark.read.schema(facts).parquet(f"{root}/trips").where("set_aside = 'no'")
    zone_revenue(trips).write.mode("overwrite").parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    require_key(report, KEY)
    return save_managed(spark, report, table_name(data_dir, "zone_revenue"))
