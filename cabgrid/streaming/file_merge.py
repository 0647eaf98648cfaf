"""Merge of re-landed file versions into a trip table keyed by file path.

The table keeps rows partitioned by ``file_path`` plus a small version table (one row per path).
Merging a set of versions keeps, per path, the latest one that is newer than the table's version,
rewrites exactly those paths' partitions (dynamic partition overwrite) and records the new
versions; other paths are untouched. Readers take rows of the recorded version only, so a new
version with no accepted lines still hides its predecessor, and merging the same version again
changes nothing. Driven by a stream with a checkpoint, a restart resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cabgrid import schemas
from cabgrid.operators.dimension import checked_broadcast
from cabgrid.sinks.files import write_partitioned
from cabgrid.sources import landed_csv


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_versions(spark: SparkSession, lines: DataFrame, table: str, service: str, columns: list[str]) -> None:
    """Merge the file versions present in ``lines`` into ``table``."""
    own = lines.filter(F.col("file_path").startswith(f"raw/{service}/"))
    newest = own.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    current = _read_or_none(spark, f"{table}/versions")
    if current is not None:
        current = current.select("file_path", F.col("landed_at").alias("_held"))
        newest = newest.join(current, "file_path", "left").filter(
            F.col("_held").isNull() | (F.col("landed_at") > F.col("_held"))
        ).drop("_held")
    chosen = own.join(checked_broadcast(newest, landed_csv.HEADER_BROADCAST_ROWS), ["file_path", "landed_at"], "left_semi")
    parsed = landed_csv.parse_service_lines(chosen, service)
    rows = parsed.filter(F.col("reason").isNull()).select("file_path", "landed_at", "line_no", *columns)
    write_partitioned(rows, f"{table}/rows", ["file_path"])
    write_partitioned(newest, f"{table}/versions", ["file_path"])


def merged_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """Rows of the recorded (latest merged) version of every path."""
    rows = _read_or_none(spark, f"{table}/rows")
    versions = _read_or_none(spark, f"{table}/versions")
    if rows is None or versions is None:
        return None
    return rows.join(versions, ["file_path", "landed_at"], "left_semi").drop("landed_at")


def run_available(
    spark: SparkSession, landing: str, table: str, checkpoint: str, service: str = "yellow", columns: list[str] | None = None
) -> None:
    """Merge every version landed so far, micro-batch by micro-batch, then stop."""
    columns = columns or [name for name, _ in schemas.SERVICE_COLUMNS[service]]
    stream = spark.readStream.schema(schemas.TRIP_FILES_SCHEMA).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_versions(spark, df, table, service, columns))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
