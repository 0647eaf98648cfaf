"""Exactly-once streaming load of newly landed trip files.

The stream reads landed file versions (rows ``file_path, landed_at, line_no, line``) from a landing
folder with the Parquet file source and ``trigger(availableNow=True)``; progress lives in the
checkpoint, so a restart resumes where the last committed batch ended. Each micro-batch keeps,
per path, its earliest version, drops paths taken by an earlier batch (a later version under a
taken path is never read again), parses the lines and appends the accepted rows.

Writes are keyed by the batch id (``batch_id=N`` folders replaced on retry), so a batch that is
run again after a failure rewrites the same rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cabgrid import schemas
from cabgrid.operators.dimension import checked_broadcast
from cabgrid.sources import landed_csv


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def taken_paths(spark: SparkSession, target: str, before_batch: int) -> DataFrame | None:
    """Paths committed by batches before ``before_batch``."""
    taken = _read_or_none(spark, f"{target}/taken")
    if taken is None:
        return None
    return taken.filter(F.col("batch_id") < before_batch).select("file_path").distinct()


def load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, service: str, columns: list[str]) -> None:
    """Append the accepted rows of the batch's not-yet-taken paths (earliest version each)."""
    own = batch.filter(F.col("file_path").startswith(f"raw/{service}/"))
    earliest = own.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    before = taken_paths(spark, target, batch_id)
    if before is not None:
        earliest = earliest.join(before, "file_path", "left_anti")
    lines = own.join(checked_broadcast(earliest, landed_csv.HEADER_BROADCAST_ROWS), ["file_path", "landed_at"], "left_semi")
    parsed = landed_csv.parse_service_lines(lines, service)
    rows = landed_csv.accepted_rows(parsed, service).select("file_path", "line_no", *columns)
    rows.write.mode("overwrite").parquet(f"{target}/rows/batch_id={batch_id}")
    earliest.write.mode("overwrite").parquet(f"{target}/taken/batch_id={batch_id}")


def run_available(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    service: str = "yellow",
    columns: list[str] | None = None,
) -> None:
    """Process every file version landed so far, then stop (one restartable run)."""
    columns = columns or [name for name, _ in schemas.SERVICE_COLUMNS[service]]
    stream = spark.readStream.schema(schemas.TRIP_FILES_SCHEMA).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: load_batch(spark, df, bid, target, service, columns))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def loaded_rows(spark: SparkSession, target: str) -> DataFrame | None:
    """All rows appended so far."""
    rows = _read_or_none(spark, f"{target}/rows")
    return None if rows is None else rows.drop("batch_id")
