"""Trips and revenue per pickup zone and hour, kept up to date while files land and are replaced.

Every micro-batch stores two things under its own number: what each new file version holds per zone and hour, and
by how much that changes the totals, where the lines of a replaced version count as taken out. Totals are the sum of
all changes, so nothing is recounted, and trips count however late they come. A batch that runs again after a
failure looks only at earlier batches and writes its folders anew, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid import schemas
from cabgrid.operators.dimension import checked_broadcast
from cabgrid.sources import landed_csv
from cabgrid.sources.deliveries import SERVICES, accepted, typed_lines

KEY = ["service", "PULocationID", "hour_start"]
SUMS = ["trips", "amounts", "amount"]  # ``amounts`` counts the lines that have one
FIGURES = "service string, PULocationID int, hour_start timestamp_ntz, trips long, amounts long, amount decimal(38,6)"
HELD = f"file_path string, landed_at timestamp_ntz, {FIGURES}, batch_id long"
VERSIONS = "file_path string, landed_at timestamp_ntz, batch_id long"


def _before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What batches before ``batch_id`` stored."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch_id").parquet(path)
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("decimal(38,6)" if c == "amount" else "long").alias(c) for c in SUMS])


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    """Take over the versions of a batch that are newer than what the table holds of their paths."""
    own = batch.where(landed_csv.service_of("file_path").isin(*SERVICES))
    known = _before(spark, f"{table}/versions", VERSIONS, batch_id).groupBy("file_path").agg(F.max("landed_at").alias("held"))
    landed = landed_csv.file_headers(own).select("file_path", "landed_at").join(known, "file_path", "left")
    landed.where("held IS NULL OR landed_at > held").write.mode("overwrite").parquet(f"{table}/chosen/batch_id={batch_id}")
    chosen = spark.read.schema("file_path string, landed_at timestamp_ntz, held timestamp_ntz").parquet(f"{table}/chosen/batch_id={batch_id}")
    few = checked_broadcast(chosen, landed_csv.HEADER_BROADCAST_ROWS)

    trips = accepted(typed_lines(own.join(few, ["file_path", "landed_at"], "left_semi"))).where("pickup_datetime IS NOT NULL")
    hours = trips.select(
        "file_path", "landed_at", "service", "PULocationID", F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("hour_start"),
        F.lit(1).alias("trips"), F.when(F.col("total_amount").isNotNull(), 1).otherwise(0).alias("amounts"), F.col("total_amount").cast("decimal(38,6)").alias("amount"),
    )
    _summed(hours, ["file_path", "landed_at", *KEY]).write.mode("overwrite").parquet(f"{table}/files/batch_id={batch_id}")

    added = spark.read.schema(HELD).parquet(f"{table}/files").where(F.col("batch_id") == batch_id)
    replaced = _before(spark, f"{table}/files", HELD, batch_id).join(
        few.select("file_path", F.col("held").alias("landed_at")), ["file_path", "landed_at"], "left_semi"
    )
    taken_out = replaced.select(*KEY, *[(-F.col(c)).alias(c) for c in SUMS])
    changes = _summed(added.select(*KEY, *SUMS).union(taken_out), KEY)
    changes.write.mode("overwrite").parquet(f"{table}/changes/batch_id={batch_id}")
    chosen.select("file_path", "landed_at").write.mode("overwrite").parquet(f"{table}/versions/batch_id={batch_id}")


def run_available(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Merge every version landed so far, then stop; the checkpoint tells the next run where to go on."""
    stream = spark.readStream.schema(schemas.TRIP_FILES_SCHEMA).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(spark, df, batch_id, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def zone_hours(spark: SparkSession, table: str) -> DataFrame:
    """Trips and revenue per service, pickup zone and hour; hours without trips are left out."""
    totals = _summed(_before(spark, f"{table}/changes", f"{FIGURES}, batch_id long", 1 << 62), KEY).where("trips > 0")
    return totals.select(*KEY, "trips", F.when(F.col("amounts") > 0, F.round("amount", 2).cast("double")).alias("total_amount"))
