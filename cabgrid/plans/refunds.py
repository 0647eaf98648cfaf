"""What later deliveries change: refunds and the trips they cancel, and how published figures moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabgrid.functions.columns import month_text
from cabgrid.session import lake_path, table_name
from cabgrid.sinks.tables import save_managed
from cabgrid.sources.deliveries import MONEY, TRIP, accepted, delivered_files, typed_lines

CENTS = "decimal(38, 6)"  # sums of money that don't depend on the order of rows


def cancelled(trips: DataFrame) -> DataFrame:
    """Each refund (a trip line with a total below 0) with the line it cancels, if one is left.

    A refund cancels a trip that is equal but for the sign of all money. Of equal trips and equal refunds, the i-th
    refund takes the i-th trip in the order of files and lines.
    """

    def numbered(rows: DataFrame, sign: int) -> DataFrame:
        same = F.struct("service", *[(F.col(c) * sign + F.lit(0.0)).alias(c) if c in MONEY else F.col(c) for c in TRIP])
        keyed = rows.select(same.alias("trip"), "file_path", "line_no", "total_amount")
        return keyed.withColumn("place", F.row_number().over(Window.partitionBy("trip").orderBy("file_path", "line_no")))

    refunds = numbered(trips.where("total_amount < 0"), -1)
    paid = numbered(trips.where("total_amount > 0"), 1).select(
        "trip", "place", F.col("file_path").alias("trip_file_path"), F.col("line_no").alias("trip_line_no")
    )
    found = refunds.join(paid, ["trip", "place"], "left")
    return found.select("trip.service", "file_path", "line_no", "total_amount", "trip_file_path", "trip_line_no")


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund in the landed files with the trip it cancels; those without one are also kept in a table for review."""
    path = lake_path(spark, data_dir, "refund_matches")
    cancelled(accepted(typed_lines(delivered_files(spark, data_dir)))).write.mode("overwrite").parquet(path)
    matches = spark.read.parquet(path)
    save_managed(spark, matches.where("trip_line_no IS NULL"), table_name(data_dir, "refunds_to_review"))
    return matches


def _money(amount: Column) -> Column:
    return F.round(amount, 2).cast("double")


def figure_changes(lines: DataFrame) -> DataFrame:
    """Trips and revenue of every service and pickup month at each moment when either changed.

    ``lines`` holds the accepted lines of all versions of all files; ``versions`` that have none are in it with a
    null month. A version adds its lines when it lands and takes them out again when the next one of its path does.
    """
    held = lines.groupBy("file_path", "landed_at", "service", "month").agg(
        F.count("month").alias("trips"), F.sum(F.col("total_amount").cast(CENTS)).alias("amount")
    )
    landings = held.select("file_path", "landed_at").distinct()
    following = F.lead("landed_at").over(Window.partitionBy("file_path").orderBy("landed_at"))
    held = held.join(landings.withColumn("until", following), ["file_path", "landed_at"]).where("month IS NOT NULL")
    gone = held.where("until IS NOT NULL").select("service", "month", F.col("until").alias("landed_at"), -F.col("trips"), -F.col("amount"))
    moves = held.select("service", "month", "landed_at", "trips", "amount").union(gone)
    moves = moves.groupBy("service", "month", "landed_at").agg(F.sum("trips").alias("trips"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    time = Window.partitionBy("service", "month").orderBy("landed_at")
    figures = moves.select("service", "month", "landed_at", F.sum("trips").over(time).alias("trips"), F.round(F.sum("amount").over(time), 2).alias("amount"))
    before = [F.col(c) - F.coalesce(F.lag(c).over(time), F.lit(0)) for c in ("trips", "amount")]
    changed = figures.select("*", before[0].alias("trips_change"), before[1].alias("moved")).where("trips_change != 0 OR moved != 0")
    return changed.select(
        "service", "month", "landed_at", "trips", _money(F.col("amount")).alias("total_amount"), "trips_change", _money(F.col("moved")).alias("amount_change")
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's trips and revenue moved as late, refund and replacement files landed."""
    files = delivered_files(spark, data_dir)
    lines = accepted(typed_lines(files, "every")).select("file_path", "landed_at", "service", month_text("pickup_datetime").alias("month"), "total_amount")
    landed = files.where("line_no = 1").select("file_path", "landed_at")
    return figure_changes(lines.unionByName(landed, allowMissingColumns=True))
