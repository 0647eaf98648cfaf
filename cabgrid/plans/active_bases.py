"""How many bases were active over any span of months, answered from one small sketch per service and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.session import table_name
from cabgrid.sinks.tables import save_managed
from cabgrid.sources import tables

SKETCH_SIZE = 14  # 2^14 registers: estimates are off by 0.8% as a rule


def monthly_sketches(trips: DataFrame) -> DataFrame:
    """``service``, ``month`` (its first day) and a mergeable sketch of the bases with pickups in it; null bases don't count."""
    month = F.trunc("pickup_datetime", "month").alias("month")
    return trips.where("pickup_datetime IS NOT NULL").groupBy("service", month).agg(F.hll_sketch_agg("dispatching_base_num", SKETCH_SIZE).alias("bases"))


def bases_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Bases per service from month ``first`` to month ``last``, both included and given by their first days."""
    span = sketches.where(F.col("month").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return span.groupBy("service").agg(F.hll_sketch_estimate(F.hll_union_agg("bases")).alias("bases"))


def active_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bases that were active in each month, in the three and in the twelve months up to it, per for-hire service.

    Trips are read once, to store the monthly sketches; every span is merged from those.
    """
    columns = ["dispatching_base_num", "pickup_datetime"]
    parts = [read(spark, data_dir).select(F.lit(name).alias("service"), *columns) for name, read in (("fhv", tables.fhv), ("fhvhv", tables.fhvhv))]
    sketches = save_managed(spark, monthly_sketches(parts[0].unionByName(parts[1])), table_name(data_dir, "base_sketches"))
    ahead = sketches.select("service", "month", "bases", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ago"))
    spans = {"bases": 1, "bases_3_months": 3, "bases_12_months": 12}
    merged = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("bases")))).alias(name) for name, n in spans.items()]
    reached = ahead.groupBy("service", F.add_months("month", F.col("ago")).alias("month")).agg(*merged, F.min("ago").alias("ago"))
    return reached.where("ago = 0").select("service", F.date_format("month", "yyyy-MM").alias("month"), *spans)
