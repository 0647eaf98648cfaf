"""Reports written as SQL text and run through ``spark.sql`` over views of the given tables.

The statements keep the shapes analysts write by hand - comma joins with predicates in WHERE,
``NOT IN (subquery)``, GROUP BY ordinals - with the dialect fixed for Spark: labels use
``concat_ws('', ...)`` so a null part is skipped, and identifiers are plain names. Catalyst turns
the comma join into broadcast hash joins and ``NOT IN`` into a null-aware anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabgrid.session import dataset_tag
from cabgrid.sources import tables


def _views(spark: SparkSession, data_dir: str) -> dict[str, str]:
    tag = dataset_tag(data_dir).replace("-", "_").replace(".", "_")
    names = {"trips": f"yellow_trips_{tag}", "zones": f"taxi_zones_{tag}"}
    tables.yellow(spark, data_dir).createOrReplaceTempView(names["trips"])
    tables.zones(spark, data_dir).createOrReplaceTempView(names["zones"])
    return names


ZONE_JOIN_IMPLICIT = """
WITH places AS (SELECT LocationID AS id, concat_ws('', Borough, ' / ', Zone) AS label FROM {zones})
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, origin.label AS pickup_loc, goal.label AS dropoff_loc
FROM {trips}, places AS origin, places AS goal
WHERE origin.id = PULocationID AND goal.id = DOLocationID
"""


def zone_join_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips labelled with both zones through a comma join (same rows as the labelled-trips job)."""
    return spark.sql(ZONE_JOIN_IMPLICIT.format(**_views(spark, data_dir)))


ZONE_JOIN_IMPLICIT_SQL = ZONE_JOIN_IMPLICIT.format(trips="yellow_trips", zones="taxi_zones")

ORPHAN_PICKUPS_NOT_IN = """
SELECT tpep_pickup_datetime, PULocationID, DOLocationID, total_amount, source_file
FROM {trips}
WHERE PULocationID NOT IN (SELECT LocationID FROM {zones})
"""


def orphan_pickups_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan pickup ids with SQL ``NOT IN``: a null probe is dropped, and a null id in the zone
    list would make the answer empty (null-aware anti join against the small dimension)."""
    return spark.sql(ORPHAN_PICKUPS_NOT_IN.format(**_views(spark, data_dir)))


ORPHAN_PICKUPS_NOT_IN_SQL = ORPHAN_PICKUPS_NOT_IN.format(trips="yellow_trips", zones="taxi_zones")

TRIPS_BY_DAY_ORDINAL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(1) AS trip_count, max(total_amount) AS max_total_amount
FROM {trips}
GROUP BY 1
ORDER BY trip_count DESC, day ASC
"""


def trips_by_pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and largest total amount per pickup date, busiest first (GROUP BY ordinal)."""
    return spark.sql(TRIPS_BY_DAY_ORDINAL.format(**_views(spark, data_dir)))


TRIPS_BY_PICKUP_DAY_SQL = TRIPS_BY_DAY_ORDINAL.format(trips="yellow_trips", zones="taxi_zones")
