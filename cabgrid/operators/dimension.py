"""Joins of trip facts with the zone dimension.

The dimension is broadcast only after its row count is checked against a bound; above the bound the
join is left to the planner (shuffle join, with AQE able to switch at run time). Facts are never
shuffled for these joins while the dimension is small, so hot pickup zones cause no skewed tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgrid.functions.columns import zone_label

DIMENSION_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    max_rows = DIMENSION_BROADCAST_ROWS if max_rows is None else max_rows
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def with_zone(
    trips: DataFrame,
    zones: DataFrame,
    key: str,
    prefix: str,
    how: str = "inner",
    columns: tuple[str, ...] = ("Borough", "Zone"),
) -> DataFrame:
    """Attach zone columns (renamed ``{prefix}_{column}``) for the location id in ``key``.

    Joins on the id only; zone names repeat and are not a key.
    """
    dim = zones.select(
        F.col("LocationID").alias(f"{prefix}_LocationID"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in columns],
    )
    joined = trips.join(dim, trips[key] == dim[f"{prefix}_LocationID"], how)
    return joined.drop(f"{prefix}_LocationID")


def with_zone_labels(trips: DataFrame, zones: DataFrame, pickup_key: str, dropoff_key: str) -> DataFrame:
    """Inner join with the dimension in two roles, adding ``pickup_loc`` and ``dropoff_loc``."""
    out = with_zone(trips, zones, pickup_key, "pu")
    out = with_zone(out, zones, dropoff_key, "do")
    return (
        out.withColumn("pickup_loc", zone_label("pu_Borough", "pu_Zone"))
        .withColumn("dropoff_loc", zone_label("do_Borough", "do_Zone"))
        .drop("pu_Borough", "pu_Zone", "do_Borough", "do_Zone")
    )


def orphans(trips: DataFrame, zones: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null ``key`` matches no zone id (NOT EXISTS semantics; null ids are not orphans)."""
    ids = zones.select(F.col("LocationID").alias("_zone_id"))
    return trips.filter(F.col(key).isNotNull()).join(ids, F.col(key) == F.col("_zone_id"), "left_anti")


def known_zone(trips: DataFrame, zones: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is a zone id (semi join: no zone columns added, no row repeated)."""
    ids = zones.select(F.col("LocationID").alias("_zone_id"))
    return trips.join(ids, F.col(key) == F.col("_zone_id"), "left_semi")
