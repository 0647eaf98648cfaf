"""Catalog tables: managed copies, partitioned and clustered layouts, tables over existing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabgrid.session import ensure_database
from cabgrid.sinks.files import rebalance


def save_managed(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a managed Parquet table (replaced on rerun) and return the table."""
    ensure_database(spark)
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name)


def save_partitioned(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_cols: list[str],
    cluster_cols: list[str] | None = None,
) -> DataFrame:
    """Managed table partitioned by ``partition_cols``; with ``cluster_cols`` every file holds
    a range of them and is sorted by them, so a filter on them skips files of a large partition."""
    ensure_database(spark)
    if cluster_cols:
        keys = [*partition_cols, *cluster_cols]
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    else:
        out = rebalance(df, partition_cols)
    out.write.mode("overwrite").format("parquet").partitionBy(*partition_cols).saveAsTable(name)
    return spark.table(name)


def register_external(
    spark: SparkSession, name: str, location: str, ddl_columns: str, partition_cols: list[str] | None = None
) -> DataFrame:
    """Register a table over existing Parquet files (nothing copied); partitions are discovered
    with MSCK REPAIR TABLE, without which a partitioned external table reads no rows."""
    ensure_database(spark)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    partitioned = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE {name} ({ddl_columns}) USING parquet{partitioned} LOCATION '{location}'")
    if partition_cols:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)
