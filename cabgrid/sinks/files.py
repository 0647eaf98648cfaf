"""Partitioned Parquet writes.

Before a partitioned write the rows are redistributed with the REBALANCE hint on the partition
columns: adaptive execution then splits partitions that are too large (a hot day or month) and
merges small ones, so each output folder gets files of the advisory size instead of one file per
task and folder or one task per folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def rebalance(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with equal ``columns`` go together; AQE splits skewed groups and coalesces small ones."""
    return df.hint("rebalance", *columns) if columns else df.hint("rebalance")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    sort_cols: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = True,
) -> None:
    """Write Parquet under ``path`` partitioned by ``partition_cols``.

    ``dynamic`` overwrite replaces only the partitions present in ``df``; ``sort_cols`` orders the
    rows of every file (partition columns first, so the order survives the partitioned write).
    """
    out = rebalance(df, partition_cols)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    writer = out.write.mode(mode).partitionBy(*partition_cols)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)
