"""Column tests: not-null counts and uniqueness, as aggregations (no rows pulled to the driver)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``null_rows``, ``passed`` - computed in a single scan."""
    columns = columns or df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot([], columns, "column_name", "null_rows")
    return long.withColumn("passed", F.col("null_rows") == 0)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in two or more rows, with their occurrence counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One-row frame: number of distinct non-null values that repeat."""
    return repeated_values(df, column).agg(F.count(F.lit(1)).alias("failures"))


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """One-row frame: number of rows whose ``column`` is null."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def require_key(df: DataFrame, columns: list[str]) -> None:
    """Raise ValueError if a value of the key is null or a key occurs more than once."""
    missing = " OR ".join(f"{c} IS NULL" for c in columns)
    wrong = df.groupBy(*columns).count().where(f"count > 1 OR {missing}").head(3)
    if wrong:
        raise ValueError(f"null or repeated key {', '.join(columns)}, for example: {wrong}")
