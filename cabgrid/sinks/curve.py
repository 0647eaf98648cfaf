"""Files that hold near values of several columns together, so that a filter on any of them skips most files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.sinks.tables import save_managed


def interleaved(steps: list[Column], bits: int) -> Column:
    """One number from the lowest ``bits`` bits of several, taken in turn: a place on a Z-shaped curve through all of them."""
    places = [
        F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1).cast("long")), bit * len(steps) + nth)
        for nth, step in enumerate(steps)
        for bit in range(bits)
    ]
    return reduce(Column.bitwiseOR, places)


def save_along_curve(spark: SparkSession, df: DataFrame, name: str, columns: list[str], rows_per_file: int = 5_000_000, fewest: int = 64, bits: int = 10) -> DataFrame:
    """Managed table whose files follow a curve through ``columns`` (numbers or times); replaced on rerun.

    Each column is measured between its 1st and 99th percentile, so that a few odd values don't squeeze the others
    together; null counts as lowest. Ranges of the curve are cut by the rows on it, so a frequent value of one column
    is split by the others.
    """
    kinds = dict(df.dtypes)
    values = [(F.col(c).cast("timestamp") if kinds[c].startswith(("timestamp", "date")) else F.col(c)).cast("double") for c in columns]
    edges = [F.percentile_approx(v, [0.01, 0.99]).alias(f"edges{i}") for i, v in enumerate(values)]
    rows, *found = df.agg(F.count("*"), *edges).first()
    steps = []
    for value, (low, high) in zip(values, (e or (0.0, 0.0) for e in found)):
        share = (value - low) / ((high - low) or 1.0)
        steps.append(F.coalesce(F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)) * ((1 << bits) - 1)), F.lit(0)).cast("long"))
    place = "_" * max(map(len, df.columns)) + "place"
    ordered = df.withColumn(place, interleaved(steps, bits)).repartitionByRange(max(fewest, rows // rows_per_file), place)
    return save_managed(spark, ordered.sortWithinPartitions(place).drop(place), name)


def files_to_read(table: DataFrame, ranges: dict[str, tuple[str, object, object]]) -> DataFrame:
    """For each named range (column, lowest, highest): the table's files, those that may hold such rows, and the rows.

    A file may hold some if its smallest and largest value leave room for them, as the statistics in Parquet files tell.
    """
    file = F.col("_metadata.file_path").alias("file")
    columns = sorted({c for c, _, _ in ranges.values()})
    edges = [f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]
    held = [F.count_if(F.col(c).between(low, high)).alias(f"rows_{name}") for name, (c, low, high) in ranges.items()]
    per_file = table.select(*columns, file).groupBy("file").agg(*edges, *held)
    reports = [
        F.struct(
            F.lit(name).alias("filter"),
            F.count("*").alias("files"),
            F.count_if((F.col(f"min_{c}") <= high) & (F.col(f"max_{c}") >= low)).alias("files_read"),
            F.coalesce(F.sum(f"rows_{name}"), F.lit(0)).alias("rows"),
        )
        for name, (c, low, high) in ranges.items()
    ]
    return per_file.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))
