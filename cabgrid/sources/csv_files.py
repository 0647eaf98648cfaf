"""Monthly trip CSV files read with Spark's CSV source.

Paths may be files, directories, globs or lists, plain or gzip-compressed (a ``.gz`` file is read
by one task, so large compressed inputs should be repartitioned after the read).

* :func:`read_csv_strings` - header row, every field as text (no inference);
* :func:`read_csv_typed` - the service's columns checked against each file's header by name
  (``enforceSchema=false``: a reordered or renamed header fails the read instead of silently
  shifting values), then typed with the strict rules of :mod:`cabgrid.sources.landed_csv`
  (so ``1.0`` in an int column reads as 1 and a bad value is flagged, not silently nulled);
* :func:`infer_csv_schema` - Spark's type inference over a sample, as rows and as DDL, for review
  before freezing a schema;
* :func:`convert_csv_to_parquet` - typed rows written as Parquet, refusing non-CSV inputs.

Spark's CSV source fills missing trailing fields with null and drops extra ones; lines whose
field count differs from the header are only detected by the line-table parser in
:mod:`cabgrid.sources.landed_csv`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cabgrid import schemas
from cabgrid.sources.landed_csv import BAD_VALUE, typed_value

FILE_HEADERS = {
    "yellow": [name for name, _ in schemas.YELLOW_COLUMNS],
    "green": [name for name, _ in schemas.GREEN_COLUMNS],
    "fhv": schemas.FHV_FILE_HEADER,
}


def read_csv_strings(spark: SparkSession, paths: str | list[str], header_names: list[str] | None = None) -> DataFrame:
    """CSV with a header row, every field as text. With ``header_names`` each file's header must
    carry those names in that order (case ignored) or the read fails."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if header_names:
        schema = StructType([StructField(n, StringType(), True) for n in header_names])
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(paths)


def read_csv_typed(spark: SparkSession, paths: str | list[str], service: str) -> DataFrame:
    """Typed trip rows of one service's CSV files plus ``source_file`` and a rejection ``reason``."""
    header = FILE_HEADERS[service]
    columns = schemas.SERVICE_COLUMNS[service]
    text = read_csv_strings(spark, paths, header)
    # Columns are taken by name, so the file spelling (dropOff_datetime) maps to the table's.
    by_lower = {h.lower(): h for h in header}
    raws = {name: F.nullif(F.col(f"`{by_lower[name.lower()]}`"), F.lit("")) for name, _ in columns}
    typed = {name: typed_value(raws[name], kind) for name, kind in columns}
    bad = F.lit(False)
    for name, kind in columns:
        if kind != schemas.STRING:
            bad = bad | (raws[name].isNotNull() & typed[name].isNull())
    return text.select(
        *[typed[name].alias(name) for name, _ in columns],
        F.col("_metadata.file_name").alias("source_file"),
        F.when(bad, F.lit(BAD_VALUE)).alias("reason"),
    )


def infer_csv_schema(spark: SparkSession, paths: str | list[str], sampling_ratio: float = 1.0) -> tuple[DataFrame, str]:
    """Spark's inferred schema of CSV files as rows (position, column_name, data_type) and as DDL."""
    inferred = (
        spark.read.option("header", True).option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(paths)
    ).schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(inferred.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string"), inferred.toDDL()


def _is_csv(path: str) -> bool:
    return path.endswith(".csv") or path.endswith(".csv.gz")


def convert_csv_to_parquet(
    spark: SparkSession, paths: list[str], target: str, service: str, files: int | None = None, overwrite: bool = True
) -> DataFrame:
    """Write the accepted typed rows of CSV files as Parquet (optionally a fixed number of files);
    anything that is not a ``.csv`` / ``.csv.gz`` file is refused. Returns the rejected rows."""
    refused = [p for p in paths if not _is_csv(p)]
    if refused:
        raise ValueError(f"not CSV files: {refused}")
    typed = read_csv_typed(spark, paths, service)
    accepted = typed.filter(F.col("reason").isNull()).drop("reason")
    if files:
        accepted = accepted.repartition(files)
    accepted.write.mode("overwrite" if overwrite else "errorifexists").parquet(target)
    return typed.filter(F.col("reason").isNotNull())
