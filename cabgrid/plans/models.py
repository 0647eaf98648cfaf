"""Two dependent models over yellow trips and their column tests.

``model_first`` is materialized as a catalog table; ``model_second`` is a view reading it, built
after it. The tests run as aggregations over the models.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.operators.quality import not_null_failures, null_counts, repeated_values, unique_failures
from cabgrid.session import ensure_database, table_name
from cabgrid.sources import tables


def build_model_first(spark: SparkSession, data_dir: str, not_null: bool = False) -> str:
    """Write the first model (vendor id of every trip as ``id``) as a table; returns its name."""
    ensure_database(spark)
    ids = tables.yellow(spark, data_dir).select(F.col("VendorID").alias("id"))
    if not_null:
        ids = ids.filter(F.col("id").isNotNull())
    name = table_name(data_dir, "model_first_not_null" if not_null else "model_first")
    ids.write.mode("overwrite").format("parquet").saveAsTable(name)
    return name


def model_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First model: one ``id`` per trip, nulls and repeats kept, read back from its table."""
    return spark.table(build_model_first(spark, data_dir))


def model_first_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """First model with its optional not-null filter on."""
    return spark.table(build_model_first(spark, data_dir, not_null=True))


def build_model_second(spark: SparkSession, data_dir: str, first: str | None = None) -> str:
    """Build the first model (unless given), then the second as a view over it; returns the view name."""
    first = first or build_model_first(spark, data_dir)
    view = table_name(data_dir, "model_second").split(".", 1)[1]
    spark.table(first).filter(F.col("id") == 1).createOrReplaceTempView(view)
    return view


def model_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second model: rows of the first model with id 1."""
    return spark.table(build_model_second(spark, data_dir))


MODEL_FIRST_SQL = "SELECT VendorID AS id FROM yellow_trips"
MODEL_FIRST_NOT_NULL_SQL = "SELECT VendorID AS id FROM yellow_trips WHERE VendorID IS NOT NULL"
MODEL_SECOND_SQL = "SELECT VendorID AS id FROM yellow_trips WHERE VendorID = 1"


def model_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """unique and not_null on ``id`` of both models: one row per (model, test)."""
    first_name = build_model_first(spark, data_dir)
    first = spark.table(first_name)
    second = spark.table(build_model_second(spark, data_dir, first_name))
    rows = []
    for model, df in (("model_first", first), ("model_second", second)):
        for test, check in (("unique", unique_failures), ("not_null", not_null_failures)):
            rows.append(check(df, "id").select(F.lit(model).alias("model"), F.lit(test).alias("test"), "failures"))
    out = reduce(DataFrame.unionByName, rows)
    return out.withColumn("passed", F.col("failures") == 0)


MODEL_COLUMN_TESTS_SQL = """
WITH m1 AS (SELECT VendorID AS id FROM yellow_trips), m2 AS (SELECT id FROM m1 WHERE id = 1)
SELECT model, test, failures, failures = 0 AS passed FROM (
  SELECT 'model_first' AS model, 'unique' AS test,
         (SELECT count(*) FROM (SELECT id FROM m1 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'model_first', 'not_null', (SELECT count(*) FROM m1 WHERE id IS NULL)
  UNION ALL SELECT 'model_second', 'unique',
         (SELECT count(*) FROM (SELECT id FROM m2 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'model_second', 'not_null', (SELECT count(*) FROM m2 WHERE id IS NULL))
"""


def dq_unique_values(spark: SparkSession, data_dir: str, table: str = "taxi_zones", column: str = "Zone") -> DataFrame:
    """Values of ``table.column`` that occur more than once (exact text); no rows means pass."""
    df = tables.read_table(spark, data_dir, table)
    return repeated_values(df, column).select(F.col("value").cast("string").alias("value"), "occurrences")


DQ_UNIQUE_VALUES_SQL = """
SELECT Zone AS value, count(*) AS occurrences FROM taxi_zones WHERE Zone IS NOT NULL
GROUP BY Zone HAVING count(*) > 1
"""


def dq_not_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null test over every column of the yellow trip table."""
    return null_counts(tables.yellow(spark, data_dir))


def _not_null_sql() -> str:
    from cabgrid import schemas

    names = [f.name for f in schemas.trip_table_schema("yellow").fields]
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {n} IS NULL) = 0 AS passed FROM yellow_trips"
        for n in names
    )


DQ_NOT_NULL_COUNTS_SQL = _not_null_sql()
