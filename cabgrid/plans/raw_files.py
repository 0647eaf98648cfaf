"""Checks and views over the landed CSV lines before (or instead of) typing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabgrid import schemas
from cabgrid.functions.columns import is_csv_path, parquet_path
from cabgrid.operators.dimension import checked_broadcast
from cabgrid.sources import landed_csv, tables

FHV_TEXT_COLUMNS = [name for name, _ in schemas.FHV_COLUMNS]


def raw_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines per landed file version, header and empty lines included."""
    return (
        tables.trip_files(spark, data_dir)
        .groupBy("file_path", "landed_at")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


RAW_LINE_COUNT_SQL = "SELECT file_path, landed_at, count(*) AS lines FROM trip_files GROUP BY 1, 2"


def csv_head_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Header plus the first ``n`` data lines of each file's current version (by line number)."""
    files = tables.trip_files(spark, data_dir)
    current = landed_csv.file_headers(files).select("file_path", "landed_at")
    head = files.filter(F.col("line_no").between(1, n + 1))
    current = checked_broadcast(current, landed_csv.HEADER_BROADCAST_ROWS)
    return head.join(current, ["file_path", "landed_at"], "left_semi").select("file_path", "line_no", "line")


CSV_HEAD_SAMPLE_SQL = """
SELECT f.file_path, f.line_no, f.line FROM trip_files f
JOIN (SELECT file_path, max(landed_at) AS landed_at FROM trip_files WHERE line_no = 1 GROUP BY 1) c
  ON f.file_path = c.file_path AND f.landed_at = c.landed_at
WHERE f.line_no BETWEEN 1 AND 101
"""


def raw_to_parquet_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parquet name for each landed CSV path; null (refused) for anything that is not CSV."""
    paths = tables.trip_files(spark, data_dir).select("file_path").distinct()
    return paths.select("file_path", is_csv_path("file_path").alias("is_csv"), parquet_path("file_path").alias("parquet_path"))


RAW_TO_PARQUET_PATHS_SQL = r"""
SELECT file_path, (suffix(file_path, '.csv') OR suffix(file_path, '.csv.gz')) AS is_csv,
       CASE WHEN suffix(file_path, '.csv') OR suffix(file_path, '.csv.gz')
            THEN regexp_replace(file_path, '\.csv(\.gz)?$', '.parquet') END AS parquet_path
FROM (SELECT DISTINCT file_path FROM trip_files)
"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current files whose header differs (case ignored) from the service's standard column order."""
    heads = landed_csv.file_headers(tables.trip_files(spark, data_dir))
    service = landed_csv.service_of("file_path")
    standard = F.coalesce(
        *[
            F.when(service == s, F.array(*[F.lit(c.lower()) for c in cols]))
            for s, cols in schemas.STANDARD_HEADERS.items()
        ]
    )
    return heads.filter(standard.isNull() | (F.col("header_lower") != standard)).select(
        "file_path", service.alias("service"), landed_csv.clean_line("header").alias("header")
    )


def infer_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type per header column of each current file: the first of int, double, timestamp,
    string that accepts every non-empty value (lines with the header's field count only)."""
    files = tables.trip_files(spark, data_dir)
    heads = landed_csv.file_headers(files)
    lines = landed_csv.data_lines(files, heads).filter(F.col("n_fields") == F.col("n_header"))
    cells = lines.select("file_path", F.posexplode("fields").alias("pos0", "value")).filter(F.col("value") != "")
    # Most specific kind of each cell: 0 int, 1 double, 2 timestamp, 3 other. Int texts are also
    # decimals and timestamps are neither, so a column is int when every code is 0, double when
    # every code is at most 1, timestamp when every code is 2.
    value = F.col("value")
    code = (
        F.when(value.rlike(landed_csv.PLAIN_INT_TEXT), 0)
        .when(value.rlike(landed_csv.DOUBLE_TEXT), 1)
        .when(landed_csv.strict_timestamp(value).isNotNull(), 2)
        .otherwise(3)
    )
    kinds = cells.groupBy("file_path", "pos0").agg(F.min(code).alias("lo"), F.max(code).alias("hi"))
    columns = heads.select("file_path", F.posexplode("header_fields").alias("pos0", "column_name"))
    report = columns.join(kinds, ["file_path", "pos0"], "left")
    inferred = (
        F.when(F.col("hi") == 0, "int")
        .when(F.col("hi") <= 1, "double")
        .when((F.col("lo") == 2) & (F.col("hi") == 2), "timestamp")
        .otherwise("string")
    )
    return report.select(
        "file_path", (F.col("pos0") + 1).cast("int").alias("position"), "column_name", inferred.alias("inferred_type")
    )


def trip_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire lines with every field as text, columns matched to the header by name."""
    return landed_csv.text_fields(tables.trip_files(spark, data_dir), "fhv", FHV_TEXT_COLUMNS)


def parse_time_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each named text column by its strict timestamp (null when unreadable; no row dropped)."""
    return df.withColumns({c: landed_csv.strict_timestamp(F.col(c)) for c in columns})


def parse_fhv_time_columns(
    spark: SparkSession, data_dir: str, time_columns: tuple[str, ...] = ("pickup_datetime", "dropoff_datetime")
) -> DataFrame:
    """For-hire text rows with their time columns parsed to timestamps."""
    parsed = parse_time_columns(trip_csv_strings(spark, data_dir), list(time_columns))
    return parsed.select(
        "file_path", "line_no", "dispatching_base_num", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"
    )


def backfill_calendar(spark: SparkSession, data_dir: str, start: str = "2019-01", end: str = "2020-12") -> DataFrame:
    """Monthly runs a backfill over the span schedules, with the yellow file versions landed per month."""
    files = tables.trip_files(spark, data_dir).filter(F.col("file_path").startswith("raw/yellow/"))
    landed = (
        files.select(
            "file_path",
            "landed_at",
            F.format_string("%04d-%02d", landed_csv.path_year("file_path"), landed_csv.path_month("file_path")).alias("period"),
        )
        .distinct()
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("files_landed"))
    )
    months = spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(start + "-01")), F.to_date(F.lit(end + "-01")), F.expr("INTERVAL 1 MONTH"))
        ).alias("first_day")
    )
    calendar = months.select(
        F.date_format("first_day", "yyyy-MM").alias("period"),
        F.col("first_day").cast("timestamp_ntz").alias("period_start"),
        F.concat(F.lit("yellow_tripdata_"), F.date_format("first_day", "yyyy-MM"), F.lit(".csv")).alias("file_name"),
    )
    return calendar.join(landed, "period", "left").select(
        "period", "period_start", "file_name", F.coalesce("files_landed", F.lit(0)).alias("files_landed")
    )


BACKFILL_CALENDAR_SQL = """
SELECT strftime(m, '%Y-%m') AS period, CAST(m AS TIMESTAMP) AS period_start,
       'yellow_tripdata_' || strftime(m, '%Y-%m') || '.csv' AS file_name,
       coalesce(l.n, 0) AS files_landed
FROM unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-12-01', INTERVAL 1 MONTH)) AS g(m)
LEFT JOIN (SELECT split_part(file_path, '/', 3) || '-' || split_part(file_path, '/', 4) AS period, count(*) AS n
           FROM (SELECT DISTINCT file_path, landed_at FROM trip_files WHERE starts_with(file_path, 'raw/yellow/'))
           GROUP BY 1) l ON l.period = strftime(m, '%Y-%m')
"""


def relanded_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that a re-landed file has more or less often than the version before it, trip and refund files alike.

    A trailing carriage return and empty lines don't count. Each version's line counts are added to it and
    taken off the next one, so versions are compared without joining their lines.
    """
    files = tables.trip_files(spark, data_dir).unionByName(tables.read_table(spark, data_dir, "refund_files"))
    order = Window.partitionBy("file_path").orderBy("landed_at")
    versions = files.select("file_path", "landed_at").distinct()
    versions = versions.withColumn("previous", F.lag("landed_at").over(order)).withColumn("next", F.lead("landed_at").over(order))
    versions = checked_broadcast(versions.where("previous IS NOT NULL OR next IS NOT NULL"), landed_csv.HEADER_BROADCAST_ROWS)
    lines = files.select("file_path", "landed_at", F.regexp_replace("line", r"\r\z", "").alias("line")).where("line != ''")
    counts = lines.join(versions, ["file_path", "landed_at"]).groupBy("file_path", "landed_at", "previous", "next", "line").count()
    own = F.struct("landed_at", F.col("previous").alias("previous_landed_at"), F.col("count").alias("more"))
    later = F.struct(F.col("next").alias("landed_at"), F.col("landed_at").alias("previous_landed_at"), (-F.col("count")).alias("more"))
    compared = counts.select("file_path", "line", F.inline(F.array(own, later))).where("landed_at IS NOT NULL AND previous_landed_at IS NOT NULL")
    changes = compared.groupBy("file_path", "landed_at", "line", "previous_landed_at").agg(F.sum("more").alias("more")).where("more != 0")
    change = F.when(F.col("more") > 0, "added").otherwise("removed")
    return changes.select("file_path", "landed_at", "line", "previous_landed_at", change.alias("change"), F.abs("more").alias("copies"))


RELANDED_FILE_CHANGES_SQL = r"""
WITH files AS (SELECT file_path, landed_at, line FROM trip_files UNION ALL SELECT file_path, landed_at, line FROM refund_files),
versions AS (SELECT file_path, landed_at, lag(landed_at) OVER (PARTITION BY file_path ORDER BY landed_at) AS previous
             FROM (SELECT DISTINCT file_path, landed_at FROM files)),
counts AS (SELECT file_path, landed_at, regexp_replace(line, '\r$', '') AS line, count(*) AS n FROM files GROUP BY ALL HAVING regexp_replace(line, '\r$', '') != ''),
newer AS (SELECT c.file_path, v.landed_at, v.previous, c.line, c.n FROM counts c JOIN versions v USING (file_path, landed_at) WHERE v.previous IS NOT NULL),
older AS (SELECT c.file_path, v.landed_at, v.previous, c.line, c.n FROM counts c JOIN versions v ON c.file_path = v.file_path AND c.landed_at = v.previous)
SELECT file_path, landed_at, line, previous AS previous_landed_at,
       CASE WHEN coalesce(a.n, 0) > coalesce(b.n, 0) THEN 'added' ELSE 'removed' END AS change, abs(coalesce(a.n, 0) - coalesce(b.n, 0)) AS copies
FROM newer a FULL JOIN older b USING (file_path, landed_at, previous, line) WHERE coalesce(a.n, 0) != coalesce(b.n, 0)
"""
