"""Jobs over landed files where a service has none, and texts with stray line ends."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabgrid import schemas
from cabgrid.functions.columns import base_id
from cabgrid.plans import ingestion, month_tables, raw_files
from cabgrid.sources import landed_csv

JOBS = [
    ingestion.ingest_yellow_csv,
    ingestion.ingest_green_csv,
    ingestion.ingest_fhv_csv,
    ingestion.monthly_backfill,
    ingestion.backfill_with_refunds,
    ingestion.rejected_trip_lines,
    ingestion.ingest_audit,
    month_tables.monthly_trip_tables,
    month_tables.month_table_fares,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_files_give_no_rows(spark, scratch, job):
    for name in ("trip_files", "refund_files"):
        spark.createDataFrame([], schemas.TRIP_FILES_SCHEMA).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).count() == 0


def test_line_ends_are_not_overlooked(spark):
    """Made-up lines: one trailing carriage return goes, a second one or another line end is part of the last field."""
    path, landed = "raw/fhv/2019/01/a.csv", dt.datetime(2019, 2, 1)
    head = "Affiliated_base_number,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,dispatching_base_num,SR_Flag"
    line = "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,1,2,,"
    ends = {2: "1\r", 3: "1\r\r", 4: "1\u2028", 5: "1\n", 6: "1.0", 7: "2.5\u2028"}
    rows = [(path, landed, 1, head + "\r"), *((path, landed, i, line + e) for i, e in ends.items())]
    files = spark.createDataFrame(rows, schemas.TRIP_FILES_SCHEMA)
    want = {2: None, 3: "bad_value", 4: "bad_value", 5: "bad_value", 6: None, 7: "bad_value"}
    assert {r.line_no: r.reason for r in landed_csv.parse_service_lines(files, "fhv").collect()} == want
    assert {r.line_no: r.reason for r in landed_csv.checked_lines(files).collect()} == want
    bases = spark.createDataFrame([("B00987\n",), ("B00987",)], "b string")
    assert {r.b: r.code for r in bases.select("b", base_id("b").alias("code")).collect()} == {"B00987\n": None, "B00987": "s/3db"}


def test_headers_lose_one_carriage_return(spark, scratch):
    rows = [(f"raw/fhv/2019/01/{i}.csv", dt.datetime(2019, 2, 1), 1, ",".join(schemas.FHV_FILE_HEADER) + end) for i, end in enumerate(["", "\r", "\r\r"])]
    spark.createDataFrame(rows, schemas.TRIP_FILES_SCHEMA).write.parquet(f"{scratch}/trip_files.parquet")
    assert [r.file_path[-5] for r in raw_files.csv_header_check(spark, scratch).collect()] == ["2"]


def test_backfill_with_refunds_matches_the_parsed_lines(spark, sf001):
    """Both deliveries count, within the span of each service only."""
    files = spark.read.parquet(f"{sf001}/trip_files.parquet").unionByName(spark.read.parquet(f"{sf001}/refund_files.parquet"))
    want = []
    for service, (start, end) in ingestion.REFUND_SPANS.items():
        parsed = landed_csv.accepted_rows(landed_csv.parse_service_lines(files, service), service)
        month = F.concat_ws("-", landed_csv.path_year(), F.lpad(landed_csv.path_month().cast("string"), 2, "0"))
        want += [(service, r.file_path, r.line_no) for r in parsed.where(month.between(start, end)).collect()]
    for _ in range(2):
        got = ingestion.backfill_with_refunds(spark, sf001)
        assert sorted((r.service, r.file_path, r.line_no) for r in got.collect()) == sorted(want)
    assert {s for s, *_ in want} == {"green", "fhv"} and any("refunds" in p for _, p, _ in want)
