"""Spark CSV reading of trip files: strings, enforced headers, strict types, gzip and globs."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from cabgrid.sources import csv_files

HEADER = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"
SWAPPED = "pickup_datetime,dispatching_base_num,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"
# Made-up for-hire lines: a clean one, an int written as 1.0, a month 13 time, empty fields.
LINES = [
    "B00987,2019-01-01 00:10:00,2019-01-01 00:30:00,1.0,2,,B02510",
    "B02060,2019-13-01 00:00:00,2019-01-01 00:30:00,3,4,1,",
    "b00987 ,2019-01-31 23:59:59,2019-02-01 00:05:00,,,,",
]


def _write(folder, name, header, lines, compress=False):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    text = "\n".join([header, *lines]) + "\n"
    if compress:
        with gzip.open(path, "wt") as fh:
            fh.write(text)
    else:
        with open(path, "w") as fh:
            fh.write(text)
    return path


def test_strings_typed_and_gzip(spark, scratch):
    folder = os.path.join(scratch, "fhv", "2019", "01")
    _write(folder, "fhv_tripdata_2019-01_000.csv", HEADER, LINES)
    _write(folder, "fhv_tripdata_2019-01_001.csv.gz", HEADER, LINES[:1], compress=True)
    strings = csv_files.read_csv_strings(spark, os.path.join(scratch, "fhv", "*", "*"))
    assert strings.count() == 4 and all(t == "string" for _, t in strings.dtypes)
    typed = {(r.source_file, r.dispatching_base_num): r for r in csv_files.read_csv_typed(spark, folder, "fhv").collect()}
    clean = typed[("fhv_tripdata_2019-01_000.csv", "B00987")]
    assert clean.PULocationID == 1 and clean.reason is None and clean.pickup_datetime == dt.datetime(2019, 1, 1, 0, 10)
    assert typed[("fhv_tripdata_2019-01_000.csv", "B02060")].reason == "bad_value"
    kept = typed[("fhv_tripdata_2019-01_000.csv", "b00987 ")]
    assert kept.reason is None and kept.PULocationID is None
    assert typed[("fhv_tripdata_2019-01_001.csv.gz", "B00987")].reason is None


def test_reordered_header_fails_loudly(spark, scratch):
    folder = os.path.join(scratch, "bad")
    _write(folder, "fhv_tripdata_2019-02_000.csv", SWAPPED, ["2019-02-01 00:00:00,B1,2019-02-01 00:10:00,1,2,,"])
    with pytest.raises(Exception):
        csv_files.read_csv_typed(spark, folder, "fhv").collect()


def test_inferred_schema_and_conversion(spark, scratch):
    folder = os.path.join(scratch, "inf")
    src = _write(folder, "fhv_tripdata_2019-03_000.csv", HEADER, [LINES[0], LINES[2]])
    rows, ddl = csv_files.infer_csv_schema(spark, folder)
    kinds = {r.column_name: r.data_type for r in rows.collect()}
    assert kinds["pickup_datetime"] == "timestamp" and kinds["DOlocationID"] == "int"
    assert "dispatching_base_num STRING" in ddl
    target = os.path.join(scratch, "pq")
    rejected = csv_files.convert_csv_to_parquet(spark, [src], target, "fhv", files=2)
    assert rejected.count() == 0 and spark.read.parquet(target).count() == 2
    with pytest.raises(ValueError):
        csv_files.convert_csv_to_parquet(spark, [src, os.path.join(folder, "notes.txt")], target, "fhv")
