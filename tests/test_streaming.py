"""Streaming file loads: each path taken once, re-landed versions merged, restarts without repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cabgrid.streaming import file_ingest, file_merge
from tests import brute_csv

COLUMNS = ["tpep_pickup_datetime", "PULocationID", "total_amount"]


def _waves(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/trip_files.parquet")
    cut = files.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    return [files.filter(F.col("landed_at") <= cut), files.filter(F.col("landed_at") > cut)]


def test_incremental_ingest_takes_each_path_once(spark, sf001, scratch):
    landing, target, ckpt = (os.path.join(scratch, d) for d in ("landing", "table", "ckpt"))
    for wave in _waves(spark, sf001):
        wave.write.mode("append").parquet(landing)
        file_ingest.run_available(spark, landing, target, ckpt, "yellow", COLUMNS)
    rows = file_ingest.loaded_rows(spark, target)
    before = rows.count()
    file_ingest.run_available(spark, landing, target, ckpt, "yellow", COLUMNS)
    assert file_ingest.loaded_rows(spark, target).count() == before
    accepted, _, _ = brute_csv.parse_service(sf001, "yellow", pick=min)
    want = sorted((r["file_path"], r["line_no"]) for r in accepted)
    got = sorted((r.file_path, r.line_no) for r in rows.collect())
    assert got == want


def test_merge_keeps_latest_version(spark, sf001, scratch):
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "table", "ckpt"))
    for wave in _waves(spark, sf001):
        wave.write.mode("append").parquet(landing)
        file_merge.run_available(spark, landing, table, ckpt, "yellow", COLUMNS)
    accepted, _, _ = brute_csv.parse_service(sf001, "yellow", pick=max)
    want = sorted((r["file_path"], r["line_no"]) for r in accepted)
    got = sorted((r.file_path, r.line_no) for r in file_merge.merged_rows(spark, table).collect())
    assert got == want
    # Merging the same versions again changes nothing.
    file_merge.merge_versions(spark, spark.read.parquet(landing), table, "yellow", COLUMNS)
    again = sorted((r.file_path, r.line_no) for r in file_merge.merged_rows(spark, table).collect())
    assert again == want
