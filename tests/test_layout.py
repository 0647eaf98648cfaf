"""Layouts and plans: partition pruning, sorted files, fixed file counts, pushdown and broadcast."""

from __future__ import annotations

import glob
import io
import os
from contextlib import redirect_stdout

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabgrid.plans import fhv_queries, layout
from cabgrid.session import lake_path, table_name


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _local(path: str) -> str:
    return path.replace("file:", "")


def table_location(spark, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return _local(next(r.data_type for r in rows if r.col_name == "Location"))


def test_date_filter_prunes_partitions(spark, sf0001):
    name = layout.build_partitioned(spark, sf0001)
    table = spark.table(name)
    q = table.filter(layout.date_range(table, "tpep_pickup_datetime", "2019-06-01", "2019-06-30", "pickup_date"))
    text = plan_text(q.select("VendorID").distinct())
    assert "PartitionFilters: [isnotnull(pickup_date" in text
    folders = glob.glob(os.path.join(table_location(spark, name), "pickup_date=*"))
    assert any(f.endswith("pickup_date=2003-01-01") or "pickup_date=20" in f for f in folders)


def test_clustered_files_sorted_by_vendor(spark, sf0001):
    name = layout.build_partitioned(spark, sf0001, clustered=True)
    files = glob.glob(os.path.join(table_location(spark, name), "pickup_date=*", "*.parquet"))
    assert files
    for f in files:
        vendors = pq.ParquetFile(f).read(columns=["VendorID"]).column(0).to_pylist()
        keyed = [(v is not None, v or 0) for v in vendors]
        assert keyed == sorted(keyed), f


def test_flag_partitions_and_roundtrip(spark, sf0001):
    df = layout.fhv_flag_partitioned_clustered(spark, sf0001)
    name = table_name(sf0001, "fhv_trips_by_flag")
    folders = {os.path.basename(p) for p in glob.glob(os.path.join(table_location(spark, name), "SR_Flag=*"))}
    assert "SR_Flag=__HIVE_DEFAULT_PARTITION__" in folders
    for f in glob.glob(os.path.join(table_location(spark, name), "SR_Flag=*", "*.parquet")):
        bases = pq.ParquetFile(f).read(columns=["dispatching_base_num"]).column(0).to_pylist()
        keyed = [(b is not None, b or "") for b in bases]
        assert keyed == sorted(keyed)
    src = fhv_queries.tables.fhv(spark, sf0001)
    base = src.filter(F.col("dispatching_base_num").isNotNull()).first().dispatching_base_num
    pred = (F.col("SR_Flag").isNull()) & (F.col("dispatching_base_num") == base)
    assert sorted(map(tuple, df.filter(pred).collect())) == sorted(map(tuple, src.filter(pred).collect()))


def test_parquet_rewrite_file_count_and_guard(spark, sf0001, scratch):
    layout.fhvhv_parquet_rewrite(spark, sf0001)
    folder = _local(lake_path(spark, sf0001, "fhvhv_rewrite"))
    assert len(glob.glob(os.path.join(folder, "*.parquet"))) == 24
    df = spark.range(10)
    target = os.path.join(scratch, "out")
    layout.rewrite_parquet(df, target, files=3)
    with pytest.raises(Exception):
        layout.rewrite_parquet(df, target, files=3)
    layout.rewrite_parquet(df, target, files=3, overwrite=True)
    assert len(glob.glob(os.path.join(target, "*.parquet"))) == 3


def test_external_table_over_files(spark, sf0001):
    df = layout.external_trip_table(spark, sf0001)
    name = table_name(sf0001, "yellow_monthly_files")
    kind = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert kind["Type"] == "EXTERNAL"
    assert "PartitionFilters" in plan_text(df)
    assert df.count() == layout.tables.yellow(spark, sf0001).filter(
        F.col("source_file").rlike("^yellow_tripdata_20(19|20)-")
    ).count()


def test_scan_cost_direction(spark, sf001):
    # At the smallest scale a day folder holds a few rows and its file is mostly footer, so the
    # partitioned layout only reads fewer bytes once the data has some volume.
    rows = {(r.layout, r.query): r for r in layout.scan_cost_report(spark, sf001).collect()}
    june = "distinct_vendor_2019_06"
    assert rows[("partitioned", june)].bytes_scanned < rows[("plain", june)].bytes_scanned
    assert rows[("partitioned", june)].files_scanned < rows[("partitioned", june)].table_files
    assert rows[("plain", june)].files_scanned == rows[("plain", june)].table_files


def test_sql_text_plans(spark, sf0001):
    from cabgrid.plans import sql_text

    joined = plan_text(sql_text.zone_join_implicit(spark, sf0001))
    assert "BroadcastHashJoin" in joined and "Cartesian" not in joined and "BroadcastNestedLoopJoin" not in joined
    anti = plan_text(sql_text.orphan_pickups_not_in(spark, sf0001))
    assert "LeftAnti" in anti and "BroadcastHashJoin" in anti
