"""Jobs that keep tables follow their input: run, change the input, run again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabgrid.plans import ingestion, layout, month_tables
from cabgrid.sources import launch_docs

HEADERS = {
    "yellow": "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge",
    "fhv": "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number",
}
LINES = {
    "yellow": "1,2019-03-01 10:00:00,2019-03-01 10:10:00,1,2.5,1,N,132,236,1,10.0,0.5,0.5,2.0,0.0,0.3,13.3,2.5",
    "fhv": "B00987,2019-03-01 10:00:00,2019-03-01 10:10:00,1,2,,B00987",
}


def write_files(spark, folder, versions):
    """trip_files of (service, number, day landed, data lines), all of March 2019."""
    rows = []
    for service, number, day, count in versions:
        path = f"raw/{service}/2019/03/{service}_tripdata_2019-03_{number}.csv"
        lines = [HEADERS[service], *[LINES[service]] * count]
        rows += [(path, dt.datetime(2019, 4, day), i, line) for i, line in enumerate(lines, 1)]
    schema = "file_path string, landed_at timestamp_ntz, line_no long, line string"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/trip_files.parquet")


@pytest.mark.parametrize("service", ["yellow", "fhv"])
def test_header_only_version_leaves_no_old_rows(spark, scratch, service):
    job = {"yellow": ingestion.ingest_yellow_csv, "fhv": ingestion.ingest_fhv_csv}[service]
    write_files(spark, scratch, [(service, 1, 1, 2)])
    assert job(spark, scratch).count() == 2
    assert ingestion.monthly_backfill(spark, scratch, service, "2019-01", "2019-12").count() == 2
    write_files(spark, scratch, [(service, 1, 1, 2), (service, 1, 2, 0)])
    assert job(spark, scratch).count() == 0
    assert ingestion.monthly_backfill(spark, scratch, service, "2019-01", "2019-12").count() == 0


def test_month_tables_show_a_second_load_and_hide_an_unfinished_one(spark, scratch):
    write_files(spark, scratch, [("yellow", 1, 1, 2)])
    assert month_tables.monthly_trip_tables(spark, scratch).count() == 2
    name = next(t.name for t in spark.catalog.listTables("cabgrid") if t.name.startswith("yellow_taxi_2019_03_") and scratch_tag(scratch) in t.name)
    table = spark.table(f"cabgrid.{name}")
    assert table.count() == 2 and set(month_tables.COLUMNS) <= set(table.columns)
    write_files(spark, scratch, [("yellow", 1, 1, 2), ("yellow", 2, 2, 3)])
    fares = month_tables.month_table_fares(spark, scratch).collect()
    assert [tuple(r) for r in fares] == [("yellow_taxi_2019_03", 1, 5, 50.0, 10.0, 0.0, 66.5)]
    assert spark.table(f"cabgrid.{name}").count() == 5
    folder = spark.sql(f"DESCRIBE FORMATTED cabgrid.{name}").where("col_name = 'Location'").first().data_type
    spark.table(f"cabgrid.{name}").drop("load_id").write.parquet(f"{folder}/load_id=unfinished")
    assert month_tables.monthly_trip_tables(spark, scratch).count() == 5
    assert spark.table(f"cabgrid.{name}").count() == 5


def scratch_tag(folder):
    from cabgrid.session import table_name

    return table_name(folder, "x").split(".x_")[1]


def test_partition_and_external_tables_follow_new_trips(spark, sf0001, scratch):
    trips = spark.read.parquet(f"{sf0001}/yellow_trips.parquet").where("source_file like '%2019-0%'").limit(50)
    trips.write.parquet(f"{scratch}/yellow_trips.parquet")
    for times in (1, 2):
        if times == 2:
            trips.write.mode("append").parquet(f"{scratch}/yellow_trips.parquet")
        rows = spark.read.parquet(f"{scratch}/yellow_trips.parquet").count()
        assert layout.external_trip_table(spark, scratch).count() == rows
        assert layout.partition_stats(spark, scratch).agg(F.sum("total_rows")).first()[0] == rows
        files = layout.partition_file_stats(spark, scratch).collect()
        assert sum(r.total_rows for r in files) == rows and all(1 <= r.files <= r.total_rows and r.bytes > 0 for r in files)


def test_backfill_reads_only_its_months(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/trip_files.parquet")
    plan = ingestion.service_files_in_span(files, "fhv", "2019-12", "2019-12")._jdf.queryExecution().toString()
    pushed = plan[plan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(file_path" in pushed and "LessThan(file_path" in pushed


def test_text_after_a_document_makes_it_invalid(spark):
    bodies = ['{"results":[]}', '{"results":[]} trailing', '{"results":[]}{"results":[]}', '{"results":[]},{"a":1}', '{"results":[]}]', "", "[]", None]
    docs = spark.createDataFrame([(i, dt.datetime(2022, 1, 1), b) for i, b in enumerate(bodies)], "fetch_id long, fetched_at timestamp, body string")
    assert {r.fetch_id for r in launch_docs.quarantine(docs).collect()} == {1, 2, 3, 4, 5, 6, 7}
