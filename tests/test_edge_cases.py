"""Hand-made rows for the null, text and parsing traps the generated tables do not all cover."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cabgrid import schemas
from cabgrid.functions.columns import base_id, parquet_path, zone_label
from cabgrid.operators.dimension import orphans, with_zone_labels
from cabgrid.operators.quality import null_counts, repeated_values
from cabgrid.plans.layout import with_null_tokens
from cabgrid.sources import landed_csv, launch_docs

ZONES = [(1, "EWR", "Newark Airport", "EWR"), (2, None, "Jamaica Bay", "Boro Zone"), (3, "Queens", "Corona", "Boro Zone"),
         (4, "Queens", "Corona", "Boro Zone"), (5, "Unknown", "NA", "N/A")]


def zones(spark):
    return spark.createDataFrame(ZONES, schemas.ZONES_SCHEMA)


def test_base_id_examples(spark):
    bases = ["B00987", "B02060", "B00003", "B05000", None, "X", "B", "B0O987", " B00987", "b00987", ""]
    df = spark.createDataFrame([(b,) for b in bases], "b string")
    got = {r.b: r.code for r in df.select("b", base_id("b").alias("code")).collect()}
    assert got["B00987"] == "s/3db" and got["B02060"] == "e/80c"
    assert got["B00003"] == "a/003" and got["B05000"] == "e/1388"
    assert got[None] is None and got["X"] is None and got["B"] is None and got["B0O987"] is None
    assert got[" B00987"] is None and got["b00987"] == "s/3db" and got[""] is None


def test_labels_skip_null_parts_and_join_on_id_only(spark):
    trips = spark.createDataFrame([(1, 2), (3, 4), (None, 1), (999, 1), (4, 3)], "PU int, DO int")
    out = with_zone_labels(trips, zones(spark), "PU", "DO").collect()
    labels = sorted((r.pickup_loc, r.dropoff_loc) for r in out)
    assert labels == [("EWR / Newark Airport", " / Jamaica Bay"), ("Queens / Corona", "Queens / Corona"),
                      ("Queens / Corona", "Queens / Corona")]
    assert spark.range(1).select(zone_label(F.lit("a"), F.lit(None).cast("string")).alias("x")).first().x == "a / "


def test_orphans_ignore_null_ids(spark):
    trips = spark.createDataFrame([(None,), (999,), (0,), (1,), (999,)], "PU int")
    got = sorted(r.PU for r in orphans(trips, zones(spark), "PU").collect())
    assert got == [0, 999, 999]


def test_null_tokens_exact_text_only(spark):
    df = with_null_tokens(zones(spark), ["Borough", "Zone", "service_zone"]).orderBy("LocationID").collect()
    assert df[4].Zone is None and df[4].service_zone is None and df[4].Borough == "Unknown"
    assert df[1].Borough is None and df[0].Zone == "Newark Airport"


def test_quality_helpers(spark):
    ids = spark.createDataFrame([(1,), (1,), (None,), (2,)], "id int")
    assert [(r.value, r.occurrences) for r in repeated_values(ids, "id").collect()] == [(1, 2)]
    counts = {r.column_name: (r.null_rows, r.passed) for r in null_counts(ids).collect()}
    assert counts == {"id": (1, False)}


def _landed(spark, rows):
    return spark.createDataFrame(rows, schemas.TRIP_FILES_SCHEMA)


def test_line_rules(spark):
    # Made-up landed lines covering each parsing rule.
    t0, t1 = dt.datetime(2019, 2, 1), dt.datetime(2019, 3, 1)
    head = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"
    swapped = "pickup_datetime,dispatching_base_num,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"
    p = "raw/fhv/2019/01/fhv_tripdata_2019-01_000.csv"
    q = "raw/fhv/2019/01/fhv_tripdata_2019-01_001.csv.gz"
    rows = [
        (p, t0, 1, head), (p, t0, 2, "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,1,2,,B2"),
        (p, t1, 1, head + "\r"),
        (p, t1, 2, '"B00987",2019-01-31 23:59:59,2019-02-01 00:10:00,1.0,2,3,\r'),
        (p, t1, 3, "B1,2019-13-01 00:00:00,2019-01-01 00:10:00,1,2,,"),
        (p, t1, 4, "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,1.5,2,,"),
        (p, t1, 5, "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,1,2"),
        (p, t1, 6, "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,1,2,,,extra"),
        (p, t1, 7, ""), (p, t1, 8, "\r"),
        (p, t1, 9, "b00987 ,2019-02-30 00:00:00,2019-01-01 00:10:00,,,,"),
        (p, t1, 10, "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,1,2,,"),
        (p, t1, 11, "B1,2019-01-01 00:00:00,2019-01-01 00:10:00,1,2,,"),
        (p, t1, 12, '"",2019-01-01 00:00:00,"2019-01-01 00:10:00",1,2,,"a"b"'),
        (p, t1, 13, '"B2,2019-01-01 00:00:00,2019-01-01 00:10:00,1,2,,x"'),
        (q, t0, 1, swapped), (q, t0, 2, "2019-01-05 10:00:00,B7,2019-01-05 10:30:00,3,4,1,"),
    ]
    parsed = landed_csv.parse_service_lines(_landed(spark, rows), "fhv").orderBy("file_path", "line_no").collect()
    by = {(r.file_path, r.line_no): r for r in parsed}
    assert (p, 7) not in by and (p, 8) not in by and (p, 2) in by
    assert by[(p, 2)].reason is None and by[(p, 2)].dispatching_base_num == "B00987"
    assert by[(p, 2)].PULocationID == 1 and by[(p, 2)].Affiliated_base_number is None
    assert by[(p, 2)].pickup_datetime == dt.datetime(2019, 1, 31, 23, 59, 59)
    assert by[(p, 3)].reason == "bad_value" and by[(p, 4)].reason == "bad_value"
    assert by[(p, 5)].reason == "field_count" and by[(p, 6)].reason == "field_count"
    assert by[(p, 9)].reason == "bad_value"
    assert by[(p, 10)].reason is None and by[(p, 11)].reason is None
    assert by[(p, 12)].dispatching_base_num is None and by[(p, 12)].Affiliated_base_number == 'a"b'
    assert by[(p, 12)].dropoff_datetime == dt.datetime(2019, 1, 1, 0, 10)
    assert by[(p, 13)].dispatching_base_num == '"B2' and by[(p, 13)].Affiliated_base_number == 'x"'
    assert by[(q, 2)].reason is None and by[(q, 2)].dispatching_base_num == "B7"
    assert by[(q, 2)].pickup_datetime == dt.datetime(2019, 1, 5, 10, 0, 0)
    # The earliest version is chosen when asked (load-once jobs).
    first = landed_csv.parse_service_lines(_landed(spark, rows), "fhv", version="earliest")
    assert sorted((r.file_path, r.line_no) for r in first.collect()) == [(p, 2), (q, 2)]
    # The plain-Python statement of the quote rule agrees.
    from tests import brute_csv

    assert brute_csv.split('"",x,"a"b","c') == ["", "x", 'a"b', '"c']


def test_parquet_names(spark):
    paths = ["a/x.csv", "a/x.csv.gz", "a/x.CSV", "a/x.csv.bak", "a/csv.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = {r.p: r.o for r in df.select("p", parquet_path("p").alias("o")).collect()}
    assert got == {"a/x.csv": "a/x.parquet", "a/x.csv.gz": "a/x.parquet", "a/x.CSV": None, "a/x.csv.bak": None,
                   "a/csv.csv": "a/csv.parquet"}


def test_launch_documents(spark):
    # Made-up API documents: valid, cut off, not an object, without results, odd image values.
    good = {"count": 3, "results": [
        {"id": "1", "image": "https://host/img/a%20b.png?x=1#f"},
        {"id": "2", "image": None},
        {"id": "3"},
        {"id": "4", "image": "https://host/dir/"},
        {"id": "5", "image": "https://host/été.jpg"},
        {"id": "6", "image": 7},
    ]}
    bodies = [
        (1, json.dumps(good)), (2, json.dumps(good, ensure_ascii=False, indent=2)),
        (3, json.dumps(good)[:40]), (4, "[1, 2]"), (5, json.dumps({"count": 0, "next": None})),
        (6, json.dumps({"results": "none"})),
    ]
    docs = spark.createDataFrame(
        [(i, dt.datetime(2022, 1, 1), "https://api/launch", b) for i, b in bodies], schemas.LAUNCH_DOCS_SCHEMA
    )
    urls = sorted((r.fetch_id, r.position, r.file_name) for r in launch_docs.image_urls(docs).collect())
    assert urls == [(1, 0, "a%20b.png?x=1#f"), (1, 3, ""), (1, 4, "été.jpg"),
                    (2, 0, "a%20b.png?x=1#f"), (2, 3, ""), (2, 4, "été.jpg")]
    bad = {r.fetch_id: r.reason for r in launch_docs.quarantine(docs).collect()}
    assert bad == {3: "bad_json", 4: "bad_json", 5: "no_results", 6: "no_results"}
