"""Ingestion of landed CSV lines checked against the plain-Python statement of the rules."""

from __future__ import annotations

import pandas as pd
import pytest

from cabgrid import schemas
from cabgrid.plans import ingestion, month_tables, raw_files
from tests import brute_csv
from tests.frames import assert_same


def _expected(rows, service):
    names = [n for n, _ in schemas.SERVICE_COLUMNS[service]] + ["file_path", "line_no"]
    return pd.DataFrame([[r[n] for n in names] for r in rows], columns=names)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    "service,job",
    [("yellow", ingestion.ingest_yellow_csv), ("green", ingestion.ingest_green_csv), ("fhv", ingestion.ingest_fhv_csv)],
)
def test_ingest_matches_rules(spark, request, folder, service, job):
    data_dir = request.getfixturevalue(folder)
    accepted, _, _ = brute_csv.parse_service(data_dir, service)
    got = job(spark, data_dir).toPandas()
    assert_same(got, _expected(accepted, service))
    # A rerun replaces the output instead of appending to it.
    assert job(spark, data_dir).count() == len(accepted)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rejected_lines_and_audit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rejected, counts, accepted_n = [], {}, {}
    for service in ("yellow", "green", "fhv"):
        acc, rej, cnt = brute_csv.parse_service(data_dir, service)
        rejected += rej
        counts.update(cnt)
        for r in acc:
            accepted_n[r["file_path"]] = accepted_n.get(r["file_path"], 0) + 1
    got = raw_files_rejected = ingestion.rejected_trip_lines(spark, data_dir).toPandas()
    assert_same(got, pd.DataFrame(rejected, columns=["file_path", "line_no", "line", "reason"]))
    assert set(raw_files_rejected["reason"]) <= {"field_count", "bad_value"}
    audit = ingestion.ingest_audit(spark, data_dir).toPandas().set_index("file_path")
    assert set(audit.index) == set(counts)
    for path, n in counts.items():
        row = audit.loc[path]
        assert row["data_lines"] == n
        assert row["accepted"] == accepted_n.get(path, 0)
        assert row["accepted"] + row["rejected"] == row["data_lines"]
        assert row["service"] == path.split("/")[1]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_infer_schema_report(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = brute_csv.infer(data_dir)
    got = raw_files.infer_schema_report(spark, data_dir).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        assert want[(r.file_path, r.position)] == (r.column_name, r.inferred_type)


def test_header_check(spark, sf001):
    bad = {}
    for path, (_, lines) in brute_csv.file_lines(sf001).items():
        header_line = next(line for no, line in lines if no == 1)
        service = path.split("/")[1]
        names = [h.lower() for h in brute_csv.split(header_line)]
        if names != [c.lower() for c in schemas.STANDARD_HEADERS[service]]:
            bad[path] = (service, header_line.rstrip("\r"))
    got = raw_files.csv_header_check(spark, sf001).toPandas()
    assert {r.file_path: (r.service, r.header) for r in got.itertuples(index=False)} == bad


def test_trip_csv_strings_and_time_parsing(spark, odd_dir):
    cols = [n for n, _ in schemas.FHV_COLUMNS]
    expected = []
    for path, (_, lines) in brute_csv.file_lines(odd_dir).items():
        if not path.startswith("raw/fhv/"):
            continue
        header = [h.lower() for h in brute_csv.split(next(line for no, line in lines if no == 1))]
        for no, line in lines:
            if no == 1 or line.rstrip("\r") == "":
                continue
            fields = brute_csv.split(line)
            row = [path, no]
            for c in cols:
                i = header.index(c.lower()) if c.lower() in header else None
                v = fields[i] if i is not None and i < len(fields) else None
                row.append(None if v == "" else v)
            expected.append(row)
    want = pd.DataFrame(expected, columns=["file_path", "line_no", *cols])
    assert_same(raw_files.trip_csv_strings(spark, odd_dir).toPandas(), want)
    parsed = want[["file_path", "line_no", "dispatching_base_num", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"]].copy()
    for c in ("pickup_datetime", "dropoff_datetime"):
        parsed[c] = [brute_csv.to_ts(v) if v is not None else None for v in parsed[c]]
    assert_same(raw_files.parse_fhv_time_columns(spark, odd_dir).toPandas(), parsed)


def test_monthly_backfill_span_and_rerun(spark, sf001):
    accepted, _, _ = brute_csv.parse_service(sf001, "yellow")
    def month_of(p):
        parts = p.split("/")
        return int(parts[2]) * 12 + int(parts[3])
    lo, hi = 2019 * 12 + 6, 2020 * 12 + 12
    want = [r for r in accepted if lo <= month_of(r["file_path"]) <= hi]
    first = ingestion.monthly_backfill(spark, sf001).toPandas()
    again = ingestion.monthly_backfill(spark, sf001).toPandas()
    assert len(first) == len(want) == len(again)
    assert {(r["file_path"], r["line_no"]) for r in want} == set(zip(first.file_path, first.line_no))
    assert ((first.year * 12 + first.month).between(lo, hi)).all()


def test_fhv_monthly_backfill(spark, sf001):
    accepted, _, _ = brute_csv.parse_service(sf001, "fhv")
    want = [r for r in accepted if r["file_path"].split("/")[2] == "2019"]
    got = ingestion.fhv_monthly_backfill(spark, sf001).toPandas()
    assert_same(
        got.drop(columns=["year", "month"]),
        pd.DataFrame(
            [[r["file_path"], r["line_no"], *[r[n] for n, _ in schemas.FHV_COLUMNS]] for r in want],
            columns=["file_path", "line_no", *[n for n, _ in schemas.FHV_COLUMNS]],
        ),
    )


def test_monthly_trip_tables_load_once(spark, sf001):
    accepted, _, _ = brute_csv.parse_service(sf001, "yellow", pick=min)
    first = month_tables.monthly_trip_tables(spark, sf001).toPandas()
    again = month_tables.monthly_trip_tables(spark, sf001).toPandas()
    assert len(first) == len(accepted) == len(again)
    for r in first.head(50).itertuples(index=False):
        parts = r.file_path.split("/")
        assert r.table_name == f"yellow_taxi_{parts[2]}_{parts[3]}"


def _month_files(root: str, service: str) -> dict[str, float]:
    import glob
    import os

    base = root.replace("file:", "")
    return {
        p: os.path.getmtime(p)
        for p in glob.glob(os.path.join(base, f"service={service}", "year=*", "month=*", "*.parquet"))
    }


def test_backfill_touches_only_its_span(spark, sf001):
    root = ingestion.trips_root(spark, sf001)
    ingestion.ingest_yellow_csv(spark, sf001)
    before = _month_files(root, "yellow")
    ingestion.backfill(spark, ingestion.tables.trip_files(spark, sf001), "yellow", "2020-01", "2020-02", root)
    after = _month_files(root, "yellow")
    def inside(p):
        return "year=2020/month=1/" in p or "year=2020/month=2/" in p

    assert {p: t for p, t in before.items() if not inside(p)} == {p: t for p, t in after.items() if not inside(p)}
    assert not any(p in before for p in after if inside(p))


def test_month_run_replaces_only_that_month(spark, sf001):
    root = ingestion.trips_root(spark, sf001)
    ingestion.fhv_monthly_backfill(spark, sf001)
    before = _month_files(root, "fhv")
    files = ingestion.tables.trip_files(spark, sf001)
    ingestion.run_month(spark, files, "fhv", 2019, 3, root)
    after = _month_files(root, "fhv")
    def other(p):
        return "year=2019/month=3/" not in p

    assert {p: t for p, t in before.items() if other(p)} == {p: t for p, t in after.items() if other(p)}
    assert ingestion.fhv_monthly_backfill(spark, sf001).count() == len(brute_csv.parse_service(sf001, "fhv")[0])


def test_audit_appends_per_run(spark, sf001):
    from cabgrid.session import lake_path

    first = ingestion.ingest_audit(spark, sf001).count()
    total_before = spark.read.parquet(lake_path(spark, sf001, "audit")).count()
    assert ingestion.ingest_audit(spark, sf001).count() == first
    assert spark.read.parquet(lake_path(spark, sf001, "audit")).count() == total_before + first


def test_new_version_replaces_month_rows_and_quarantine(spark, scratch):
    import datetime as dt

    from cabgrid.sources import landed_csv

    # Made-up landed file: first version has one bad line, the second version is clean.
    path = "raw/fhv/2019/05/fhv_tripdata_2019-05_000.csv"
    head = ",".join(schemas.FHV_FILE_HEADER)
    v1 = [(path, dt.datetime(2019, 6, 2), 1, head),
          (path, dt.datetime(2019, 6, 2), 2, "B1,2019-05-01 00:00:00,2019-05-01 00:10:00,1,2,,"),
          (path, dt.datetime(2019, 6, 2), 3, "B1,2019-05-40 00:00:00,2019-05-01 00:10:00,1,2,,")]
    v2 = [(path, dt.datetime(2019, 9, 2), 1, head),
          (path, dt.datetime(2019, 9, 2), 2, "B2,2019-05-02 00:00:00,2019-05-02 00:10:00,3,4,,")]
    root = scratch + "/trips"
    first = spark.createDataFrame(v1, schemas.TRIP_FILES_SCHEMA)
    ingestion.ingest_service(spark, first, "fhv", root)
    assert ingestion.read_quarantine(spark, root, "fhv").count() == 1
    both = spark.createDataFrame(v1 + v2, schemas.TRIP_FILES_SCHEMA)
    ingestion.ingest_service(spark, both, "fhv", root)
    assert ingestion.read_quarantine(spark, root, "fhv").count() == 0
    rows = ingestion.read_trips_table(spark, root, "fhv").collect()
    assert [(r.dispatching_base_num, r.line_no) for r in rows] == [("B2", 2)]
    assert landed_csv.FIELD_COUNT == "field_count"
