"""Jobs over trips and refunds of landed files against plain statements of them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cabgrid.operators.quality import require_key
from cabgrid.plans import refunds, revenue_mart
from cabgrid.session import lake_path
from cabgrid.sources.deliveries import MONEY
from cabgrid.streaming import zone_hours
from tests import brute_csv


def month(row):
    return row["pickup"].strftime("%Y-%m")


def total(values):
    held = [v for v in values if v is not None]
    return round(sum(held), 2) if held else None


def near(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) < 0.006)


def same_rows(got, want):
    """Equal as sets of rows; money may differ by rounding."""
    got, want = (sorted(map(tuple, rows), key=lambda r: str([v for v in r if not isinstance(v, float)])) for rows in (got, want))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(near(a, b) if isinstance(b, float) else a == b for a, b in zip(g, w)), (g, w)


def stated_mart(data_dir):
    zones = {r["LocationID"]: f"{r['Borough']} / {r['Zone']}" for r in pq.read_table(f"{data_dir}/taxi_zones.parquet").to_pylist()}
    trips = {tuple(sorted((k, v) for k, v in r.items() if k not in ("file_path", "line_no"))): r for r in brute_csv.latest(brute_csv.delivered(data_dir))}
    groups = defaultdict(list)
    for r in trips.values():
        if r["PULocationID"] in zones and r["pickup"]:
            groups[r["service"], month(r), r["PULocationID"]].append(r)
    out = []
    for key, rows in groups.items():
        rides = [r["trip_distance"] for r in rows if r["total_amount"] is None or r["total_amount"] >= 0]
        far = [d for d in rides if d is not None]
        money = [total(r[c] for r in rows) for c in ("fare_amount", "tip_amount", "total_amount")]
        out.append((*key, zones[key[2]], len(rides), *money, sum(far) / len(far) if far else None))
    return out


def test_mart_follows_new_and_replaced_files(spark, sf001, scratch):
    """Half of the versions land first; then the rest, with new versions of files that are already loaded. A zone is missing."""
    files = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("trip_files", "refund_files")}
    spark.read.parquet(f"{sf001}/taxi_zones.parquet").where("LocationID != 132").write.parquet(f"{scratch}/taxi_zones.parquet")
    for until in ("2019-10-01", "2099-01-01"):
        for name, rows in files.items():
            rows.where(f"landed_at < '{until}'").write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        same_rows(revenue_mart.zone_revenue_mart(spark, scratch).collect(), stated_mart(scratch))
    root = lake_path(spark, scratch, "revenue_mart")
    loads = spark.read.parquet(f"{root}/versions").groupBy("load_id").count().count()
    again = revenue_mart.zone_revenue_mart(spark, scratch).count()
    assert again == len(stated_mart(scratch)) and loads == 2 == spark.read.parquet(f"{root}/versions").groupBy("load_id").count().count()
    lines = revenue_mart.load_new_versions(spark, files["trip_files"], root)
    assert {r.reason for r in revenue_mart.rejected_lines(lines).collect()} == {"bad_value", "field_count"}
    aside = spark.read.parquet(f"{root}/trips").where("set_aside != 'no'")
    assert {(r.PULocationID, r.set_aside) for r in aside.collect()} >= {(132, "no known pickup zone")}
    assert aside.where("PULocationID BETWEEN 1 AND 265 AND PULocationID != 132 AND pickup_datetime IS NOT NULL").count() == 0


def test_a_broken_key_is_reported(spark):
    require_key(spark.createDataFrame([(1, 2), (1, 3)], "a int, b int"), ["a", "b"])
    for rows in ([(1, 2), (1, 2)], [(1, None)]):
        with pytest.raises(ValueError, match="key a, b"):
            require_key(spark.createDataFrame(rows, "a int, b int"), ["a", "b"])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_refunds_take_equal_trips_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows, trips, want = brute_csv.latest(brute_csv.delivered(data_dir)), defaultdict(list), []

    def key(row, sign):
        return tuple(sorted((k, v * sign if k in MONEY and v is not None else v) for k, v in row.items() if k not in ("file_path", "line_no")))

    order = sorted(rows, key=lambda r: (r["file_path"], r["line_no"]))
    for r in order:
        if (r["total_amount"] or 0) > 0:
            trips[key(r, 1)].append((r["file_path"], r["line_no"]))
    for r in order:
        if (r["total_amount"] or 0) < 0:
            left = trips[key(r, -1)]
            want.append((r["service"], r["file_path"], r["line_no"], r["total_amount"], *(left.pop(0) if left else (None, None))))
    got = refunds.refund_matches(spark, data_dir)
    same_rows(got.collect(), want)
    assert any(w[-1] for w in want)


def test_restatements_are_the_figures_at_every_landing(spark, sf001):
    versions, last, want = brute_csv.delivered(sf001), {}, []
    for moment in sorted({landed for _, landed in versions}):
        known = defaultdict(list)
        for r in brute_csv.latest(versions, moment):
            if r["pickup"]:
                known[r["service"], month(r)].append(r["total_amount"])
        for key in {*known, *last}:
            now, before = (len(known[key]), total(known[key]) or 0.0), last.get(key, (0, 0.0))
            if now != before:
                want.append((*key, moment, *now, now[0] - before[0], round(now[1] - before[1], 2)))
            last[key] = now
    same_rows(refunds.revenue_restatements(spark, sf001).collect(), want)


def test_zone_hours_are_right_after_every_wave(spark, sf001, scratch):
    """Versions land in a drawn order, older ones after newer ones too, and some of them twice."""
    versions = {k: v for k, v in brute_csv.delivered(sf001).items() if "refunds" not in k[0]}
    files = spark.read.parquet(f"{sf001}/trip_files.parquet").where("file_path NOT LIKE 'raw/fhv/%'")
    order = sorted(versions, key=str)
    random.Random(1).shuffle(order)
    landed = {}
    for wave in (order[: len(order) // 2], order[len(order) // 2 :], order[:9]):
        wanted = spark.createDataFrame(wave, "file_path string, landed_at timestamp_ntz")
        files.join(wanted, ["file_path", "landed_at"]).select(files.columns).write.mode("append").parquet(f"{scratch}/landing")
        zone_hours.run_available(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint")
        landed |= {k: versions[k] for k in wave}
        groups = defaultdict(list)
        for r in brute_csv.latest(landed):
            if r["pickup"]:
                groups[r["service"], r["PULocationID"], r["pickup"].replace(minute=0, second=0)].append(r["total_amount"])
        same_rows(zone_hours.zone_hours(spark, f"{scratch}/table").collect(), [(*k, len(v), total(v)) for k, v in groups.items()])


def test_a_batch_that_runs_twice_counts_once(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/trip_files.parquet")
    early = files.where("landed_at < '2019-10-01'")
    for batch_id, batch in enumerate([early, files, files]):
        for _ in range(2):
            zone_hours.merge_batch(spark, batch, batch_id, f"{scratch}/table")
    versions = {k: v for k, v in brute_csv.delivered(sf001).items() if "refunds" not in k[0]}
    counted = Counter(r["service"] for r in brute_csv.latest(versions) if r["pickup"])
    got = zone_hours.zone_hours(spark, f"{scratch}/table").groupBy("service").sum("trips").collect()
    assert dict(map(tuple, got)) == counted
