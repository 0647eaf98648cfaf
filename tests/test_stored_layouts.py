"""Sketches of bases against exact counts, and files laid out by zone and time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabgrid.plans import active_bases, layout
from cabgrid.sinks.curve import interleaved, save_along_curve
from cabgrid.sources import tables
from tests.conftest import duck_over

EXACT_BASES = """
WITH t AS (
  SELECT 'fhv' AS service, date_trunc('month', pickup_datetime) AS m, dispatching_base_num AS b FROM fhv_trips
  UNION ALL SELECT 'fhvhv', date_trunc('month', pickup_datetime), dispatching_base_num FROM fhvhv_trips),
months AS (SELECT DISTINCT service, m FROM t WHERE m IS NOT NULL)
SELECT a.service, strftime(a.m, '%Y-%m') AS month, count(DISTINCT b) FILTER (t.m = a.m) AS bases,
       count(DISTINCT b) FILTER (t.m > a.m - INTERVAL 3 MONTH) AS three, count(DISTINCT b) AS twelve
FROM months a JOIN t ON t.service = a.service AND t.m <= a.m AND t.m > a.m - INTERVAL 12 MONTH GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_spans_are_within_5_percent_of_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {tuple(r[:2]): tuple(r[2:]) for r in active_bases.active_bases(spark, data_dir).collect()}
    want = {r[:2]: r[2:] for r in duck_over(data_dir).execute(EXACT_BASES).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= 0.05 * w for key in want for g, w in zip(got[key], want[key]))


def test_any_span_needs_the_sketches_alone(spark):
    rows = [("a", f"2020-{m:02}-03", f"B{n}") for m in range(1, 7) for n in range(m, m + 10)] + [("a", "2020-02-01", None), ("a", None, "B99")]
    trips = spark.createDataFrame(rows, "service string, at string, dispatching_base_num string").withColumn("pickup_datetime", F.col("at").cast("timestamp_ntz"))
    sketches = active_bases.monthly_sketches(trips)
    for first, last, bases in ((1, 1, 10), (2, 4, 12), (1, 6, 15)):
        found = active_bases.bases_between(sketches, f"2020-{first:02}-01", f"2020-{last:02}-01").collect()
        assert [tuple(r) for r in found] == [("a", bases)]


def test_bits_are_taken_in_turn(spark):
    got = spark.range(64).select((F.col("id") % 8).alias("a"), F.floor(F.col("id") / 8).alias("b")).select("a", "b", interleaved([F.col("a"), F.col("b")], 3).alias("place"))
    for a, b, place in got.collect():
        assert place == sum((a >> i & 1) << 2 * i | (b >> i & 1) << 2 * i + 1 for i in range(3))


def test_both_filters_skip_files(spark, sf001):
    report = {(r["layout"], r["filter"]): r for r in layout.zone_time_files(spark, sf001).collect()}
    for name in ("zone", "time"):
        day, both = report["day", name], report["zone_and_time", name]
        assert both["rows"] == day["rows"] > 0
        assert both["files_read"] < day["files_read"] and both["files_read"] <= both["files"] / 2


def test_rows_stay_the_same(spark, odd_dir):
    trips = tables.yellow(spark, odd_dir)
    for rows, name in ((trips, "some"), (trips.limit(0), "none")):
        table = save_along_curve(spark, rows, f"default.curve_test_{name}", ["PULocationID", "tpep_pickup_datetime"], fewest=4)
        assert table.schema.names == rows.schema.names
        assert sorted(map(str, table.collect())) == sorted(map(str, rows.collect()))
