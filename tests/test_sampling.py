"""Queries whose rows are not fixed: samples, quick looks and estimates, checked by their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabgrid.plans import fhv_queries, launches
from cabgrid.sources import tables


def test_approximate_bases_within_bound(spark, sf001):
    est = {r.month: r.bases for r in fhv_queries.fhv_distinct_base_count_approx(spark, sf001).collect()}
    exact = {
        r.month: r.bases
        for r in tables.fhv(spark, sf001)
        .groupBy(F.date_format("pickup_datetime", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("dispatching_base_num").alias("bases"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.15 * n


def test_image_count_consistent_with_urls(spark, sf001):
    urls = launches.launch_image_urls(spark, sf001).collect()
    row = launches.launch_image_count(spark, sf001).first()
    assert row.images == len({u.file_name for u in urls if u.file_name != ""})
    bad = [r for r in launches.launch_doc_quarantine(spark, sf001).collect() if r.reason == "bad_json"]
    assert row.bad_documents == len(bad)
    assert row.documents + row.bad_documents == tables.launch_docs(spark, sf001).count()
