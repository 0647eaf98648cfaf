"""Each query with a SQL statement of its result agrees with DuckDB running that SQL on the same tables."""

from __future__ import annotations

import pytest

from cabgrid.plans import layout
from tests.conftest import duck_over
from tests.frames import assert_same


def test_partitioned_tables_match_sql(spark, sf0001):
    want = duck_over(sf0001).execute(layout.TRIPS_PARTITIONED_SQL).df()
    assert_same(layout.trips_partitioned_by_date(spark, sf0001).toPandas(), want)
    assert_same(layout.trips_partitioned_clustered(spark, sf0001).toPandas(), want)
