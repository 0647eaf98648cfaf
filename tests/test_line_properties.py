"""Random landed lines: the Spark parser and the plain-Python rules agree line by line."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabgrid import schemas
from cabgrid.sources import landed_csv
from tests import brute_csv

# Made-up field texts mixing valid and invalid shapes for each kind.
INT_TEXTS = st.one_of(
    st.integers(-(2**33), 2**33).map(str),
    st.integers(0, 999).map(lambda n: f"{n}.0"),
    st.sampled_from(["", "1.5", "abc", "-", "1.00", " 7", "007", "2147483647", "2147483648"]),
)
DOUBLE_TEXTS = st.one_of(
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: f"{x:.2f}"),
    st.sampled_from(["", ".5", "5.", "-0.0", "$12.00", "1e3", "NaN?", "abc", "12"]),
)
TS_TEXTS = st.one_of(
    st.datetimes(dt.datetime(1999, 1, 1), dt.datetime(2030, 12, 31)).map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.sampled_from([
        "", "2019-02-29 00:00:00", "2020-02-29 12:00:00", "2019-04-31 00:00:00", "2019-13-01 00:00:00",
        "2019-01-01 24:00:00", "2019-01-01T00:00:00", "2019-1-01 00:00:00", "2019-12-31 23:59:60",
    ]),
)
STRING_TEXTS = st.sampled_from(["", "N", "Y", '"N"', 'a"b', '""', "B00987", " x "])
TEXTS = {schemas.INT: INT_TEXTS, schemas.DOUBLE: DOUBLE_TEXTS, schemas.TIMESTAMP: TS_TEXTS, schemas.STRING: STRING_TEXTS}


@st.composite
def landed_file(draw):
    names = [n for n, _ in schemas.FHV_COLUMNS]
    order = draw(st.permutations(names))
    lines = []
    for _ in range(draw(st.integers(1, 12))):
        kinds = dict(schemas.FHV_COLUMNS)
        fields = [draw(TEXTS[kinds[n]]) for n in order]
        change = draw(st.sampled_from(["none", "none", "none", "short", "long", "quote"]))
        if change == "short":
            fields = fields[:-1]
        elif change == "long":
            fields = fields + ["x"]
        elif change == "quote":
            fields = [f'"{f}"' if "," not in f else f for f in fields]
        line = ",".join(fields)
        lines.append(line + draw(st.sampled_from(["", "", "\r"])))
    return ",".join(order), lines


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(landed_file())
def test_parser_agrees_with_rules(spark, tmp_path, sample):
    header, lines = sample
    path = "raw/fhv/2019/01/fhv_tripdata_2019-01_000.csv"
    landed = dt.datetime(2019, 2, 1)
    rows = [(path, landed, 1, header)] + [(path, landed, i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, schemas.TRIP_FILES_SCHEMA)
    got = {r.line_no: r for r in landed_csv.parse_service_lines(df, "fhv").collect()}

    want_header = brute_csv.split(header)
    lower = [h.lower() for h in want_header]
    for i, line in enumerate(lines):
        no = i + 2
        if line.rstrip("\r") == "":
            assert no not in got
            continue
        fields = brute_csv.split(line)
        row = got[no]
        if len(fields) != len(want_header):
            assert row.reason == "field_count"
            continue
        ok, values = True, {}
        for name, kind in schemas.FHV_COLUMNS:
            text = fields[lower.index(name.lower())]
            good, value = brute_csv.convert(None if text == "" else text, kind)
            ok = ok and good
            values[name] = value
        assert row.reason == (None if ok else "bad_value"), (line, row)
        if ok:
            assert {n: getattr(row, n) for n in values} == values
