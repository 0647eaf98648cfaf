"""Plain-Python statement of the landed-CSV rules, used as an independent check of the Spark jobs."""

from __future__ import annotations

import datetime
import re
from collections import defaultdict

import pyarrow.parquet as pq

from cabgrid import schemas

INT_RE = re.compile(r"-?[0-9]+(\.0)?")
PLAIN_INT_RE = re.compile(r"-?[0-9]+")
DOUBLE_RE = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
TS_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")


def split(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    out = []
    for f in line.split(","):
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1]
        out.append(f)
    return out


def to_ts(text: str):
    m = TS_RE.fullmatch(text)
    if not m:
        return None
    try:
        return datetime.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def convert(text: str | None, kind: str):
    """(ok, value)"""
    if text is None:
        return True, None
    if kind == schemas.INT:
        if not INT_RE.fullmatch(text):
            return False, None
        v = int(text[:-2] if text.endswith(".0") else text)
        return (-(2**31) <= v < 2**31), v
    if kind == schemas.DOUBLE:
        return (True, float(text)) if DOUBLE_RE.fullmatch(text) else (False, None)
    if kind == schemas.TIMESTAMP:
        v = to_ts(text)
        return v is not None, v
    return True, text


def file_lines(data_dir: str, pick=max):
    """{file_path: (landed_at, [(line_no, line), ...])} for the chosen version of each path."""
    t = pq.read_table(f"{data_dir}/trip_files.parquet").to_pylist()
    versions = defaultdict(set)
    for r in t:
        if r["line_no"] == 1:
            versions[r["file_path"]].add(r["landed_at"])
    chosen = {p: pick(v) for p, v in versions.items()}
    out = defaultdict(list)
    for r in t:
        if chosen.get(r["file_path"]) == r["landed_at"]:
            out[r["file_path"]].append((r["line_no"], r["line"]))
    return {p: (chosen[p], sorted(v)) for p, v in out.items()}


def parse_lines(lines, service: str):
    """(accepted rows as dicts, rejected as (line_no, line, reason), data lines) of one file version."""
    columns = schemas.SERVICE_COLUMNS[service]
    header = next((split(line) for no, line in lines if no == 1), None)
    lower = [h.lower() for h in header]
    pos = {name: (lower.index(name.lower()) if name.lower() in lower else None) for name, _ in columns}
    accepted, rejected, n = [], [], 0
    for no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if no == 1 or text == "":
            continue
        n += 1
        fields = split(line)
        if len(fields) != len(header):
            rejected.append((no, line, "field_count"))
            continue
        row, ok = {"line_no": no}, True
        for name, kind in columns:
            raw = fields[pos[name]] if pos[name] is not None else None
            raw = None if raw == "" else raw
            good, value = convert(raw, kind)
            ok = ok and good
            row[name] = value
        if ok:
            accepted.append(row)
        else:
            rejected.append((no, line, "bad_value"))
    return accepted, rejected, n


def parse_service(data_dir: str, service: str, pick=max):
    """(accepted rows as dicts, rejected as (file_path, line_no, line, reason), data lines per file)."""
    accepted, rejected, counts = [], [], {}
    for path, (_, lines) in file_lines(data_dir, pick).items():
        if path.startswith(f"raw/{service}/"):
            good, bad, counts[path] = parse_lines(lines, service)
            accepted += [{**row, "file_path": path} for row in good]
            rejected += [(path, *row) for row in bad]
    return accepted, rejected, counts


def delivered(data_dir: str):
    """{(file_path, landed_at): accepted rows} of every yellow and green version of both deliveries.

    Rows have the service, ``pickup`` and ``dropoff`` times, and all other columns of the service."""
    versions = defaultdict(list)
    for table in ("trip_files", "refund_files"):
        for r in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
            versions[r["file_path"], r["landed_at"]].append((r["line_no"], r["line"]))
    out = {}
    for (path, landed), lines in versions.items():
        service = path.split("/")[1]
        if service in ("yellow", "green"):
            rows = parse_lines(lines, service)[0]
            times = {schemas.PICKUP_COLUMN[service]: "pickup", schemas.DROPOFF_COLUMN[service]: "dropoff"}
            out[path, landed] = [{"service": service, "file_path": path, **{times.get(k, k): v for k, v in r.items()}} for r in rows]
    return out


def latest(versions, by=None):
    """Rows of each path's latest version, of those landed ``by`` a moment if given."""
    last = {}
    for path, landed in versions:
        if by is None or landed <= by:
            last[path] = max(landed, last.get(path, landed))
    return [row for version in last.items() for row in versions[version]]


def infer(data_dir: str):
    """{(file_path, position): (column_name, type)} by the review-inference rules."""
    out = {}
    for path, (_, lines) in file_lines(data_dir).items():
        header = next(split(line) for no, line in lines if no == 1)
        cols = [[] for _ in header]
        for no, line in lines:
            text = line[:-1] if line.endswith("\r") else line
            if no == 1 or text == "":
                continue
            fields = split(line)
            if len(fields) != len(header):
                continue
            for i, f in enumerate(fields):
                if f != "":
                    cols[i].append(f)
        for i, values in enumerate(cols):
            if values and all(PLAIN_INT_RE.fullmatch(v) for v in values):
                kind = "int"
            elif values and all(DOUBLE_RE.fullmatch(v) for v in values):
                kind = "double"
            elif values and all(to_ts(v) is not None for v in values):
                kind = "timestamp"
            else:
                kind = "string"
            out[(path, i + 1)] = (header[i], kind)
    return out
