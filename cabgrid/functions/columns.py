"""Column expressions for labels, calendar parts, base codes and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zone_label(left: str | Column, right: str | Column, sep: str = " / ") -> Column:
    """``left + sep + right`` where a null part is skipped instead of nulling the label."""
    return F.concat_ws("", _col(left), F.lit(sep), _col(right))


def calendar_date(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def day_start(ts: str | Column) -> Column:
    """The timestamp with its time set to 00:00:00, kept without time zone."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def month_text(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp or date."""
    return F.date_format(_col(ts), "yyyy-MM")


def date_between(ts: str | Column, start: str, end: str) -> Column:
    """Calendar date of ``ts`` within [start, end], both inclusive; pushed to the scan as a range."""
    return calendar_date(ts).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def base_number(base: str | Column) -> Column:
    """Integer after the first character of a base number (B02060 -> 2060); null unless all digits."""
    rest = F.substring(_col(base), 2, 1 << 30)
    return F.when(rest.rlike(r"^[0-9]+\z"), rest.try_cast("bigint"))


def base_id(base: str | Column) -> Column:
    """Short coded id of a base: 's/' when n mod 7 = 0, else 'a/' when n mod 3 = 0, else 'e/',
    followed by n in lower-case hex padded to at least three digits. Null for unreadable bases."""
    n = base_number(base)
    code = F.format_string("%03x", n)
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(n % 7 == 0, F.concat(F.lit("s/"), code))
        .when(n % 3 == 0, F.concat(F.lit("a/"), code))
        .otherwise(F.concat(F.lit("e/"), code))
    )


def is_csv_path(path: str | Column) -> Column:
    p = _col(path)
    return p.endswith(".csv") | p.endswith(".csv.gz")


def parquet_path(path: str | Column) -> Column:
    """Path with its '.csv' or '.csv.gz' ending replaced by '.parquet'; null for other files."""
    p = _col(path)
    return F.when(is_csv_path(p), F.regexp_replace(p, r"\.csv(\.gz)?$", ".parquet"))


def file_month_of_name(name: str | Column) -> Column:
    """'YYYY-MM' carried in a monthly file name such as yellow_tripdata_2019-03.csv."""
    return F.regexp_extract(_col(name), r"([0-9]{4}-[0-9]{2})", 1)
