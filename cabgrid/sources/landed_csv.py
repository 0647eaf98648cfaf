"""Parsing of landed CSV files held as one row per physical line (``file_path, landed_at, line_no, line``).

Rules, shared by every ingestion job:

* a file version is (file_path, landed_at); normally only the latest version of a path counts
  (``version="earliest"`` picks the first one instead, for load-once jobs);
* line 1 is the header; a trailing carriage return is dropped; empty lines are ignored;
* fields split on commas, and one pair of double quotes around a field is removed;
* header names map to output columns by name, case ignored, in any order; an empty field is null;
* int: optional minus and digits, optionally ``.0``; double: plain decimal;
  timestamp: ``YYYY-MM-DD HH:MM:SS`` with a real calendar date and time;
* a data line is rejected with reason ``field_count`` when its field count differs from the
  header's, else ``bad_value`` when any non-empty field fails its column type.

Everything is built-in Spark expressions. The only join attaches each line to its file's header:
the header side has one row per file and is broadcast after a row-count check, so the line side
(which may hold a hot file with a third of all rows) is not shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabgrid import schemas
from cabgrid.operators.dimension import checked_broadcast
from cabgrid.schemas import DOUBLE, INT, STRING, TIMESTAMP

# Texts each kind accepts (checked before the cast, so casts never see unexpected shapes).
# They end in \z: a $ would also match before a last line break.
INT_TEXT = r"^-?[0-9]+(\.0)?\z"
DOUBLE_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Stricter int used when inferring a type for review (no '.0' allowance).
PLAIN_INT_TEXT = r"^-?[0-9]+\z"

# Field shapes that are certain to convert (an empty field is allowed): ints of at most nine
# digits, plain decimals, and timestamps whose day exists in every year (29 February excluded).
# A line whose fields all match needs no per-field conversion check; other lines get the exact one.
SAFE_FIELD = {
    INT: r"(-?[0-9]{1,9}(\.0)?)?",
    DOUBLE: r"(-?([0-9]+(\.[0-9]*)?|\.[0-9]+))?",
    TIMESTAMP: (
        r"([0-9]{4}-((0[1-9]|1[0-2])-(0[1-9]|1[0-9]|2[0-8])|(0[13-9]|1[0-2])-(29|30)|(0[13578]|1[02])-31)"
        r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    ),
    STRING: r"[^,]*",
}

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def clean_line(line: str | Column = "line") -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(F.col(line) if isinstance(line, str) else line, r"\r\z", "")


# A field (comma-free text between separators) wrapped in one pair of double quotes.
QUOTED_FIELD = r'(^|,)"([^,]*)"(?=,|$)'


def split_fields(text: Column) -> Column:
    """Array of fields: one pair of quotes removed from each field (one regex over the whole line,
    no per-field lambda), then a comma split keeping trailing empty fields."""
    return F.split(F.regexp_replace(text, QUOTED_FIELD, "$1$2"), ",", -1)


def service_of(path: str | Column = "file_path") -> Column:
    """Service segment of a landed path (``raw/{service}/{YYYY}/{MM}/...``)."""
    return F.element_at(F.split(F.col(path) if isinstance(path, str) else path, "/"), 2)


def path_year(path: str | Column = "file_path") -> Column:
    return F.element_at(F.split(F.col(path) if isinstance(path, str) else path, "/"), 3).try_cast("int")


def path_month(path: str | Column = "file_path") -> Column:
    return F.element_at(F.split(F.col(path) if isinstance(path, str) else path, "/"), 4).try_cast("int")


def typed_value(raw: Column, kind: str) -> Column:
    """``raw`` converted to ``kind``; null when the text does not have the kind's shape."""
    if kind == INT:
        return F.when(raw.rlike(INT_TEXT), F.regexp_replace(raw, r"\.0\z", "").try_cast("int"))
    if kind == DOUBLE:
        return F.when(raw.rlike(DOUBLE_TEXT), raw.try_cast("double"))
    if kind == TIMESTAMP:
        return F.when(raw.rlike(TIMESTAMP_TEXT), raw.try_cast("timestamp_ntz"))
    return raw


def cast_value(raw: Column, kind: str) -> Column:
    """``raw`` converted to ``kind`` for a text already known to have the kind's shape."""
    if kind == INT:
        return F.regexp_replace(raw, r"\.0\z", "").try_cast("int")
    if kind == DOUBLE:
        return raw.try_cast("double")
    if kind == TIMESTAMP:
        return raw.try_cast("timestamp_ntz")
    return raw


def strict_timestamp(raw: Column) -> Column:
    """Timestamp of a 'YYYY-MM-DD HH:MM:SS' text with a real date and time, else null."""
    return typed_value(raw, TIMESTAMP)


def service_files(files: DataFrame, service: str) -> DataFrame:
    """Lines of one service's files (prefix filter, pushed to the scan)."""
    return files.filter(F.col("file_path").startswith(f"raw/{service}/"))


def file_headers(files: DataFrame, version: str = "latest") -> DataFrame:
    """One row per file_path: the chosen version's ``landed_at``, raw ``header`` and its fields.

    ``version`` is ``latest``, ``earliest`` or ``every``; the last gives one row per version of each path.
    Only header rows (line_no = 1) are read, so this side stays one row per file version.
    """
    heads = files.filter(F.col("line_no") == 1)
    if version == "every":
        chosen = heads.groupBy("file_path", "landed_at").agg(F.first("line").alias("header"))
    else:
        edge, pick = (F.max, F.max_by) if version == "latest" else (F.min, F.min_by)
        chosen = heads.groupBy("file_path").agg(
            edge("landed_at").alias("landed_at"), pick("line", "landed_at").alias("header")
        )
    fields = split_fields(clean_line("header"))
    return (
        chosen.withColumn("header_fields", fields)
        .withColumn("n_header", F.size(fields))
        .withColumn("header_lower", F.transform(fields, lambda h: F.lower(h)))
    )


def with_positions(headers: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``_pos_{column}``: 1-based header position of each column (0 when absent), once per file."""
    return headers.select(
        "*", *[F.array_position("header_lower", c.lower()).cast("int").alias(f"_pos_{c}") for c in columns]
    )


HEADER_BROADCAST_ROWS = 500_000


def data_lines(files: DataFrame, headers: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """Non-empty data lines (line_no > 1) of the chosen versions, with their header attached.

    Lines are split before the join, so a predicate that Catalyst moves into the join condition
    (a filter on the rejection reason) reads the ``fields`` column instead of splitting again.
    The header side (one row per file) is broadcast when it has at most ``broadcast_rows`` rows,
    so the lines are never shuffled; beyond that it is a shuffle join, where adaptive execution
    splits the partition of a very large file.
    """
    bound = HEADER_BROADCAST_ROWS if broadcast_rows is None else broadcast_rows
    text = clean_line("line")
    lines = (
        files.filter(F.col("line_no") > 1)
        .filter(text != "")
        .withColumn("fields", split_fields(text))
        .withColumn("n_fields", F.size("fields"))
    )
    return lines.join(checked_broadcast(headers, bound), ["file_path", "landed_at"], "inner")


def _field_for(column: str) -> Column:
    """Text of ``column`` in a line at its header position; empty text as null."""
    idx = F.col(f"_pos_{column}")
    value = F.when(idx > 0, F.try_element_at("fields", idx))
    return F.nullif(value, F.lit(""))


def with_kinds(headers: DataFrame) -> DataFrame:
    """Add ``kinds``, the type of each header column by its file's service, and ``safe_line``, a pattern of lines
    that are certain to convert. Columns that the service lacks, and names that repeat, take any text."""
    known = {f"{service}/{name.lower()}": kind for service, columns in schemas.SERVICE_COLUMNS.items() for name, kind in columns}
    kind_of, pattern_of = (F.create_map(*[F.lit(x) for pair in m.items() for x in pair]) for m in (known, SAFE_FIELD))

    def kind(name: Column, position: Column) -> Column:
        first = F.array_position("header_lower", name) == position + 1
        own = F.try_element_at(kind_of, F.concat(service_of("file_path"), F.lit("/"), name))
        return F.coalesce(F.when(first, own), F.lit(STRING))

    fields = F.array_join(F.transform("kinds", lambda k: F.element_at(pattern_of, k)), ",")
    return headers.withColumn("kinds", F.transform("header_lower", kind)).withColumn("safe_line", F.concat(F.lit("^"), fields, F.lit(r"\z")))


def rejection() -> Column:
    """Reason why a line from ``data_lines`` is rejected, null if it is accepted; needs ``with_kinds`` headers.

    The check is two-tier: one pattern per file decides about most lines, and only those that fail it are
    checked field by field.
    """
    empty = F.lit(None).cast("string")
    any_bad = F.exists(F.zip_with("fields", "kinds", lambda raw, kind: _fails(F.nullif(raw, F.lit("")), kind)), lambda b: b)
    return (
        F.when(F.col("n_fields") != F.col("n_header"), F.lit(FIELD_COUNT))
        .when(F.regexp_instr(F.array_join("fields", ","), F.col("safe_line")) > 0, empty)
        .when(any_bad, F.lit(BAD_VALUE))
        .otherwise(empty)
    )


def _fails(raw: Column, kind: Column) -> Column:
    """True when a non-empty text does not read as its column kind (kind given as a column)."""
    ok = (
        F.when(kind == F.lit(INT), typed_value(raw, INT).isNotNull())
        .when(kind == F.lit(DOUBLE), typed_value(raw, DOUBLE).isNotNull())
        .when(kind == F.lit(TIMESTAMP), typed_value(raw, TIMESTAMP).isNotNull())
        .otherwise(F.lit(True))
    )
    return raw.isNotNull() & ~ok


def parse_service_lines(files: DataFrame, service: str, version: str = "latest") -> DataFrame:
    """Every non-empty data line of a service's current files, typed, with a rejection reason.

    Columns: file_path, landed_at, line_no, line, reason (null when accepted), then the service's
    columns typed (a rejected line's typed values are not meaningful).
    """
    own = service_files(files, service)
    columns = schemas.SERVICE_COLUMNS[service]
    heads = with_positions(with_kinds(file_headers(own, version)), [name for name, _ in columns])
    return data_lines(own, heads).select(
        "file_path",
        "landed_at",
        "line_no",
        "line",
        rejection().alias("reason"),
        *[cast_value(_field_for(name), kind).alias(name) for name, kind in columns],
    )


def checked_lines(files: DataFrame) -> DataFrame:
    """Every non-empty data line of the current files of all services with its rejection reason, in one scan."""
    return data_lines(files, with_kinds(file_headers(files))).select("file_path", "landed_at", "line_no", "line", rejection().alias("reason"))


def accepted_rows(parsed: DataFrame, service: str) -> DataFrame:
    """Accepted lines as typed trip rows plus ``file_path`` and ``line_no``."""
    names = [name for name, _ in schemas.SERVICE_COLUMNS[service]]
    return parsed.filter(F.col("reason").isNull()).select(*names, "file_path", "line_no")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason and the original text."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def text_fields(files: DataFrame, service: str, columns: list[str], version: str = "latest") -> DataFrame:
    """Every non-empty data line with the named columns as text (missing trailing fields null)."""
    own = service_files(files, service)
    lines = data_lines(own, with_positions(file_headers(own, version), columns))
    return lines.select("file_path", "line_no", *[_field_for(c).alias(c) for c in columns])
