"""What keeps a task's memory bounded: batches cut by the size of their texts, and lookups that forget."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Within this, queries that run hand their Python tasks about ``size`` at once; else it is 10,000 rows, up to 64 MB.

    An executor holds each batch several times over: as vectors, in Arrow's stream and as Python's own texts.
    """
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES)
        else:
            spark.conf.set(BATCH_BYTES, before)


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A few rows as a table. They go as Arrow: to read a list, every executor starts further Python workers and keeps them."""
    fields = StructType.fromDDL(schema)
    if not rows:
        return spark.createDataFrame([], fields)
    return spark.createDataFrame(pa.Table.from_arrays([pa.array(column) for column in zip(*rows)], fields.names), fields)


class Lookup(dict):
    """Results of ``find`` by text, kept from task to task: at most ``most`` of them, and none for long texts.

    So what is held stays within some 300 bytes for each. When half of them are new, the others are forgotten
    but for those asked for since, so frequent texts stay.
    """

    def __init__(self, find: Callable[[str], object], most: int, longest: int = 40) -> None:
        self.find, self.half, self.longest, self.older = find, most // 2, longest, {}

    def __missing__(self, key: str) -> object:
        value = self.older.get(key)
        if value is None:
            value = self.find(key)
        if len(key) <= self.longest:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def by_size(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices whose texts add up to about ``most_bytes``; a longer text is in a slice of few others."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(lengths) // most_bytes
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(batch)]
    for begin, end in zip(edges, edges[1:]):
        yield batch.slice(begin, end - begin)
