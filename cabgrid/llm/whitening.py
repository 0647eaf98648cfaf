"""Whiten embeddings: project them on their main directions and give each the same variance.

Equal vectors are grouped first; a group is fitted with its number of rows as weight, whitened once, and joined
back to its rows. So a vector that millions of rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgrid.llm.batches import by_size
from cabgrid.llm.files import new_folder

SLICE = 8 << 20  # bytes of vectors that a task works on at once
LIMIT = 2.0**62  # deviations beyond it are not given, since a long can't hold them exactly


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Rows of equally long binary values."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of bounded size, without empty ones."""
    return (piece for batch in batches if len(batch) for piece in by_size(batch, 0, SLICE))


def integer_vectors(vectors: DataFrame, scale: float, shift: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``: floor(scale * component) + shift as 64-bit integers, for rows whose components are all finite."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(scale * batch.column(1).flatten().to_numpy()).astype("<i8") + shift
            ends = 8 * np.cumsum(pc.list_value_length(batch.column(1)).to_numpy())
            buffers = [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(x)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.Array.from_buffers(pa.binary(), len(batch), buffers)], ["id", "x"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(finite & (F.size("vector") > 0)).mapInArrow(task, "id long, x binary")


def added(groups: DataFrame, rows: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over ``groups`` (x, copies) of a matrix with ``rows`` rows, which ``part`` gives for vectors and weights.

    Tasks add up their own rows; equal rows of all tasks meet in one place, in the order of the tasks.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in slices(batches):
            own = part(matrix(batch.column(0), "<i8"), batch.column(1).to_numpy())
            total = own if total is None else total + own
        if total is not None:
            here = TaskContext.get().partitionId()
            columns = [pa.array(range(rows), pa.int64()), pa.array([here] * rows, pa.int64()), pa.array([r.astype(kind).tobytes() for r in total])]
            yield pa.RecordBatch.from_arrays(columns, ["row", "part", "values"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                totals[row] = totals.get(row, 0) + np.frombuffer(values, kind)
        columns = [pa.array(list(totals), pa.int64()), pa.array([v.tobytes() for v in totals.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["row", "values"])

    parts = groups.select("x", "copies").mapInArrow(task, "row long, part long, values binary")
    found = parts.repartition("row").sortWithinPartitions("row", "part").mapInArrow(join, "row long, values binary").collect()
    return np.stack([np.frombuffer(values, kind) for _, values in sorted(found)])


@dataclass
class Whitening:
    """What the fit gives: number of rows, sums, directions as columns, and their variances, largest first."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean; whole and fractional parts apart, so that nothing is lost to rounding."""
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sums)^2 per vector, exact; None beyond what a long holds."""
        rough = (self.n * self.centred(x)) ** 2
        exact = np.square(self.n * x - self.sums).sum(axis=1)
        return [int(e) if r < LIMIT else None for e, r in zip(exact, rough.sum(axis=1))]


def fit(groups: DataFrame, components: int) -> Whitening:
    """Means and main directions of ``groups`` (x, copies), every vector weighted by its copies.

    Directions without variance can't be whitened and are left out.
    """
    counted = added(groups, 1, lambda x, w: np.append(w @ x, w.sum())[None], "<i8")[0]
    found = Whitening(int(counted[-1]), counted[:-1], *[np.zeros(0)] * 3)

    def covariance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = found.centred(x)
        return (centred * w[:, None]).T @ centred

    spread = added(groups, len(found.sums), covariance, "<f8") / found.n
    values, vectors = np.linalg.eigh((spread + spread.T) / 2)
    order = np.argsort(-values)[:components]
    order = order[values[order] > 1e-12 * max(values.max(), 1e-300)]
    vectors = vectors[:, order]
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), range(len(order))])  # reruns agree on the signs
    found.directions, found.variances = vectors, values[order]
    found.shares = values[order] / max(np.trace(spread), 1e-300)
    return found


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` (copies, values) minus the identity."""
    value = [F.col("values")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    sums = [F.sum(F.col("copies") * v) for v in value] + [F.sum(F.col("copies") * value[i] * value[j]) for i, j in pairs]
    n, *found = whitened.agg(F.sum("copies"), *sums).first()
    means = [s / n for s in found[:components]]
    return max(abs(s / n - means[i] * means[j] - (i == j)) for (i, j), s in zip(pairs, found[components:]))


def whiten(
    vectors: DataFrame,
    components: int = 8,
    scale: float = 1024.0,
    shift: int = 100_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Components are turned into integers, floor(``scale`` * c) + ``shift``, and the fit and the results are about
    those. Vectors that are null or empty or hold a null or non-finite component are left out, and so are those of
    another length than most (the longer, if two lengths are as frequent). Repeated rows are all returned and all
    count. ``n`` is the number of vectors fitted, ``deviation`` the exact sum of (n * x - sums)^2, null where a long
    can't hold it, ``explained`` the component's share of all variance. There are fewer components where the
    vectors vary in fewer directions; equal vectors only, or an empty table, give an empty result.

    The driver holds one square matrix as wide as the vectors are long.
    """
    spark, folder = vectors.sparkSession, new_folder(vectors.sparkSession, "whitening")
    integer_vectors(vectors, scale, shift, id_col, vector_col).write.parquet(f"{folder}/rows")
    rows = spark.read.schema("id long, x binary").parquet(f"{folder}/rows")
    rows.groupBy("x").agg(F.count("*").alias("copies")).write.parquet(f"{folder}/groups")
    groups = spark.read.schema("x binary, copies long").parquet(f"{folder}/groups")
    lengths = groups.groupBy(F.octet_length("x").alias("size")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).first()
    groups = groups.where(F.octet_length("x") == (lengths["size"] if lengths else 0))
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(groups, components) if lengths else None
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = matrix(batch.column(0), "<i8")
            found = [pa.array(model.deviations(x), pa.int64()), pa.array(list(model.project(x)), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], ["x", "copies", "deviation", "values"])

    groups.mapInArrow(task, "x binary, copies long, deviation long, values array<double>").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = identity_error(whitened, len(model.variances))
    shares = F.array(*map(F.lit, model.shares.tolist()))
    spread = rows.join(whitened.drop("copies"), "x").select("id", "deviation", F.posexplode("values").alias("place", "value"))
    return spread.select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
