"""Approximate nearest neighbours: a hierarchical navigable small-world graph per shard.

Vectors of each length are dealt to shards of bounded size. A task builds the graph of its shard in flat arrays, then the
queries pass by it, and each query's best rows of all shards are merged. Equal vectors are one node that
carries its smallest ids, so copies neither crowd the graph nor hide each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabgrid.llm.files import new_folder


class SmallWorld:
    """The graph over the rows of a matrix of unit vectors; nearness is the inner product.

    ``links`` is one flat array: node i owns ``2 * degree`` slots from ``first[i]`` for the ground level and
    ``degree`` more for every level above it; -1 marks a free slot.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 12, breadth: int = 64, seed: int = 42) -> None:
        self.vectors, self.degree, self.breadth = vectors, degree, breadth
        draws = np.random.default_rng(seed).random(len(vectors))
        self.levels = np.floor(-np.log(1 - draws) / math.log(degree)).astype(np.int64)
        slots = degree * (2 + self.levels)
        self.first = np.cumsum(slots) - slots
        self.links = np.full(int(slots.sum()), -1, np.int32)
        self.seen, self.round = np.zeros(len(vectors), np.int32), 0
        self.entry = 0
        for node in range(1, len(vectors)):
            self._insert(node)

    def _slots(self, node: int, level: int) -> np.ndarray:
        begin = self.first[node] + (self.degree * (level + 1) if level else 0)
        return self.links[begin : begin + (self.degree if level else 2 * self.degree)]

    def _walk(self, query: np.ndarray, start: list[int], level: int, breadth: int) -> list[tuple[float, int]]:
        """The ``breadth`` nearest nodes that a best-first walk finds, nearest first."""
        self.round += 1
        seen, stamp, vectors = self.seen, self.round, self.vectors
        seen[start] = stamp
        best = sorted(zip((vectors[start] @ query).tolist(), start))
        ahead = sorted((-s, n) for s, n in best)
        while ahead:
            near, node = heappop(ahead)
            if len(best) >= breadth and -near < best[0][0]:
                break
            around = self._slots(node, level)
            around = around[around >= 0]
            around = around[seen[around] != stamp]
            if not len(around):
                continue
            seen[around] = stamp
            for score, other in zip((vectors[around] @ query).tolist(), around.tolist()):
                if len(best) < breadth:
                    heappush(best, (score, other))
                elif score > best[0][0]:
                    heapreplace(best, (score, other))
                else:
                    continue
                heappush(ahead, (-score, other))
        return sorted(best, reverse=True)

    def _spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` of the nodes, nearest first, that are nearer to the centre than to each other; then the rest."""
        nodes = [n for _, n in found]
        between = self.vectors[nodes] @ self.vectors[nodes].T
        closest = np.full(len(nodes), -np.inf, np.float32)
        kept, passed = [], []
        for i, (score, node) in enumerate(found):
            if closest[i] < score:
                kept.append(node)
                if len(kept) == most:
                    return kept
                np.maximum(closest, between[i], out=closest)
            else:
                passed.append(node)
        return kept + passed[: most - len(kept)]

    def _insert(self, node: int) -> None:
        query, top, level = self.vectors[node], int(self.levels[self.entry]), int(self.levels[node])
        start = [self.entry]
        for above in range(top, level, -1):
            start = [self._walk(query, start, above, 1)[0][1]]
        for at in range(min(top, level), -1, -1):
            found = self._walk(query, start, at, self.breadth)
            start = [n for _, n in found]
            chosen = self._spread(found, self.degree)
            self._slots(node, at)[: len(chosen)] = chosen
            for other in chosen:
                slots = self._slots(other, at)
                free = int(np.count_nonzero(slots >= 0))
                if free < len(slots):
                    slots[free] = node
                    continue
                around = np.append(slots, node)
                scores = (self.vectors[around] @ self.vectors[other]).tolist()
                slots[:] = -1
                kept = self._spread(sorted(zip(scores, around.tolist()), reverse=True), len(slots))
                slots[: len(kept)] = kept
        if level > top:
            self.entry = node

    def nearest(self, query: np.ndarray, breadth: int) -> list[int]:
        """About the ``breadth`` nodes nearest to a unit vector, nearest first."""
        start = [self.entry]
        for level in range(int(self.levels[self.entry]), 0, -1):
            start = [self._walk(query, start, level, 1)[0][1]]
        return [n for _, n in self._walk(query, start, 0, breadth)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame,
    query_step: int = 50,
    k: int = 5,
    shard_rows: int = 4096,
    degree: int = 12,
    breadth: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest rows found for each query.

    Queries are the rows whose id is divisible by ``query_step``; candidates are all rows but the query's
    own that have a vector of the same length. ``score`` is the cosine of the original vectors in double
    precision; ties go to the smaller id. Vectors that are null, empty or zero, or hold a null or a non-finite
    component take no part, nor do rows without id. Rows that repeat both id and vector count once.
    An empty table gives an empty result.
    """
    spark, folder = vectors.sparkSession, new_folder(vectors.sparkSession, "neighbours")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & sound).dropDuplicates(["id", "vector"])

    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = rows.withColumn("place", order).where(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    plan, shards = [], 0
    for length, count in sorted(nodes.groupBy(F.size("vector")).count().collect()):
        plan.append((length, shards, math.ceil(count / shard_rows)))
        shards += plan[-1][2]
    lengths = F.broadcast(spark.createDataFrame(plan, "length int, first int, parts int"))
    shard = (F.col("first") + F.pmod(F.xxhash64("vector"), "parts")).cast("int").alias("shard")
    queries = rows.where(F.pmod("id", F.lit(query_step)) == 0).join(lengths, F.size("vector") == F.col("length")).select(
        F.explode(F.sequence("first", F.expr("first + parts - 1"))).alias("shard"), F.lit(True).alias("asks"), F.array("id").alias("ids"), "vector"
    )
    dealt = nodes.join(lengths, F.size("vector") == F.col("length")).select(shard, F.lit(False).alias("asks"), "ids", "vector").union(queries)

    def answers(graph: SmallWorld, ids: list[list[int]], held: np.ndarray, asked: list[int], queries: np.ndarray) -> pa.RecordBatch:
        lengths, out = np.linalg.norm(held, axis=1), []
        for query_id, query in zip(asked, queries):
            length = np.linalg.norm(query)
            near = graph.nearest((query / length).astype(np.float32), breadth)
            scores = (held[near] @ query / (lengths[near] * length)).tolist()
            found = sorted((-s, i) for s, n in zip(scores, near) for i in ids[n] if i != query_id)
            out += [(query_id, i, -s) for s, i in found[:k]]
        columns = list(zip(*out)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, nodes before queries."""
        current, ids, parts, held, graph = None, [], [], None, None
        for batch in batches:
            keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for begin, end in zip(edges, edges[1:]):
                if begin == end:
                    continue
                piece, (number, asks) = batch.slice(begin, end - begin), keys[begin]
                if number != current:
                    current, ids, parts, graph = number, [], [], None
                if not asks:
                    ids += piece.column(2).to_pylist()
                    parts.append(_matrix(piece.column(3)))
                elif ids:
                    if graph is None:
                        held = np.concatenate(parts)
                        units = (held / np.linalg.norm(held, axis=1, keepdims=True)).astype(np.float32)
                        graph = SmallWorld(units, degree, breadth)
                    yield answers(graph, ids, held, piece.column(2).flatten().to_pylist(), _matrix(piece.column(3)))

    found = dealt.repartitionByRange(max(1, shards), "shard").sortWithinPartitions("shard", "asks").mapInArrow(task, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
