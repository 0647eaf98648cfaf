"""Which conversations begin alike, and how much text is spared if shared beginnings are kept once.

A turn is coded by a digest of its role and text, a conversation is the sequence of its codes. Equal sequences
are counted together and dealt to shards in their order. Each shard builds a ternary search tree of its
sequences and adds up members, leaves and savings from the deepest nodes to the root. Only the nodes at the
edge of a shard can reach into the next one; their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabgrid.llm.files import new_folder

ROOT = b"\0" * 16
PARTS = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_chars long, shared boolean, under_shared boolean"
)
SUMS = ["n_convs", "n_children", "n_leaves", "saved_chars"]


def turn_code(role: Column, text: Column) -> Column:
    """20 bytes: a digest of role and text, then the text's number of code points."""
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.concat(F.substring(F.sha2(said, 256), 1, 32), F.lpad(F.hex(F.length(text)), 8, "0")))


def node_after(node: bytes, code: bytes) -> bytes:
    """Name of the node that a turn leads to."""
    return hashlib.sha256(node + code).digest()[:16]


def end_node(codes: Column) -> Column:
    """Name of the node at which a sequence ends, as ``node_after`` gives it turn by turn."""
    return F.aggregate(codes, F.lit(ROOT), lambda node, code: F.unhex(F.substring(F.sha2(F.concat(node, code), 256), 1, 32)))


class TernaryTree:
    """Sequences of whole numbers in flat lists: a node has siblings of lower and higher code, and nodes below it.

    Node 0 is the root; a node always comes after the one above it.
    """

    def __init__(self) -> None:
        self.code, self.above, self.depth = [-1], [-1], [0]
        self.lower, self.higher, self.below = [-1], [-1], [-1]

    def insert(self, codes: list[int]) -> int:
        """The node at the end of the sequence."""
        at = 0
        for code in codes:
            side, place = self.below, at
            while (child := side[place]) >= 0 and self.code[child] != code:
                side, place = (self.lower if code < self.code[child] else self.higher), child
            if child < 0:
                child = side[place] = len(self.code)
                self.code.append(code)
                self.above.append(at)
                self.depth.append(self.depth[at] + 1)
                for links in (self.lower, self.higher, self.below):
                    links.append(-1)
            at = child
        return at

    def insert_sorted(self, sequences: list[list[int]]) -> list[int]:
        """Insert the median first, then the medians of both halves and so on, which keeps siblings balanced."""
        ends, ahead = [0] * len(sequences), [(0, len(sequences))]
        while ahead:
            low, high = ahead.pop()
            if low < high:
                middle = (low + high) // 2
                ends[middle] = self.insert(sequences[middle])
                ahead += [(low, middle), (middle + 1, high)]
        return ends

    def beginning(self, node: int, depth: int) -> Iterator[int]:
        """The nodes up to ``depth`` on the way to a node."""
        while node >= 0:
            if self.depth[node] <= depth:
                yield node
            node = self.above[node]


def common_turns(a: list[bytes] | None, b: list[bytes] | None) -> int:
    """Length of the common beginning; -1 if one sequence is missing."""
    if a is None or b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def shard_nodes(rows: list[tuple[list[bytes], int | None, int]], left: int, right: int) -> pa.RecordBatch:
    """Nodes of a shard's sequences, given as (codes, smallest id, conversations) in order.

    Nodes up to depth ``left`` on the first sequence also lie in the shard before, those up to ``right`` on the last
    one also in the next. What counts once for a node is counted in the last shard that has it.
    """
    numbers = {code: i for i, code in enumerate(sorted({c for codes, *_ in rows for c in codes}))}
    codes, tree = list(numbers), TernaryTree()
    ends = tree.insert_sorted([[numbers[c] for c in row[0]] for row in rows])
    size = len(tree.code)
    members, least = [0] * size, [None] * size
    for end, (_, conv_id, count) in zip(ends, rows):
        members[end], least[end] = count, conv_id
    goes_on = set(tree.beginning(ends[-1], right))
    shared = goes_on | set(tree.beginning(ends[0], left))
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        own = node not in goes_on
        if own and tree.below[node] < 0:
            leaves[node] = 1
        if node:
            saved[node] += (members[node] - own) * int.from_bytes(codes[tree.code[node]][16:])
            above = tree.above[node]
            members[above] += members[node]
            children[above] += own
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            if least[above] is None or (least[node] is not None and least[node] < least[above]):
                least[above] = least[node]
    names = [ROOT] * size
    for node in range(1, size):
        names[node] = node_after(names[tree.above[node]], codes[tree.code[node]])
    above = tree.above
    columns = [
        names,
        [None, *(names[a] for a in above[1:])],
        tree.depth,
        least,
        [None, *(least[a] for a in above[1:])],
        members,
        children,
        leaves,
        saved,
        [node in shared for node in range(size)],
        [a in shared for a in above],
    ]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.bool_(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [p.split()[0] for p in PARTS.split(", ")])


def coded(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``codes`` of every conversation; 20 bytes a turn come together, not the texts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", turn_code(role, text).alias("code")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    return said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said"))["code"].alias("codes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """The nodes of all conversations' beginnings, and the node at which each conversation ends.

    ``turns`` has the columns conv_id, turn, role and text; others are not read. Turns go by number (null first),
    equal numbers by digest; null roles and texts are empty. ``conversations`` names those that may have no turns.
    Rows without conv_id form one conversation, which counts but has no id to show.

    Nodes: ``node`` (name), ``parent``, ``depth`` (the root has 0), ``conv_id`` (smallest member), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here on), ``saved_chars`` (characters spared
    from here on if every node's text is kept once). Ends: ``conv_id`` and ``node``. Empty tables give no nodes.

    The driver sees the first and the last sequence of every shard of about ``shard_turns`` turns.
    """
    spark, folder = turns.sparkSession, new_folder(turns.sparkSession, "trie")
    coded(turns, conversations).write.parquet(f"{folder}/coded")
    every = spark.read.parquet(f"{folder}/coded")
    distinct = every.groupBy("codes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    held = every.agg(F.sum(F.size("codes") + 1)).first()[0] or 0
    dealt = distinct.repartitionByRange(held // shard_turns + 1, "codes").withColumn("shard", F.spark_partition_id())
    dealt.write.parquet(f"{folder}/shards")
    dealt = spark.read.parquet(f"{folder}/shards")
    edges = sorted(dealt.groupBy("shard").agg(F.min("codes"), F.max("codes")).collect())
    firsts, lasts = [None, *(e[1] for e in edges), None], [None, *(e[2] for e in edges), None]
    reach = {e[0]: (common_turns(lasts[i], e[1]), common_turns(e[2], firsts[i + 2])) for i, e in enumerate(edges)}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows = None, []
        for batch in batches:
            for number, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and number != shard:
                    yield shard_nodes(rows, *reach[shard])
                    rows = []
                shard = number
                rows.append(row)
        if rows:
            yield shard_nodes(rows, *reach[shard])

    ordered = dealt.select("shard", "codes", "conv_id", "n_convs").repartition(max(1, len(edges)), "shard").sortWithinPartitions("shard", "codes")
    ordered.mapInArrow(task, PARTS).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(PARTS).parquet(f"{folder}/parts")
    once = [F.first(c).alias(c) for c in ("parent", "depth")]
    merged = parts.where("shared").groupBy("node").agg(*once, F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
    merged.write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", *SUMS]
    inner = parts.where("NOT shared AND NOT under_shared").select(columns)
    edge = parts.where("NOT shared AND under_shared").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inner.unionByName(edge.join(above, "parent", "left").select(columns)), every.select("conv_id", end_node(F.col("codes")).alias("node"))


def id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: SHA-256 of the ids that end at it, ascending, in decimals between commas.

    Ids are joined piece by piece in their order, so that no task needs all ids of a node at once.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: dict[bytes, list[int]] = {}
            for node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                pieces.setdefault(node, []).append(conv_id)
            rows = [(node, ids[0], ",".join(map(str, ids))) for node, ids in pieces.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 3, (pa.binary(), pa.int64(), pa.string()))], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if node == current:
                    sha.update(b"," + ids.encode())
                    continue
                if sha:
                    done.append((current, sha.hexdigest()))
                current, sha = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*done)) or [[]] * 2, (pa.binary(), pa.string()))], ["node", "ends_sha256"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([sha.hexdigest()])], ["node", "ends_sha256"])

    named = ends.where("conv_id IS NOT NULL").select("node", "conv_id")
    pieces = named.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, **options: int) -> DataFrame:
    """Nodes of ``prefix_trie`` with a digest of the conversations that end at each (that of nothing if none does)."""
    nodes, ends = prefix_trie(turns, conversations, **options)
    none = hashlib.sha256(b"").hexdigest()
    return nodes.join(id_digests(ends), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))
