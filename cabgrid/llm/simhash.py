"""SimHash near-duplicate groups by multi-index hashing.

Every text gets a 64-bit fingerprint: the majority vote, bit by bit, of the XXH64 hashes of its word
shingles. Two fingerprints are linked if few bits differ. Equal fingerprints are one node from the
start, so thousands of copies cost one row. Links are found by splitting fingerprints into segments:
if two differ in at most ``max_bits`` bits, some segment of them differs in at most
``max_bits // segments`` bits, so looking up the small Hamming ball around each segment finds every
link, and the complete distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabgrid.llm.batches import by_size
from cabgrid.llm.components import smallest_reachable
from cabgrid.llm.files import new_folder

SHINGLE_SEED = 42
SLICE = 4 << 20  # bytes of text that a task takes apart at once
LANES = np.uint64(0x0101010101010101)


def shingle_digests(text: bytes | None, words: int) -> bytes:
    """XXH64 digests of the word shingles, one after the other; fewer words make one shingle."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return b""
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[words - 1 :].tolist() or [len(joined)]
    return b"".join(map(xxhash.xxh64_digest, [joined[a:b] for a, b in zip(starts, ends)], repeat(SHINGLE_SEED)))


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fingerprint of each run of ``counts`` hashes: bits set in over half of them; empty runs give 0.

    Eight byte-wide counters are added at a time, in pieces of at most 255 hashes, so none overflows.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    sizes = counts[full]
    begins = np.cumsum(sizes) - sizes
    pieces = -(-sizes // 255)
    first = np.cumsum(pieces) - pieces
    at = np.repeat(begins - 255 * first, pieces) + 255 * np.arange(pieces.sum())
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, at)
        votes = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for lane in range(8):
            out[full] |= (2 * votes[:, lane] > sizes).astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long) of every row; null and blank texts get 0."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_size(whole, 1, SLICE)):
            digests = [shingle_digests(t, shingle_words) for t in batch.column(1).to_pylist()]
            counts = np.fromiter((len(d) // 8 for d in digests), np.int64, len(digests))
            hashes = np.frombuffer(b"".join(digests), ">u8").astype(np.uint64)
            prints = pa.array(majority(hashes, counts).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.encode(text_col, "UTF-8").alias("text"))
    return narrow.mapInArrow(task, "doc_id long, fingerprint long")


def _probes(fingerprint: Column, segments: int, max_bits: int) -> list[Column]:
    """Bucket numbers of the segment values that the fingerprint's own becomes if up to ``max_bits // segments`` set bits are cleared.

    Two values within so many bits of each other meet there: each clears what the other lacks. That is half of the
    Hamming ball around a value; bits that are not set give null.
    """
    out = []
    for number in range(segments):
        low, high = 64 * number // segments, 64 * (number + 1) // segments
        value = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for size in range(max_bits // segments + 1):
            for bits in combinations(range(high - low), size):
                cleared = F.lit(sum(1 << b for b in bits))
                out.append(F.when(value.bitwiseAND(cleared) == cleared, value.bitwiseXOR(cleared) * segments + number))
    return out


def _forest(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect what is linked in one bucket, at most one per fingerprint.

    Walks from fingerprint to fingerprint, and compares each only with those not reached yet: a dense
    group is used up within a few steps instead of giving all its pairs.
    """
    left, right, rest = [], [], np.arange(len(prints))
    while len(rest) > 1:
        stack, rest = [rest[0]], rest[1:]
        while stack and len(rest):
            at = stack.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
            found = rest[near]
            left += [at] * len(found)
            right += found.tolist()
            stack += found.tolist()
            rest = rest[~near]
    return left, right


def _bucket_links(bucket: np.ndarray, prints: np.ndarray, max_bits: int, small: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints in rows sorted by bucket."""
    begins = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[begins, len(bucket)])
    left, right = [], []
    for step in range(1, min(small, int(sizes.max()))):  # small buckets: all at once, by distance in the order
        same = np.flatnonzero(bucket[step:] == bucket[:-step])
        near = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
    for i in np.flatnonzero(sizes > small):
        a, b = _forest(prints[begins[i] : begins[i] + sizes[i]], max_bits)
        left.append(begins[i] + np.array(a, np.int64))
        right.append(begins[i] + np.array(b, np.int64))
    return np.concatenate([[], *left]).astype(np.int64), np.concatenate([[], *right]).astype(np.int64)


def hamming_links(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """``a``, ``b``: links between distinct fingerprints, enough to connect all within ``max_bits``.

    Rows of one bucket meet in one task and pass through it sorted, batch by batch; a bucket holds only distinct
    fingerprints that nearly agree in a segment.
    """

    def links(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = _bucket_links(bucket, prints.view(np.uint64), max_bits) if len(bucket) else (bucket, bucket)
        return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = [np.zeros(0, np.int64)] * 2  # of the last bucket, which the next batch may continue
        for batch in batches:
            rows = [np.r_[o, c.to_numpy()] for o, c in zip(left, batch.columns)]
            whole = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            left = [r[whole:] for r in rows]
            yield links(*[r[:whole] for r in rows])
        yield links(*left)

    probes = prints.select(F.explode(F.array_compact(F.array(*_probes(F.col("fingerprint"), segments, max_bits)))).alias("bucket"), "fingerprint")
    return probes.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(task, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    segments: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable through links of at most ``max_bits`` differing bits.
    Null and blank texts have fingerprint zero and are linked like any other. Rows that repeat
    an id are judged by their own text. Rows without id stay in the result and link others; a group of nothing but
    such rows has a null component. An empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "simhash")
    fingerprints(docs, shingle_words, id_col, text_col).write.parquet(f"{folder}/fingerprints")
    own = spark.read.parquet(f"{folder}/fingerprints")
    own.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = smallest_reachable(hamming_links(distinct.select("fingerprint"), max_bits, segments), f"{folder}/components")
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
