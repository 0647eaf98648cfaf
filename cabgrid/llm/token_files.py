"""Token ids in binary shards whose documents can be read one by one.

Each document's ids are compressed on their own with a zstandard dictionary that all documents share, so
a short one is small and can be read without its neighbours. A shard holds

* the compressed documents, one after the other,
* the index: document ids, first bytes (one more than documents) and numbers of ids, as 64-bit integers,
* a footer: SHA-256 of the dictionary, number of documents, how many of them, the first ones, have no id, where the
  index begins, and ``TOKENZ02``.

Shards follow each other in ascending document id. The dictionary lies beside them under its hash.
"""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgrid.llm.batches import small_table
from cabgrid.llm.encoder import word_encoder
from cabgrid.llm.files import attempt_name, create, new_folder, open_file

END_ID = 2
MAGIC = b"TOKENZ02"
FOOTER = "<32sqqq8s"
MANIFEST = "shard long, file string, documents long, tokens long"


def train_dictionary(docs: DataFrame, tokenizer_file: str, text_col: str, sample: int, window: int, size: int) -> bytes:
    """Dictionary from one window of at most ``window`` ids in each of ``sample`` different texts drawn by hash.

    Where there are too few samples to train on, they are the dictionary themselves.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            out = []
            for text in batch.column(0).to_pylist():
                ids = encoder.encode(text or "") + struct.pack("<I", END_ID)
                begin = 4 * (zlib.crc32(ids) % max(1, len(ids) // 4 - window + 1))
                out.append(ids[begin : begin + 4 * window])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["ids"])

    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("draw"))
    first = texts.select("draw").distinct().orderBy("draw").limit(sample)
    drawn = texts.join(F.broadcast(first), "draw").groupBy("draw").agg(F.min("text").alias("text")).select("text")
    samples = sorted(r["ids"] for r in drawn.mapInArrow(task, "ids binary").collect()) or [struct.pack("<II", END_ID, END_ID)]
    try:
        return zstandard.train_dictionary(size, [bytes(s) for s in samples]).as_bytes()
    except zstandard.ZstdError:
        return b"".join(map(bytes, samples))[-size:]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample: int = 2000,
    window: int = 1024,
    dictionary_size: int = 1 << 16,
) -> DataFrame:
    """Encode every whole text, add the end id and write shards below ``folder``; returns the manifest.

    The manifest (shard, file, documents, tokens) is a table in the folder and names the valid files. Null
    and empty texts have the end id only. Null ids come first; rows that repeat an id are all written. An
    empty table gives an empty manifest. The dictionary is trained on a bounded sample, see above.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shared = train_dictionary(docs, path, text_col, sample, window, dictionary_size)
    digest = hashlib.sha256(shared).digest()
    with create(f"{folder}/{digest.hex()}.dictionary") as out:
        out.write(shared)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        press = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(shared))
        name, ids, firsts, counts, nameless = attempt_name(folder, ".tokens"), [], [0], [], 0
        with create(name) as out:
            for batch in batches:
                nameless += batch.column(0).null_count
                ids.append(batch.column(0).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False))
                for text_ids in encoder.encode_column(batch.column(1)):
                    tokens = text_ids + struct.pack("<I", END_ID)
                    frame = press.compress(tokens)
                    out.write(frame)
                    firsts.append(firsts[-1] + len(frame))
                    counts.append(len(tokens) // 4)
            for column in (np.concatenate([np.zeros(0, "<i8"), *ids]), firsts, counts):
                out.write(np.asarray(column, "<i8").tobytes())
            out.write(struct.pack(FOOTER, digest, len(counts), nameless, firsts[-1], MAGIC))
        if counts:
            row = {"shard": TaskContext.get().partitionId(), "file": name, "documents": len(counts), "tokens": sum(counts)}
            yield pa.RecordBatch.from_pylist([row])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(task, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


class TokenShard:
    """Random access to the documents of one shard."""

    def __init__(self, file: str) -> None:
        self.source = open_file(file)
        size = self.source.size()
        digest, self.documents, self.nameless, index, magic = struct.unpack(FOOTER, self.source.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        if magic != MAGIC:
            raise ValueError(f"{file} is not a token shard")
        columns = np.frombuffer(self.source.read_at(8 * (3 * self.documents + 1), index), "<i8")
        self.doc_ids, self.firsts, self.counts = np.split(columns, [self.documents, 2 * self.documents + 1])
        with open_file(f"{file.rpartition('/')[0]}/{digest.hex()}.dictionary") as shared:
            self.press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.read()))

    def tokens(self, position: int) -> bytes:
        """Ids of the document at a position, as little-endian unsigned 32-bit integers."""
        first, last = int(self.firsts[position]), int(self.firsts[position + 1])
        return self.press.decompress(self.source.read_at(last - first, first))

    def every(self, piece: int = 4 << 20) -> Iterator[bytes]:
        """Ids of all documents in their order, read in pieces of about ``piece`` bytes."""
        begin = 0
        while begin < self.documents:
            end = max(begin + 1, int(np.searchsorted(self.firsts, self.firsts[begin] + piece, "right")) - 1)
            edges = (self.firsts[begin : end + 1] - self.firsts[begin]).tolist()
            data = memoryview(self.source.read_at(edges[-1], int(self.firsts[begin])))
            for first, last in zip(edges, edges[1:]):
                yield self.press.decompress(data[first:last])
            begin = end


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    One manifest row per shard comes to the driver, to add up where each shard starts.
    """
    shards, start = [], 0
    for row in manifest.orderBy("shard").collect():
        shards.append((row["file"], start))
        start += row["tokens"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns)):
                shard = TokenShard(file)
                starts = start + np.cumsum(shard.counts) - shard.counts
                sums = list(map(zlib.crc32, shard.every()))
                ids = pa.array(shard.doc_ids, mask=np.arange(shard.documents) < shard.nameless)
                columns = [ids, pa.array(starts), pa.array(shard.counts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = small_table(manifest.sparkSession, shards, "file string, start long").repartition(max(1, len(shards)))
    return files.mapInArrow(task, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, **options: object) -> DataFrame:
    """Write the ids of ``docs`` to new shards and read their figures back from them."""
    return read_tokens(write_tokens(docs, new_folder(docs.sparkSession, "tokens"), **options))
