"""Find documents that contain benchmark items, also reworded ones, by latent semantic retrieval.

Items and passages of all documents are TF-IDF vectors over the items' terms. A randomised SVD of all
passages gives the latent space: each task multiplies its passages with a random matrix, and the sums give
singular vectors without a second pass (Nyström). Windows over every document that are near an item there
are candidates; the longest common subsequence with the item, and with its answer if it has one, decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgrid.llm.files import new_folder

SLICE = 1 << 20  # bytes of text that a task takes apart at once
CELLS = 1 << 22  # of a table of blocks by items that a task fills at once
BLOCK = 16  # words; a window is two blocks and begins at every block
_MARKS = bytes(i for i in range(33, 127) if not chr(i).isalnum())
_TABLE = bytes.maketrans(_MARKS, b" " * len(_MARKS))
_GAP = re.compile(b"[\\s" + re.escape(_MARKS) + b"]")
FOUND = "doc_id long, item_id long, common double, cosine double"


def terms_of(text: bytes | None) -> list[bytes]:
    """Words in lower case (A-Z) without ASCII punctuation."""
    return (text or b"").translate(_TABLE).lower().split()


def slices(texts: pa.Array, reach: int = 0) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Rows and words of all texts, about ``SLICE`` bytes at a time; a longer text comes in several pieces.

    Each piece begins with at least the last ``reach`` words of the one before, at the beginning of a block.
    """
    rows, pieces, held = [], [], 0
    for row, text in enumerate(texts):
        data, begin, words = text.as_py() or b"", 0, []
        while True:
            cut = _GAP.search(data, begin + SLICE) if len(data) - begin > SLICE else None
            end = cut.start() if cut else len(data)
            words = words + terms_of(data[begin:end])
            rows.append(row)
            pieces.append(words)
            held += end - begin
            if held >= SLICE:
                yield rows, pieces
                rows, pieces, held = [], [], 0
            if end == len(data):
                break
            begin, words = end, words[max(0, len(words) - reach) // BLOCK * BLOCK :]
    if rows:
        yield rows, pieces


def common_length(masks: dict[bytes, int], length: int, words: list[bytes]) -> int:
    """Longest common subsequence of ``words`` and a text of ``length`` words given as bit masks of positions."""
    full = (1 << length) - 1
    rows = full
    for mask in filter(None, map(masks.get, words)):
        if hit := rows & mask:
            rows = (rows + hit) | (rows - hit)
    return length - (rows & full).bit_count()


def positions(words: list[bytes]) -> dict[bytes, int]:
    """Bit mask of the positions of each word."""
    out: dict[bytes, int] = {}
    for i, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << i
    return out


@dataclass
class Items:
    """Benchmark items with the vocabulary they span.

    Terms that more than ``common`` of the items share say little and stay out, unless an item has no three others.
    """

    ids: list[int]
    texts: list[list[bytes]]
    answers: list[list[bytes]]
    common: float = 0.05
    terms: dict[bytes, int] = field(init=False)

    def __post_init__(self) -> None:
        shared = Counter(w for t in self.texts for w in set(t))
        rare = [{w for w in t if shared[w] <= max(2, self.common * len(self.texts))} for t in self.texts]
        kept = set().union(*(r if len(r) > 2 else set(t) for r, t in zip(rare, self.texts)))
        self.terms = {w: i for i, w in enumerate(sorted(kept))}
        self.masks = [positions(t) for t in self.texts]
        self.answer_masks = [positions(t) for t in self.answers]

    def known(self) -> tuple[np.ndarray, np.ndarray]:
        """Item and term of every word that is a term, item by item; every item has some."""
        found = [[self.terms[w] for w in t if w in self.terms] for t in self.texts]
        return np.repeat(np.arange(len(found)), list(map(len, found))), np.concatenate(found).astype(np.int64)


def _located(terms: dict[bytes, int], texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term and block of every known word; blocks are numbered through, ``first`` is that of each document."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    found = np.concatenate([np.fromiter(map(terms.get, t, repeat(-1)), np.int32, len(t)) for t in texts] or [np.zeros(0, np.int32)])
    at = np.flatnonzero(found >= 0)
    begins = np.cumsum(lengths) - lengths
    owner = np.searchsorted(begins, at, side="right") - 1
    return found[at], first[owner] + (at - begins[owner]) // BLOCK, np.append(first, blocks.sum())


def _runs(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)


def _sums(table: np.ndarray, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum of ``table[rows]`` over each run of ``rows``; runs are cut into short pieces that are added up side by side."""
    ends = np.append(begins[1:], len(rows))
    pieces = -(-(ends - begins) // BLOCK)
    first = np.cumsum(pieces) - pieces
    starts = np.repeat(begins, pieces) + BLOCK * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    sizes = np.minimum(BLOCK, np.repeat(ends, pieces) - starts)
    order = np.argsort(-sizes, kind="stable")
    longest, sums = starts[order], np.empty((len(order), table.shape[1]), table.dtype)
    added = table[rows[longest]]
    for step in range(1, BLOCK):
        longest = longest[: np.count_nonzero(sizes > step)]
        added[: len(longest)] += table[rows[longest + step]]
    sums[order] = added
    return np.add.reduceat(sums, first) if len(sums) > len(begins) else sums


def latent_space(docs: DataFrame, items: Items, rank: int, text_col: str, seed: int = 42) -> np.ndarray:
    """Latent vector of each term, its inverse document frequency included, from all passages of ``docs``.

    With C the counts, D the diagonal of inverse document frequencies and W random, tasks add up C'C W. That
    is enough for the singular vectors of C D, since D C'C W = (CD)'(CD) (D^-1 W), and D^-1 W is random as well.
    """
    size, random = len(items.terms), np.random.default_rng(seed).standard_normal((len(items.terms), rank)).astype(np.float32)
    columns = [f"y{i}" for i in range(rank)]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, frequency, passages = np.zeros((size, rank)), np.zeros(size, np.int64), 0
        for _, pieces in (part for batch in batches for part in slices(batch.column(0))):
            terms, blocks, first = _located(items.terms, pieces)
            passages += int(first[-1])
            if not len(terms):
                continue
            begins = _runs(blocks)
            projected = _sums(random, terms, begins)
            passage = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(blocks))))
            order = np.lexsort((passage, terms))
            terms, passage = terms[order], passage[order]
            runs = _runs(terms)
            total[terms[runs]] += _sums(projected, passage, runs)
            frequency += np.bincount(terms[_runs(terms.astype(np.int64) * len(begins) + passage)], minlength=size)
        seen = np.flatnonzero(frequency)
        out = [pa.array(np.append(seen, -1)), pa.array(np.append(frequency[seen], passages))]
        yield pa.RecordBatch.from_arrays([*out, *(pa.array(np.append(total[seen, i], 0.0)) for i in range(rank))], ["term", "passages", *columns])

    texts = docs.select(F.encode(text_col, "UTF-8").alias("text"))
    parts = texts.mapInArrow(task, "term long, passages long, " + ", ".join(f"{c} double" for c in columns))
    rows = parts.groupBy("term").agg(F.sum("passages"), *[F.sum(c) for c in columns]).collect()
    sums, frequency, passages = np.zeros((size, rank)), np.zeros(size), 0
    for term, count, *values in rows:
        if term < 0:
            passages = count
        else:
            sums[term], frequency[term] = values, count
    weights = np.log((1 + passages) / (0.5 + frequency))[:, None]
    if not frequency.any():
        return (weights + 1) * random
    middle = random.T @ sums
    values, vectors = np.linalg.eigh((middle + middle.T) / 2)
    sound = values > values.max() * 1e-9
    left, _, _ = np.linalg.svd(weights * sums @ (vectors[:, sound] / np.sqrt(values[sound])), full_matrices=False)
    return weights * left


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rank: int = 64,
    least_cosine: float = 0.2,
    least_common: float = 0.6,
    least_answer: float = 0.5,
    part_bytes: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    answer_col: str | None = None,
) -> DataFrame:
    """``doc_id``, ``item_id``, ``common`` and ``cosine`` for every document and item it contains, whole texts.

    A window near an item is compared with it word by word: ``common`` is the share of the item's words in
    their order, of the best window. Where the benchmark has an answer column, an item's answer must be there
    too, to ``least_answer``; without an answer ``common`` decides. Null and empty texts contain nothing;
    items without words are found nowhere. Repeated rows give repeated results. Other columns are not read.
    Empty documents or an empty benchmark give an empty result.

    Every task holds the items it looks for, so a benchmark is searched for in parts of about ``part_bytes``
    bytes, each in two passes over ``docs``.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "benchmark")
    answer = F.encode(answer_col, "UTF-8") if answer_col else F.lit(None).cast("binary")
    rows = benchmark.select(F.col(item_col).cast("long").alias("item"), F.encode(text_col, "UTF-8").alias("text"), answer.alias("answer"))
    rows = rows.where("item IS NOT NULL").distinct()
    size = rows.agg(F.sum(F.octet_length("text") + F.coalesce(F.octet_length("answer"), F.lit(0)))).first()[0] or 0
    parts = -(-size // part_bytes)
    if parts > 1:
        rows.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(parts))).write.partitionBy("part").parquet(f"{folder}/items")
        rows = spark.read.parquet(f"{folder}/items")
    found = spark.createDataFrame([], FOUND)
    for part in range(parts):
        own = rows.where(F.col("part") == part) if parts > 1 else rows
        held = sorted((i, terms_of(t), terms_of(a)) for i, t, a in own.select("item", "text", "answer").collect())
        held = [r for r in held if r[1]]
        if not held:
            continue
        items = Items([r[0] for r in held], [r[1] for r in held], [r[2] for r in held])
        found = _search(docs, items, rank, least_cosine, least_common, least_answer, id_col, text_col)
        if parts > 1:
            found.write.mode("append").parquet(f"{folder}/found")
            found = spark.read.schema(FOUND).parquet(f"{folder}/found")
    return found


def _search(docs: DataFrame, items: Items, rank: int, least_cosine: float, least_common: float, least_answer: float, id_col: str, text_col: str) -> DataFrame:
    """Where ``items`` stand in ``docs``."""
    space = latent_space(docs, items, rank, text_col).astype(np.float32)
    item, term = items.known()
    goals = _sums(space, term, _runs(item))
    goals /= np.maximum(np.linalg.norm(goals, axis=1, keepdims=True), 1e-30)

    lengths = np.array([len(t) for t in items.texts])
    around = -(-lengths // BLOCK)  # blocks that an item may reach out of a window
    # A text that has the share ``least_common`` of an item lacks at most the rest, so it has this many of its terms.
    least_terms = np.ceil(np.bincount(item) - (1 - least_common) * lengths - 1e-6)
    # A piece that holds a window with all that is compared around it gives the same result as the whole text.
    reach = 2 * int(lengths.max()) + 6 * BLOCK
    item_of, term_of = np.divmod(np.unique(item * len(items.terms) + term), len(items.terms))

    def item_terms(terms: np.ndarray, blocks: np.ndarray, size: int, low: int, high: int) -> np.ndarray:
        """How many terms of each item from ``low`` to ``high`` stand in all blocks before each block."""
        listing = slice(*np.searchsorted(item_of, (low, high)))
        order = np.argsort(term_of[listing], kind="stable")
        holder = item_of[listing][order] - low
        holders = np.bincount(term_of[listing], minlength=len(items.terms))
        listed, times = np.cumsum(holders) - holders, holders[terms]
        out = np.zeros((size + 1) * (high - low), np.int32)
        rounds = np.cumsum(times) // CELLS
        for begin, end in zip(_runs(rounds), np.append(_runs(rounds)[1:], len(rounds))):
            n, at = times[begin:end], listed[terms[begin:end]]
            before = np.cumsum(n) - n
            cells = np.repeat((blocks[begin:end] + 1) * (high - low), n) + holder[np.repeat(at - before, n) + np.arange(n.sum())]
            out += np.bincount(cells, minlength=len(out)).astype(np.int32)
        table = out.reshape(size + 1, -1)
        return np.cumsum(table, axis=0, dtype=np.int32, out=table)

    def judge(words: list[bytes], near: list[tuple[int, int, float]]) -> dict[int, tuple[float, float]]:
        """Best share and cosine of each item, from (block, item, cosine) of a piece's candidates."""
        found: dict[int, tuple[float, float]] = {}
        for block, item, cosine in near:
            length, own = len(items.texts[item]), items.answers[item]
            part = words[max(0, block * BLOCK - length) : (block + 2) * BLOCK + length]
            common = common_length(items.masks[item], length, part) / length
            if common >= least_common and (not own or common_length(items.answer_masks[item], len(own), part) >= least_answer * len(own)):
                found[item] = max(found.get(item, (0.0, 0.0)), (common, cosine))
        return found

    def search(texts: list[list[bytes]]) -> Iterator[tuple[int, int, tuple[float, float]]]:
        """Piece, item, and best share and cosine; a few items at a time where there are many blocks."""
        terms, blocks, first = _located(items.terms, texts)
        begins = _runs(blocks)
        if not len(begins):
            return
        sums = np.zeros((int(first[-1]) + 1, space.shape[1]), np.float32)
        sums[blocks[begins]] = _sums(space, terms, begins)
        last = np.zeros(len(sums), bool)
        last[first[1:] - 1] = True  # a window never reaches into the next piece
        used = np.unique(np.concatenate([blocks, blocks[~last[blocks - 1]] - 1]))
        used = used[used >= 0]
        windows = sums[used] + np.where(last[used], 0, 1)[:, None] * sums[used + 1]
        norms = np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-30)
        step = max(1, CELLS // len(sums))
        for low in range(0, len(items.ids), step):
            high = min(low + step, len(items.ids))
            shared = item_terms(terms, blocks, len(sums), low, high)
            cosines = (windows @ goals[low:high].T) / norms
            at, item = np.nonzero(cosines >= least_cosine)
            owner = np.searchsorted(first, used[at], side="right") - 1
            begin = np.maximum(first[owner], used[at] - around[low + item])
            end = np.minimum(first[owner + 1], used[at] + 2 + around[low + item])
            kept = shared[end, item] - shared[begin, item] >= least_terms[low + item]
            at, item, owner = at[kept], item[kept], owner[kept]
            near: dict[int, list[tuple[int, int, float]]] = {}
            for o, b, i, c in zip(owner.tolist(), (used[at] - first[owner]).tolist(), (low + item).tolist(), cosines[at, item].tolist()):
                near.setdefault(o, []).append((b, i, c))
            for o, n in near.items():
                for i, best in judge(texts[o], n).items():
                    yield o, i, best

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], tuple[float, float]] = {}
            for rows, pieces in slices(batch.column(1), reach):
                for piece, item, best in search(pieces):
                    key = rows[piece], item
                    found[key] = max(found.get(key, best), best)
            out = [(batch.column(0)[row].as_py(), items.ids[item], *best) for (row, item), best in found.items()]
            columns = list(zip(*out)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "common", "cosine"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.encode(text_col, "UTF-8").alias("text"))
    return texts.mapInArrow(task, FOUND)
