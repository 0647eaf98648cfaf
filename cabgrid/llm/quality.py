"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded; a gated attention network, learned from labels
of whole documents, weighs the passages, and the weighted mean of their encodings is scored. So a document
can be judged by the passages that matter, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabgrid.llm.files import new_folder

PASSAGE = 512  # bytes
PIECE = 4096 * PASSAGE  # bytes of text that are counted at once
PAIRS = 512  # kinds of byte pairs told apart


def passage_counts(data: bytes) -> np.ndarray:
    """Counts of byte pairs, by kind, for every passage of padded data; pairs within the padding don't count."""
    values = np.frombuffer(data, np.uint8).astype(np.uint16)
    kinds = (values * np.uint16(73) + np.append(values[1:], np.uint16(0))) % PAIRS
    rows = len(values) // PASSAGE
    at = kinds.reshape(rows, PASSAGE) + PAIRS * np.arange(rows)[:, None]
    counts = np.bincount(at.ravel(), minlength=rows * PAIRS).reshape(rows, PAIRS)
    counts[:, 0] = 0
    return counts


def pad(text: bytes | None) -> bytes:
    """Text filled with zero bytes to whole passages; at least one."""
    text = text or b""
    return text.ljust(max(1, -(-len(text) // PASSAGE)) * PASSAGE, b"\0")


def described(counts: np.ndarray) -> np.ndarray:
    """Square roots of the kinds' shares, about 1 each where all are equally frequent, then how varied the pairs are."""
    total = np.maximum(1, counts.sum(axis=1, keepdims=True))
    kinds = np.count_nonzero(counts, axis=1)[:, None] / np.sqrt(total)
    most = 20 * np.sqrt(counts.max(axis=1, keepdims=True) / total)
    return np.hstack([np.sqrt(counts * (PAIRS / total)), 2 * kinds, most]).astype(np.float32)


class AttentionModel:
    """Encoder, gated attention and scorer; ``fit`` learns them together with Adam."""

    def __init__(self, width: int = 24, attention: int = 12, seed: int = 42) -> None:
        draw = np.random.default_rng(seed)

        def weights(rows: int, columns: int) -> np.ndarray:
            return (draw.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

        self.p = {"encode": weights(PAIRS + 2, width), "shift": np.zeros(width, np.float32), "look": weights(width, attention), "gate": weights(width, attention), "weigh": weights(attention, 1), "score": weights(width, 1), "base": np.zeros(1, np.float32)}

    def passages(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """Encodings and attention weights (not yet divided by their sum) of passages."""
        p = self.p
        h = np.tanh(x @ p["encode"] + p["shift"])
        look, gate = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        return {"h": h, "look": look, "gate": gate, "weight": np.exp((look * gate) @ p["weigh"])[:, 0]}

    def score(self, bags: np.ndarray) -> np.ndarray:
        """Probability of label 1 from weighted mean encodings."""
        return 1 / (1 + np.exp(-(bags @ self.p["score"] + self.p["base"])[:, 0].astype(np.float64)))

    def gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over bags, whose passages begin at ``first``."""
        p, f = self.p, self.passages(x)
        sizes = np.diff(np.append(first, len(x)))
        total = np.repeat(np.add.reduceat(f["weight"], first), sizes)
        share = (f["weight"] / total)[:, None]
        bags = np.add.reduceat(share * f["h"], first)
        error = ((self.score(bags) - labels) / len(labels)).astype(np.float32)[:, None]
        back = np.repeat(error @ p["score"].T, sizes, axis=0)
        mean = np.repeat(bags, sizes, axis=0)
        weigh = share * np.sum(back * (f["h"] - mean), axis=1, keepdims=True)
        both = weigh @ p["weigh"].T
        look = both * f["gate"] * (1 - f["look"] ** 2)
        gate = both * f["look"] * f["gate"] * (1 - f["gate"])
        h = (share * back + look @ p["look"].T + gate @ p["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ h, "shift": h.sum(axis=0), "look": f["h"].T @ look, "gate": f["h"].T @ gate, "weigh": (f["look"] * f["gate"]).T @ weigh, "score": bags.T @ error, "base": error.sum(axis=0)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, rounds: int = 20, batch: int = 64, step: float = 0.003, seed: int = 42) -> AttentionModel:
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        count = 0
        for _ in range(rounds):
            order = draw.permutation(len(bags))
            for begin in range(0, len(order), batch):
                chosen = order[begin : begin + batch]
                sizes = [len(bags[i]) for i in chosen]
                slopes = self.gradients(described(np.concatenate([bags[i] for i in chosen])), np.cumsum(sizes) - sizes, labels[chosen])
                count += 1
                for k, slope in slopes.items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.001 * (slope**2 - square[k])
                    self.p[k] -= step * (mean[k] / (1 - 0.9**count)) / (np.sqrt(square[k] / (1 - 0.999**count)) + 1e-8)
        return self


def held_out(doc_id: Column) -> Column:
    """Rows that the model never learns from: a fifth, by the CRC-32 of the id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000, most_passages: int = 1 << 15, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> AttentionModel:
    """Learn from at most ``sample`` labelled documents, drawn by hash among those not held out.

    Documents are learned from whole. The driver holds ``most_passages`` passages at most, so documents that no
    longer fit are passed over. Of rows that repeat an id, the one with the smallest text hash is learned from.
    Null labels don't count.
    Without any labelled document the model stays as it was drawn.
    """
    known = labels.where(F.col(label_col).isNotNull() & ~held_out(F.col(id_col))).groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).alias("label"))
    drawn = known.orderBy(F.xxhash64("labelled"), "labelled").limit(sample)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(2).to_pylist():
                data = pad(text)
                out.append(b"".join(passage_counts(data[i : i + PIECE]).astype("<u2").tobytes() for i in range(0, len(data), PIECE)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], ["doc_id", "label", "counts"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.encode(text_col, "UTF-8").alias("text"))
    found = texts.join(F.broadcast(drawn), texts["doc_id"] == drawn["labelled"]).groupBy("doc_id", F.col("label").cast("double").alias("label"))
    chosen = found.agg(F.min(F.struct(F.xxhash64("text"), "text"))["text"].alias("text"))
    folder = new_folder(docs.sparkSession, "learned")
    chosen.write.parquet(folder)
    chosen, fitting = docs.sparkSession.read.parquet(folder), []
    for doc_id, size in chosen.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0))).collect():
        passages = max(1, -(-size // PASSAGE))
        if passages <= most_passages:
            fitting.append(doc_id)
            most_passages -= passages
    rows = sorted(chosen.where(F.col("doc_id").isin(fitting)).mapInArrow(task, "doc_id long, label double, counts binary").collect())
    bags = [np.frombuffer(r["counts"], "<u2").reshape(-1, PAIRS) for r in rows]
    return AttentionModel().fit(bags, np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, model: AttentionModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of label 1) and ``predicted`` of every row, whole texts.

    Null and empty texts are one empty passage. Repeated rows are all scored. Rows without id
    are scored, and ``held_out`` is null for them. An empty table gives an empty result. Other columns are not read.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = model.p["encode"].shape[1]
        for batch in batches:
            sums, weights = np.zeros((len(batch), width)), np.zeros(len(batch))

            def add(parts: list[bytes], owners: list[int]) -> None:
                f = model.passages(described(passage_counts(b"".join(parts))))
                owner = np.repeat(owners, [len(p) // PASSAGE for p in parts])
                np.add.at(sums, owner, f["weight"][:, None] * f["h"])
                np.add.at(weights, owner, f["weight"])

            parts, owners, held = [], [], 0
            for i, text in enumerate(batch.column(1).to_pylist()):
                data = pad(text)
                for begin in range(0, len(data), PIECE):
                    parts.append(data[begin : begin + PIECE])
                    owners.append(i)
                    held += len(parts[-1])
                    if held >= PIECE:
                        add(parts, owners)
                        parts, owners, held = [], [], 0
            if parts:
                add(parts, owners)
            scores = model.score(sums / np.maximum(weights, 1e-300)[:, None])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.encode(text_col, "UTF-8").alias("text"))
    scored = texts.mapInArrow(task, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
