"""Reject documents that stand out from those of their own language and source.

Symbols, word lengths and repeated lines differ from language to language and from source to source, so fixed
cutoffs reject too much in one place and too little in another. Here quantile sketches of every language and
source set the cutoffs. Sketches can be merged: small groups are judged by the merged sketch of their language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabgrid.llm.batches import by_size
from cabgrid.llm.files import new_folder

SYMBOLS = b"#*$%&|<>"
CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first
WINDOW = 8  # words
SLICE = 8 << 20  # bytes of text that a task takes apart at once
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a window of ``WINDOW`` words found more than once.

    Windows whose hashes differ from all others are unique; only the rest is compared word by word.
    """
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    joined = np.zeros(windows, np.uint64)
    for i in range(WINDOW):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + windows]
    order = np.argsort(joined, kind="stable")
    same = joined[order[1:]] == joined[order[:-1]]
    if not same.any():
        return 0
    alike = order[np.append(same, False) | np.append(False, same)].tolist()
    found = Counter(tuple(words[i : i + WINDOW]) for i in alike)
    begins = np.array([i for i in alike if found[tuple(words[i : i + WINDOW])] > 1], np.int64)
    depth = np.zeros(len(words) + 1, np.int64)
    depth[begins] += 1
    depth[begins + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(depth)))


def measures(text: bytes | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text. Words are what stands between ASCII white space; lines without a word don't count."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(b"".join(words).translate(None, CONTINUED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every row, whole texts; null texts are empty."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, 3, SLICE):
                rows = [measures(text.as_py()) for text in part.column(3)]
                counts = [pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * len(COUNTS)]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *counts], ["doc_id", "lang", "source", *COUNTS])

    columns = [F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source")]
    rows = docs.select(*columns, F.encode(text_col, "UTF-8").alias("text"))
    return rows.mapInArrow(task, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed(least_words: int = 20, most_repeated: int = 30) -> Column:
    """Too few words, or more than ``most_repeated`` percent of them in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


# Each rule's value, and the least distance between quartiles that counts, so that even groups stay tolerant.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.02),
    "word_length": ("try_divide(word_chars, n_words)", 0.4),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.1),
}


def cutoffs(values: DataFrame, least_docs: int, reach: float, size: int = 200) -> DataFrame:
    """``lang``, ``source`` and the lowest and highest allowed value of each rule.

    ``reach`` times the distance between the quartiles beyond them is allowed. Groups of fewer than ``least_docs``
    documents take the cutoffs of their language, merged from the sketches of all its sources.
    """
    own = values.groupBy("lang", "source").agg(F.count("*").alias("docs"), *[F.kll_sketch_agg_double(r, F.lit(size)).alias(r) for r in RULES])
    merged = own.groupBy("lang").agg(*[F.kll_merge_agg_double(r, F.lit(size)).alias(f"all_{r}") for r in RULES])
    merged = merged.withColumnRenamed("lang", "of")
    groups = own.join(merged, F.col("lang").eqNullSafe(F.col("of")))
    limits = []
    for rule, (_, least) in RULES.items():
        sketch = F.when(F.col("docs") >= least_docs, F.col(rule)).otherwise(F.col(f"all_{rule}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        room = reach * F.greatest(high - low, F.lit(least))
        limits += [(low - room).alias(f"least_{rule}"), (high + room).alias(f"most_{rule}")]
    return groups.select("lang", "source", *limits)


def judge_quality(docs: DataFrame, least_docs: int = 100, reach: float = 6.0, **columns: str) -> DataFrame:
    """Counts of every row of ``docs``, ``base_failed``, ``broken`` (names of the rules it breaks) and ``kept``.

    A document that fails the base rules is not kept and has no say in the cutoffs. Null languages and sources are
    groups of their own. Null, empty and blank texts have no words and fail. Repeated rows are all judged and all
    count. An empty table gives an empty result. Columns other than the four named ones are not read.
    A text and its words must fit in a task's memory.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "rules")
    measured(docs, **columns).withColumn("base_failed", base_failed()).write.parquet(f"{folder}/measured")
    rows = spark.read.parquet(f"{folder}/measured").select("*", *[F.expr(value).alias(rule) for rule, (value, _) in RULES.items()])
    cutoffs(rows.where("NOT base_failed"), least_docs, reach).write.parquet(f"{folder}/cutoffs")
    limits = spark.read.parquet(f"{folder}/cutoffs").withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    broken = [F.when(~F.col(r).between(F.col(f"least_{r}"), F.col(f"most_{r}")), F.lit(r)) for r in RULES]
    judged = rows.join(limits, same, "left").withColumn("broken", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*broken))))
    kept = ~F.col("base_failed") & (F.size("broken") == 0)
    return judged.select("doc_id", "lang", "source", *COUNTS, "base_failed", "broken", kept.alias("kept"))
