"""Mix sources to target weights by Sainte-Laguë apportionment.

Every source's documents are spread over shards and put in a seeded order, which cuts its words into
blocks of equal length. The blocks the mix holds are allocated to sources, and then to the shards of
each source, by highest quotients; a shard gives its first blocks in seeded order, over again where its
quota is larger than the shard. The document at which a quota ends is taken whole or not at all, or in part
where that would move the shard far from its quota. Quotas are numbers of blocks, so the work does not
depend on how many blocks there are.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabgrid.llm.batches import small_table
from cabgrid.llm.files import new_folder

BLANK, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]+"


def apportion(votes: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Sainte-Laguë: seats go to the highest quotients votes / (2 k + 1); party i gets ``most[i]`` at most.

    Ties go to the earlier party. Seats beyond all limits stay empty. Halving the interval finds a
    quotient that leaves a few seats, so the time does not grow with the number of seats.
    """
    seats = min(seats, sum(m for v, m in zip(votes, most) if v > 0))
    if seats <= 0:
        return [0] * len(votes)

    def held(quotient: float) -> list[int]:
        return [min(m, max(0, math.floor((v / quotient + 1) / 2))) if v > 0 else 0 for v, m in zip(votes, most)]

    low, high = 0.0, 2.0 * max(votes)  # high leaves all seats, low would fill every party
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (low, middle) if sum(held(middle)) <= seats else (middle, high)
    out = held(high)
    queue = [(-v / (2 * n + 1), i) for i, (v, n, m) in enumerate(zip(votes, out, most)) if v > 0 and n < m]
    heapq.heapify(queue)
    for _ in range(seats - sum(out)):
        _, i = heapq.heappop(queue)
        out[i] += 1
        if out[i] < most[i]:
            heapq.heappush(queue, (-votes[i] / (2 * out[i] + 1), i))
    return out


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: int) -> list[float]:
    """Shares of ``total`` by weight; none above ``repeats`` times its size, the excess shared again."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(total)
    while free:
        weight = sum(weights[i] for i in free)
        full = [i for i in sorted(free) if left * weights[i] > repeats * sizes[i] * weight]
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(repeats * sizes[i])
            free.discard(i)
        left = max(0.0, total - sum(targets))
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    repeats: int = 3,
    block_words: int = 16,
    shards: int = 1024,
    least_shard: int = 1 << 17,
    seed: int = 42,
    slack: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    carry: bool = False,
) -> DataFrame:
    """How many words of every document the mix takes.

    Sources in code point order, null last, have the ``weights`` in turn and share as many words as all
    documents hold. Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    the source should give) and ``taken`` (words this document gives, repeats counted, at most
    ``repeats`` times its size; ``taken mod size`` words are the beginning of one more, partial copy).
    A copy is partial only where a whole one or none would add or take more than the share ``slack`` of what
    its shard gives, as with a very long document.

    A shard holds ``least_shard`` words, or the ``shards``-th part of all words if that is more. Null and
    blank texts have size 0 and give nothing; repeated rows count each; reruns on the same rows agree.
    With ``carry``, the column ``row`` holds all columns of ``docs``.
    One row per source and shard comes to the driver: at most ``shards`` plus two per source.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "mixing")
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"),
        *([F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if carry else []),
    )
    sized.write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")

    totals = sized.groupBy("source").agg(F.sum("size").alias("words")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    words = [r["words"] for r in totals]
    total = sum(words)
    targets = capped_targets(words, [weights[i % len(weights)] for i in range(len(words))], total, repeats)
    shard_words = max(least_shard, total // shards)
    plan = small_table(
        spark,
        [(r["source"], w, t, w // shard_words + 1) for r, w, t in zip(totals, words, targets)],
        "of string, source_size long, target double, parts long",
    )
    placed = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("draw"), "parts"))

    held = placed.groupBy("source", "shard").agg(F.sum("size").alias("words")).collect()
    blocks = {(r["source"], r["shard"]): -(-r["words"] // block_words) for r in held}
    by_source: dict[str | None, list[int]] = {}
    for source, shard in sorted(blocks, key=lambda k: k[1]):
        by_source.setdefault(source, []).append(shard)
    limits = [repeats * sum(blocks[r["source"], s] for s in by_source[r["source"]]) for r in totals]
    quotas = []
    for r, seats in zip(totals, apportion(targets, round(total / block_words), limits)):
        own = by_source[r["source"]]
        sizes = [blocks[r["source"], s] for s in own]
        for shard, size, quota in zip(own, sizes, apportion(sizes, seats, [repeats * n for n in sizes])):
            whole, part = divmod(quota, size) if size else (0, 0)
            quotas.append((r["source"], shard, whole, part * block_words, int(slack * quota * block_words)))
    quota = small_table(spark, quotas, "of string, number long, whole long, part long, loose long")

    order = Window.partitionBy("source", "shard").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(order), F.lit(0))
    drawn = placed.withColumn("before", before)
    drawn = drawn.join(F.broadcast(quota), F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("number")))
    partial = F.greatest(F.lit(0), F.least("size", F.col("part") - F.col("before")))
    rounded = F.when(2 * partial >= F.col("size"), F.col("size")).otherwise(0)
    partial = F.when(F.abs(rounded - partial) <= F.col("loose"), rounded).otherwise(partial)
    return drawn.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") * F.col("size") + partial).alias("taken"),
        *(["row"] if carry else []),
    )


def mixed_documents(docs: DataFrame, text_col: str = "text", **options: object) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: a row per copy.

    Of a document that the mix takes in part, the last copy ends after the words taken; white space
    before them stays as it is.
    """
    drawn = mix_sources(docs, text_col=text_col, carry=True, **options).where("taken > 0")
    copies = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    # The possessive repeat never steps back, so long texts need no deep stack.
    beginning = F.regexp_substr(f"row.{text_col}", F.concat(F.lit(rf"^(?:{BLANK}*{WORD}){{"), left.cast("string"), F.lit("}+")))
    text = F.when(left < F.col("size"), beginning).otherwise(F.col(f"row.{text_col}"))
    return copies.select("row.*", text.alias("__text")).select(*[F.col("__text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
