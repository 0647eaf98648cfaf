"""Judge page urls by a list of canonical urls (host and beginning of the path), with DataFrame functions only.

A url fits a listed one if it has its host, or a subdomain, and its path begins like the listed path. So
each url is looked up under its host and all parent domains, with its path cut to every length that occurs
in the list. A blocked Bloom filter of the list drops nearly all lookups that find nothing where they arise;
a hash join with the list decides the rest exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8  # 64-bit words of a block; a key sets one bit in each
KEY_BITS = 32  # of the filter, for each key


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> list[Column]:
    """For each word of the key's block, the bit that the key sets: six bits of a second hash name it."""
    second = F.xxhash64(F.lit(1), key)
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """One row: the filter of the column ``key`` as an array of blocks, each an array of words."""
    bits = keys.select(_block(F.col("key"), blocks).alias("block"), F.array(*_bits(F.col("key"))).alias("bits"))
    filled = bits.groupBy("block").agg(F.array(*[F.expr(f"bit_or(bits[{i}])") for i in range(WORDS)]).alias("words"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")).join(filled, "block", "left")
    empty = F.array(*[F.lit(0).cast("long")] * WORDS)
    rows = F.sort_array(F.collect_list(F.struct("block", F.coalesce("words", empty).alias("words"))))
    return every.agg(rows["words"].alias("blocks"))


def _may_hold(blocks: Column, key: Column, count: int) -> Column:
    words = blocks[_block(key, count)]
    hits = [words[i].bitwiseAND(bit) != 0 for i, bit in enumerate(_bits(key))]
    out = hits[0]
    for hit in hits[1:]:
        out = out & hit
    return out


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    otherwise: str = "allow",
    most_blocks: int = 1 << 16,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` lists host, path and verdict. The longest rule that fits wins (host and path together; of
    equal ones the longer host); ``rule`` is its host and path, null if none fits, and the verdict is then
    ``otherwise``. Rules with a null are ignored; of rules with equal host and path, the verdict last in the
    alphabet holds. Null urls and urls without ``://`` have empty host and path. Repeated rows stay.
    An empty table gives an empty result.

    The filter has ``most_blocks`` blocks of 64 bytes at most, whatever the length of the list: beyond that
    it only lets more lookups through to the join. Urls are judged once each, then joined to their rows.
    """
    spark = pages.sparkSession
    listed = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    listed = listed.select(F.concat("host", F.lit("\n"), "path").alias("key"), F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict")
    count = listed.count()
    blocks = min(most_blocks, max(1, count * KEY_BITS // (64 * WORDS)))
    lengths = rules.select(F.length("path").alias("length")).distinct().agg(F.sort_array(F.collect_list("length")).alias("lengths"))

    located = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    urls = located.select("host", "path").distinct().withColumn("domain", F.explode(domains))
    lookups = urls.withColumn("length", F.explode(lengths.scalar())).where(F.col("length") <= F.length("path"))
    lookups = lookups.withColumn("key", F.concat("domain", F.lit("\n"), F.substring("path", F.lit(1), F.col("length"))))
    possible = lookups.where(_may_hold(bloom_blocks(listed, blocks).scalar(), F.col("key"), blocks))
    matches = possible.join(listed.hint("shuffle_hash"), "key")
    best = matches.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best"))
    judged = located.join(best, ["host", "path"], "left")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
