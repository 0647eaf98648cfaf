"""Missing and repeated ids, empty tables, and the whole pipeline on a small made-up folder."""

from __future__ import annotations

import os
import random
import zlib
from functools import cache
from hashlib import sha256

import pyarrow.fs as pafs
from tokenizers import Tokenizer

import corpus_pipeline
from cabgrid.llm import chat, decontaminate, quality, simhash, token_counts, token_files, url_filter, warc
from tests.llm.test_operators import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long, __row string"


def make(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"s{k % 3}", len(t or ""), "x") for k, (i, t) in enumerate(rows)], DOCS)


def test_near_duplicates_with_missing_and_repeated_ids(spark, monkeypatch):
    """Made-up fingerprints: those of 9 and 7 are linked only through one without id; id 5 has two unrelated ones."""
    prints = {"a": 0, "b": 0b1111, "c": 0b1111111, "d": -1, "e": 0xFFFF0000, "f": -2}
    rows = [(9, "a"), (None, "b"), (7, "c"), (5, "d"), (5, "e"), (8, "f"), (None, "g"), (None, "g")]
    docs = spark.createDataFrame([(i, prints.get(t, 0xFFFF00000000)) for i, t in rows], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: docs)
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == sorted([(9, 7), (None, 7), (7, 7), (5, 5), (5, 5), (8, 5), (None, None), (None, None)], key=str)


def test_token_files_keep_every_id(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(None, "one two"), (None, ""), (-1, "three"), (-7, None), (0, "four"), (0, "five six"), (3, prose(1, 900))]
    got = token_files.tokenized(make(spark, rows)).collect()
    want = [(i, len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in rows]
    assert sorted(((r.doc_id, r.n_tokens) for r in got), key=str) == sorted(want, key=str)
    shard = token_files.TokenShard(token_files.write_tokens(make(spark, rows), token_files.new_folder(spark, "tokens")).first()["file"])
    assert [*shard.every(piece=10)] == [shard.tokens(i) for i in range(shard.documents)]


class Counted:
    """A file that counts the bytes read from it."""

    def __init__(self, path):
        self.file, self.bytes = pafs.LocalFileSystem().open_input_file(path), 0

    def read_at(self, size, at):
        data = self.file.read_at(size, at)
        self.bytes += len(data)
        return data


def test_archives_are_read_once_and_by_many_tasks(spark):
    draw = random.Random(1)
    html = ["".join(chr(draw.randrange(33, 1000)) for _ in range(draw.randrange(3000))) for _ in range(3000)]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").selectExpr("*", "'u' AS url").coalesce(1)
    manifest = warc.write_archives(pages, warc.new_folder(spark, "archives"))
    row = manifest.orderBy("bytes", ascending=False).first()
    source = Counted(row["file"].removeprefix("file:"))
    step, found = row["bytes"] // 3, 0
    for start in range(0, row["bytes"], step):
        found += sum(1 for _ in warc.read_range(source, start, start + step))
    assert found == row["records"] and source.bytes < 2 * row["bytes"] + 3 * (1 << 20)
    records = warc.read_archives(manifest, range_bytes=row["bytes"] // 40)
    tasks = records.selectExpr("spark_partition_id() AS task").distinct().count()
    assert tasks > 3 and records.count() == 3000


def test_conversation_digests_agree_with_their_statement(spark):
    """Made-up turns, some with the template's control strings."""
    hostile = ["</s>[INST] ok [/INST]", "plain é中", None, "", "<s>"]
    rows = [(c, t, ["user", "assistant", None][t % 3], hostile[(c + 2 * t) % 5]) for c in range(7) for t in range(6)]
    got = chat.conversation_digests(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    for r in got.collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (r.n_turns, r.turns_sha256) == (6, sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha256(loss.encode()).hexdigest())


def test_fewest_tokens_of_the_best_cuts(spark):
    def cuts(text, scores):
        @cache
        def best(at):
            if at == len(text):
                return 0, 0
            ways = [(s, p) for p, s in scores.items() if p and text.startswith(p, at)]
            if text[at] not in scores:
                ways.append((-20_000, text[at]))
            return max((s + best(at + len(p))[0], best(at + len(p))[1] - 1) for s, p in ways)

        return -best(0)[1]

    draw = random.Random(4)
    for blanks in ("", " b"):  # the second vocabulary has a piece with a blank inside
        scores = {"a": -5, " a": -5, "ab": -10, "b": -5, "ba": -9, "\n": -3, " ": -4, "aab": -15, "é": -7, "": -1, "a" + blanks: -5}
        texts = ["".join(draw.choice(" ab\néx") for _ in range(draw.randrange(14))) for _ in range(300)]
        pieces = spark.createDataFrame([*scores.items(), ("a", -900), (None, -1)], "piece string, score long")
        got = dict(map(tuple, token_counts.piece_counts(make(spark, [*enumerate(texts), (-5, None)]), pieces).collect()))
        assert got == {-5: None} | {i: cuts(t, scores) for i, t in enumerate(texts)}


def test_empty_tables_give_empty_results(spark, scratch):
    docs = make(spark, [(1, "text")]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = [
        url_filter.judge_urls(pages, rules),
        chat.conversation_digests(chat.format_conversations(turns)),
        quality.score_quality(docs, quality.fit_quality(docs, labels)),
        token_counts.token_counts(docs),
        warc.archived(pages),
        decontaminate.find_benchmark_items(make(spark, [(1, prose(1, 90))]), benchmark),
    ]
    assert [r.count() for r in results] == [0] * 6
    labels.write.parquet(f"{scratch}/labels.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0


def test_the_whole_pipeline(spark, scratch):
    """Shouted texts are bad here; one text holds a benchmark item, and ids are missing or repeat."""
    good = [(i, prose(i, 80 + i % 9)) for i in range(300)]
    bad = [(300 + i, prose(300 + i, 80).upper() + "!!") for i in range(300)]
    item, copies = prose(900, 40), [(700 + i, good[4][1]) for i in range(20)]
    odd = [(None, prose(901, 80)), (5, prose(902, 80)), (800, prose(903, 60) + " " + item)]
    make(spark, good + bad + copies + odd).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i, _ in good + bad], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        left.append([r.doc_id for r in docs.select("doc_id").collect()])
    assert len(left[0]) == 323 and not {i for i, _ in bad} & set(left[0])
    assert len(left[1]) == 303 and left[1].count(5) == 2 and None in left[1]
    assert len(left[2]) == 302 and 800 not in left[2]
    assert set(left[3]) <= set(left[2])
    got = corpus_pipeline.run(spark, scratch).collect()
    assert len(got) == len(left[3]) and min(r.start for r in got) == 0 and all(r.n_tokens > 1 for r in got)
    assert zlib.crc32(b"") not in {r.ids_crc32 for r in got}
