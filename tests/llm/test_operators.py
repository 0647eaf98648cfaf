"""Operators for training data against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer, models, pre_tokenizers

from cabgrid.llm import chat, decontaminate, encoder, mixing, neighbours, quality, simhash, token_counts, token_files, url_filter, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string"
WORDS = [a + b for a in "ka lo mi ru te vo zu".split() for b in "ba den fi gor hul ster".split()]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, null, blank and long texts, a null source, a hot source and a clashing extra column."""
    texts = [prose(i, 60) for i in range(30)] + [prose(1, 60)] * 5 + [prose(2, 60) + " end"] + [None, "", " \n ", "one", prose(9, 9000), "a  b\n c<|endoftext|>é中"]
    return [(i, t, "en", None if i % 9 == 0 else ["hot", "b"][i % 5 == 0], None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(docs, rows, none):
    def brute(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: brute(t) for i, t, *_ in rows}
    group = dict.fromkeys(prints)
    for i in sorted(prints):
        if group[i] is None:
            ahead = [i]
            while ahead:
                at = ahead.pop()
                group[at] = i
                ahead += [j for j in prints if group[j] is None and (prints[at] ^ prints[j]).bit_count() <= 4]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicate_groups(none).count() == 0


def test_links_within_large_buckets_connect_the_same_groups():
    prints = np.unique(np.random.default_rng(1).integers(0, 1 << 12, 300).astype(np.uint64))
    a, b = simhash._forest(prints, 1)
    assert len(a) < len(prints) and all((int(prints[x]) ^ int(prints[y])).bit_count() <= 1 for x, y in zip(a, b))


def test_token_files_round_trip(docs, rows, none):
    tokenizer, at, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, []
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_files.tokenized(docs).collect())) == want
    assert token_files.tokenized(none).count() == 0


def test_copies_do_not_crowd_the_dictionary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [(prose(i, 30),) for i in range(6)]
    plain, crowded = (spark.createDataFrame(rows, "text string") for rows in (texts, [t for t in texts for _ in range(20)]))
    assert token_files.train_dictionary(crowded, path, "text", 6, 64, 1 << 16) == token_files.train_dictionary(plain, path, "text", 6, 64, 1 << 16)


def test_encoder_agrees_with_the_library_on_odd_white_space():
    words = encoder.word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw, marks = random.Random(3), list(" \n\t\x1c\x85\xa0　abT's1!é中😀") + ["<|endoftext|>", " the", "  "]
    for _ in range(3000):
        text = "".join(draw.choice(marks) for _ in range(draw.randrange(12)))
        assert words.encode(text) == np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_source_mix(docs, rows, none):
    out = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    assert {i: r.size for i, r in out.items()} == sizes and all(0 <= r.taken <= 3 * r.size for r in out.values())
    for source in {r[3] for r in rows}:
        own = [out[r[0]] for r in rows if r[3] == source]
        assert own[0].source_size == sum(r.size for r in own) and abs(sum(r.taken for r in own) - own[0].target) <= 48
    again = {r.doc_id: r for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == out
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = dict.fromkeys(sizes, 0)
    for r in mixed.collect():
        taken[r.doc_id] += len(r.text.split())
    assert {i: n for i, n in taken.items() if n} == {i: r.taken for i, r in out.items() if r.taken}
    assert mixing.mix_sources(none).count() == 0


def test_mix_takes_whole_documents(spark):
    """Only a document that makes up much of its source is cut."""
    rows = [(i, prose(i, 40 + i % 7), "ab"[i % 2]) for i in range(600)] + [(600, prose(600, 9000), "c"), (601, prose(601, 9000), "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    whole, mixed = {i: t for i, t, _ in rows}, mixing.mixed_documents(docs, weights=(3, 3, 1)).collect()
    cut = [r.doc_id for r in mixed if r.text != whole[r.doc_id]]
    assert len(cut) == 1 and cut[0] >= 600
    for source, share in zip("abc", (3, 3, 1)):
        words = sum(len(r.text.split()) for r in mixed if r.source == source)
        assert abs(words / sum(len(t.split()) for t in whole.values()) - share / 7) < 0.01


def test_apportionment_takes_the_highest_quotients():
    draw = random.Random(5)
    for _ in range(200):
        votes = [draw.randrange(1, 50) for _ in range(draw.randrange(1, 6))]
        most, seats = [draw.randrange(0, 8) for _ in votes], draw.randrange(0, 25)
        quotients = sorted(((v / (2 * k + 1), -i) for i, (v, m) in enumerate(zip(votes, most)) for k in range(m)), reverse=True)[:seats]
        assert mixing.apportion(votes, seats, most) == [sum(-i == at for _, i in quotients) for at in range(len(votes))]


def test_token_counts(docs, rows):
    pieces = token_counts.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows}
    assert dict(map(tuple, token_counts.token_counts(docs).collect())) == want


def test_quality_learns_from_labels(spark):
    """Shouted text is bad here; a third of the labels is missing, and a fifth of all documents is held out."""
    texts = [(i, prose(i, 80).upper() + "!!" if i % 3 == 0 else prose(i, 80)) for i in range(400)]
    docs = spark.createDataFrame([*texts, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i % 7 == 0 else int(i % 3 != 0)) for i in range(400)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    held = [r for i, r in got.items() if r.held_out and i < 400]
    assert len(got) == 402 and 40 < len(held) < 120 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(r.predicted == int(r.doc_id % 3 != 0) for r in held) >= 0.95 * len(held)


def test_quality_learns_once_from_each_id(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(quality.AttentionModel, "fit", lambda self, bags, labels: learned.append((bags, labels)) or self)
    ids = [i for i in range(40) if zlib.crc32(str(i).encode()) % 5][:3]
    docs = [(ids[0], prose(i, 50)) for i in range(30)] + [(ids[1], "short"), (ids[1], "short"), (ids[2], "text")]
    quality.fit_quality(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame([(i, 1) for i in ids], "doc_id long, quality int"))
    assert [len(bags) for bags, _ in learned] == [3]


def test_quality_learns_from_whole_documents(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(quality.AttentionModel, "fit", lambda self, bags, labels: learned.append([len(b) for b in bags]) or self)
    ids = [i for i in range(40) if zlib.crc32(str(i).encode()) % 5][:3]
    docs = spark.createDataFrame([(i, "x" * quality.PASSAGE * n) for i, n in zip(ids, (1, 90, 5000))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in ids], "doc_id long, quality int")
    quality.fit_quality(docs, labels)
    quality.fit_quality(docs, labels, most_passages=100)
    assert learned == [[1, 90, 5000], [1, 90]]


def test_neighbours(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((600, 8)).astype(np.float32)
    vectors[100:140] = vectors[50]  # copies: ties go to the smallest ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (650, [0.0] * 8), (700, [float("nan")] * 8), (701, [None] * 8), (702, [1.0])]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), shard_rows=200).collect()
    found = {(r.query_id, r["rank"]): r for r in got}
    hits, x = 0, vectors.astype(np.float64)
    for q in range(0, 600, 50):
        scores = x @ x[q] / np.linalg.norm(x, axis=1) / np.linalg.norm(x[q])
        best = [i for i in np.lexsort((np.arange(600), -scores.round(12))) if i != q][:5]
        hits += sum(found[q, k + 1].vec_id == i for k, i in enumerate(best))
        assert all(abs(found[q, k].score - scores[found[q, k].vec_id]) < 1e-12 for k in range(1, 6))
    assert len(got) == 60 and hits >= 54


def test_neighbours_within_each_length(spark):
    rows = [(i, [1.0, float(i), -1.0]) for i in range(20)] + [(50, [1.0, 2.0, 3.0, 4.0]), (51, [1.0, 2.0, 3.0, 5.0]), (100, [1.0] * 5)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), shard_rows=8).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [*((0, i, i) for i in range(1, 6)), (50, 1, 51)]
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_archives_round_trip_at_any_split(spark):
    html = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "<p>é" * 5000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x.example/{i} y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    manifest = warc.write_archives(pages, warc.new_folder(spark, "archives"))
    first = {0: None, 1: None, 2: 0, 3: None, 4: 3, 5: None, 6: 0}
    for size in (37, 1 << 20):
        got = {r.page_id: r for r in warc.read_archives(manifest, range_bytes=size).collect()}
        assert {i: r.refers_to for i, r in got.items()} == first
        for i, text in enumerate(html):
            data = (text or "").encode()
            assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert got[i].record_type == ("response" if first[i] is None else "revisit") and got[i].payload in (data, None)


def test_chat_masks(spark):
    """The texts are made up; some hold the template's control strings and escaped ones."""
    hostile = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s> <s>", "  lead", "é中 ", "", None, "<|endoftext|>"]
    rows = [(c, t, ["user", "assistant", "system", None][(c + t) % 4], hostile[(3 * c + t) % 7]) for c in range(9) for t in range(8)]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for c in range(9):
        turns = [(r or "", x or "") for k, _, r, x in rows if k == c]
        assert chat.parse(got[c].formatted) == turns
        loss = [chat.unescape(got[c].formatted[s.start : s.end]) for s in got[c].loss_spans]
        assert loss == [x for r, x in turns if r == "assistant" and x]
        assert len(got[c].token_ids) == len(got[c].loss_mask)


def test_urls(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("x.org", "/ab", "block"), (None, "/", "block")]
    urls = {"http://A.Example.NET/en/1?q": ("example.net/en/", "allow"), "http://b.net/de": ("net/", "block"), "http://bnet/de": (None, "allow"), "http://b.net": (None, "allow"), "http://x.org/abc#d": ("x.org/ab", "block"), "x.org/abc": (None, "allow"), None: (None, "allow"), "http://b.net/\nde": ("net/", "block")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls])], "page_id long, url string, rule string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in got) == [(i, v[0] or "", v[1]) for i, v in enumerate([*urls.values(), *urls.values()])]


def test_benchmark_items(spark, none):
    items = [(i, prose(500 + i, 20 + i)) for i in range(30)]
    reworded = items[3][1].split()
    reworded[4] = reworded[9] = "other"
    texts = {0: prose(1, 300), 1: prose(2, 70) + " " + items[7][1].upper() + ". " + prose(3, 50), 2: " ".join(reworded), 3: None, 4: ""}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_benchmark_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 7), (2, 3)]
    assert decontaminate.find_benchmark_items(none, benchmark).count() == 0


def test_benchmark_items_cut_short(spark):
    items = [(i, prose(500 + i, 59), prose(700 + i, 4)) for i in range(30)]
    begun = " ".join(items[7][1].split()[:-5])
    docs = spark.createDataFrame([(0, prose(1, 90) + " " + begun + " " + prose(2, 50)), (1, begun + " " + items[7][2])], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, benchmark).collect()) == [(0, 7), (1, 7)]
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, benchmark, answer_col="answer").collect()] == [(1, 7)]


def test_benchmark_in_parts_and_long_documents(spark):
    """Every item is found in every text, also where a long text is taken apart."""
    items = [(i, prose(500 + i, 40)) for i in range(30)]
    filler = prose(1, 60_000)
    cut = filler.index(" ", decontaminate.SLICE // 4)
    long = (filler[:cut] + " ") * 4
    long = long[: decontaminate.SLICE - 120] + " " + items[7][1] + " " + filler + " " + items[8][1]
    docs = spark.createDataFrame([(0, long), (1, items[3][1]), (2, items[29][1]), (None, items[0][1])], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = [(0, 7), (0, 8), (1, 3), (2, 29), (None, 0)]
    for size in (1 << 20, 2000):
        found = decontaminate.find_benchmark_items(docs, benchmark, part_bytes=size).collect()
        assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == want and all(r.common == 1 for r in found)


def test_pieces_of_a_text_overlap(monkeypatch):
    monkeypatch.setattr(decontaminate, "SLICE", 1000)
    words = prose(1, 1000).encode().split()
    pieces = [p for _, part in decontaminate.slices(pa.array([b",".join(words)]), 100) for p in part]
    end = 0
    for piece in pieces:
        start = next(i for i in range(0, len(words), decontaminate.BLOCK) if words[i : i + len(piece)] == piece)
        assert start <= max(0, end - 100)
        end = start + len(piece)
    assert end == len(words) and len(pieces) > 5
