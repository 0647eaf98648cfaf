"""Quality counts against a plain statement of them, and cutoffs that follow language and source."""

from __future__ import annotations

import random
import re

from cabgrid.llm import quality_rules
from tests.llm.test_operators import prose

DOCS = "doc_id long, text string, lang string, source string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def stated(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_counts_agree_with_their_statement():
    draw = random.Random(2)
    texts = [None, "", " \n\t", "a " * 30, "a\n\na\n a\nb", "é中😀 #x|\x85 y z\x1cq", prose(1, 60) + " " + prose(1, 20)]
    texts += ["".join(draw.choice(["a ", "b ", "c\n", "#", "é"]) for _ in range(draw.randrange(120))) for _ in range(200)]
    for text in texts:
        assert quality_rules.measures(None if text is None else text.encode()) == stated(text), repr(text)


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(quality_rules, "hash", lambda word: 1, raising=False)
    words = prose(3, 50).encode().split()
    assert quality_rules.repeated_words(words) == 0
    assert quality_rules.repeated_words(words + words[:9]) == 18


def test_documents_are_judged_among_their_own(spark):
    """Half of the words of the source "code" carry a symbol, which is right there and nowhere else."""
    def code(seed):
        return " ".join(w + ("|" if i % 2 else "") for i, w in enumerate(prose(seed, 80).split()))

    rows = [(i, prose(i, 80), "en", "news", "") for i in range(150)] + [(200 + i, code(i), "en", "code", "") for i in range(150)]
    odd = [(500, code(500), "en", "news", ""), (501, prose(501, 19), "en", "news", ""), (502, "so it goes " * 30, "en", "news", ""), (503, None, None, None, ""), (504, prose(504, 80), None, None, ""), (504, prose(504, 80), None, None, "")]
    docs = spark.createDataFrame(rows + odd, DOCS).repartition(4)
    got = quality_rules.judge_quality(docs).collect()
    assert len(got) == len(rows) + len(odd)
    assert {r.doc_id for r in got if not r.kept} == {500, 501, 502, 503}
    assert {r.doc_id for r in got if r.base_failed} == {501, 502, 503}
    assert [r.broken for r in got if r.doc_id == 500] == [["symbols"]]
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_small_groups_take_the_cutoffs_of_their_language(spark):
    rows = [(i, prose(i, 80), "en", f"site{i}", "") for i in range(120)] + [(500, prose(500, 80).replace(" ", "# "), "en", "other", "")]
    assert [r.doc_id for r in quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).where("NOT kept").collect()] == [500]
