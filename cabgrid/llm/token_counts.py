"""Count the tokens of a unigram vocabulary without building them.

An Aho-Corasick automaton finds every vocabulary piece in a word; dynamic programming keeps, for each
position, the best score and how many pieces it took. Ties follow the tokenizer: a later candidate must be
strictly better, and longer pieces come first. Words are counted once and then looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cabgrid.llm.batches import Lookup

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model with their scores, by id."""
    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class UnigramCounter:
    """Number of tokens that a unigram tokenizer with byte fallback makes of a text.

    A blank (U+0020) is written as ``SPACE`` and starts a new word, which no piece crosses; a text that begins
    with none gets one. A character that no piece covers scores ``UNKNOWN_PENALTY`` below the lowest piece and gives a token per UTF-8 byte.
    """

    def __init__(self, pieces: list[tuple[str, float]], most: int = 250_000) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known = Lookup(lambda word: self.word(SPACE + word), most)

    def word(self, word: str) -> int:
        """Tokens of one word, its leading ``SPACE`` included."""
        size = len(word)
        score, pieces = [0.0] * (size + 1), [0] * (size + 1)
        found: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, match in self.automaton.iter(word):
            found[last + 1].append(match)
        for end in range(1, size + 1):
            best, count = None, 0
            single = False
            for length, own in sorted(found[end], reverse=True):
                single |= length == 1
                total = own + score[end - length]
                if best is None or total > best:
                    best, count = total, pieces[end - length] + 1
            if not single:
                total = self.unknown + score[end - 1]
                if best is None or total > best:
                    best, count = total, pieces[end - 1] + len(word[end - 1].encode())
            score[end], pieces[end] = best, count
        return pieces[size]

    def text(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        return sum(map(self.known.__getitem__, words if words[0] else words[1:]))


@cache
def counter(model_file: str) -> UnigramCounter:
    """The counter of a Python worker, kept from task to task."""
    return UnigramCounter(vocabulary(model_file))


def token_counts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row, whole texts; null and empty texts have 0.

    An empty table gives an empty result. Other columns are not read.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(path).text
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(count, batch.column(1).to_pylist()), pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(task, "doc_id long, n_tokens long")


class PieceCounter:
    """Fewest tokens among the best cuts of a text into pieces, given with whole-number scores.

    A character that is no piece is a token of its own and scores ``unknown``. A cut's score and its number of tokens
    are held in one number: the score times ``SHIFT``, less one for every token.
    """

    SHIFT = 1 << 40

    def __init__(self, pieces: list[tuple[str, int]], unknown: int = -20_000, most: int = 250_000) -> None:
        self.automaton = ahocorasick.Automaton()
        scores: dict[str, int] = {}
        for piece, score in pieces:
            if piece:
                scores[piece] = max(score, scores.get(piece, score))
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score * self.SHIFT - 1))
        if scores:
            self.automaton.make_automaton()
        self.single = {p for p in scores if len(p) == 1}
        self.cut_at_blanks = not any(" " in p[1:] for p in scores)
        self.unknown = unknown * self.SHIFT - 1
        self.known = Lookup(lambda word: self.part(" " + word), most)

    def part(self, text: str) -> int:
        """Tokens of a text, or of a part of it that no piece reaches out of."""
        best = [0, *([None] * len(text))]
        found: list[list[tuple[int, int]]] = [[] for _ in text]
        for last, match in self.automaton.iter(text) if len(self.automaton) else ():
            found[last].append(match)
        for end, character in enumerate(text):
            ways = [best[end + 1 - length] + score for length, score in found[end]]
            if character not in self.single:
                ways.append(best[end] + self.unknown)
            best[end + 1] = max(ways)
        return -best[-1] % self.SHIFT

    def text(self, text: str | None) -> int | None:
        """Tokens of a whole text. Where pieces hold blanks only at their start, every blank begins a token."""
        if text is None or not self.cut_at_blanks:
            return text if text is None else self.part(text)
        first, *words = text.split(" ")
        return self.part(first) + sum(map(self.known.__getitem__, words))


def piece_counts(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``tokens`` of every row by the vocabulary ``pieces`` (piece, score), whole texts.

    Texts are matched as they are. A null text has null tokens, an empty one 0. Of a piece that repeats, the highest
    score counts; null and empty pieces don't. Every task holds the vocabulary. Other columns are not read.
    """
    vocabulary = [tuple(r) for r in pieces.where("piece IS NOT NULL AND score IS NOT NULL").select("piece", "score").collect()]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = PieceCounter(vocabulary).text
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([count(t.as_py()) for t in batch.column(1)], pa.int64())], ["doc_id", "tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(task, "doc_id long, tokens long")
