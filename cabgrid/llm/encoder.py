"""Byte-level BPE for whole tables: the library's merges, with the ids of recent words kept at hand.

Text repeats words far more often than it shows new ones, so most words are looked up. Words are cut where
the tokenizer cuts anyway, before a space that follows no other white space; results are the library's own.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from cabgrid.llm.batches import Lookup, by_size

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACES = regex.compile(r"\s ")
_BEFORE_SPACES = regex.compile(r"(?<!\s)(?= )", regex.V1)


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(other)}


class WordEncoder:
    """Ids as little-endian unsigned 32-bit integers, equal to ``encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str, most: int = 250_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters, self.merge = _byte_letters(), self.tokenizer.model.tokenize
        self.blank = chr(self.letters[ord(" ")])
        self.pieces = Lookup(self._piece, most)
        self.words = Lookup(self._word, most)
        self.packers = [struct.Struct(f"<{n}I").pack for n in range(65)]

    def _merged(self, letters: str) -> bytes:
        """Ids of a piece that is written in the vocabulary's letters."""
        ids = [t.id for t in self.merge(letters)]
        return self.packers[len(ids)](*ids) if len(ids) < 65 else struct.pack(f"<{len(ids)}I", *ids)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        return self._merged(piece.encode().decode("latin-1").translate(self.letters))

    def _word(self, word: str) -> bytes:
        """Ids of the word after a space. Letters of other scripts are left to the library to class."""
        if word.isascii():
            if word.isalpha():
                return self._merged(self.blank + word)
        elif max(word) > "ɏ":
            return self._whole(" " + word)
        elif word.isalpha():
            return self._piece(" " + word)
        if word[:-1].isalpha() and not word[-1].isalnum():
            return self.words[word[:-1]] + self.pieces[word[-1]]
        first, *others = PIECES.findall(" " + word)
        start = self.words[first[1:]] if first[1:].isalpha() else self.pieces[first]
        return start + b"".join(map(self.pieces.__getitem__, others))

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        if any(s in text for s in self.special):
            return self._whole(text)
        if _SPACES.search(text):
            first, *rest = _BEFORE_SPACES.split(text)
            words = [w[1:] for w in rest]
        else:
            first, *words = text.split(" ")
        return self._first(first) + b"".join(map(self.words.__getitem__, words))

    def _first(self, word: str) -> bytes:
        """Ids of a text's first word, which follows no space."""
        if not word.isascii():
            return self._whole(word)
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(word)))

    def _ordinary(self, text: str) -> bool:
        """Whether the text can be cut at every space."""
        return not (any(s in text for s in self.special) or _SPACES.search(text))

    def encode_column(self, column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[bytes]:
        """Ids of each text of an Arrow column; null is empty. Different words of many texts are looked up once."""
        whole = pa.RecordBatch.from_arrays([column], ["text"])
        for part in by_size(whole, 0, most_bytes):
            yield from self._encode_part(pc.fill_null(part.column(0), ""))

    def _encode_part(self, column: pa.Array) -> Iterator[bytes]:
        lists = pc.split_pattern(column, " ")
        found = lists.flatten().dictionary_encode()
        word = found.indices.to_numpy()
        ids = list(map(self.words.__getitem__, found.dictionary.to_numpy(zero_copy_only=False).tolist()))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        first = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        counts = sizes[word]
        counts[first[:-1]] = 0  # a text's first word follows no space
        ends = np.append(0, np.cumsum(counts))
        out = pool[np.repeat(starts[word] - ends[:-1], counts) + np.arange(ends[-1])]
        for text, begin, end in zip(column.to_pylist(), ends[first[:-1]].tolist(), ends[first[1:]].tolist()):
            if self._ordinary(text):
                yield self._first(text.partition(" ")[0]) + out[begin:end].tobytes()
            else:
                yield self.encode(text)


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker, kept from task to task."""
    return WordEncoder(path)
