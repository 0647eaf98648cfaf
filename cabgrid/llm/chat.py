"""Chat formatting with a loss mask aligned by character offsets.

A conversation is rendered as one text, encoded once with offsets, and the spans of the assistant's
turns are laid over the tokens by binary search. Control strings are tokens of their own, so no token
reaches from a turn into the markup around it. The same strings inside a turn get a backslash after
their first character, one more where there are some already, which reading back takes away again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
_REST = r"(/?s>|/?INST\]|/?ROLE\]|\|endoftext\|>)"  # of a control string, or the tokenizer's own, after the first character
_PLAIN = re.compile(r"([<\[])(\\*)" + _REST)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _REST)
_TURN = re.compile(
    r"<s>(?:\[INST\](?P<user>.*?)\[/INST\]|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)</s>|(?P<assistant>.*?)</s>)", re.DOTALL
)


DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
FORMATTED = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("token_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def escape(text: str) -> str:
    """Text without control strings."""
    return _PLAIN.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One text of all (role, text) turns, and the character spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        if role == "user":
            head, tail = "<s>[INST]", "[/INST]"
        elif role == "assistant":
            head, tail = "<s>", "</s>"
        else:
            head, tail = f"<s>[ROLE]{escape(role)}[/ROLE]", "</s>"
        body = escape(text)
        parts += (head, body, tail)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(tail)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    out = []
    for m in _TURN.finditer(formatted):
        if m["user"] is not None:
            out.append(("user", unescape(m["user"])))
        elif m["assistant"] is not None:
            out.append(("assistant", unescape(m["assistant"])))
        else:
            out.append((unescape(m["role"]), unescape(m["other"])))
    return out


def token_spans(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """First and one past the last token of each sorted character span; offsets are (start, end) rows."""
    edges = np.array(spans, np.int64).reshape(-1, 2)
    first = np.searchsorted(offsets[:, 1], edges[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], edges[:, 1], side="left")
    return np.stack([first, np.maximum(first, last)], axis=1)


def format_conversations(messages: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``token_ids``, ``loss_mask`` and ``loss_spans``.

    ``messages`` has the columns conv_id, turn, role and text; others are not read. Turns go by turn number
    (null first), equal numbers by role and text. Null texts and roles are empty. ``loss_mask`` is true for
    tokens of the assistant's texts; ``loss_spans`` holds the characters that each run of them covers.
    Rows without conv_id form one conversation. An empty table gives an empty result.
    A conversation is one unit of work: it must fit in a task, as it must in a model's training step.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens([AddedToken(c, normalized=False, special=True) for c in CONTROLS])
        for batch in batches:
            rows = []
            for conv_id, turns in zip(*(c.to_pylist() for c in batch.columns)):
                formatted, spans = render([(t["role"], t["text"]) for t in turns])
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
                mask, covered = np.zeros(len(offsets), bool), []
                for first, last in token_spans(offsets, spans):
                    mask[first:last] = True
                    if last > first:
                        covered.append({"start": int(offsets[first, 0]), "end": int(offsets[last - 1, 1])})
                rows.append({"conv_id": conv_id, "formatted": formatted, "token_ids": encoded.ids, "loss_mask": mask.tolist(), "loss_spans": covered})
            yield pa.RecordBatch.from_pylist(rows, schema=FORMATTED)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(
        task,
        "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start:long,end:long>>",
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: sizes and SHA-256 digests of their turns and of the text under the mask.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_sha256`` covers the
    unescaped texts under the loss mask, one after the other, and ``loss_chars`` counts their code points.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = parse(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((conv_id, len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], DIGESTS)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        task, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
