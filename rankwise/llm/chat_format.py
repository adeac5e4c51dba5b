"""Render conversations with a chat template, tokenize them once and mask what to learn.

The template marks turns with control strings that the tokenizer knows as special
tokens, so no token spans a border between text and template. The same strings inside a
text are escaped, and reading back undoes it. The loss mask comes from offsets: the
sorted spans of the assistant's texts are intersected with the sorted token spans by
binary search.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rankwise.llm.arrays import merged_spans

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

# Tokens and offsets take many times the text's memory: a task holds them for about this much text at once.
BATCH_CHARS = 1 << 20

FORMATTED = "conv_id long, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
_NUMBERS = pa.list_(pa.int32())
FORMATTED_TYPES = {"conv_id": pa.int64(), "formatted": pa.string(), "token_ids": _NUMBERS, "token_starts": _NUMBERS, "token_ends": _NUMBERS, "loss_mask": pa.list_(pa.bool_())}

REPORT = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
REPORT_TYPES = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


def escape(text: str) -> str:
    """Text in which no control string can occur; ``unescape`` gives the text back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The conversation as one string, and the (start, end) spans of the texts to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    turns = [part.split(TEXT, 1) for part in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(body.removesuffix(END))) for role, body in turns]


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """True for each token that overlaps one of the sorted, disjoint spans."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    next_span = np.minimum(np.searchsorted(spans[:, 1], starts, "right"), len(spans) - 1)
    return (spans[next_span, 0] < ends) & (starts < spans[next_span, 1])


def _record_batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))


def _formatter(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in (TURN, TEXT, END)])
        for batch in batches:
            rows, size = [], 0
            for conversation, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns"), strict=True):
                formatted, spans = render([(t["role"] or "", t["text"] or "") for t in turns.as_py()])
                code = tokenizer.encode(formatted, add_special_tokens=False)
                starts, ends = np.array(code.offsets, np.int32).reshape(-1, 2).T
                rows.append((conversation, formatted, np.array(code.ids, np.int32), starts, ends, mask_tokens(starts, ends, spans)))
                size += len(formatted)
                if size > BATCH_CHARS:
                    yield _record_batch(rows, FORMATTED_TYPES)
                    rows, size = [], 0
            yield _record_batch(rows, FORMATTED_TYPES)

    return run


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per conversation: its template text, tokens with offsets, and loss mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns come in
    order of ``turn`` (NULL first; ties by role, then text), repeated rows included.
    NULL roles and texts are empty. Only texts of the role ``assistant`` are learned.
    Rows without a conv_id form one conversation. ``tokenizer_file`` is a byte-level
    tokenizer's JSON file; by default ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    # Token offsets keep their leading white space, so that masked tokens hold whole texts.
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, trim_offsets=False, use_regex=True)
    conversations = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return conversations.mapInArrow(_formatter(tokenizer.to_str()), FORMATTED)


def learned_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The text under the mask; tokens that share a character count it once."""
    spans = merged_spans(starts[mask], ends[mask])
    return unescape("".join(formatted[start:end] for start, end in zip(*(s.tolist() for s in spans), strict=True)))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, formatted, *tokens in zip(*(batch.column(c) for c in ("conv_id", "formatted", "token_starts", "token_ends", "loss_mask")), strict=True):
            formatted = formatted.as_py()
            turns = read_turns(formatted)
            told = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
            learned = learned_text(formatted, *(t.values.to_numpy(zero_copy_only=False) for t in tokens))
            rows.append((conversation.as_py(), len(turns), told.hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
        yield _record_batch(rows, REPORT_TYPES)


def chat_format_report(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of what the formatted conversations hold: all turns, and the text under the loss mask."""
    return format_conversations(turns, tokenizer_file).mapInArrow(_read_back, REPORT)
