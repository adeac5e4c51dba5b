"""Token ids of byte-level tokenizers, read from their JSON files."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that such vocabularies write as themselves; the others stand as code points from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON; by default ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class ByteEncoder:
    """Encodes whole texts to the tokenizer's own ids, special tokens in a text included.

    Merging by ranks takes a fifth of the time that the tokenizer's library needs. Ids must
    rise in the order of merges, as they then serve as ranks.
    """

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        merged = [vocabulary[(merge if isinstance(merge, str) else "".join(merge)).replace(" ", "")] for merge in spec["model"]["merges"]]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("not a byte-level tokenizer whose ids follow its merges")
        byte_of = {chr(b): b for b in PRINTABLE}
        byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self._ranks = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._ranks.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of millions of spaces is too long for its pattern search
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def byte_encoder(tokenizer_json: str) -> ByteEncoder:
    """The encoder of a tokenizer, built once in each Python process."""
    return ByteEncoder(tokenizer_json)
