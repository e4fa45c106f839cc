"""Token ids by the byte-level tokenizer's files, at full speed for every text."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import tiktoken
from tokenizers import Tokenizer

#: How the byte-level vocabulary cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
#: Runs of white space from this length on go to the slower tokenizer, as the faster
#: one's pattern needs stack for each character of a run.
LONG_SPACE = 100_000


@cache
def byte_ranks(folder: str) -> dict[bytes, int]:
    """Ids of the byte-level vocabulary, by the bytes of their tokens."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@cache
def _fast(folder: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_ranks(folder),
                             special_tokens=END_OF_TEXT)


@cache
def _slow(folder: str, plain: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = plain
    return tokenizer


def byte_ids(text: str, folder: str, plain: bool = False) -> list[int]:
    """Ids of a whole text, as ``byte_bpe_50k.json`` in ``folder`` gives them.  The rank
    file beside it gives the same in a fifth of the time.  The end-of-text mark is one
    token where it stands in a text; with ``plain``, it is text like any other."""
    if len(text) >= LONG_SPACE and max(map(len, re.findall(r"\s+", text)), default=0) >= LONG_SPACE:
        return _slow(folder, plain).encode(text, add_special_tokens=False).ids
    if plain:
        return _fast(folder).encode_ordinary(text)
    return _fast(folder).encode(text, allowed_special="all", disallowed_special=())
