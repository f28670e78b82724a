"""Byte-pair vocabularies in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import cache

import tiktoken

#: How the vocabulary's pre-tokenizer splits a text into pieces that are merged on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> str:
    """The file's text, read where the job starts; tasks get it with their function."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def letter_bytes() -> dict[str, int]:
    """Which byte each letter of a byte-level vocabulary stands for.

    Bytes that print in Latin-1 are their own letters; the others follow from U+0100 on.
    """
    prints = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """Encodes whole texts into the vocabulary's ids; its special tokens count as such inside texts too."""
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    of = letter_bytes()
    ranks = {bytes(of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
