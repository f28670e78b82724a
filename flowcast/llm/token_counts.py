"""Exact token counts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import cache
from heapq import heapify, heappop, heappush
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from flowcast.llm.vocabulary import PIECES, letter_bytes, read_vocabulary

#: Counts kept per Python worker; beyond that, the memory starts anew.
REMEMBERED = 500_000
BEFORE_WORD_SPACE = re.compile(r"(?<=\S)(?= )")
#: Letters, numbers and white space of Latin-1, whose classes don't change with the version of Unicode.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_PIECES = re.compile(
    PIECES.replace(r"[^\s\p{L}\p{N}]", f"[^{SPACES}{LETTERS}{NUMBERS}]")
    .replace(r"\p{L}", f"[{LETTERS}]").replace(r"\p{N}", f"[{NUMBERS}]").replace(r"\s", f"[{SPACES}]").replace(r"\S", f"[^{SPACES}]")
).findall
#: Room for the number of a symbol; the highest one stands for none.
BITS = 24
NO_SYMBOL = (1 << BITS) - 1


def numbered_merges(merges: Iterable[tuple[str, str]], numbers: dict[str, int]) -> dict[int, int]:
    """Rank and result of every merge by the numbers of its two symbols, each pair packed into one integer."""
    return {numbers[a] << BITS | numbers[b]: rank << BITS | numbers[a + b] for rank, (a, b) in enumerate(merges)}


def merged_length(symbols: list[int], merges: dict[int, int]) -> int:
    """Number of symbols left after all merges.

    The adjacent pair of the lowest rank (the leftmost of equals) is taken from a heap and
    merged in a linked list, until no pair can be merged: initial symbols minus merges.
    """
    count = size = len(symbols)
    symbols = [*symbols, NO_SYMBOL]  # both ends of the list lead here
    place_bits = size.bit_length()
    heap = [
        merge >> BITS << place_bits | i
        for i in range(size - 1)
        if (merge := merges.get(symbols[i] << BITS | symbols[i + 1])) is not None
    ]
    if not heap:
        return count
    heapify(heap)
    after, before = [*range(1, size + 1), size], [*range(-1, size - 1), size]
    while heap:
        lowest = heappop(heap)
        i = lowest & (1 << place_bits) - 1
        j = after[i]
        merge = merges.get(symbols[i] << BITS | symbols[j])
        if merge is None or merge >> BITS != lowest >> place_bits:
            continue  # one of the two was merged meanwhile
        symbols[i], symbols[j] = merge & NO_SYMBOL, NO_SYMBOL
        count -= 1
        k = after[i] = after[j]
        before[k] = i
        for left, right in ((before[i], i), (i, k)):
            if (merge := merges.get(symbols[left] << BITS | symbols[right])) is not None:
                heappush(heap, merge >> BITS << place_bits | left)
    return count


class _Counts(dict):
    """Token counts of the pieces of texts, each worked out once."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        numbers = spec["model"]["vocab"]
        self.merges = numbered_merges((m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]), numbers)
        self.of_byte = [numbers[letter] for letter, _ in sorted(letter_bytes().items(), key=itemgetter(1))]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[piece] = merged_length([self.of_byte[b] for b in piece.encode()], self.merges)
        return count

    def pieces(self, text: str) -> Iterable[str]:
        """The parts of a text that are merged on their own.

        Texts beyond Latin-1 are split by the library.  It gets them in stretches, cut before spaces that follow a
        visible character, since no piece reaches across these.
        """
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return (s[start:end] for s in BEFORE_WORD_SPACE.split(text) for _, (start, end) in self.split(s))
        return LATIN_PIECES(text)

    def of_text(self, text: str) -> int:
        """Tokens of a whole text."""
        for special in self.special:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum(map(self.of_text, parts))
        return sum(map(self.__getitem__, self.pieces(text)))


@cache
def _counts(vocabulary: str) -> _Counts:
    return _Counts(vocabulary)


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of each text (bigint), as the ``tokenizers`` library encodes it by default.

    Null and empty texts have 0 tokens.  Strings of special tokens inside a text count as
    those tokens; no begin or end token is added, and nothing is truncated.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    @pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        counts = _counts(vocabulary)
        return pd.Series([counts.of_text(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
