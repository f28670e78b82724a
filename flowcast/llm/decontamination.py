"""Finding benchmark items inside documents by SimHash over item-sized windows."""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SHINGLE_WORDS = 5
BITS = 64
FOUND = "array<struct<item_id bigint, similarity double, first_word bigint, n_words bigint>>"


def _sign_bits(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of 64-bit hashes, one row per hash."""
    return np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS).astype(np.float32) * 2 - 1


def _packed(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(">u8").astype(np.uint64).ravel()


def _number(word: str) -> int:
    """The same number for equal words everywhere, never 0."""
    return xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) | 1 << 63


class ItemIndex:
    """Benchmark items by the shingles they hold and by blocks of their fingerprints.

    Shingles are weighted by their rarity in the whole benchmark, so that stock phrases which many
    items share say little about any of them.  ``shared`` tells how many of its ``n_texts``
    distinct texts hold a shingle, for those held by more than one.
    """

    def __init__(self, items: list[tuple[int, str]], max_bits: int, shared: dict[int, int], n_texts: int):
        self.max_bits = max_bits
        self.words: dict[str, int] = {}
        self.ids, self.sizes, self.shingles = [], [], []
        for item_id, text in items:
            words = (text or "").lower().split()
            if words:
                self.words.update((w, _number(w)) for w in words if w not in self.words)
                self.ids.append(item_id)
                self.sizes.append(len(words))
                self.shingles.append(self.shingles_of(words))
        held: dict[int, list[int]] = defaultdict(list)
        for size, shingles in zip(self.sizes, self.shingles):
            for h in set(shingles.tolist()):
                held[h].append(size)
        #: Weight of a shingle that one text of the benchmark has, or none.
        self.new_weight = float(np.log1p(n_texts))
        self.weight = {h: float(np.log1p(n_texts / n)) for h, n in shared.items()}
        self.sizes_with = {h: set(sizes) for h, sizes in held.items()}
        self.known = np.array(sorted(held), np.uint64)
        self.prints = np.array([self.fingerprint(s) for s in self.shingles], np.uint64)
        edges = np.linspace(0, BITS, max_bits + 2).round().astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.by_block: dict[tuple, list[int]] = defaultdict(list)
        for i, value in enumerate(self.prints):
            for k, (shift, mask) in enumerate(self.blocks):
                self.by_block[self.sizes[i], k, int((value >> shift) & mask)].append(i)

    @staticmethod
    def hashes(numbers: np.ndarray, words: int) -> np.ndarray:
        """Hash of every run of ``words`` word numbers."""
        rows = np.lib.stride_tricks.sliding_window_view(numbers, words)
        code = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            code = (code ^ column) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(32)
        return code

    @staticmethod
    def shingles_of(words: list[str]) -> np.ndarray:
        """Hashes of all shingles of an item."""
        return ItemIndex.hashes(np.array([_number(w) for w in words], np.uint64), min(SHINGLE_WORDS, len(words)))

    def fingerprint(self, shingles: np.ndarray) -> int:
        weights = np.array([self.weight.get(h, self.new_weight) for h in shingles.tolist()], np.float32)
        return int(_packed((_sign_bits(shingles) * weights[:, None]).sum(axis=0, keepdims=True))[0])

    def within_radius(self, size: int, value: int) -> list[int]:
        """All items of this size whose fingerprint differs from ``value`` by at most ``max_bits`` bits.

        There is one block more than bits may differ, so such an item agrees in some block.
        """
        value = np.uint64(value)
        near = {i for k, (s, m) in enumerate(self.blocks) for i in self.by_block.get((size, k, int((value >> s) & m)), ())}
        return [i for i in near if int(self.prints[i] ^ value).bit_count() <= self.max_bits]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of two sets of shingles."""
        a, b = set(self.shingles[item].tolist()), set(window.tolist())
        weigh = lambda hashes: sum(self.weight.get(h, self.new_weight) for h in hashes)
        return weigh(a & b) / weigh(a | b)

    def find(self, text: str | None, least: float) -> list[tuple[int, float, int, int]]:
        """Best window of each item in the text with at least the given similarity."""
        words = (text or "").lower().split()
        numbers = np.fromiter(map(self.words.get, words, repeat(0)), np.uint64, len(words))
        spots: dict[int, list[int]] = defaultdict(list)
        for run in {min(SHINGLE_WORDS, size) for size in self.sizes}:
            for at, shingle in self._known_shingles(numbers, run):
                for size in self.sizes_with[shingle]:
                    if min(SHINGLE_WORDS, size) == run:
                        spots[size].append(at)
        best: dict[int, tuple[float, int]] = {}
        for size, found in spots.items():
            run = min(SHINGLE_WORDS, size)
            starts = np.unique((np.array(found)[:, None] - np.arange(size - run + 1)).ravel())
            # A text with fewer words than the item is one window.
            starts = starts[(starts >= 0) & (starts <= max(0, len(words) - size))]
            for group in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1):
                self._windows(words, group, size, run, least, best)
        return [(self.ids[i], s, at, min(self.sizes[i], len(words))) for i, (s, at) in sorted(best.items())]

    def _known_shingles(self, numbers: np.ndarray, run: int) -> list[tuple[int, int]]:
        """Where a shingle of some item begins, and its hash."""
        if len(numbers) < run:
            return []
        at = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(numbers > 0, run).all(axis=1))
        hashes = self.hashes(numbers, run)[at] if len(at) else np.zeros(0, np.uint64)
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        known = self.known[place] == hashes
        return list(zip(at[known].tolist(), hashes[known].tolist()))

    def _windows(self, words, starts, size, run, least, best) -> None:
        """Fingerprints all windows of a stretch by running sums, looks them up and verifies what is found."""
        if not len(starts):
            return
        low, high = int(starts[0]), int(starts[-1]) + size
        numbers = np.array([self.words.get(w) or _number(w) for w in words[low:high]], np.uint64)
        shingles = self.hashes(numbers, run)
        weights = np.array([self.weight.get(h, self.new_weight) for h in shingles.tolist()], np.float32)
        sums = np.vstack([np.zeros(BITS), np.cumsum(_sign_bits(shingles) * weights[:, None], axis=0, dtype=np.float64)])
        per = min(size - run + 1, len(shingles))
        at = starts - low
        for start, value in zip(at.tolist(), _packed(np.round(sums[at + per] - sums[at], 6)).tolist()):
            for item in self.within_radius(size, value):
                found = self.similarity(item, shingles[start : start + per])
                if found >= least and found > best.get(item, (0.0, 0))[0]:
                    best[item] = (found, low + start)


def shared_shingles(items: DataFrame) -> tuple[dict[int, int], int]:
    """How many distinct texts hold each shingle that more than one holds, and the number of distinct texts.

    Texts that differ only in case or white space count as one.
    """

    @pandas_udf("words string, shingles array<bigint>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        found = [t.lower().split() for t in texts]
        hashes = [np.unique(ItemIndex.shingles_of(words)).view(np.int64) if words else [] for words in found]
        return pd.DataFrame({"words": [" ".join(words) for words in found], "shingles": hashes})

    distinct = items.select(cut("text").alias("t")).select("t.*").where("words != ''").dropDuplicates(["words"])
    counts = distinct.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    return {r["shingle"] % (1 << BITS): r["n"] for r in counts.collect()}, distinct.count()


def benchmark_matches(
    text: Column,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    max_bits: int = 18,
    items_at_once: int = 50_000,
    id_col: str = "item_id",
    text_col: str = "text",
) -> Column:
    """Benchmark items that occur in each whole text: ``array<struct<item_id, similarity, first_word, n_words>>``.

    Words are lower-cased and separated by white space.  Every window of as many words as an
    item has is a candidate if it holds a five-word shingle of some item (no window without one
    can be similar); a text with fewer words is one window.  It gets a SimHash fingerprint; items within ``max_bits`` of it are all
    found through blocks of the fingerprint, and verified by the weighted Jaccard similarity of
    their shingles.  At a similarity of 0.8 the expected distance is 10 bits of 64, and 18 are
    exceeded about once in a thousand times.

    Items are shipped to the tasks in blocks of about ``items_at_once``, so a large benchmark
    costs more passes over the text; only the weights of shingles that several items share
    are known to every pass, so results don't depend on the blocks.  Null and empty texts and items match
    nothing; items with fewer than five words are one shingle; repeated items are all reported.
    """
    items = benchmark.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    blocks = max(1, -(-items.count() // items_at_once))
    shared, n_texts = shared_shingles(items)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        found.append(_matches_of([(r["id"], r["text"]) for r in rows], min_similarity, max_bits, shared, n_texts)(text))
    return F.concat(*found)


def _matches_of(items: list[tuple[int, str]], least: float, max_bits: int, shared: dict[int, int], n_texts: int):
    index: list[ItemIndex] = []

    @pandas_udf(FOUND)
    def matches(texts: pd.Series) -> pd.Series:
        if not index:
            index.append(ItemIndex(items, max_bits, shared, n_texts))
        names = ("item_id", "similarity", "first_word", "n_words")
        return pd.Series([[dict(zip(names, m)) for m in index[0].find(t, least)] for t in texts], dtype="object")

    return matches
