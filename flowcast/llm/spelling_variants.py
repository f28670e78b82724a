"""Groups spelling variants: words one letter apart, each traced to a much more frequent form.

Near words are found through pivotal grams.  Letter pairs are ranked from rare to common.  Of two words one
edit apart, one has its rarest pairs no later in this ranking than the other; two of these pairs that don't
overlap can't both be hit by the edit, so the other word has one of them among its own rarest pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.session import staged

#: Letters of words, after A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
#: Pairs a word is indexed by; three always hold two that don't overlap.
RAREST = 3
#: Letters in which a single edit is looked for at a time; all others must agree.
STRETCH = 3
WORDS_AT_ONCE = 200_000
GRAM_BUCKETS = 1 << 16


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n`` (bigint): runs of letters in all texts, A-Z lower-cased, and how often each occurs.

    Only words of at least ``min_length`` letters and ``min_count`` occurrences are returned.  Null and
    empty texts hold none; repeated rows count again.
    """
    words_of = re.compile(f"[{LETTERS}]{{{min_length},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py().lower().decode()))  # bytes: lower-cases A-Z alone
                if len(counts) > WORDS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    texts = docs.where("text IS NOT NULL").select(F.encode("text", "UTF-8"))
    counts = texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _bucket(gram: str) -> int:
    return xxhash.xxh32_intdigest(gram) % GRAM_BUCKETS


def _gram_counts(words: DataFrame) -> np.ndarray:
    """Number of words with each letter pair; pairs share a fixed number of buckets, so the result is bounded."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: Counter[str] = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                grams.update({word[i : i + 2] for i in range(len(word) - 1)})
        totals = np.zeros(GRAM_BUCKETS, np.int64)
        for gram, n in grams.items():
            totals[_bucket(gram)] += n
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counts = np.zeros(GRAM_BUCKETS, np.int64)
    for r in words.select("word").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[r[0]] = r[1]
    return counts


def rarest_grams(word: str, rank: Callable[[str], tuple]) -> list[int]:
    """Places of the word's rarest letter pairs: ``RAREST`` of them and all repeats of the last, in order of place."""
    ranked = sorted((rank(word[i : i + 2]), i) for i in range(len(word) - 1))
    last = ranked[min(RAREST, len(ranked)) - 1][0]
    return sorted(i for r, i in ranked if r <= last)


def pivots(word: str, places: list[int], rank: Callable[[str], tuple]) -> tuple[int, int]:
    """The two of these pairs that don't overlap and occur in the fewest words, by dynamic programming.

    Going from left to right, the cheapest single pair that ended before each place is kept.
    """
    cost = [rank(word[i : i + 2])[0] for i in places]
    best, chosen, ended, cheapest = None, None, 0, None
    for k, place in enumerate(places):
        while places[ended] + 2 <= place:
            if cheapest is None or cost[ended] < cost[cheapest]:
                cheapest = ended
            ended += 1
        if cheapest is not None and (best is None or cost[cheapest] + cost[k] < best):
            best, chosen = cost[cheapest] + cost[k], (places[cheapest], place)
    return chosen


def agreeing_parts(word: str, gram: int, longer: tuple[int, ...]) -> Iterator[tuple[str, str]]:
    """What comes before and after each stretch that may hold the edit, given that a letter pair is intact.

    An edit right of the pair leaves its distance from the start as it is, one left of it the distance
    from the end.  ``longer``: by how many letters this word may exceed the other one, whose stretches count.
    """
    for start in range(gram + 2, len(word) + 1, STRETCH):
        for more in longer:
            yield word[:start], word[start + STRETCH + more :]
    for end in range(gram, -1, -STRETCH):
        for more in longer:
            yield word[: max(end - STRETCH - more, 0)], word[end:]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` has distinct ``word`` of four letters or more and ``n``.  Returns both directions of each pair:
    ``word, n, near, near_n``.
    """
    counts = words.sparkSession.sparkContext.broadcast(_gram_counts(words))

    def keys_of(pivotal: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranks: dict[str, tuple] = {}

            def rank(gram: str) -> tuple:
                if gram not in ranks:
                    ranks[gram] = (int(counts.value[_bucket(gram)]), gram)
                return ranks[gram]

            for batch in batches:
                keys, of = [], []
                for i, word in enumerate(batch.column(0).to_pylist()):
                    places = rarest_grams(word, rank)
                    if pivotal:
                        places = pivots(word, places, rank)
                    parts = {p for g in places for p in agreeing_parts(word, g, (-1, 0, 1) if pivotal else (0,))}
                    keys += [xxhash.xxh64_intdigest(f"{a}\0{b}") for a, b in parts]
                    of += [i] * len(parts)
                rows = batch.take(pa.array(of, pa.int64()))
                key = pa.array(np.array(keys, np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([key, *rows.columns], ["key", "word", "n"])

        return index

    schema = "key bigint, word string, n bigint"
    spread = words.select("word", "n").repartition("word")
    probes, entries = (spread.mapInArrow(keys_of(p), schema) for p in (True, False))
    a, b = F.struct("p.word", "p.n"), F.struct("e.word", "e.n")
    close = (F.col("p.word") != F.col("e.word")) & (F.levenshtein("p.word", "e.word", 1) == 1)
    found = probes.alias("p").join(entries.alias("e"), (F.col("p.key") == F.col("e.key")) & close)
    pairs = found.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    return both.select("pair.a.word", "pair.a.n", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of forms.  Each round doubles the steps taken."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = stepped.drop("next")
        if stepped.where("next IS NOT NULL").isEmpty():
            return roots


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Assigns each word to the more frequent spelling that it's a variant of.

    ``words`` has distinct words of four letters or more (``word``) and their counts (``n``); other columns are
    not read, and rows with a null are ignored.  Returns one row per word: ``word``; ``form``, its near word
    with the highest count (the smallest of equals), if that occurs at least ``times`` as often, else null;
    ``root``, where the chain of forms ends (the word itself without a form); ``n``; ``n_near``, how many words
    are near; ``form_n``.  An empty table gives an empty result.
    """
    words = staged(words.where("word IS NOT NULL AND n IS NOT NULL").select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("top")
    )
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("top.rank"))
    has_form = F.col("form_n") >= times * F.col("n")
    known = staged(
        known.select(
            "word", F.when(has_form, F.col("top.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
