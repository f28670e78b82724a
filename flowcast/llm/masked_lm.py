"""Document scores from a small masked language model that sees both sides of every word."""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flowcast.session import staged

#: The most common words are units of their own; all others share units with a few words of like endings.
COMMON_WORDS = 20_000
WORDS_APART = 16
ENDINGS = 2816 * WORDS_APART
UNITS = COMMON_WORDS + ENDINGS
ENDING_LETTERS = 3
#: Stands for what lies beyond either end of a text.
OUTSIDE = UNITS
OFFSETS = (-2, -1, 1, 2)
HIDDEN = 16
WORDS_A_STEP = 4096
#: So many nodes next to the root take most decisions; they are worked out for all words at once.
BUSY_NODES = 128
TOKENS_AT_ONCE = 4096
PARTIAL_SUMS = 16
#: Each copy of the network learns from about so many words or more, so that copies take little room beside the texts.
WORDS_A_COPY = 2_000_000
MOST_COPIES = 4096


@dataclass
class Tree:
    """Binary tree over all units: a unit is told by a left or right turn at each node on the way to it.

    Units with many words have short ways (Huffman's code), so a text needs few decisions.
    """

    first: np.ndarray  # unit: where its way begins in the next two
    nodes: np.ndarray
    turns: np.ndarray  # 1 or -1
    odds: np.ndarray  # node: logarithm of the words beyond turn 1 against those beyond turn -1

    @staticmethod
    def of(sizes: np.ndarray) -> Tree:
        heap = [(float(n), i) for i, n in enumerate(sizes)]
        heapq.heapify(heap)
        above, turn, odds = np.zeros(2 * len(sizes) - 1, np.int64), np.zeros(2 * len(sizes) - 1, np.int8), []
        while len(heap) > 1:
            (less, a), (more, b) = heapq.heappop(heap), heapq.heappop(heap)
            node = len(sizes) + len(odds)
            above[a] = above[b] = node
            turn[a], turn[b] = 1, -1
            odds.append(log(less / more))
            heapq.heappush(heap, (less + more, node))
        at, owner, found = np.arange(len(sizes)), np.arange(len(sizes)), []
        while len(at):
            found.append((owner, above[at] - len(sizes), turn[at]))
            at, owner = above[at], owner[above[at] < len(above) - 1]
            at = at[at < len(above) - 1]
        owners, nodes, turns = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(owners, kind="stable")
        first = np.searchsorted(owners[order], np.arange(len(sizes) + 1))
        return Tree(first, nodes[order].astype(np.uint16), turns[order].astype(np.float32), np.array(odds, np.float32))

    def ways(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes and turns on the ways to some units, one after the other, and where each way begins."""
        lengths = self.first[units + 1] - self.first[units]
        begins = np.cumsum(lengths) - lengths
        at = np.repeat(self.first[units] - begins, lengths) + np.arange(lengths.sum())
        return self.nodes[at], self.turns[at], begins


def _add_by_row(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, values: np.ndarray, rate: float) -> None:
    """Steps against the summed gradients of each row, shorter where a row has had large ones (Adagrad)."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    sums, rows = np.add.reduceat(values.take(order, axis=0), starts, axis=0), rows[starts]
    squares[rows] += np.einsum("ij,ij->i", sums, sums) / sums.shape[1]
    table[rows] -= rate * sums / np.sqrt(squares[rows])[:, None]


@dataclass
class Decisions:
    """The turns on the ways to some units, and what decides them; busy nodes are apart from all others, the rare ones."""

    logits: np.ndarray  # of the turn that is taken
    begins: np.ndarray  # where each way begins in the first and the last of these three
    turns: np.ndarray
    first: int  # first busy node
    busy: np.ndarray  # places among all decisions
    busy_at: tuple[np.ndarray, np.ndarray]  # their rows and nodes, counted from the first busy node
    rare: np.ndarray  # places of the others, followed by their rows, nodes, hidden layers and weights
    rows: np.ndarray
    nodes: np.ndarray
    seen: np.ndarray
    weights: np.ndarray


@dataclass
class Network:
    """The words around a place are looked up, weighted by position, summed and squashed; each tree node decides by the result."""

    words: np.ndarray  # unit, hidden
    output: np.ndarray  # node, hidden and a constant

    @staticmethod
    def initial(tree: Tree, seed: int = 3) -> Network:
        words = np.random.default_rng(seed).normal(0, 0.3, (UNITS + 1, HIDDEN)).astype(np.float32)
        return Network(words, np.hstack([np.zeros((UNITS - 1, HIDDEN), np.float32), tree.odds[:, None]]))

    #: Fixed signs by position, so that the order of the words around a place matters.
    SIDES = np.random.default_rng(4).choice(np.array([-1, 1], np.float32), (len(OFFSETS), HIDDEN))

    def to_bytes(self) -> bytes:
        return np.concatenate([self.words.ravel(), self.output.ravel()]).astype("<f4").tobytes()

    @staticmethod
    def from_array(flat: np.ndarray) -> Network:
        words, output = np.split(np.array(flat, np.float32), [(UNITS + 1) * HIDDEN])
        return Network(words.reshape(-1, HIDDEN), output.reshape(-1, HIDDEN + 1))

    def hidden(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hidden layer at some positions of a text padded with ``OUTSIDE``, with a constant 1 as last column."""
        total = sum(self.words.take(tokens[at + offset], axis=0) * side for offset, side in zip(OFFSETS, self.SIDES))
        return np.hstack([np.tanh(total), np.ones((len(at), 1), np.float32)])

    def decisions(self, hidden: np.ndarray, tree: Tree, units: np.ndarray) -> Decisions:
        """All decisions on the ways to some units, each from its own row of ``hidden``."""
        nodes, turns, begins = tree.ways(units)
        rows = np.repeat(np.arange(len(units)), np.diff(np.append(begins, len(nodes))))
        # Nodes are numbered by weight, so the busy ones are the last.
        first = max(len(self.output) - BUSY_NODES, 0)
        is_busy = nodes >= first
        busy, rare = np.flatnonzero(is_busy), np.flatnonzero(~is_busy)
        busy_at = rows[busy], nodes[busy] - first
        seen, weights = hidden.take(rows[rare], axis=0), self.output.take(nodes[rare], axis=0)
        logits = np.empty(len(nodes), np.float32)
        logits[busy] = (hidden @ self.output[first:].T)[busy_at]
        logits[rare] = np.einsum("ij,ij->i", seen, weights)
        return Decisions(turns * logits, begins, turns, first, busy, busy_at, rare, rows[rare], nodes[rare], seen, weights)

    def learn(self, tree: Tree, tokens: np.ndarray, at: np.ndarray, rate: float, squares: tuple[np.ndarray, np.ndarray]) -> None:
        """One gradient step on the words at the given positions."""
        hidden = self.hidden(tokens, at)
        made = self.decisions(hidden, tree, tokens[at])
        error = -made.turns / (1 + np.exp(made.logits))
        busy, busy_weights = np.zeros((len(at), len(self.output) - made.first), np.float32), self.output[made.first :]
        busy[made.busy_at] = error[made.busy]
        back = busy @ busy_weights
        if len(made.rare):
            rare = error[made.rare][:, None]
            starts = np.flatnonzero(np.append(True, made.rows[1:] != made.rows[:-1]))
            back[made.rows[starts]] += np.add.reduceat(rare * made.weights, starts, axis=0)
            _add_by_row(self.output, squares[1], made.nodes, rare * made.seen, rate)
        sums, busy_squares = busy.T @ hidden, squares[1][made.first :]
        busy_squares += np.einsum("ij,ij->i", sums, sums) / sums.shape[1]
        busy_weights -= rate * sums / np.sqrt(busy_squares)[:, None]
        back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
        around = np.concatenate([tokens[at + offset] for offset in OFFSETS]).astype(np.uint16)
        _add_by_row(self.words, squares[0], around, np.concatenate([back * side for side in self.SIDES]), rate)

    def log_probabilities(self, tree: Tree, texts: list[np.ndarray]) -> np.ndarray:
        """For each text, the sum of the log-probabilities of all its units, each given its neighbours."""
        tokens = _padded(texts)
        places, owners = np.flatnonzero(tokens != OUTSIDE), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        totals = np.zeros(len(texts))
        for start in range(0, len(places), TOKENS_AT_ONCE):
            at = places[start : start + TOKENS_AT_ONCE]
            made = self.decisions(self.hidden(tokens, at), tree, tokens[at])
            costs = np.maximum(-made.logits, 0) + np.log(1 + np.exp(-np.abs(made.logits)))
            words = np.add.reduceat(costs, made.begins)
            totals -= np.bincount(owners[start : start + TOKENS_AT_ONCE], words, len(texts))
        return totals

    def log_probability(self, tree: Tree, units: np.ndarray) -> float:
        return float(self.log_probabilities(tree, [units])[0])


def _padded(texts: list[np.ndarray]) -> np.ndarray:
    edge = np.full(max(OFFSETS), OUTSIDE)
    return np.concatenate([edge, *(part for text in texts for part in (text, edge))]).astype(np.int32)


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def ending_unit(word: str) -> int:
    """Words with one ending are spread over several units, next to each other, by a hash of the whole word."""
    ending, whole = (zlib.crc32(part.encode("utf-8", "replace")) for part in (word[-ENDING_LETTERS:], word))
    return COMMON_WORDS + ending % (ENDINGS // WORDS_APART) * WORDS_APART + whole % WORDS_APART


@dataclass
class Vocabulary:
    """Unit of each common word, and how many words of all texts each unit has."""

    common: dict[str, int]
    sizes: np.ndarray

    def encode(self, text: str | None) -> tuple[bytes, float, list[str]]:
        """Units of a text's words, two bytes each, the sum of their log-probabilities within the units, and its rare words.

        The sum still lacks the logarithm of each rare word's count.
        """
        words = words_of(text)
        units = np.fromiter(map(self.common.get, words, repeat(OUTSIDE)), np.uint16, len(words))
        places = np.flatnonzero(units == OUTSIDE)
        rare = [words[i] for i in places.tolist()]
        units[places] = [ending_unit(w) for w in rare]
        return units.tobytes(), -float(np.log(self.sizes[units[places]]).sum()), rare


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts; each task sums its own words before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Units of all counted words.

    Only the common words and one row per ending come to the driver; the counts of all
    others stay in ``counts``.
    """
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()
    ending = F.crc32(F.encode(F.right("word", F.lit(ENDING_LETTERS)), "UTF-8")) % (ENDINGS // WORDS_APART)
    unit = COMMON_WORDS + ending * WORDS_APART + F.crc32(F.encode("word", "UTF-8")) % WORDS_APART
    sizes = np.zeros(UNITS)
    for r in counts.groupBy(unit.cast("int").alias("unit")).agg(F.sum("n").alias("n")).collect():
        sizes[r["unit"]] = r["n"]
    for i, r in enumerate(top):
        sizes[i] = r["n"]
        sizes[ending_unit(r["word"])] -= r["n"]
    return Vocabulary({r["word"]: i for i, r in enumerate(top)}, sizes)


def rare_word_counts(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """``row, rare``: sum of the logarithms of how often each rare word of a text occurs in all texts.

    Words that occur once add nothing, so they aren't joined, and texts without others have no row.
    """
    words = encoded.select("row", F.explode("rare").alias("word"))
    return words.join(counts.where("n > 1"), "word").groupBy("row").agg(F.sum(F.log("n")).alias("rare"))


def train(encoded: DataFrame, tree: Tree, copies: int, rounds: int, rate: float) -> Network:
    """Fits a network to every word of every text, in random order, once in each round.

    Every task improves a copy on its own texts, and the copies are averaged by the number of
    words they saw.  They are summed up in a few tasks first and then in one, so the driver gets one.
    """

    def improve(start: bytes, turn: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen = Network.from_array(np.frombuffer(start, "<f4")), 0
            rng = np.random.default_rng(turn)
            squares = np.ones(len(own.words), np.float32), np.ones(len(own.output), np.float32)
            for rows in batches:
                texts = [np.frombuffer(c, np.uint16) for c in rows["units"] if c]
                if not texts:
                    continue
                tokens = _padded(texts)
                at = rng.permutation(np.flatnonzero(tokens != OUTSIDE))
                for i in range(0, len(at), WORDS_A_STEP):
                    own.learn(tree, tokens, at[i : i + WORDS_A_STEP], rate, squares)
                seen += len(at)
            if seen:
                yield pd.DataFrame({"weight": [float(seen)], "network": [own.to_bytes()]})

        return run

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight, total = 0.0, 0.0
        for rows in batches:
            for w, flat in zip(rows["weight"], rows["network"]):
                weight, total = weight + w, total + w * np.frombuffer(flat, "<f4").astype(np.float64)
        if weight:
            yield pd.DataFrame({"weight": [weight], "network": [(total / weight).astype("<f4").tobytes()]})

    network = Network.initial(tree)
    schema = "weight double, network binary"
    for turn in range(rounds):
        improved = encoded.select("units").coalesce(copies).mapInPandas(improve(network.to_bytes(), turn), schema)
        sums = improved.repartition(PARTIAL_SUMS, F.xxhash64("network")).mapInPandas(add_up, schema)
        for r in sums.repartition(1).mapInPandas(add_up, schema).collect():
            network = Network.from_array(np.frombuffer(r["network"], "<f4"))
    return network


def score_documents(
    docs: DataFrame, rounds: int = 1, rate: float = 0.2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pseudo-log-likelihood of every whole text under a model trained on all of them.

    Returns one row per input row: ``doc_id, n_tokens, log_likelihood`` and
    ``per_token`` (its mean; null for texts without a word, whose sum is 0).  A common word is
    predicted from the two words on either side; a rare one's probability is that of its unit, a few words with
    like endings, predicted likewise, times its share of these words.  Words are
    lower-cased and separated by white space.  Repeated rows count each time; an empty table gives
    an empty result; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counts = staged(count_words(texts.select("text")), "word-counts")
    vocabulary = build_vocabulary(counts)

    @pandas_udf("units binary, inside double, rare array<string>")
    def encode(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([vocabulary.encode(t) for t in values], columns=["units", "inside", "rare"])

    rows = texts.select("doc_id", F.monotonically_increasing_id().alias("row"), encode("text").alias("e"))
    encoded = staged(rows.select("doc_id", "row", "e.*"), "encoded-texts")
    tree = Tree.of(vocabulary.sizes + 0.01)
    copies = min(int(vocabulary.sizes.sum() // WORDS_A_COPY) + 1, MOST_COPIES)
    network = train(encoded, tree, copies, rounds, rate)

    @pandas_udf("double")
    def likelihood(units: pd.Series) -> pd.Series:
        return pd.Series(network.log_probabilities(tree, [np.frombuffer(u, np.uint16) for u in units]), dtype="float64")

    scored = encoded.select(
        "doc_id",
        "row",
        (F.octet_length("units") / 2).cast("bigint").alias("n_tokens"),
        (likelihood("units") + F.col("inside")).alias("common"),
    )
    whole = scored.join(rare_word_counts(encoded, counts), "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + F.coalesce("rare", F.lit(0.0))).alias("log_likelihood")
    )
    return whole.withColumn("per_token", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
