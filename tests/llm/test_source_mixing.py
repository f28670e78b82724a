"""Source mixing against a plain version of its rules."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowcast.llm import source_mixing as m

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"


def targets(sizes, weights, most=3):
    """Shares by weight; what is above a source's ceiling goes to the others, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        rest = total - sum(most * sizes[s] for s in full)
        level = rest / sum(weight[s] for s in free) if free else 0
        above = {s for s in free if level * weight[s] > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in full else level * weight[s] for s in order}
        full |= above


def test_permutations_hit_every_index_once(spark):
    for size in (1, 2, 7, 1000):
        rows = spark.range(size).select("id", m.permuted(F.col("id"), F.lit(size), F.lit(1)).alias("at")).collect()
        assert sorted(r["at"] for r in rows) == list(range(size))
        if size == 1000:
            assert sum(r["at"] == r["id"] for r in rows) < 10  # and they are moved


def test_targets_share_the_excess_by_weight(spark):
    sizes = {"a": 10, "B": 1000, "é": 5000, "b": 1, None: 300, "": 0}
    rows = m.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"), (5, 2, 1)).collect()
    expected = targets(sizes, (5, 2, 1))
    assert {r["source"]: pytest.approx(r["target"]) for r in rows} == expected
    assert [r["source"] for r in sorted(rows, key=lambda r: r["number"])] == ["", "B", "a", "b", "é", None]


def test_the_mix_meets_its_targets_and_is_the_same_again(spark, documents):
    odd = spark.createDataFrame([(-1, None, None, ""), (-2, " \t ", "new", ""), (-3, "x " * 5000, None, ""), (7, "a b", "new", ""), (7, "a b", "new", "")], SCHEMA)
    docs = documents.select("doc_id", "text", "source", F.lit("clash").alias("size")).union(odd)
    rows = m.taken_words(docs, (5, 2, 1)).collect()
    words = Counter((r["doc_id"], len(WORD.findall(r["text"] or ""))) for r in docs.collect())
    assert Counter((r["doc_id"], r["size"]) for r in rows) == words
    taken, target = Counter(), {}
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    for source, words_taken in taken.items():
        assert abs(words_taken - target[source]) <= 2 * m.BLOCK_WORDS
    again = m.taken_words(docs.repartition(5), (5, 2, 1)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_blocks_hold_the_texts_of_their_runs(spark):
    texts = {i: " ".join(f"d{i}w{k}" for k in range(i * 13)) for i in range(40)}
    docs = spark.createDataFrame([(i, t, f"s{i % 3}", "") for i, t in texts.items()], SCHEMA)
    _, mix = m.mix_documents(docs, (1, 1, 1))
    blocks = {(r["shard"], r["slot"]): r["text"].split(" ") for r in m.mixed_texts(mix, docs).collect()}
    runs = defaultdict(list)
    for r in mix.collect():
        runs[r["shard"], r["slot"]].append(r)
    assert blocks.keys() == runs.keys() == {(0, i) for i in range(len(runs))}
    for key, own in runs.items():
        expected = []
        for r in sorted(own, key=lambda r: r["start"]):
            assert len(expected) == r["start"]
            expected += texts[r["doc_id"]].split(" ")[r["first_word"] : r["first_word"] + r["n_words"]]
        assert blocks[key] == expected and len(expected) <= m.BLOCK_WORDS


def test_empty_tables_give_empty_mixes(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert m.taken_words(docs, (5, 2, 1)).count() == 0
    wordless = spark.createDataFrame([(1, None, "a", ""), (2, "", None, "")], SCHEMA)
    assert [r["taken"] for r in m.taken_words(wordless, (5, 2, 1)).collect()] == [0, 0]
