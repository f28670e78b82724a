"""Quality measures against plain versions; models by their accuracy on texts they haven't seen."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from flowcast.llm.host_rules import host_verdicts, judge_documents
from flowcast.llm.language_id import fit, identify, train
from flowcast.llm.masked_lm import OFFSETS, OUTSIDE, UNITS, Network, Tree, ending_unit, score_documents
from flowcast.llm.masked_lm import train as train_network

WORD = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_version(spark, documents):
    odd = ["a a a a", "a b c\na b c\n \n \n", "x\x1cy\u00a0z", "#*$%&|<>", None, "", "a b a b a", "one\r\none\r\ntwo"]
    docs = spark.createDataFrame([(-i, t, "host") for i, t in enumerate(odd, 1)], "doc_id long, text string, source string")
    docs = docs.union(documents.select("doc_id", "text", "source"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = judge_documents(docs.withColumn("n_words", F.lit("clash"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_measures(texts[r["doc_id"]])
        assert tuple(r)[1:6] == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r["kept"] == (not r["base_failed"] and not r["host_failed"])


def test_small_hosts_are_judged_mildly(spark):
    good, bad = "a b c", "#"
    rows = [("large", good)] * 80 + [("large", bad)] * 10 + [("spam", bad)] * 90 + [("new", bad)] + [(None, bad)] * 5
    for i in range(20):
        rows += [(f"site{i}", good)] * 19 + [(f"site{i}", bad)] * (i % 3)
    cases = spark.createDataFrame(rows, "host string, text string").select(
        "host", F.lit(100).alias("n_words"), F.when(F.col("text") == bad, 100).otherwise(0).alias("n_symbols"),
        F.lit(0).alias("n_repeat_words"), F.lit(0).alias("n_dup_lines"), F.lit(1).alias("n_lines"),
    )
    verdicts = {r["host"]: r for r in host_verdicts(cases).collect()}
    assert [h for h, r in verdicts.items() if r["host_failed"]] == ["spam"] or verdicts["new"]["symbols_rate"] < 1
    assert verdicts["spam"]["host_failed"] and not verdicts["large"]["host_failed"]
    assert verdicts["new"]["symbols_rate"] < verdicts["spam"]["symbols_rate"]
    assert host_verdicts(cases.limit(0)).count() == 0


def test_languages_of_unseen_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "123 !!", None), (-4, "ß" * 100_000, "de")], "doc_id long, text string, lang string")
    rows = docs.where(held_out).select("doc_id", "text", "lang").union(odd).select("doc_id", "lang", identify(F.col("text"), model).alias("f")).collect()
    seen = [r for r in rows if r["doc_id"] >= 0]
    assert sum(r["lang"] == r["f"]["lang"] for r in seen) > 0.97 * len(seen)
    assert sum(r["f"]["rejected"] for r in seen) < 0.02 * len(seen)
    assert all(0 <= r["f"]["score"] <= 1 for r in rows)
    und = {r["doc_id"]: tuple(r["f"]) for r in rows if r["doc_id"] in (-1, -2, -3)}
    assert set(und.values()) == {("und", 0.0, True)}


def test_shuffled_texts_score_lower(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").where("length(text) > 500")
    real = [("the cat sat on the mat and the dog lay on the rug near the fire " * 3, i) for i in range(300)]
    mixed = [(" ".join(sorted(t.split(), key=lambda w: hash((w, i)) % 97)), -1 - i) for t, i in real[:20]]
    table = spark.createDataFrame([(i, t) for t, i in real + mixed] + [(9999, None), (9998, "")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in score_documents(table.withColumn("n", F.lit(1))).collect()}
    assert len(rows) == len(real) + len(mixed) + 2
    ordered = sum(rows[i]["per_token"] for _, i in real[:20]) / 20
    shuffled = sum(rows[i]["per_token"] for _, i in mixed) / len(mixed)
    assert ordered > shuffled + 0.1
    assert rows[9999]["log_likelihood"] == 0 and rows[9999]["per_token"] is None and rows[9999]["n_tokens"] == 0
    assert score_documents(docs.limit(0)).count() == 0


def test_rare_words_score_by_their_own_counts(spark):
    common = " ".join(f"w{i}" for i in range(21_000))
    seldom, once = [w for w in (f"x{i}ing" for i in range(999)) if ending_unit(w) == ending_unit("x0ing")][:2]
    texts = [common] * 9 + [f"w1 {seldom} w2"] * 8 + [f"w1 {once} w2", "w1 w3 w2"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["log_likelihood"] for r in score_documents(table).collect()}
    assert len(rows) == len(texts)
    # Both words have the same unit and neighbours, so only their counts, 8 and 1, tell them apart.
    assert abs(rows[9] - rows[17] - np.log(8)) < 1e-3


def test_words_with_equal_endings_are_told_apart_by_their_neighbours(spark):
    filler = " ".join(f"w{i}" for i in range(80)) + " "
    usual = ["red baking sun " * 30, "low making sea " * 30]
    texts = usual * 300 + ["red making sun " * 30, "low baking sea " * 30] + [filler * 300] * 4
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["per_token"] for r in score_documents(table).collect()}
    assert rows[0] + rows[1] > rows[600] + rows[601] + 0.2


def test_words_at_all_places_are_learned(spark):
    table = spark.createDataFrame([(i, "north east south west " * 30) for i in range(300)], "doc_id long, text string")
    # By their counts alone, each word would score log(1/4).
    assert all(r["per_token"] > -0.5 for r in score_documents(table).collect())


def test_every_word_is_learned_from(spark):
    texts = spark.createDataFrame([(np.array([k, k + 1, k + 2], np.uint16).tobytes(),) for k in range(0, 300, 3)], "units binary")
    tree = Tree.of(np.arange(1.0, UNITS + 1))
    learned = train_network(texts, tree, copies=1, rounds=1, rate=0.2)
    # A first node on a unit's way changes only if that unit, or the one beside it in the tree, was learned from.
    first = tree.nodes[tree.first[np.arange(300)]]
    assert (learned.output[first] != Network.initial(tree).output[first]).any(axis=1).all()


def test_rejection_does_not_depend_on_the_sampled_rows():
    rng = np.random.default_rng(5)
    shares = rng.random((600, 64), dtype=np.float32)
    labels = [("xx" if row[:32].sum() > row[32:].sum() else "yy") for row in shares]
    assert {fit(shares[i::3], labels[i::3]).least_score for i in range(3)} == {0.5}


def test_probabilities_follow_the_neighbours_and_add_up_to_one():
    rng = np.random.default_rng(8)
    tree = Tree.of(rng.integers(1, 1000, UNITS))
    network = Network.initial(tree)
    network.output[:] = rng.normal(0, 0.5, network.output.shape)
    text = rng.integers(0, UNITS, 9)

    def log_probabilities(place, units):
        around = [text[place + o] if 0 <= place + o < len(text) else OUTSIDE for o in OFFSETS]
        seen = np.append(np.tanh(sum(network.words[u] * side for u, side in zip(around, network.SIDES))), 1)
        nodes, turns, begins = tree.ways(units)
        return np.add.reduceat(-np.log1p(np.exp(-turns * (network.output[nodes] @ seen))), begins)

    assert abs(np.exp(log_probabilities(4, np.arange(UNITS))).sum() - 1) < 1e-3
    expected = sum(log_probabilities(i, text[i : i + 1])[0] for i in range(len(text)))
    assert abs(network.log_probability(tree, text) - expected) < 1e-3


def test_without_usable_labels_languages_stay_undetermined(spark):
    for rows in ([], [("123", "en"), (None, "en"), ("words", None)]):
        table = spark.createDataFrame(rows, "text string, lang string")
        found = table.select(identify(F.col("text"), train(table)).alias("f")).select("f.*").collect()
        assert [tuple(r) for r in found] == [("und", 0.0, True)] * len(rows)


def test_many_labels_are_learned(spark):
    rows = [(f"{chr(97 + i // 26)}{chr(97 + i % 26)}{k % 3} " * 20 + str(k), f"l{i}") for i in range(600) for k in range(6)]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.labels) == 600
