"""Fingerprints and groups against a plain comparison of all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from flowcast.llm.components import connected_components
from flowcast.llm.simhash_dedup import fingerprint_links, fingerprint_of, keep_one_per_group, near_duplicates


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def plain_groups(prints, max_bits):
    """Smallest id that can be reached from each id, by comparing all pairs."""
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in ids}


def test_fingerprint_equals_plain_version():
    for text in ["a b c d", "One two", "x", "a b c a b c", "é Ü ß\x1fq ÀB", "a b c\td e"]:
        assert fingerprint_of(text, 3) % (1 << 64) == plain_fingerprint(text)
    assert fingerprint_of(None, 3) == fingerprint_of(" \n", 3) == 0


def test_groups_of_real_texts(spark, documents):
    got = near_duplicates(documents.withColumn("fingerprint", F.lit(1)).withColumn("fp", F.lit("clash"))).collect()
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in documents.collect()}
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_groups(prints, 2)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_crowded_fingerprints_are_linked_like_all_pairs(spark, max_bits):
    rng = random.Random(5)
    seed = rng.getrandbits(64)
    near = {seed ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(60)}
    prints = dict(enumerate(sorted(near | {rng.getrandbits(64) for _ in range(30)} | {0, 1, (1 << 64) - 1})))
    signed = {i: p - (1 << 64) if p >> 63 else p for i, p in prints.items()}
    fps = spark.createDataFrame([(p,) for p in signed.values()], "fp long")
    roots = {r["node"]: r["root"] for r in connected_components(fingerprint_links(fps, max_bits)).collect()}
    groups = {}
    for i, p in signed.items():
        groups.setdefault(roots.get(p, p), []).append(i)
    want = {}
    for i, top in plain_groups(prints, max_bits).items():
        want.setdefault(top, []).append(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_components_of_a_long_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 99), (99, 100), (7, 7), (None, 3), (200, 199)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"))
    want = {**{i: 0 for i in range(41)}, 99: 99, 100: 99, 199: 199, 200: 199}
    rows = found.collect()
    assert {r["node"]: r["root"] for r in rows} == want and len(rows) == len(want)


def test_one_document_of_each_group_stays(spark):
    text = "the cat sat on the mat and looked at the moon for a very long time"
    rows = [(3, text, "a"), (2, text, "b"), (2, text, "b"), (None, text, "c"), (5, None, "d"), (6, "", "e"), (7, "one of a kind", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(2, text, "b"), (5, None, "d"), (7, "one of a kind", "f")]
    assert keep_one_per_group(docs.limit(0)).count() == 0
