"""Spelling variants against all pairs of words."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from flowcast.llm.spelling_variants import agreeing_parts, count_words, group_variants, pivots, rarest_grams


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    edits = {b[:i] + b[i + 1 :] for i in range(len(b))}
    if len(a) < len(b):
        return a in edits
    return sum(x != y for x, y in zip(a, b)) == 1


def grouped(words, times=10):
    rows = []
    forms = {}
    for word, n in words.items():
        others = sorted((w for w in words if near(word, w)), key=lambda w: (-words[w], w))
        if others and words[others[0]] >= times * n:
            forms[word] = others[0]
        rows.append((word, n, len(others)))
    def root(word):
        return root(forms[word]) if word in forms else word
    return {(w, forms.get(w), root(w), n, k, words[forms[w]] if w in forms else None) for w, n, k in rows}


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=7, max_size=12), st.integers(0, 2), st.integers(0, 11), st.sampled_from("abcd"))
def test_near_words_meet_at_a_pivot(word, kind, at, letter):
    at = min(at, len(word) - 1)
    other = (word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :])[kind]

    def rank(gram):
        return (sum(map(ord, gram)) % 5, gram)

    def keys(w, pivotal):
        places = rarest_grams(w, rank)
        if pivotal:
            places = pivots(w, places, rank)
            assert places[1] - places[0] >= 2
        return {p for g in places for p in agreeing_parts(w, g, (-1, 0, 1) if pivotal else (0,))}

    assert keys(word, True) & keys(other, False) or keys(other, True) & keys(word, False)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abñ", k=rng.randint(7, 9))): rng.choice([2, 3, 25, 40, 900]) for _ in range(700)}
    rows = [(w, n, "") for w, n in words.items()] + [(None, 5, ""), ("abababa" * 99, None, "")]
    found = group_variants(spark.createDataFrame(rows, "word string, n long, form string"))
    assert set(map(tuple, found.collect())) == grouped(words)
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    long = "Straßen, ÉCOLES_colères " * 3000
    docs = spark.createDataFrame([(long, 1), (None, 2), ("", 3), ("straßen x STRAßEN1seven77", 4), ("lonesome", 5)], "text string, word int")
    counts = {r["word"]: r["n"] for r in count_words(docs).collect()}
    assert counts == Counter({"straßen": 3002, "colères": 3000})
