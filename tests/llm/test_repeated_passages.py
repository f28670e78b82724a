"""Removed bytes against a set of all strings of the given length."""

import random
from collections import Counter

import pyarrow as pa

from flowcast.llm.repeated_passages import RUNS_AT_ONCE, _runs, cut_repeats, runs_of


def plain_cut(texts, length):
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    seen = Counter(d[s : s + length] for d in data.values() for s in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for s in range(len(d) - length + 1):
            if seen[d[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g))
    return out


def check(spark, texts, length):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in cut_repeats(docs, length).collect()}
    assert got == plain_cut(texts, length)


def test_every_repeated_string_is_cut(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdé ", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 9, 12, 30, 60)]
    texts = [None, "", "short", passages[4], passages[4], "a" * 300, "ab" * 90]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 20)))]
        for p in rng.choices(passages, k=rng.randint(0, 3)):
            at = rng.randrange(len(p))
            p = rng.choice([p, p[at:], p[:at], p[:at] + "X" + p[at + 1 :]])
            parts += [p, word()]
        texts.append("".join(parts))
    check(spark, texts, 40)


def test_exact_length_and_clean_texts(spark):
    rng = random.Random(2)
    unique = lambda n: "".join(chr(rng.randrange(97, 123)) for _ in range(n))
    just, less = unique(40), unique(39)
    check(spark, [unique(50) + just + unique(7), just, less, unique(3) + less, unique(200)], 40)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x" * 10 + "abcdefghij" * 9)] * 2 + [(None, "abcdefghij" * 9)], "doc_id long, text string")
    rows = cut_repeats(docs, 40).collect()
    assert len(rows) == 3 and all(r["n_removed"] == r["n_bytes"] for r in rows)
    assert cut_repeats(docs.limit(0), 40).count() == 0


def test_runs_cover_every_start_once():
    text = ("the same words again and " * 20).encode()
    starts = [s for _, _, a, n in runs_of(text, 40, 20) for s in range(a, a + n - 39)]
    assert starts == list(range(len(text) - 39))


class Segments:
    """Stands for a table: applies a function to one batch of rows."""

    def __init__(self, batch):
        self.batch = batch

    def select(self, *names):
        return self

    def mapInArrow(self, function, schema):
        return function(iter([self.batch]))


def test_runs_are_handed_on_in_small_batches():
    rng = random.Random(3)
    texts = [rng.randbytes(4000) for _ in range(500)]
    n = len(texts)
    batch = pa.RecordBatch.from_pydict({"key": [b"k"] * n, "part": pa.array([0] * n, pa.int32()), "asks": [True] * n, "data": texts})
    sizes = [b.num_rows for b in _runs(Segments(batch), 40, 20)]
    assert sum(sizes) == sum(1 for t in texts for _ in runs_of(t, 40, 20))
    assert len(sizes) > 1 and max(sizes) <= RUNS_AT_ONCE
