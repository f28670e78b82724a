"""Benchmark items and archived revisits against plain searches. All texts and captures are made up for the test."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from flowcast.llm.decontamination import benchmark_matches
from flowcast.llm.revisits import canonical_url, earlier_responses, resolve_revisits


def test_items_are_found_in_place(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, text(n)) for i, n in enumerate([14, 20, 20, 37, 59, 3, 5])] + [(7, None), (8, " ")]
    docs = []
    for i in range(40):
        item = items[i % 5][1]
        before = text(rng.randint(0, 60))
        changed = item.split()
        if i >= 20:  # the last word differs, which leaves at least 9 of 11 different shingles in common
            changed[-1] = "new"
        docs.append((i, f"{before}\n{' '.join(changed).upper()} {text(30)}", len(before.split())))
    docs += [(100 + i, text(300), 0) for i in range(40)] + [(200, None, 0), (201, "", 0), (202, items[3][1] * 1, 0)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string, at long")
    for at_once in (50_000, 3):
        found = benchmark_matches(F.col("text"), benchmark, items_at_once=at_once)
        rows = {r["doc_id"]: (r["at"], r["found"]) for r in table.withColumn("found", found).collect()}
        for i in range(40):
            at, matches = rows[i]
            found = [(m["item_id"], m["first_word"]) for m in matches if m["item_id"] < 5]
            # A changed last word makes the window one word earlier just as similar.
            assert found == [(i % 5, at)] or (i >= 20 and found == [(i % 5, at - 1)])
        assert not any(m["item_id"] < 5 for i in range(100, 140) for m in rows[i][1])
        assert rows[200][1] == rows[201][1] == [] and rows[202][1][0]["similarity"] == 1
    empty = table.withColumn("found", benchmark_matches(F.col("text"), benchmark.limit(0)))
    assert all(r["found"] == [] for r in empty.collect())


def test_item_cut_short_is_found_alone(spark):
    rng = random.Random(7)
    items = [(i, " ".join(f"w{rng.randrange(400)}" for _ in range(38))) for i in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = [(i, text.rsplit(" ", 1)[0]) for i, text in items] + [(100, " ".join(items[0][1].split()[:12])), (101, "w1 w2")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = {r["doc_id"]: r["found"] for r in table.withColumn("found", benchmark_matches(F.col("text"), benchmark)).collect()}
    for i in range(20):
        assert [(m["item_id"], m["first_word"], m["n_words"]) for m in rows[i]] == [(i, 0, 37)]
        assert abs(rows[i][0]["similarity"] - 33 / 34) < 1e-6
    assert rows[100] == rows[101] == []


def test_repeated_items_and_blocks_leave_similarity_alone(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    often, phrase = text(38), text(8)
    items = [(i, often if i % 2 else often.upper()) for i in range(67)] + [(i, f"{phrase} {text(30)}") for i in range(67, 200)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    near = lambda item: " ".join(item.split()[:-2] + ["new", "end"])
    table = spark.createDataFrame([(0, near(often)), (1, near(items[100][1])), (2, f"{phrase} {often}")], "doc_id long, text string")
    results = []
    for at_once in (50_000, 30):
        found = benchmark_matches(F.col("text"), benchmark, items_at_once=at_once)
        rows = table.withColumn("found", found).collect()
        results.append({(r["doc_id"], m["item_id"]): round(m["similarity"], 6) for r in rows for m in r["found"]})
    assert results[0] == results[1]
    # 32 of 36 different shingles agree.
    assert all(results[0][0, i] == round(32 / 36, 6) for i in range(67))
    assert 0.8 < results[0][1, 100] < 32 / 36


def test_canonical_urls(spark):
    cases = {
        "HTTP://www.Example.com:80/a/?b=2&a=1&utm_source=x#top": "example.com/a?a=1&b=2",
        "https://example.com": "example.com",
        "example.com/A/": "example.com/A",
        " ": None,
        None: None,
    }
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "url string, want string")
    for r in rows.withColumn("got", canonical_url(F.col("url"))).collect():
        assert r["got"] == r["want"], r


def test_as_of_join_spans_partitions(spark):
    rng = random.Random(8)
    rows = [("hot" if rng.random() < 0.6 else f"u{rng.randrange(40)}", rng.randrange(300), f"{i:05d}", rng.random() < 0.03) for i in range(3000)]
    got = {r["capture_id"]: r["response_id"] for r in earlier_responses(spark.createDataFrame(rows, "url string, time long, capture_id string, is_full boolean")).collect()}
    last, want = {}, {}
    for url, time, capture, full in sorted(rows):
        want[capture] = last.get(url)
        if full:
            last[url] = capture
    assert got == want


def test_revisits_get_merged_headers(spark):
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    url = "http://a.example/x"
    rows = [
        ("r1", url, day(1), False, {"ETag": '"1"', "Content-Type": "text/html", "Age": "1"}, 0),
        ("v1", url + "/", day(2), True, {"etag": 'W/"1"', "Age": "7", "Content-Type": "none"}, 0),
        ("v2", url, day(3), True, {"ETag": '"2"'}, 0),
        ("v0", url, day(0), True, None, 0),
        ("v3", None, day(3), True, {}, 0),
        ("v4", url, None, True, {}, 0),
        ("v5", url, day(4), True, {}, 0),
        ("v5", url, day(4), True, {}, 0),
        (None, url, day(4), True, {}, 0),
    ]
    table = spark.createDataFrame(rows, "record_id string, url string, fetched_at timestamp, is_revisit boolean, headers map<string,string>, outcome int")
    got = {r["record_id"]: r for r in resolve_revisits(table).collect()}
    assert {k: r["outcome"] for k, r in got.items()} == {"v0": "missing", "v1": "resolved", "v2": "changed", "v3": "missing", "v4": "missing", "v5": "resolved"}
    assert got["v1"]["headers"] == {"etag": 'W/"1"', "age": "7", "content-type": "text/html"}
    assert got["v1"]["response_id"] == "r1" and got["v3"]["canonical_url"] is None
    assert resolve_revisits(table.limit(0)).count() == 0
