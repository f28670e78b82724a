"""Spans against Python's regular expressions. All personal data here is made up for the test."""

import random
import re

from pyspark.sql import functions as F

from flowcast.llm.personal_data import _running_total, candidates, estimate_reliabilities, find_personal_data, redact, summarize

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else None,
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_base_spans_equal_plain_search(spark, documents):
    rng = random.Random(4)
    parts = ["a.b@c.de", "@", ".", "x_y", "1.2.3.4", "300.1", "+1 (988) 555-2485", "4111 1111 1111 1111", "4111", "-", " ", "é", "🙂", "\n", "+", "(", "0.0.0.0.1", "a@b.c_d@e.f"]
    odd = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)] + ["1.2.3.4 " * 3000, "a" * 50_000, "7" * 50_000, "a@" + "b." * 20_000, None, ""]
    docs = spark.createDataFrame([(-i, t) for i, t in enumerate(odd, 1)], "doc_id long, text string").union(documents.select("doc_id", "text"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = find_personal_data(docs.withColumn("spans", F.lit(0)))
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["base"]]
        assert base == plain_spans(texts[r["doc_id"]]), texts[r["doc_id"]][:200]
    counts = summarize(found).where("doc_id = -401").first()
    assert (counts["n_ip"], counts["n_email"]) == (3000, 0)


def test_classifier_adds_numbers_that_context_supports(spark):
    rows = [(i, f"call my phone 555-{i:03d}-4567 or mail a{i}@example.com") for i in range(100, 160)]
    rows += [(i, f"release no {i}00{i}00") for i in range(200, 260)]
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[101] == ["id", "email"] and found[201] == []


def test_estimation_trusts_labelers_that_agree():
    votes = [((1, 1, 1), 40), ((1, 1, -1), 20), ((-1, -1, 1), 30), ((-1, -1, -1), 40), ((0, 0, 1), 5)]
    odds = estimate_reliabilities([("id", v, n) for v, n in votes])
    assert odds[0] > 0.9 and odds[1] > 0.8 and odds[2] < 0.2 and odds[3] < 0.1


def test_running_totals_of_long_arrays(spark):
    for n in (0, 1, 511, 512, 513, 2000):
        values = F.slice(F.sequence(F.lit(1), F.lit(2000)), 1, n)
        assert spark.range(1).select(_running_total(values)).first()[0] == [i * (i + 1) // 2 for i in range(1, n + 1)]


def test_redaction_leaves_clean_texts_alone(spark):
    rows = [("mail a.b@x.com, or 1.2.3.4\nno data", 1), ("nothing here 12\n", 2), (None, 3), ("", 4), ("u.1.2.3.4@x.com", 5)]
    got = redact(spark.createDataFrame(rows, "text string, start int"))
    assert [tuple(r) for r in got.orderBy("start").collect()] == [
        ("mail [EMAIL], or [IP]\nno data", 1), ("nothing here 12\n", 2), (None, 3), ("", 4), ("[EMAIL]", 5)
    ]
    assert redact(got.limit(0)).count() == 0


def test_lines_are_searched_alike_on_their_own_and_in_a_text(spark):
    lines = ["her number is 123-45-6789", "078-05-1120", "call (555) 010-9999 or mail a.b@x.com", ""]
    def features(texts):
        rows = spark.createDataFrame([(t,) for t in texts], "text string").select(F.explode(candidates(F.col("text"))).alias("c"))
        return sorted((r["kind"], r["features"]) for r in rows.select("c.kind", "c.features").collect())
    assert features(["\n".join(lines)]) == features(lines) != []
