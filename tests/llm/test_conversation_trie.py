"""The trie of branched conversations against one built from their full texts."""

from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from flowcast.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, base, head):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    full = {c: tuple(own.get(base(c), [])[: head(c)] + ts[head(c) :]) for c, ts in own.items()}
    members = defaultdict(list)
    for conv in sorted(full):
        for depth in range(len(full[conv]) + 1):
            members[full[conv][:depth]].append(conv)
    found = Counter()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n[: len(node) + 1] for n in below if len(n) > len(node)}
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(full[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found[convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()] += 1
    return found


def test_trie_equals_one_of_full_texts(spark):
    # invented chat turns, with null cells, repeated rows, repeated numbers and a conversation that copies another
    rows = []
    for conv in [*range(0, 24), 30, 31]:
        for turn in range(conv % 5):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", f"hello {conv % 3} {turn}", "clash"))
    rows += [(3, None, None, "first", ""), (3, 1, "user", None, ""), (3, 1, "user", None, ""), (None, 0, "user", "nobody's", "")]
    rows += [(40, t, "user", f"long {t}", "") for t in range(300)] + [(41, t, "user", f"long {t}", "") for t in range(300)]
    conv = F.col("conv_id")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), base=conv - conv % 10, head=conv % 4)
    assert Counter(map(tuple, found.collect())) == plain_trie(rows, lambda c: c - c % 10, lambda c: c % 4)


def test_heads_can_empty_a_conversation(spark):
    rows = [(1, 0, "user", "a", ""), (2, 0, "user", "b", "")]  # made up; both only refer to a conversation that's missing
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), base=F.lit(99), head=F.lit(3)).collect()
    assert [tuple(r) for r in found] == [(1, 0, None, 2, 0, 1, 0, sha256(b"1,2").hexdigest())]


def test_no_turns_give_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA), base=F.col("conv_id"), head=F.lit(1)).count() == 0
