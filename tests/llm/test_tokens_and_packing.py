"""Token counts and packed ids against the tokenizers library."""

import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowcast.llm.packing import assign, pack_documents
from flowcast.llm.token_counts import merged_length, numbered_merges, token_count

ODD_TEXTS = [
    None, "", " ", "  ", "a  b", "a\n b", "a \n b ", "\n\n\n", " lead", "tail ", "it's we'll 'S", "<|endoftext|>", "x<|endoftext|> y<|endoftext|>",
    "été ñandú 漢字 🙂🙂", "a\x1cb\x85 c\u00a0 d", "1234567 12,5 %%%&&&", "a" * 3000, "ab " * 2000, "\t\tif x:\n\t\t\treturn  1", "a\0b \0",
]


def library_ids(byte_pairs, text):
    return Tokenizer.from_file(byte_pairs).encode(text or "", add_special_tokens=False).ids


def test_merges_follow_rank_then_position():
    numbers = {symbol: i for i, symbol in enumerate(["a", "b", "x", "ba", "aa", "aaa"])}
    merges = numbered_merges([("b", "a"), ("a", "a"), ("aa", "a")], numbers)

    def left(text):
        return merged_length([numbers[c] for c in text], merges)

    assert left("aaa") == 1  # aa a, then aaa
    assert left("baaa") == 2  # ba aa
    assert left("") == 0 and left("x") == 1


def test_counts_equal_the_library(spark, documents, byte_pairs):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(documents.select("doc_id", "text").where("doc_id > 100"))
    library = Tokenizer.from_file(byte_pairs)
    for r in docs.select("text", token_count(F.col("text"), byte_pairs).alias("n")).collect():
        assert r["n"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids), r["text"]


def test_items_are_cut_only_to_fill_sequences():
    rng = random.Random(3)
    lengths = [rng.choice([1, 5, 90, 100, 250, 999]) for _ in range(300)] + [0, 100]
    pieces = assign(lengths, 100)
    covered, filled = defaultdict(list), defaultdict(int)
    for item, start, n, sequence in pieces:
        covered[item].append((start, n))
        filled[sequence] += n
    for item, length in enumerate(lengths):
        end = 0
        for start, n in sorted(covered[item]):
            assert start == end and n > 0
            end += n
        assert end == length
    assert max(filled.values()) <= 100 and 100 * len(filled) - sum(lengths) < 100
    assert assign([], 100) == []


def test_sequences_hold_every_id_once(spark, documents, byte_pairs):
    docs = documents.select("doc_id", "text", F.lit("clash").alias("length"))
    odd = spark.createDataFrame([(-1 - i, t, "") for i, t in enumerate(ODD_TEXTS)], docs.schema)
    docs = docs.union(odd)
    pieces = pack_documents(docs, byte_pairs, end_id=1, sequence_tokens=256, tokens_at_once=20_000).collect()
    library = Tokenizer.from_file(byte_pairs)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    assert set(by_doc) == set(texts)
    for doc, own in by_doc.items():
        ids = np.array([*library.encode(texts[doc] or "", add_special_tokens=False).ids, 1], "<u4")
        end = 0
        for p in sorted(own, key=lambda p: p["start"]):
            assert p["start"] == end and p["doc_tokens"] == len(ids)
            end += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : end].tobytes())
        assert end == len(ids)
    for parts in by_sequence.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= 256
    total = sum(p["length"] for p in pieces)
    assert 256 * len(by_sequence) < 1.05 * total
    assert pack_documents(docs.limit(0), byte_pairs, end_id=1).count() == 0
