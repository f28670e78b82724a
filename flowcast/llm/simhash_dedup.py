"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flowcast.llm.components import connected_components
from flowcast.session import staged

BITS = 64
HASH_SEED = 42
#: Shingles whose hash bits are counted at a time, to bound memory on very long texts.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit number; 0 for null and for texts without a word.

    A-Z are lower-cased, words are separated by ASCII white space, and each shingle
    counts as often as it occurs.  A text with fewer words is one shingle.  A bit is
    set if more than half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = list(zip(*(words[i:] for i in range(shingle_words)))) or [words]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(runs), SHINGLES_AT_ONCE):
        hashes = b"".join(xxhash.xxh64_digest(b" ".join(run), HASH_SEED) for run in runs[i : i + SHINGLES_AT_ONCE])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(runs)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a bigint."""

    @pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _signed(n: int) -> int:
    return n - (1 << BITS) if n >> (BITS - 1) else n


def _segment_variants(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """One row for each fingerprint, segment and wildcard bit: ``variant, fp``.

    Two fingerprints within ``max_bits`` have a segment in which they differ by one
    bit at most, and so share the variant that leaves this bit out.
    """
    segments = max_bits // 2 + 1
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    kept = [
        _signed(((1 << high) - (1 << low)) & ~(1 << bit))
        for low, high in zip(edges, edges[1:])
        for bit in range(low, high)
    ]
    variants = F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask))) for i, mask in enumerate(kept)))
    return fingerprints.select(F.explode(variants).alias("variant"), "fp")


def _midpoint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that crowd the segment index, without comparing them pair by pair.

    Every pair within ``max_bits`` has a midpoint that one end reaches by flipping at
    most half of the bits (rounded up) and the other by at most half (rounded down).
    All fingerprints that reach a midpoint are linked to one that reaches it the short
    way, which is always a true link.  A midpoint has a fixed number of fingerprints
    around it, so its list is bounded.
    """
    short, long = max_bits // 2, (max_bits + 1) // 2
    flips = [[_signed(sum(1 << b for b in bits)) for bits in combinations(range(BITS), n)] for n in range(long + 1)]
    near = F.array(*(F.lit(m) for n in flips[: short + 1] for m in n))
    reach = fingerprints.select("fp", F.explode(near).alias("flip"), F.lit(True).alias("near"))
    if long > short:
        far = F.array(*(F.lit(m) for m in flips[long]))
        reach = reach.union(fingerprints.select("fp", F.explode(far), F.lit(False)))
    around = reach.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("midpoint")).agg(
        F.min(F.when(F.col("near"), F.col("fp"))).alias("b"), F.collect_list("fp").alias("fps")
    )
    return around.where(F.col("b").isNotNull() & (F.size("fps") > 1)).select(F.explode("fps").alias("a"), "b")


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``fp``) within ``max_bits`` bits.

    Variants shared by two fingerprints give a pair, which is verified.  Fingerprints
    that meet more than one other at a variant (large groups of near copies) are linked
    through midpoints, so that no bucket is expanded into all of its pairs.  The links
    connect the same fingerprints as all pairs would; they are not all pairs.
    """
    spark = fingerprints.sparkSession
    # A small table becomes many rows here, so it's spread over all shuffle partitions first.
    spread = fingerprints.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "fp")
    bucket = Window.partitionBy("variant")
    shared = staged(
        _segment_variants(spread, max_bits)
        .select("fp", F.count("*").over(bucket).alias("n"), F.min("fp").over(bucket).alias("a"), F.max("fp").over(bucket).alias("b"))
        .where("n > 1"),
        "simhash-buckets",
    )
    pairs = shared.where((F.col("n") == 2) & (_distance("a", "b") <= max_bits)).select("a", "b")
    crowded = shared.where("n > 2").select("fp").distinct()
    return pairs.union(_midpoint_links(crowded, max_bits)).where("a != b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups documents whose SimHash fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id, fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in the group (null if all its ids are null).
    Null, empty and white-space texts have fingerprint zero and are linked like any
    other; repeated rows stay rows; other columns of ``docs`` are not read.  An empty
    table gives an empty result.

    Only distinct fingerprints are compared, so groups of exact copies cost nothing.
    """
    prints = staged(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fp")), "simhash"
    )
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    linked = staged(distinct.join(roots.withColumnRenamed("node", "fp"), "fp"), "simhash-groups")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    groups = linked.join(smallest, "root").select("fp", "group_id", F.lit(True).alias("in_group"))
    ids = distinct.join(groups, "fp", "left").select(
        "fp", F.when(F.col("in_group"), F.col("group_id")).otherwise(F.col("first_id")).alias("component_id")
    )
    return prints.join(ids, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drops all but one document of each near-duplicate group; columns stay as they are.

    The document with the smallest id stays; between rows with the same id the text
    decides, and of rows equal in both one stays.  Rows are matched by a digest of id
    and text, since ids may repeat or be null.
    """
    row_key = F.md5(F.concat_ws("\0", F.col(id_col).cast("string"), F.col(text_col)))
    keyed = docs.select(
        F.struct(F.col(id_col).isNull(), F.col(id_col), row_key.alias("key")).alias("doc"),
        F.col(text_col).alias("text"),
    )
    groups = near_duplicates(keyed, shingle_words, max_bits, "doc", "text")
    kept = groups.select(F.col("component_id.key").alias("__row_key")).distinct()
    return (
        docs.withColumn("__row_key", row_key)
        .join(kept, "__row_key", "left_semi")
        .dropDuplicates(["__row_key"])
        .drop("__row_key")
    )
