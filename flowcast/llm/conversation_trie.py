"""Prefix trie of conversations, some of which branch off from others.

A branched conversation is stored as its own turns and the place where it leaves another one.  Its text is
never put together: a sequence of turns has a fingerprint that can be worked out from those of its parts.
A turn stands for the step ``x -> x * BASE + digest``; steps in a row combine into one step of the same form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flowcast.session import staged

PRIME = (1 << 127) - 1
BASE = 0x1D8AF5F3B7C2469E8B1D5A7C3E9F6241 % PRIME
SIZE = 16
NO_TURN = bytes(SIZE)


def _number(value: bytes) -> int:
    return int.from_bytes(value, "big")


def _products(rows: DataFrame) -> DataFrame:
    """Turns ``digest`` into ``before, after``: fingerprints of each conversation's turns up to each turn, without and with it.

    Rows come in order of conversation and place; one turn is held at a time.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, value = None, 0
        for batch in batches:
            before, after = [], []
            for conv, digest in zip(batch.column("conv_id").to_pylist(), batch.column("digest").to_pylist()):
                if conv != current:
                    current, value = conv, 0
                before.append(value.to_bytes(SIZE, "big"))
                value = (value * BASE + _number(digest[:SIZE])) % PRIME
                after.append(value.to_bytes(SIZE, "big"))
            found = [batch.column(c) for c in ("conv_id", "place", "chars")]
            yield pa.RecordBatch.from_arrays(
                [*found, pa.array(before, pa.binary()), pa.array(after, pa.binary())], ["conv_id", "place", "chars", "before", "after"]
            )

    return rows.mapInArrow(fold, "conv_id bigint, place int, chars int, before binary, after binary")


def _grafted(head: str, left_out: str, whole: str, turns: Column) -> Column:
    """Fingerprint of a head followed by the last ``turns`` of a conversation, from the products of ``whole`` and what is left out.

    whole = left_out * BASE^turns + suffix, and the result is head * BASE^turns + suffix.
    """

    @pandas_udf("binary")
    def graft(heads: pd.Series, left: pd.Series, wholes: pd.Series, lengths: pd.Series) -> pd.Series:
        found = []
        for h, x, w, n in zip(heads, left, wholes, lengths):
            value = (_number(w) + (_number(h) - _number(x)) * pow(BASE, n, PRIME)) % PRIME
            found.append(value.to_bytes(SIZE, "big"))
        return pd.Series(found, dtype="object")

    return graft(head, left_out, whole, turns)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Numbers the turns of every conversation from 1 (``place``): by ``turn``, null first, then role and text."""
    filled = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return filled.withColumn("place", F.row_number().over(order)).drop("turn")


def _paths(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """One row per conversation and depth: ``conv_id, depth``, the fingerprints ``above`` and ``node``, the last turn's
    length ``chars`` and where it is stored (``of, place``), and ``ends``, whether the conversation ends there."""
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    rows = turns.select("conv_id", "place", F.length("text").alias("chars"), digest.alias("digest"))
    products = staged(_products(rows), "products")
    convs = products.groupBy("conv_id").agg(F.max("place").alias("own")).withColumns({"base": base.cast("bigint"), "head": head.cast("int")})

    heads = convs.where("head > 0").select("conv_id", "base", "head").join(products.withColumnRenamed("conv_id", "base"), "base")
    heads = heads.where("place <= head").select("conv_id", F.col("base").alias("of"), "place", "before", "after", "chars")
    left_out = convs.join(products, "conv_id").where("place <= head").groupBy("conv_id").agg(F.max_by("after", "place").alias("left_out"))
    joints = heads.groupBy("conv_id").agg(F.max("place").alias("kept"), F.max_by("after", "place").alias("joint"))
    joints = convs.join(joints, "conv_id", "left").join(left_out, "conv_id", "left").select(
        "conv_id", "head", F.coalesce("kept", F.lit(0)).alias("kept"), F.greatest(F.col("own") - F.col("head"), F.lit(0)).alias("rest"),
        F.coalesce("joint", F.lit(NO_TURN)).alias("joint"), F.coalesce("left_out", F.lit(NO_TURN)).alias("left_out"),
    )
    joints = staged(joints.withColumn("length", F.col("kept") + F.col("rest")), "joints")

    of_head = heads.join(joints.select("conv_id", "length"), "conv_id").select(
        "conv_id", F.col("place").alias("depth"), F.col("before").alias("above"), F.col("after").alias("node"), "chars", "of", "place", "length"
    )
    own = products.join(joints, "conv_id").where("place > head")
    since = F.col("place") - F.col("head")
    of_own = own.select(
        "conv_id", (F.col("kept") + since).alias("depth"), _grafted("joint", "left_out", "before", since - 1).alias("above"),
        _grafted("joint", "left_out", "after", since).alias("node"), "chars", F.col("conv_id").alias("of"), "place", "length",
    )
    root = joints.select(
        "conv_id", F.lit(0).alias("depth"), F.lit(None).cast("binary").alias("above"), F.lit(NO_TURN).alias("node"),
        F.lit(0).alias("chars"), F.lit(None).cast("bigint").alias("of"), F.lit(None).cast("int").alias("place"), "length",
    )
    paths = of_head.unionByName(of_own).unionByName(root)
    return staged(paths.withColumn("ends", F.col("depth") == F.col("length")).drop("length"), "paths")


def _verify(paths: DataFrame, turns: DataFrame) -> None:
    """Compares the stored turns behind each node, so that no two sequences pass as one.

    Nodes are equal if the nodes above them are and their last turns agree.  Most nodes have one stored turn only.
    """
    stored = paths.where("depth > 0").groupBy("node", "of", "place").agg(F.min("above").alias("above"), F.max("above").alias("other"))
    several = stored.groupBy("node").agg(F.count("*").alias("n"), F.min("above").alias("first"), F.max("other").alias("last"))
    unclear = stored.join(several.where("n > 1 OR first != last"), "node").select("node", F.col("of").alias("conv_id"), "place", "first", "last")
    texts = unclear.join(turns, ["conv_id", "place"]).select("node", "first", "last", F.struct("role", "text").alias("turn"))
    seen = texts.groupBy("node").agg(F.min("turn").alias("a"), F.max("turn").alias("b"), F.min("first").alias("first"), F.max("last").alias("last"))
    if not seen.where("a != b OR first != last").isEmpty():
        raise RuntimeError("two different sequences of turns have one fingerprint: choose another BASE")


def _digests_of_ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids of the conversations that end at each node; ids pass one by one, never as a list."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for node, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if node != current:
                    if current is not None:
                        done.append((current, found.hexdigest()))
                    current, found = node, hashlib.sha256(str(conv).encode())
                else:
                    found.update(f",{conv}".encode())
            yield rows(done)
        if current is not None:
            yield rows([(current, found.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])

    ends = paths.where("ends").select("node", "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """The trie of all conversations: one row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``.  Every conversation starts with the first ``head`` turns of
    conversation ``base`` (all if it has fewer, none if there is no such conversation) and goes on with its own turns
    after its first ``head``; both are expressions of ``conv_id``.

    Returns ``conv_id`` (the smallest that starts so), ``depth`` (turns), ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children from here on down), ``saved_tokens`` (characters
    that need not be stored again: each node's last text for all but one of its conversations, summed from
    here on down) and ``ends_sha256`` (digest of the ids that end here).

    Rows without ``conv_id`` are ignored; a null role or text is empty.  Turns with the same number are ordered by role
    and text, and repeated rows are turns of their own.  An empty table gives an empty result.
    """
    turns = staged(ordered_turns(turns).sortWithinPartitions("conv_id", "place"), "turns")
    paths = _paths(turns.repartition("conv_id").sortWithinPartitions("conv_id", "place"), base, head)
    _verify(paths, turns)

    # What a node adds is booked once, on its smallest conversation; sums along conversations then give sums over subtrees.
    nodes = paths.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.sum(F.col("ends").cast("int")).alias("n_ends"), F.max("chars").alias("chars")
    )
    booked = nodes.select(
        "conv_id", "depth", ((F.col("n") - 1) * F.col("chars")).alias("saved"), (F.col("n") == F.col("n_ends")).alias("leaf"), F.lit(1).alias("first")
    )
    down = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    along = paths.join(booked, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "above", "node", "ends",
        F.sum(F.coalesce("saved", F.lit(0))).over(down).alias("saved"),
        F.sum(F.coalesce(F.col("leaf").cast("int"), F.lit(0))).over(down).alias("leaf"),
        F.coalesce(F.lag("first").over(down), F.lit(0)).alias("child"),
    )
    trie = staged(
        along.groupBy("node", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.min("above").alias("above"), F.count("*").alias("n_convs"),
            F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        ),
        "trie",
    )
    parents = trie.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return trie.join(parents, "above", "left").join(_digests_of_ends(paths), "node", "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )

