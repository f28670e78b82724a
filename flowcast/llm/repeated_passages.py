"""Removing long passages that occur more than once, within or across documents.

Suffixes are put into buckets by the bytes that they begin with, and buckets are refined by the
bucket identifiers at later offsets until their members agree on the full length.  Instead of every
suffix, one per bucket and stretch of text is followed: the position with the smallest identifier
among those near it, which any copy of the stretch picks as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from flowcast.session import staged

#: Window starts handled at a time, so that memory doesn't grow with the length of a text.
STARTS_AT_ONCE = 1 << 20
#: Runs and texts that a task holds as Python values before it hands them on.
RUNS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 500
LOW_HALF = np.uint64(0xFFFFFFFF)
RUNS = "key binary, part int, asks boolean, bucket bigint, content bigint, start int, length int"


def bucket_identifiers(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit identifier for the ``length`` bytes at each position.

    Begins with single bytes; each pass joins the identifier at a position with that at a later
    offset, which the pass before has updated, and so doubles the bytes that are told apart.
    """
    ids, known = data.astype(np.uint64) + np.uint64(1), 1
    while known < length:
        step = min(known, length - known)
        ids = (ids[:-step] ^ (ids[step:] * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        ids ^= ids >> np.uint64(32)
        known += step
    return ids * np.uint64(0xA0761D6478BD642F)


def _smallest_near(ids: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` positions, where its smallest identifier is (the first of equals)."""
    keys = (ids & ~LOW_HALF) | np.arange(len(ids), dtype=np.uint64)
    padded = np.concatenate([keys, np.full(-len(keys) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    from_left = np.minimum.accumulate(padded, axis=1).ravel()
    from_right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return (np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n]) & LOW_HALF).astype(np.int64)


def runs_of(text: bytes, length: int, prefix: int) -> Iterator[tuple[int, int, int, int]]:
    """Cuts the ``length``-byte strings of a text into runs that share the position they are filed under.

    Yields ``bucket, content, start, bytes`` per run: the identifier of the ``prefix`` bytes at that
    position, a digest of the text under the run and of the position in it, and where that text lies.
    Equal strings are always filed under the same bucket at the same place within.
    """
    data = np.frombuffer(text, np.uint8)
    for first in range(0, len(data) - length + 1, STARTS_AT_ONCE):
        part = data[first : first + STARTS_AT_ONCE + length - 1]
        ids = bucket_identifiers(part, prefix)
        at = _smallest_near(ids, length - prefix + 1)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        ends = np.append(starts[1:], len(at)) + length - 1
        view = memoryview(part)
        for start, end, place in zip(starts.tolist(), ends.tolist(), at[starts].tolist()):
            content = xxhash.xxh3_64_intdigest(view[start:end], place - start)
            yield int(ids[place].view(np.int64)), content - (1 << 63), first + start, end - start


def _runs(segments: DataFrame, length: int, prefix: int) -> DataFrame:
    """All runs of ``key, part, asks, data``, where ``part`` is the offset of ``data`` in its text."""

    def columns(batch: pa.RecordBatch, rows: list[int], found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        own = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("key", "part", "asks")]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        values = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays([*own, *values], [c.split()[0] for c in RUNS.split(", ")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = ((i, run) for i, text in enumerate(batch.column("data")) for run in runs_of(text.as_py(), length, prefix))
            while some := list(islice(every, RUNS_AT_ONCE)):
                yield columns(batch, *map(list, zip(*some)))

    return segments.select("key", "part", "asks", "data").mapInArrow(cut, RUNS)


def _refine(segments: DataFrame, length: int, prefix: int) -> tuple[DataFrame, DataFrame]:
    """One round: stretches that are repeated as a whole, and those that must be looked at more closely.

    A bucket of one run holds no repeat.  Runs with equal content repeat each other.  If a bucket has
    runs with different contents, one of each goes on, as their strings may still agree in part; it
    asks for repeats only if nothing equals it as a whole.
    """
    runs = staged(_runs(segments, length, prefix), "passage-runs")
    buckets = (
        runs.groupBy("bucket")
        .agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
        .where("n > 1")
        .drop("n")
    )
    shared = staged(runs.join(buckets, "bucket"), "passage-buckets")
    place = F.struct("key", "part", "start", "length", "asks")
    contents = staged(
        shared.where("mixed").groupBy("bucket", "content").agg(F.count("*").alias("n"), F.min(place).alias("one")),
        "passage-contents",
    )
    again = contents.where("n > 1").select("bucket", "content")
    whole = shared.where("NOT mixed").select("key", "part", "asks", "start", "length").union(
        shared.where("mixed AND asks").join(again, ["bucket", "content"], "left_semi").select("key", "part", "asks", "start", "length")
    )
    repeats = whole.where("asks").select("key", (F.col("part") + F.col("start")).alias("start"), "length")
    closer = contents.select("one.*", (F.col("one.asks") & (F.col("n") == 1)).alias("still_asks")).drop("asks")
    following = segments.select("key", "part", "data").join(closer, ["key", "part"]).select(
        "key",
        (F.col("part") + F.col("start")).alias("part"),
        F.col("still_asks").alias("asks"),
        F.substring("data", F.col("start") + 1, F.col("length")).alias("data"),
    )
    return repeats, following


def repeated_stretches(segments: DataFrame, length: int) -> DataFrame:
    """``key, start, length`` of stretches that together cover every repeated string of ``length`` bytes.

    The prefix that decides the bucket grows from half the length to all of it; after the first
    round only the surroundings of places where copies begin to differ are left.
    """
    found = None
    for prefix in (length // 2, length - length // 10, length):
        repeats, segments = _refine(segments, length, prefix)
        found = repeats if found is None else found.union(repeats)
        if prefix < length:
            segments = staged(segments, "passage-segments")
    return found


def without_stretches(text: bytes, stretches: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Bytes removed, number of maximal removed runs, and what is left of a text."""
    kept, spans, end = [], 0, -1
    for start, length in sorted(stretches):
        if start > end:
            spans += 1
            kept.append(text[max(end, 0) : start])
        end = max(end, start + length)
    left = b"".join([*kept, text[max(end, 0) :]])
    return len(text) - len(left), spans, left


def _row_key(id_col: str, text_col: str) -> Column:
    return F.unhex(F.md5(F.concat_ws("\0", F.col(id_col).cast("string"), F.col(text_col))))


def cut_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every byte that lies in a ``length``-byte string which also starts elsewhere.

    Texts are UTF-8 bytes, null ones empty.  All occurrences are removed, the first included, also
    those that overlap within one text; strings never reach across texts.  Returns one row per input
    row: ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and ``kept`` (binary).
    Repeated rows are copies of each other and lose their repeated text as such.  An empty table
    gives an empty result; other columns are not read.
    """
    data = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    texts = docs.select(F.col(id_col).alias("doc_id"), _row_key(id_col, text_col).alias("key"), data.alias("data"))
    long = texts.where(F.octet_length("data") >= length)
    found = repeated_stretches(long.select("key", F.lit(0).alias("part"), F.lit(True).alias("asks"), "data"), length)
    by_text = found.distinct().groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                found = (zip(a or [], n or []) for a, n in zip(part.column("starts").to_pylist(), part.column("lengths").to_pylist()))
                rows = [without_stretches(text.as_py(), list(stretches)) for text, stretches in zip(part.column("data"), found)]
                kinds = (pa.int64(), pa.int64(), pa.binary())
                values = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), *values], schema.names)

    joined = texts.join(by_text, "key", "left").select(
        "doc_id", F.octet_length("data").cast("bigint").alias("n_bytes"), "data", "starts", "lengths"
    )
    schema = StructType(joined.schema.fields[:2])
    schema = schema.add("n_removed", LongType()).add("n_spans", LongType()).add("kept", BinaryType())
    return joined.mapInArrow(cut, schema)


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``cut_repeats`` with a SHA-256 digest in place of the remaining bytes."""
    cut = cut_repeats(docs, length, id_col, text_col)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
