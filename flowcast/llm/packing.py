"""Packing of tokenized documents into training sequences of even attention cost."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flowcast.llm.vocabulary import encoder, read_vocabulary

#: Cost of a piece of n tokens: linear layers, plus attention within the piece.
LINEAR_COST, ATTENTION_COST = 1.0, 1.0 / 4096
PIECE_COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def assign(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Packs items into the fewest sequences: ``(item, start, length, sequence)``.

    An item that exceeds the capacity first fills whole sequences of its own.  What remains
    of each item goes, in descending length, to the sequence of the lowest cost that still
    has room for it.  If none has, the item is cut to fill the cheapest open sequences, so
    that all sequences of a call together have less than one sequence of padding.
    """
    pieces, rests = [], []
    whole = 0
    for item, n in enumerate(lengths):
        for start in range(0, n - n % capacity, capacity):
            pieces.append((item, start, capacity, whole))
            whole += 1
        if n % capacity:
            rests.append((n % capacity, item))
    room = np.full(-(-sum(n for n, _ in rests) // capacity), capacity)
    cost = np.zeros(len(room))
    for rest, item in sorted(rests, key=lambda r: (-r[0], r[1])):
        start = lengths[item] - rest
        while rest:
            fits = room >= rest
            at = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            n = min(rest, int(room[at]))
            pieces.append((item, start, n, whole + at))
            room[at] -= n
            cost[at] += LINEAR_COST * n + ATTENTION_COST * n * n
            start, rest = start + n, rest - n
    return pieces


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    sequence_tokens: int = 2048,
    tokens_at_once: int = 4_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Packs the token ids of all documents, each followed by ``end_id``, into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.  Null and empty texts
    have the end id alone.  Repeated rows are packed once each; an empty table gives no piece;
    other columns are not read.

    Every task packs its own documents in groups of about ``tokens_at_once`` ids, so nothing
    is shuffled, memory stays bounded, and a repeated task gives the same sequences.  Less than
    one sequence of padding is lost per group.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    id_type = docs.schema[id_col].dataType

    def packed(ids: pa.Array, tokens: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        pieces = assign([len(t) for t in tokens], sequence_tokens)
        filled: dict[int, int] = {}
        rows = []
        for item, start, n, sequence in pieces:
            offset = filled.get(sequence, 0)
            filled[sequence] = offset + n
            crc = zlib.crc32(tokens[item][start : start + n].tobytes())
            rows.append((start, n, crc, len(tokens[item]), first_sequence + sequence, offset))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
        taken = ids.take(pa.array([p[0] for p in pieces], pa.int64()))
        return pa.RecordBatch.from_arrays([taken, *columns], ["doc_id", *PIECE_COLUMNS]), first_sequence + len(filled)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_to_numpy
        sequence = TaskContext.get().partitionId() << 32
        ids: list[pa.Array] = []
        tokens: list[np.ndarray] = []
        held = 0
        for batch in batches:
            done = 0
            for i, text in enumerate(batch.column(1)):
                found = encode(text.as_py() or "", allowed_special="all")
                tokens.append(np.append(found, end_id).astype("<u4"))
                held += len(tokens[-1])
                if held >= tokens_at_once:
                    ids.append(batch.column(0).slice(done, i + 1 - done))
                    out, sequence = packed(pa.concat_arrays(ids), tokens, sequence)
                    yield out
                    ids, tokens, held, done = [], [], 0, i + 1
            ids.append(batch.column(0).slice(done))
        if tokens:
            yield packed(pa.concat_arrays(ids), tokens, sequence)[0]

    schema = StructType([StructField("doc_id", id_type), *(StructField(c, LongType()) for c in PIECE_COLUMNS)])
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)
