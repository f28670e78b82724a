"""Mixes documents of several sources into output shards by target weights.

The words of each source are packed into blocks of fixed length.  Every source gets as many output
slots as its target asks for, dealt to the shards at random; a slot's block is found by number, through a
pseudorandom permutation of the source's blocks, so no shuffle of texts is needed to mix them.
Everything is a Spark expression and depends on the rows alone: another run gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.session import staged

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_BLOCKS = 1024
MOST_EPOCHS = 3
ROUNDS = 16
#: Rows of one source that share a running total, and slots written out from one row.
ROWS_PER_LOT = 5_000
SLOTS_AT_ONCE = 10_000


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. ``size`` - 1, chosen by ``key``, puts ``index``.

    In each round every index has one partner, and a coin both agree on decides whether they swap.
    """

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - at, size)  # the first division keeps it within 64 bits
        return F.when(F.xxhash64(*key, turn, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("bigint"), swap)


def _running_total(rows: DataFrame, order: Column, value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows before each row; ranges are summed first, then the rows in each."""
    ranges = staged(rows.repartitionByRange(order).withColumn("range", F.spark_partition_id()), "ranges")
    before = ranges.groupBy("range").agg(F.sum(value).alias("all"))  # one row a partition
    before = before.select("range", (F.sum("all").over(Window.orderBy("range")) - F.col("all")).alias("before"))
    within = F.sum(value).over(Window.partitionBy("range").orderBy(order)) - value
    return ranges.join(before, "range").withColumn(name, F.col("before") + within).drop("range", "before")


def source_targets(sources: DataFrame, weights: Sequence[float], most: float = MOST_EPOCHS) -> DataFrame:
    """Shares the words of all sources by weight: adds ``number`` and ``target`` to ``source, size``.

    Sources in order of their names, null last, take the ``weights`` in turn.  No target exceeds ``most``
    times its source's size; what is above goes to the others by weight, until none is above.
    """
    numbered = _running_total(sources, F.col("source").asc_nulls_last(), F.lit(1), "number")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    rows = staged(numbered.withColumn("weight", weight), "sources")
    ceiling, level = most * F.col("size"), 0.0
    while True:
        full = ceiling <= level * F.col("weight")
        total, taken, free = rows.agg(
            F.sum("size"), F.sum(F.when(full, ceiling).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        if not free or (total - taken) / free <= level:
            return rows.withColumn("target", F.least(ceiling.cast("double"), level * F.col("weight"))).drop("weight")
        level = (total - taken) / free


def _slots(sources: DataFrame, seed: int) -> DataFrame:
    """Every output slot with the block it takes: ``shard, slot, number, block``."""
    blocks = F.ceil(F.col("size") / BLOCK_WORDS)
    sources = sources.where("size > 0").withColumn("blocks", blocks)
    sources = sources.withColumn("takes", F.round(F.col("blocks") * F.col("target") / F.col("size")).cast("bigint"))
    sources = staged(_running_total(sources, F.col("number"), F.col("takes"), "first"), "slots")
    total = F.lit(sources.agg(F.coalesce(F.sum("takes"), F.lit(0))).first()[0])
    lots = sources.where("takes > 0").withColumn(
        "from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("takes") - 1, F.lit(SLOTS_AT_ONCE).cast("bigint")))
    )
    last = F.least(F.col("from") + SLOTS_AT_ONCE, F.col("takes")) - 1
    draws = lots.repartition("number", "from").withColumn("draw", F.explode(F.sequence("from", last)))
    place = permuted(F.col("first") + F.col("draw"), total, F.lit(seed))
    epoch = F.floor(F.col("draw") / F.col("blocks"))
    block = permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("number"), epoch)
    return draws.select(place.alias("place"), "number", block.alias("block")).select(
        F.floor(F.col("place") / SHARD_BLOCKS).alias("shard"), (F.col("place") % SHARD_BLOCKS).alias("slot"), "number", "block"
    )


def _placed_words(sized: DataFrame, weights: Sequence[float]) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets, and each document with its source's and the place of its first word there.

    A source's documents are dealt to lots of bounded size, which are summed first, so a large
    source is never numbered in one task.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"))
    sources = staged(source_targets(sources, weights), "targets")
    lots = sized.groupBy("source", "lot").agg(F.sum("size").alias("lot_size"))
    earlier = F.sum("lot_size").over(Window.partitionBy("source").orderBy("lot")) - F.col("lot_size")
    lots = lots.select("source", "lot", earlier.alias("lot_start"))
    same = F.col("l.source").eqNullSafe(F.col("s.source"))
    lots = lots.alias("l").join(sources.alias("s"), same).select(
        F.coalesce(F.concat(F.lit("="), "l.source"), F.lit("")).alias("key"),
        "lot", "lot_start", "number", F.col("s.size").alias("source_size"), "target",
    )
    docs = sized.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    order = Window.partitionBy("key", "lot").orderBy("doc_id", "mark", "row")
    docs = docs.join(lots, ["key", "lot"])
    return sources, docs.withColumn("start", F.col("lot_start") + F.sum("size").over(order) - F.col("size"))


def mix_documents(docs: DataFrame, weights: Sequence[float], seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Mixes ``docs`` (``doc_id, text, source``) into shards; returns the documents and the mix.

    The mix holds as many words as all documents together, in shards of ``SHARD_BLOCKS`` blocks.  One row
    is a run of words that a block takes from a document: ``shard, slot, start`` (of the run in its block),
    ``doc_id, mark`` (digest of the text), ``first_word, n_words, row``.  The sources' counts in a shard are
    a multinomial draw, given that each source ends at its target; no word is taken more than
    ``MOST_EPOCHS`` times.

    The documents have one row per input row: ``row`` (its key in the mix), ``doc_id, size`` (words),
    ``source_size, target``.  Null texts and texts without a word have size 0 and are never taken; a null source
    is a source of its own; repeated rows count as documents; other columns are not read.  An empty
    table gives two empty results.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    row = F.monotonically_increasing_id()
    sized = staged(
        docs.select(row.alias("row"), "doc_id", "source", size.alias("size"), F.xxhash64("text").alias("mark")), "sizes"
    )
    lots = sized.count() // ROWS_PER_LOT + 1
    sources, placed = _placed_words(sized.withColumn("lot", F.pmod(F.xxhash64("doc_id"), F.lit(lots))), weights)
    placed = staged(placed.select("row", "doc_id", "mark", "number", "start", "size", "source_size", "target"), "placed")
    first, last = (F.floor(at / BLOCK_WORDS) for at in (F.col("start"), F.col("start") + F.col("size") - 1))
    runs = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start"))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size"))
    runs = runs.select(
        "number", "block", "row", "doc_id", "mark", (begin % BLOCK_WORDS).alias("start"),
        (begin - F.col("start")).alias("first_word"), (end - begin).alias("n_words"),
    )
    # Slots come from a few rows but are as many as the blocks, so they must not be broadcast.
    mix = _slots(sources, seed).hint("merge").join(runs, ["number", "block"]).drop("number", "block")
    return placed.select("row", "doc_id", "size", "source_size", "target"), mix


def taken_words(docs: DataFrame, weights: Sequence[float], seed: int = 42) -> DataFrame:
    """How many words the mix takes of every document, repeats counted: ``doc_id, size, source_size, target, taken``."""
    documents, mix = mix_documents(docs, weights, seed)
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row", "left").fillna(0, ["taken"]).drop("row")


def mixed_texts(mix: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of every block of a mix: ``shard, slot, text``, its words joined by spaces."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.regexp_extract_all("text", F.lit(f"({WORD})")).alias("words"))
    texts = texts.dropDuplicates(["doc_id", "mark"])
    same = F.col("m.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("m.mark") == F.col("t.mark"))
    words = F.slice("words", (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int"))
    runs = mix.alias("m").join(texts.alias("t"), same).select("shard", "slot", F.struct("start", words.alias("words")).alias("run"))
    blocks = runs.groupBy("shard", "slot").agg(F.array_sort(F.collect_list("run")).alias("runs"))
    return blocks.select("shard", "slot", F.array_join(F.flatten("runs.words"), " ").alias("text"))
