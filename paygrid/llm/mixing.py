"""Mixing of sources to target weights.

The words of each source form one long stream, cut into blocks of a fixed
length.  The mix is a row of equal slots, each for one block, and every
``slots_per_shard`` of them are an output shard.

How many slots of a shard a source gets is a multinomial draw without
replacement from all slots of the mix, so shards are random but the totals are
the targets.  A source's slots run through its blocks in the order of a
pseudorandom permutation, a new one for every pass, so no block is taken again
before all others were.  Both orders are computed from index numbers alone:
nothing is sorted or ranked, and slots meet their blocks in one join on
(stream, block), whose keys are distinct however large a source is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.sources.staging import stage

WORDS = r"[^\x20\x09-\x0D]+"
SLOTS_PER_ROW, ROWS_PER_TASK = 10_000, 50


def _div(x: Column, y: Column | int) -> Column:
    return F.call_function("div", x, F.lit(y) if isinstance(y, int) else y)


def shuffled(index: Column, n: Column, key: Column) -> Column:
    """Place of ``index`` (0 to n - 1) in a pseudorandom permutation of n
    numbers, one for each value of ``key``.

    A number is two digits, with bases whose product is just above n.  Each
    digit in turn is shifted by a hash of the other one; that can be undone, so
    two numbers never meet.  The few results from n on are permuted again until
    they fall below it.
    """
    high_base = F.ceil(F.sqrt(n.cast("double"))).cast("long")
    low_base = _div(n + high_base - 1, high_base)

    def turn(x: Column, i: Column) -> Column:
        high, low = _div(x, low_base), x % low_base
        return F.when(i % 2 == 0, (high + F.pmod(F.xxhash64(low, i, key), high_base)) % high_base * low_base + low).otherwise(
            high * low_base + (low + F.pmod(F.xxhash64(high, i, key), low_base)) % low_base)

    def permuted(x: Column) -> Column:
        return F.aggregate(F.array(*map(F.lit, range(6))), x, turn)

    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), permuted(index), lambda x, _: F.when(x < n, x).otherwise(permuted(x)))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """Adds stream (number of the source), and target to ``sizes`` (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes by weight.  No target exceeds ``most_repeats`` times
    its source's size; what is over goes to the others by weight.  In other
    words, targets are ``level * weight`` up to that limit, and ``level`` makes
    them add up.  One row per source goes through a single task.
    """
    numbered = sizes.withColumn("stream", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))).cast("long"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("stream") - 1) % len(weights)).cast("int"))
    limited = numbered.withColumn("weight", weight).withColumn("limit", F.col("size") * most_repeats)
    everything = Window.partitionBy()
    reached_before = Window.orderBy(F.col("limit") / F.col("weight"), "stream").rowsBetween(Window.unboundedPreceding, -1)

    def others(column: str) -> Column:
        return F.coalesce(F.sum(column).over(reached_before), F.lit(0))

    level = (F.sum("size").over(everything) - others("limit")) / (F.sum("weight").over(everything) - others("weight"))
    levels = limited.withColumn("level", level)
    target = F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "size", "stream", target.alias("target"))


def document_streams(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """Place of every row of ``docs`` (doc_id, source, text) in its source's
    stream of words.

    Returns doc_id, source, size (words), start (words before it), stream,
    source_size and target.  The order within a stream is that of a hash of
    doc_id and text, so it doesn't depend on how the table is stored.
    """
    sized = stage(docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("hash"), F.coalesce(
        F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    targets = stage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("size")), weights, most_repeats), "targets")
    buckets = 1 + math.isqrt(sized.count())  # about as many buckets as documents in each
    targets = targets.withColumnRenamed("size", "source_size").withColumnRenamed("source", "name")
    dealt = sized.join(targets, sized["source"].eqNullSafe(targets["name"])).drop("name").withColumn(
        "bucket", F.pmod("hash", F.lit(buckets)))

    def before(window: Window) -> Column:
        return F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = dealt.groupBy("stream", "bucket").agg(F.sum("size").alias("size"))
    totals = totals.select("stream", "bucket", before(Window.partitionBy("stream").orderBy("bucket")).alias("earlier"))
    inside = dealt.withColumn("inside", before(Window.partitionBy("stream", "bucket").orderBy("hash", "doc_id", "size")))
    return inside.join(totals, ["stream", "bucket"]).select(
        "doc_id", "source", "size", (F.col("earlier") + F.col("inside")).alias("start"), "stream", "source_size", "target")


def mix(streams: DataFrame, block: int = 32, slots_per_shard: int = 65_536, seed: int = 0) -> DataFrame:
    """Fill the slots of the mix with blocks of ``streams`` (see
    ``document_streams``).

    Returns one row for each piece of a document in a slot: shard, slot, stream,
    start (of the document; with the stream, it names a document that has words),
    doc_id, first (its first word in this slot) and words.  Equal tables give
    equal mixes.  Documents without words fill no slot.
    """
    blocks = _div(F.col("source_size") + block - 1, block)
    plan = streams.select("stream", "source_size", "target").distinct().where("source_size > 0").withColumn("blocks", blocks)
    plan = plan.withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
    earlier = Window.orderBy("stream").rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("earlier", F.coalesce(F.sum("slots").over(earlier), F.lit(0))).withColumn(
        "all", F.sum("slots").over(Window.partitionBy())).where("slots > 0")
    plan = stage(plan, "mix-plan")
    # Numbered in two steps, so that a large source's slots are spread over many tasks.
    tasks = 1 + (plan.agg(F.max("all")).first()[0] or 0) // (SLOTS_PER_ROW * ROWS_PER_TASK)
    rows = plan.withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), _div(F.col("slots") - 1, SLOTS_PER_ROW))))
    rows = rows.repartition(tasks, "stream", "row")
    nth = F.explode(F.sequence(F.col("row") * SLOTS_PER_ROW, F.least((F.col("row") + 1) * SLOTS_PER_ROW, F.col("slots")) - 1))
    slots = rows.withColumn("nth", nth).select(
        "stream", shuffled(F.col("earlier") + F.col("nth"), F.col("all"), F.lit(seed)).alias("place"),
        shuffled(F.col("nth") % F.col("blocks"), F.col("blocks"),
                 F.xxhash64(F.lit(seed), "stream", _div(F.col("nth"), F.col("blocks")))).alias("block"))

    end = F.col("start") + F.col("size")
    pieces = streams.where("size > 0").withColumn(
        "block", F.explode(F.sequence(_div(F.col("start"), block), _div(end - 1, block))))
    first = F.greatest(F.col("block") * block - F.col("start"), F.lit(0))
    pieces = pieces.select("stream", "block", "start", "doc_id", first.alias("first"),
                           (F.least((F.col("block") + 1) * block - F.col("start"), F.col("size")) - first).alias("words"))
    # Spark takes both sides for as small as the rows they are made from.
    return slots.hint("merge").join(pieces, ["stream", "block"]).select(
        _div(F.col("place"), slots_per_shard).alias("shard"), (F.col("place") % slots_per_shard).alias("slot"),
        "stream", "start", "doc_id", "first", "words")
