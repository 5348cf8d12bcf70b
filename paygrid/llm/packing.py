"""Packing of tokenised documents into training sequences of a fixed length.

Sequences are planned on the histogram of piece lengths, which has at most as
many entries as a sequence has tokens, however many documents there are.
Pieces of over a third of a sequence fit at most twice into one, so they are
matched greedily: each takes the longest partner that still fits.  Shorter
pieces then go, longest first, into the smallest gap that holds them.

The plan says for each length which sequence and place its 1st, 2nd, ... piece
gets.  Pieces are numbered where they lie (task by task, with offsets between
tasks), so no length, however common, is gathered in one place.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrid.llm.batches import in_parts
from paygrid.llm.word_pieces import WordPieces
from paygrid.sources.staging import stage

PIECES = "doc_id long, piece int, start long, length long, ids binary, task int, nth long"


class _Numbers:
    """Numbers the pieces of each length that a task makes."""

    def __init__(self, capacity: int):
        self.seen = np.zeros(capacity + 1, np.int64)

    def add_to(self, pieces: pd.DataFrame) -> pd.DataFrame:
        length = pieces["length"].to_numpy(np.int64)
        nth = pieces.groupby("length").cumcount().to_numpy() + self.seen[length]
        self.seen += np.bincount(length, minlength=len(self.seen))
        return pieces.assign(task=TaskContext.get().partitionId(), nth=nth)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every text of ``docs`` (doc_id, text), ended by ``end_id``.

    Only documents longer than ``capacity`` are cut, into pieces of
    ``capacity`` tokens and a last one that may be shorter.  ``start`` counts
    the document's tokens before the piece; ``ids`` holds them as
    little-endian unsigned 32-bit numbers.  ``task`` and ``nth`` number the pieces
    of each length where they were made, for ``pack_pieces``.  A null or empty text is one piece
    that holds ``end_id`` alone.  Repeated rows give repeated pieces; other
    columns are ignored.  ``tokenizer_path`` is a BPE file with word ends of the
    tokenizers library, read where the job is started.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end, step = np.uint32(end_id).tobytes(), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, numbers = WordPieces(vocabulary.value, spaced=False), _Numbers(capacity)
        for batch in in_parts(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = b"".join(words.of(text or "")) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            yield numbers.add_to(pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length.

    Returns runs (length, first, count, sequence, per_sequence, offset): the
    pieces number ``first`` to ``first + count - 1`` of that length fill the
    sequences from ``sequence`` on, ``per_sequence`` of them in each, side by
    side from ``offset``.
    """
    left = {length: n for length, n in histogram.items() if n > 0}
    used: dict[int, int] = defaultdict(int)
    runs, sequences = [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of sequences (first, count)
    sizes: list[int] = []  # the gaps there are, ascending

    def open_gap(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, count))

    def place(length: int, count: int, first: int, each: int, offset: int) -> None:
        runs.append((length, used[length], count, first, each, offset))
        used[length] += count
        left[length] -= count

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect_left(large, capacity - length + 1) - 1
        while at >= 0 and not left[large[at]]:
            large.pop(at)
            at -= 1
        partner = large[at] if at >= 0 else None
        if partner == length and left[length] == 1:
            at -= 1
            while at >= 0 and not left[large[at]]:
                at -= 1
            partner = large[at] if at >= 0 else None
        if partner is None:
            count = left[length]
            place(length, count, sequences, 1, 0)
            open_gap(capacity - length, sequences, count)
        elif partner == length:
            count = left[length] // 2
            place(length, 2 * count, sequences, 2, 0)
            open_gap(capacity - 2 * length, sequences, count)
        else:
            count = min(left[length], left[partner])
            place(length, count, sequences, 1, 0)
            place(partner, count, sequences, 1, length)
            open_gap(capacity - length - partner, sequences, count)
        sequences += count

    for length in sorted((length for length in left if left[length]), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                count = -(-left[length] // (capacity // length))
                open_gap(capacity, sequences, count)
                sequences += count
                continue
            gap = sizes[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                sizes.pop(at)
            each = min(gap // length, left[length])
            full = min(count, left[length] // each)
            place(length, full * each, first, each, capacity - gap)
            open_gap(gap - each * length, first, full)
            open_gap(gap, first + full, count - full)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` a place: adds sequence_id and offset.

    ``pieces`` needs the columns ``length`` (1 to ``capacity``), ``task`` and
    ``nth`` as ``token_pieces`` makes them; the last two are dropped, and all others
    are carried along.  Each sequence is filled from 0 without gaps.  An empty
    table stays empty.
    """
    spark, names = pieces.sparkSession, [c for c in pieces.columns if c not in ("task", "nth")]
    numbered = stage(pieces, "packing-pieces")
    counts = stage(numbered.groupBy("length", "task").count(), "packing-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(sorted(plan_sequences(histogram, capacity)), np.int64).reshape(-1, 6)
    plan = spark.sparkContext.broadcast(runs)

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = numbered.join(starts, ["length", "task"]).select(
        *names, (F.col("_before") + F.col("nth")).alias("_rank"))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length_of, first, _, sequence, each, offset = plan.value.T
        widest = 1 << 40
        keys = length_of * widest + first
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            run = np.searchsorted(keys, length * widest + rank, side="right") - 1
            nth = rank - first[run]
            yield batch.drop(columns="_rank").assign(
                sequence_id=sequence[run] + nth // each[run], offset=offset[run] + nth % each[run] * length)

    packed_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*names).schema)
    return ranked.mapInPandas(look_up, packed_schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` and pack them; one row per piece, with its ids."""
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)
