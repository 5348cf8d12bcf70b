"""Documents that contain passages of benchmark items.

A set join between documents and the items' windows (13 consecutive words, or
a whole item that has fewer).  A document can contain a window only if it has
the window's rarest word, so that word alone is looked up: the prefix filter
for full containment.  Which word is the rarest comes from counting the items'
words in all documents.  Where it occurs, the window must fit between the
document's first and last word; then all its words are compared.

The items are a stated query set, taken in blocks of bounded size.  Each block
is sent to the tasks, which read the documents where they lie.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.sources.staging import stage

WINDOW = 13  # words
BLOCK_WORDS = 1_000_000  # most words of benchmark items in one block

#: A-Z become a-z, other ASCII characters than letters and digits become
#: blanks; all bytes of other characters stay.
_FOLD = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(0x100)).lower()


def folded_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8").translate(_FOLD).split() if text else []


class Windows:
    """The windows of a block of items, with their words as numbers from 1."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        self.numbers: dict[bytes, int] = {}
        items_of = defaultdict(set)
        for item, words in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            for at in range(max(1, len(ids) - WINDOW + 1)):
                items_of[tuple(ids[at:at + WINDOW])].add(item)
        self.windows = [(np.array(w, np.int64), items) for w, items in items_of.items()]

    def numbered(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers, 0 for words that no item has."""
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))

    def file_by_rarest(self, counts: np.ndarray) -> None:
        """File each window under its word with the lowest count."""
        self.under = defaultdict(list)
        for window, items in self.windows:
            offset = int(counts[window].argmin())
            self.under[int(window[offset])].append((offset, window, items))
        self.rarest = np.zeros(len(counts), bool)
        self.rarest[list(self.under)] = True

    def found_in(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """(start, end) of every occurring window, and the items they are of."""
        ids, spans, found = self.numbered(words), [], set()
        for at in np.flatnonzero(self.rarest[ids]).tolist():
            for offset, window, items in self.under[int(ids[at])]:
                start, end = at - offset, at - offset + len(window)
                if start >= 0 and end <= len(ids) and np.array_equal(ids[start:end], window):
                    spans.append((start, end))
                    found |= items
        return spans, found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches that overlapping or touching spans cover."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items that have words, in blocks of at most ``BLOCK_WORDS`` words
    (or one longer item); at least one block, which may be empty."""
    block, size = [], 0
    for row in benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = folded_words(row["text"])
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        if words:
            block.append((row["item_id"], words))
            size += len(words)
    yield block


def _document_counts(texts: DataFrame, windows: Windows) -> np.ndarray:
    """How often all documents have each word of the block."""
    block = texts.sparkSession.sparkContext.broadcast(windows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(len(block.value.numbers) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                n += np.bincount(block.value.numbered(folded_words(text)), minlength=len(n))
        yield pd.DataFrame({"word": np.flatnonzero(n), "n": n[n > 0]})

    counts = np.zeros(len(windows.numbers) + 1, np.int64)
    for row in texts.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return counts


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Words of every row of ``docs`` (doc_id, text) that lie in windows of
    ``benchmark`` (item_id, text).

    Returns doc_id, n_words, ``spans`` (start and end of each covered stretch,
    in words) and ``items`` (ids, as text, of the items with a window there).

    Texts without words have no spans.  Items without an id or without words
    match nothing; equal items are all reported.  With an empty benchmark no
    document has spans.  One row is returned for each row of ``docs``, with its
    columns named in ``carried`` (such as text); others are ignored.
    """
    fields = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    texts = docs.select(F.col("doc_id").cast("long"), "text", *[c for c in carried if c != "text"])
    types = {f.name: f.dataType.simpleString() for f in texts.schema}
    blocks, found = _item_blocks(benchmark), None
    items = next(blocks)
    while items is not None:
        windows, items = Windows(items), next(blocks, None)
        windows.file_by_rarest(_document_counts(texts, windows))
        block = docs.sparkSession.sparkContext.broadcast(windows)

        kept = [c for c in texts.columns[1:] if c in carried or items is not None]

        def match(batches: Iterator[pd.DataFrame], block=block, kept=kept) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                earlier = zip(batch["spans"], batch["items"]) if "spans" in batch else repeat(((), ()))
                for text, (old_spans, old_items) in zip(batch["text"], earlier):
                    words = folded_words(text)
                    spans, hit = block.value.found_in(words)
                    spans = merged(spans + [(s["start"], s["end"]) for s in old_spans])
                    rows.append((len(words), [{"start": s, "end": e} for s, e in spans], sorted(hit.union(old_items))))
                out = pd.DataFrame(rows, columns=["n_words", "spans", "items"])
                out.insert(0, "doc_id", batch["doc_id"].array)
                yield out.assign(**{c: batch[c].array for c in kept})

        found = (texts if found is None else found).mapInPandas(match, fields + "".join(f", `{c}` {types[c]}" for c in kept))
        if items is not None:
            found = stage(found, "overlap")
    return found
