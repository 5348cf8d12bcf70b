"""Classes of documents whose texts are nearly the same.

Documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``similarity``.  Candidates come from a multi-index
Hamming join of MinHash signatures:

* A signature has 64 positions of 16 bits.  Two sets with similarity s differ
  at each position with probability 1 - s, so at 0.8 they differ at more than
  23 positions with a probability of about 0.001.
* The positions are cut into 12 chunks.  If two signatures differ at 23
  positions at most, some chunk differs at one position at most (pigeonhole).
  Each document is therefore indexed once for every chunk and every position
  that may be wrong in it: every pair within the distance meets in a bucket.

Pairs are confirmed on the full shingle sets.  Equal sets are collapsed first,
so copies cost nothing further.  A bucket's documents are first compared with
its smallest one only; what these links connect needs no more comparisons.
Then the remaining pairs of a bucket that lie in different components are
compared, large buckets block by block.  Copies of one original often miss the
limit narrowly, so that a large group has far more such pairs than links.  They
are told apart where the bucket lies, by sketches of the sets, and of the links
found there only those go on that connect something new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.llm.batches import in_parts
from paygrid.operators.components import connected_components
from paygrid.sources.staging import discard, stage

POSITIONS, CHUNKS, MOST_APART = 64, 12, 23
#: Shingles in a sketch.  Sets with no more are compared exactly; of larger ones
#: it is a sample, whose similarity is 9 % too low with a probability below 0.000001.
SKETCH, SAMPLE_ERROR = 512, 9
LEAST_SIMILARITY = 0.8  # what both distances are made for
BLOCK = 1024  # documents of a bucket that are compared with each other in one go
FILTER_BITS = 1 << 26  # size of the filter for documents that share a bucket

_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 1 << 63, POSITIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_SUMMANDS = _random.integers(0, 1 << 63, POSITIONS, np.uint64)
#: First position of each chunk, and the end.
_BOUNDS = np.linspace(0, POSITIONS, CHUNKS + 1).round().astype(int)
_CHUNK_OF = np.repeat(np.arange(CHUNKS), np.diff(_BOUNDS))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class _WordHashes(dict):
    """Hashes of the words met so far, as many as a task has room for."""

    most_words = 250_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most_words:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def shingle_set(text: str | None, width: int, hashes: dict | None = None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a text.

    Words are separated by ASCII white space; A-Z count as a-z.  A text of
    fewer words is one shingle, one without words has none.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = _WordHashes() if hashes is None else hashes
    of_words = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = _scramble(mixed * _MIX + of_words[i:len(words) - width + 1 + i])
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits for each of the 64 positions: the smallest shingle under each of
    as many hash functions, scrambled."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at:at + 1024, None] * _FACTORS + _SUMMANDS).min(0), out=least)
    return (_scramble(least) >> np.uint64(48)).astype(np.uint16)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The first 32 bits of the smallest shingles, in order."""
    return (shingles[:SKETCH] >> np.uint64(32)).astype(np.uint32)


class _Sketches:
    """Compares one sketch of a group with many others at once."""

    def __init__(self, packed: list[bytes]):
        sizes = np.array([len(p) // 4 for p in packed])
        values, codes = np.unique(np.frombuffer(b"".join(packed), np.uint32), return_inverse=True)
        self.everything = len(values)
        self.table = np.full((len(packed), sizes.max()), self.everything + 1, np.int32)
        self.table[np.arange(sizes.max()) < sizes[:, None]] = codes
        #: Up to where a sketch has all shingles of its set.
        self.complete_to = np.where(sizes < SKETCH, self.everything, self.table[np.arange(len(packed)), sizes - 1])
        self.marked = np.zeros(self.everything + 2, bool)

    def links(self, one: int, others: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Which ``others`` may be similar enough to ``one``, and which surely are."""
        mine = self.table[one][self.table[one] <= self.everything]
        end = np.minimum(self.complete_to[one], self.complete_to[others])
        theirs = self.table[others]
        within = theirs <= end[:, None]
        self.marked[mine] = True
        common = (self.marked[theirs] & within).sum(1)
        self.marked[mine] = False
        union = within.sum(1) + np.searchsorted(mine, end, side="right") - common
        whole = end == self.everything
        # Two shingles of a set can have the same first bits and count as one.
        may = 100 * (common + 1) >= np.where(whole, percent, percent - SAMPLE_ERROR) * union
        return may, whole & (100 * common >= percent * union)


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys (documents x positions): key p leaves out position p of its chunk
    and hashes the others, so that signatures which differ there alone, or
    nowhere, in that chunk get the same key."""
    mixed = _scramble(signatures.astype(np.uint64) + (np.arange(POSITIONS, dtype=np.uint64) << np.uint64(20)))
    chunk = np.add.reduceat(mixed, _BOUNDS[:-1], axis=1)
    return _scramble(chunk[:, _CHUNK_OF] - mixed + np.arange(POSITIONS, dtype=np.uint64))


def _described(docs: DataFrame, width: int) -> DataFrame:
    """Size, two checksums and signature of every document's shingle set."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingle_set(text, width, hashes)
                sums = np.array([s.sum(), _scramble(s).sum()], np.uint64).view(np.int64)
                rows.append((len(s), *sums, signature(s).tobytes() if len(s) else None))
            out = pd.DataFrame(rows, columns=["n_shingles", "sum1", "sum2", "signature"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        describe, "doc_id long, n_shingles long, sum1 long, sum2 long, signature binary")


def _keys(sets: DataFrame) -> DataFrame:
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.iloc[at:at + 2048]
                keys = bucket_keys(np.frombuffer(b"".join(part["signature"]), np.uint16).reshape(-1, POSITIONS))
                yield pd.DataFrame({"key": keys.view(np.int64).ravel(), "doc": np.repeat(part["doc"].to_numpy(), POSITIONS),
                                    "position": np.tile(np.arange(POSITIONS, dtype=np.int32), len(part))})

    return sets.select("doc", "signature").mapInPandas(index, "key long, doc long, position int")


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Shingle sets and sketches of the documents in ``wanted`` (doc).

    The wanted ids travel as a bit filter of fixed size, so the texts are read
    where they lie; the few others that pass it do no harm.
    """
    bits = wanted.select((F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS)) + 1).alias("bit"))
    maps = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map")).collect()
    part_bits = 32768  # of the bitmaps that the functions above make; parts are counted from 1
    flags = np.zeros((FILTER_BITS // part_bits, part_bits // 8), np.uint8)
    for row in maps:
        flags[row["part"] - 1] = np.frombuffer(row["map"], np.uint8)
    passed = docs.sparkSession.sparkContext.broadcast(flags)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flags, hashes = passed.value, _WordHashes()
        for batch in in_parts(batches):
            part, bit = batch["part"].to_numpy() - 1, batch["bit"].to_numpy()
            batch = batch[(flags[part, bit // 8] >> (bit % 8).astype(np.uint8)) & 1 == 1]
            sets = [shingle_set(t, width, hashes) for t in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc_id"].array, "shingles": [x.tobytes() for x in sets],
                                "sketch": [sketch(x).tobytes() for x in sets]})

    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS)) + 1
    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text", F.bitmap_bucket_number(bit).alias("part"),
        F.bitmap_bit_position(bit).alias("bit")).mapInPandas(read, "doc long, shingles binary, sketch binary")


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch["x"], batch["y"])):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = np.concatenate([x, y])
                    both.sort()
                    common = int((both[1:] == both[:-1]).sum())
                    keep[i] = 100 * common >= percent * (len(both) - common)
            yield batch.loc[keep, ["a", "b"]]

    x = full.select(F.col("doc").alias("a"), F.col("shingles").alias("x"))
    y = full.select(F.col("doc").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInPandas(compare, "a long, b long")


def _open_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket that lie in different components and whose
    signatures and sketches are near enough, each from one bucket only.  Pairs
    that sure links of the same bucket connect already are left out.

    ``members`` (key, position, doc, component, signature, sketch, block, side)
    is grouped by key and block; a group has at most two sides.
    """
    def pairs_of(group: pd.DataFrame) -> pd.DataFrame | None:
        component, doc = group["component"].to_numpy(copy=True), group["doc"].to_numpy()
        if component.min() == component.max():
            return None
        signs = np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(-1, POSITIONS)
        own, side = int(group["position"].iloc[0]), group["side"].to_numpy()
        sketches, found = None, []
        for i in range(len(doc) - 1):
            apart = component[i + 1:] != component[i]
            other = np.flatnonzero(apart & (side[i + 1:] != side[i]) if side.any() else apart) + i + 1
            if not len(other):
                continue
            wrong = signs[other] != signs[i]
            near = wrong.sum(1) <= MOST_APART
            other, wrong = other[near], wrong[near]
            if len(other):
                errors = np.add.reduceat(wrong, _BOUNDS[:-1], axis=1, dtype=np.int64)
                chunk = (errors <= 1).argmax(1)
                start = _BOUNDS[chunk]
                at = np.arange(POSITIONS)
                inside = (at >= start[:, None]) & (at < _BOUNDS[chunk + 1][:, None])
                first = np.where(errors[np.arange(len(other)), chunk] == 0, start, (wrong & inside).argmax(1))
                other = other[first == own]
            if len(other):
                sketches = sketches or _Sketches(list(group["sketch"]))
                may, sure = sketches.links(i, other, percent)
                joined, at = np.unique(component[other[sure]], return_index=True)
                unsure = other[may & ~np.isin(component[other], joined)]
                other = np.concatenate([other[sure][at], unsure])
                component[np.isin(component, joined)] = component[i]
                found.append(np.stack([np.minimum(doc[i], doc[other]), np.maximum(doc[i], doc[other])], 1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"]) if found else None

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            group = held[["key", "block"]].to_numpy()
            starts = np.flatnonzero((group[1:] != group[:-1]).any(1)) + 1
            for start, end in zip([0, *starts], starts):
                if (out := pairs_of(held.iloc[start:end])) is not None:
                    yield out
            held = held.iloc[starts[-1]:] if len(starts) else held
        if held is not None and len(held) and (out := pairs_of(held)) is not None:
            yield out

    return members.repartition("key", "block").sortWithinPartitions("key", "block").mapInPandas(search, "a long, b long")


def _blocks(members: DataFrame, sizes: DataFrame, signs: DataFrame) -> DataFrame:
    """Deal each bucket of ``sizes`` into blocks of about ``BLOCK`` documents
    and bring every two blocks together once: block i*n+j holds blocks i and j."""
    n = F.ceil(F.col("size") / BLOCK).cast("long")
    own = F.pmod(F.xxhash64("doc"), F.col("n"))
    paired = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), lambda other: F.struct(
        (F.least(F.col("own"), other) * F.col("n") + F.greatest(F.col("own"), other)).alias("block"),
        F.when(other == F.col("own"), 0).when(other > F.col("own"), 1).otherwise(2).alias("side")))
    return members.join(sizes, "key").join(signs, "doc").withColumn("n", n).withColumn("own", own).withColumn(
        "at", F.explode(paired)).select(*members.columns, "signature", "sketch", "at.block", "at.side")


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Class of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to, its own included) and kept (whether it is that document).

    Texts without words (null, empty, white space) have no shingles and are
    linked with nothing.  Rows without a doc_id are returned with a null
    component and kept.  Repeated rows are equal texts of one id: each is
    returned, in the same class.  Other columns are ignored.  A ``similarity``
    below 0.8 is refused, as the signatures would miss such pairs.
    """
    if similarity < LEAST_SIMILARITY:
        raise ValueError(f"similarity must be at least {LEAST_SIMILARITY}")
    percent = round(100 * similarity)
    described = stage(_described(docs, width), "shingled")
    same = ["n_shingles", "sum1", "sum2"]
    linked = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = linked.groupBy(*same).agg(F.min("doc_id").alias("doc"), F.min(F.base64("signature")).alias("signature"))
    first = stage(first.withColumn("signature", F.unbase64("signature")), "distinct-sets")

    keys = stage(_keys(first), "bucket-keys")
    shared = keys.groupBy("key").agg(F.min("doc").alias("least"), F.max("doc").alias("most"), F.count("*").alias("size"))
    shared = stage(keys.join(shared.where("least <> most"), "key"), "shared-buckets")
    discard(keys)
    sets = stage(_full_sets(docs, shared.select("doc").distinct(), width), "shingle-sets")
    full = sets.dropDuplicates(["doc", "shingles"])

    stars = shared.where("doc <> least").select(F.col("doc").alias("a"), F.col("least").alias("b")).distinct()
    links = stage(_confirmed(stars, full, percent), "confirmed")
    known = stage(connected_components(links), "components")

    members = shared.select("key", "position", F.col("doc").alias("node"), "size").join(known, "node", "left").select(
        "key", "position", "size", F.col("node").alias("doc"), F.coalesce("component", "node").alias("component"))
    mixed = members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.max("size").alias("size"))
    mixed = mixed.where("x <> y").select("key", "size")
    signs = first.select("doc", "signature").join(full.select("doc", "sketch"), "doc")
    more = _confirmed(_open_pairs(_blocks(members.drop("size"), mixed, signs), percent).distinct(), full, percent)
    merged = connected_components(links.union(more))
    discard(shared, sets, links, known)

    classes = first.join(merged, first["doc"] == merged["node"], "left").select(
        *same, F.coalesce("component", "doc").alias("component_id"))
    found = described.join(classes, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    return found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
