"""Phrases that belong together, by language.

Mined level by level from relations of occurrences.  The relation of length k
lists where each phrase of k words occurs, in text order; positions leave a gap
between pieces of text, so neighbours in the relation are neighbours in a
piece.  The next relation is the merge-join of this one with itself on adjacent
positions: "a b" at 7 and "b c" at 8 give "a b c" at 7.  Before the join,
occurrences of rare phrases drop out, since no frequent phrase contains them.

Each relation is written once, in blocks of a few MB of text that lie where
their documents lay: only counts of distinct phrases are shuffled, never
occurrences, so neither a frequent word nor a large group of copies gathers in
one task.  Most phrases are rare, so counts are first added up by hash, and
names are only spelled out where the hash occurs often enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.llm.membership import KeyFilter
from paygrid.sources.staging import stage

NO_LANGUAGE = "und"
BLOCK_BYTES = 2 << 20
#: Counts are added up by this part of the hash: all that the filter looks at
#: lies in it, and it takes half the room in a shuffle.
KEY_BITS = np.uint64(0xFFFFFFFF)

#: Separators of pieces become full stops, tabs blanks, A-Z a-z.
_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_NORMAL = bytes.maketrans(_SEPARATORS + b"\t" + bytes(range(65, 91)), b"." * len(_SEPARATORS) + b" " + bytes(range(97, 123)))

#: A block of ``size`` occurrences: the distinct phrases (one per line), and for
#: each occurrence the distance from the one before it and its phrase's number.
#: All three are compressed, so that the blocks which Spark hands to a worker
#: together take little memory; the worker opens one at a time.
BLOCK = "lang string, size long, phrases binary, gaps binary, codes binary"


def _blocks(texts: list[bytes], size: int) -> Iterator[bytes]:
    """The texts in blocks of about ``size`` bytes that end where a piece ends."""
    joined = b".".join(texts)
    start = 0
    while start < len(joined):
        end = joined.find(b".", start + size)
        end = len(joined) if end < 0 else end
        yield joined[start:end]
        start = end + 1


def word_occurrences(docs: DataFrame) -> DataFrame:
    """The relation of single words."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                normal = [text.encode("utf-8").translate(_NORMAL) for text in texts]
                for block in _blocks(normal, BLOCK_BYTES):
                    words = block.replace(b".", b" . ").split()
                    distinct = [w for w in dict.fromkeys(words) if w != b"."]
                    if distinct:
                        number = {w: i for i, w in enumerate(distinct)} | {b".": -1}
                        codes = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
                        at = np.flatnonzero(codes >= 0)
                        yield _block(lang, [w.decode("utf-8") for w in distinct], at, codes[at])

    return docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInPandas(
        read, BLOCK)


def _block(lang: str, phrases: list[str], at: np.ndarray, codes: np.ndarray) -> pd.DataFrame:
    parts = "\n".join(phrases).encode("utf-8"), np.diff(at, prepend=0).astype("<i4").tobytes(), codes.astype("<i4").tobytes()
    return pd.DataFrame([(lang, len(at), *map(zstandard.compress, parts))], columns=["lang", "size", "phrases", "gaps", "codes"])


def _phrases(packed: bytes) -> list[str]:
    return zstandard.decompress(packed).decode("utf-8").split("\n")


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<i4")


def _keys(lang: str, phrases: list[str]) -> np.ndarray:
    start = f"{lang}\n"
    return np.fromiter((xxhash.xxh3_64_intdigest(start + p) for p in phrases), np.uint64, len(phrases))


def longer_occurrences(relation: DataFrame, frequent: KeyFilter) -> DataFrame:
    """The relation of phrases one word longer whose parts pass ``frequent``."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, _, phrases, gaps, codes in batch.itertuples(index=False, name=None):
                phrases = _phrases(phrases)
                keep = frequent.has(_keys(lang, phrases))
                at, codes = np.cumsum(_numbers(gaps), dtype=np.int64), _numbers(codes)
                at, codes = at[keep[codes]], codes[keep[codes]]
                first = np.flatnonzero(at[1:] == at[:-1] + 1)
                if len(first):
                    pairs, longer = np.unique(codes[first].astype(np.int64) * len(phrases) + codes[first + 1], return_inverse=True)
                    left, right = (pairs // len(phrases)).tolist(), (pairs % len(phrases)).tolist()
                    last = {i: phrases[i].rpartition(" ")[2] for i in set(right)}
                    yield _block(lang, [f"{phrases[i]} {last[j]}" for i, j in zip(left, right)], at[first], longer)

    return relation.mapInPandas(join, BLOCK)


def frequent_keys(relation: DataFrame, least: int) -> KeyFilter:
    """Filter that passes all phrases which occur ``least`` times or more."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, phrases, codes in batch.itertuples(index=False, name=None):
                keys = _keys(lang, _phrases(phrases)) & KEY_BITS
                yield pd.DataFrame({"key": keys.astype(np.int64), "n": np.bincount(_numbers(codes))})

    counts = relation.select("lang", "phrases", "codes").mapInPandas(count, "key long, n long")
    often = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return KeyFilter.of(stage(often.select("key"), "phrase-keys"))


def phrase_counts(relation: DataFrame, frequent: KeyFilter) -> DataFrame:
    """lang, phrase and n, its occurrences, for the phrases that pass ``frequent``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, phrases, codes in batch.itertuples(index=False, name=None):
                phrases = _phrases(phrases)
                keep = np.flatnonzero(frequent.has(_keys(lang, phrases)))
                if len(keep):
                    yield pd.DataFrame({"lang": lang, "phrase": [phrases[i] for i in keep], "n": np.bincount(_numbers(codes))[keep]})

    counts = relation.select("lang", "phrases", "codes").mapInPandas(count, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n, words) for the phrases of up to ``longest`` words that
    occur ``least`` times or more, and (lang, n): all words of each language."""
    relation = stage(word_occurrences(docs), "phrase-occurrences")
    totals = relation.groupBy("lang").agg(F.sum("size").alias("n"))
    found = None
    for length in range(1, longest + 1):
        frequent = frequent_keys(relation, least)
        counts = phrase_counts(relation, frequent).where(F.col("n") >= least).withColumn("words", F.lit(length))
        counts = stage(counts, "frequent-phrases")
        found = counts if found is None else found.union(counts)
        if length < longest:
            relation = stage(longer_occurrences(relation, frequent), "phrase-occurrences")
    return found, totals


def _words(from_word: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("parts", from_word, count), " ")


def scored(frequent: DataFrame) -> DataFrame:
    """The phrases of two words or more with l, r and score of the cut that
    scores lowest (the first of them, if several do)."""
    exact = "CAST(2000000 AS DECIMAL(38, 0)) * a DIV (CAST(l AS DECIMAL(20, 0)) + r)"
    cuts = frequent.where("words > 1").withColumn("parts", F.split("phrase", " ")).withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "words", F.col("n").alias("a"), "k", _words(1, F.col("k")).alias("head"),
                       _words(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    head = frequent.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tail = frequent.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    cuts = cuts.join(head, ["lang", "head"]).join(tail, ["lang", "tail"]).withColumn("score", F.expr(exact))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered(frequent: DataFrame, percent: int) -> DataFrame:
    """(lang, phrase) of phrases that a longer frequent phrase contains in at
    least ``percent`` of their occurrences."""
    longer = frequent.where("words > 2").withColumn("parts", F.split("phrase", " "))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("words") - k + 1), lambda at: F.array_join(F.slice("parts", at, k), " "))))
    most = longer.select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    return frequent.join(most, ["lang", "phrase"]).where(100 * F.col("longer") >= percent * F.col("n")).select("lang", "phrase")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (text, lang).

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two
    parts at the weakest cut), n (all words of the language) and score:
    2,000,000 a / (l + r), rounded down.

    Words are separated by blanks and tabs, and phrases don't cross ``.,;:!?`` or
    line ends; A-Z count as a-z.  A phrase that mostly occurs inside a longer
    one is left out.  Null texts have no words; a null lang counts as ``und``.
    Repeated rows count each time.  An empty table gives no rows, and other
    columns are ignored.  Equal scores are ordered by a, then by phrase.
    """
    frequent, totals = frequent_phrases(docs, longest, least)
    candidates = scored(frequent).join(covered(frequent, covered_percent), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best are among the best of its parts, so no task sorts them all.
    parts = candidates.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
