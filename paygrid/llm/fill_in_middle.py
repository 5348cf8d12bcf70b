"""Rearrangement of documents for training on filling gaps.

A text is cut at two line boundaries into prefix, middle and suffix, and the
middle moves to the end, behind markers.

Where the n-th line ends is looked up in a learned index instead of a list of
all offsets.  Offsets grow almost linearly with the line number, so a few
straight segments predict each of them within ``MOST_OFF`` characters, and one
stored byte per line, the residual, makes the prediction exact.  The index is
a column like any other: ``line_index`` builds it, ``line_end`` reads it, for
any number of cuts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MOST_OFF = 120  # characters between a segment and the offsets it predicts; residuals fit one byte
SLOPE_BITS = 20  # slopes are whole numbers of 2**-20 characters a line, so every engine predicts alike
LONGEST_SEGMENT = 1 << 21  # lines; keeps the rounding of slopes below the room left in a byte

INDEX = "lines long, first array<long>, start array<long>, slope array<long>, residual array<tinyint>"


def line_ends(text: str) -> np.ndarray:
    """Offset 0 and the offset after each line, in code points.  A line ends
    with its line feed; a last line may lack one."""
    breaks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 10) + 1
    last = [len(text)] if text and text[-1] != "\n" else []
    return np.concatenate([[0], breaks, last]).astype(np.int64)


def fit_segments(offsets: np.ndarray) -> tuple[list, list, list, np.ndarray]:
    """Segments (first rank, offset there, slope) that stay within ``MOST_OFF``
    of all offsets, and the residuals.  Each segment reaches as far as one line
    through its first offset can."""
    first, start, slope = [], [], []
    residual = np.zeros(len(offsets), np.int8)
    at = 0
    while at < len(offsets):
        reach, window = 0, 64
        while True:
            ahead = offsets[at + 1:at + 1 + window] - offsets[at]
            rank = np.arange(1, len(ahead) + 1)
            low = np.maximum.accumulate((ahead - MOST_OFF) / rank)
            high = np.minimum.accumulate((ahead + MOST_OFF) / rank)
            reach = int(np.searchsorted(low > high, True))
            if reach < len(ahead) or len(ahead) < window or window >= LONGEST_SEGMENT:
                break
            window *= 2
        steep = int((low[reach - 1] + high[reach - 1]) / 2 * (1 << SLOPE_BITS)) if reach else 0
        predicted = (steep * np.arange(reach + 1)) >> SLOPE_BITS
        residual[at:at + reach + 1] = offsets[at:at + reach + 1] - offsets[at] - predicted
        first.append(at)
        start.append(int(offsets[at]))
        slope.append(steep)
        at += reach + 1
    return first, start, slope, residual


def line_index(text: Column) -> Column:
    """Learned index of the line ends of a text; a null text has no lines."""
    def build(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            offsets = line_ends(text or "")
            rows.append((len(offsets) - 1, *fit_segments(offsets)))
        return pd.DataFrame(rows, columns=["lines", "first", "start", "slope", "residual"])

    return F.pandas_udf(build, INDEX)(text)


def line_end(index: Column, n: Column) -> Column:
    """Code points up to the end of the ``n``-th line (0: the text's start)."""
    segment = F.size(F.filter(index["first"], lambda first: first <= n)) - 1
    ahead = n - F.get(index["first"], segment)
    predicted = F.get(index["start"], segment) + F.shiftright(F.get(index["slope"], segment) * ahead, SLOPE_BITS)
    return predicted + F.get(index["residual"], n.cast("int"))


def fill_in_middle(docs: DataFrame, seed: int = 0, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rearrange the texts of ``docs`` (doc_id, text).

    Returns doc_id, n (lines), form, prefix_chars and middle_chars (code
    points) and output.  ``percent`` of the documents are rearranged, by a
    hash of ``seed`` and doc_id; of these, ``suffix_first_percent`` get the
    form spm (suffix, prefix, middle) and the others psm (prefix, suffix,
    middle).  Everything else is plain: the text as it is, with null lengths.

    Plain too are null and empty texts (output: empty text) and texts that
    hold one of the markers, which could not be taken apart again.  Equal
    rows give equal rows, rows without a doc_id are cut as if it were empty,
    and other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), line_index(F.col("text")).alias("index"), F.array(*draws).alias("draws"))

    n, draw = F.col("index.lines"), F.col("draws")
    cuts = [draw[i] % (n + 1) for i in range(2)]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (n == 0) | marked | (draw[2] % 100 >= percent)
    rows = rows.select(
        "doc_id", "text", n.alias("n"),
        F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
        line_end(F.col("index"), F.least(*cuts)).alias("one"), line_end(F.col("index"), F.greatest(*cuts)).alias("two"))

    def part(start: Column, length: Column) -> Column:
        return F.substring("text", (start + 1).cast("int"), length.cast("int"))

    one, two = F.col("one"), F.col("two")
    prefix, middle, suffix = part(F.lit(0), one), part(one, two - one), part(two, F.char_length("text") - two)
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    cut = F.col("form") != "plain"
    return rows.select("doc_id", "n", "form", F.when(cut, one).alias("prefix_chars"),
                       F.when(cut, two - one).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
