"""Exact token counts of texts and of every prefix.

The table of a text is built by dynamic programming: the count at a place
inside a word is the count at the word before plus that of the word's own
prefix, which follows from its shorter prefixes in turn.  Words are taken in
alphabetical order, so that each starts from what it shares with the one before.
From the table, "how many tokens are the first n characters" and "where must the
text be cut to fit a budget" are look-ups; nothing is encoded again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.llm.word_pieces import TAIL, WordPieces


_BLANKS = re.compile(r"[^\S\x1c-\x1f]*")
# A table has a number for each character, so only so many are held together.
TABLES_AT_ONCE = 500


class InnerCounts(dict):
    """By how much each character of a word changes the token count (16-bit
    numbers), for byte-level vocabularies."""

    def __init__(self, pieces: WordPieces, most_words: int = 600_000):
        super().__init__()
        self.pieces, self.most_words = pieces, most_words
        self.tokenizer, self.model = pieces.tokenizer, pieces.tokenizer.model
        self.vocabulary = pieces.tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        self.special = {str(t.content) for t in pieces.tokenizer.get_added_tokens_decoder().values()}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")" if self.special else "(?!)")
        self.adjacent: dict[tuple[str, str], bool] = {}
        #: The run of letters met last, and for each of its prefixes the last
        #: token, where that begins, and the number of tokens.
        self.letters, self.last, self.begins, self.counts = "", [""], [0], [0]

    def of(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """The table of each text, given as its words."""
        new = set().union(*texts).difference(self)
        if len(self) + len(new) > self.most_words:
            self.clear()
            new = set().union(*texts)
        for word in sorted(new):
            self[word]
        for words in texts:
            yield self.table(words)

    def table(self, words: list[str]) -> np.ndarray:
        """Token counts after each character of the words, one after the other."""
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int16).cumsum(dtype=np.int32)

    def __missing__(self, word: str) -> bytes:
        if len(self) > self.most_words:
            self.clear()
        simple = self._simple(word)
        if simple is not None:
            self[word] = simple
            return simple
        out = np.zeros(len(word), np.int32)
        at = start = before = total = 0
        for part in self.split.split(word):
            if part in self.special:  # until it is complete, its characters are ordinary ones
                out[at:at + len(part)] = [before + self._library(word[start:at + i]) for i in range(1, len(part))] + [total + 1]
                total += 1
            elif part:
                out[at:at + len(part)] = total + self._ordinary(part)
            if part not in self.special:
                start, before = at, total
                total = int(out[at + len(part) - 1]) if part else total
            at += len(part)
        steps = self[word] = np.diff(out, prepend=0).astype(np.int16).tobytes()
        return steps

    def _simple(self, word: str) -> bytes | None:
        """Letters, perhaps with punctuation after them or a line end before
        them: each is one run."""
        if self.pieces.is_plain(word):
            counts = self._merged(self.pieces.as_bytes(word), word)
            return array("h", map(sub, counts, [0, *counts])).tobytes()
        core = word.rstrip(TAIL)
        if core and core != word and self.pieces.is_plain(core):
            return self[core] + self[word[len(core):]]
        if word[0] == "\n" and word[1:2].isalpha() and (rest := self._simple(word[1:])):
            return self["\n"] + rest
        return None

    def _library(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _ordinary(self, text: str) -> np.ndarray:
        out = np.zeros(len(text), np.int64)
        blank = _BLANKS.match(text).end()
        if blank:  # blanks at the end of a prefix are taken together
            (letters, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(text[:blank])
            out[:blank] = self._merged(letters, text[:blank])
        total = 0
        for letters, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            run = text[start:end]
            if run[0] == "'" and len(run) <= 3:  # 're and the like stay together only when complete
                counts = np.array([self._library(run[:i]) for i in range(1, len(run) + 1)])
            else:
                counts = np.array(self._merged(letters, run))
            first = max(start, blank)
            out[first:end] = total + counts[first - start:]
            total += int(counts[-1])
        return out

    def _merged(self, letters: str, run: str) -> list[int]:
        """Each prefix has exactly one last token that can follow the last
        token of what stands before it.  Mostly that is the one before, grown by
        a letter, or the letter alone, so these are tried first."""
        last, begins, counts = self.last, self.begins, self.counts
        same = 0
        for mine, its in zip(letters, self.letters):
            if mine != its:
                break
            same += 1
        del last[same + 1:], begins[same + 1:], counts[same + 1:]
        self.letters, begun = letters, begins[same]
        vocabulary, adjacent = self.vocabulary, self.adjacent

        def fits(before: str, token: str) -> bool:
            follows = adjacent.get((before, token))
            return self._can_follow(before, token) if follows is None else follows

        for end in range(same + 1, len(letters) + 1):
            token = letters[begun:end]
            if token not in vocabulary or not fits(last[begun], token):
                for begun in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    token = letters[begun:end]
                    if token in vocabulary and fits(last[begun], token):
                        break
            last.append(token)
            begins.append(begun)
            counts.append(counts[begun] + 1)
        if len(letters) == len(run):
            return counts[1:]
        return [counts[end] for end in accumulate(len(c.encode("utf-8")) for c in run)]

    def _can_follow(self, before: str, token: str) -> bool:
        pair = before, token
        if pair not in self.adjacent:
            if len(self.adjacent) > 1_000_000:
                self.adjacent.clear()
            self.adjacent[pair] = [t.value for t in self.model.tokenize(before + token)] == [t for t in pair if t]
        return self.adjacent[pair]


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, budget: int = 1024,
                        with_table: bool = False) -> DataFrame:
    """Token counts of every text of ``docs`` (doc_id, text).

    Returns doc_id, n_bytes, n_tokens and ``fits_chars``: the characters of
    the longest prefix within ``budget`` tokens, which may end inside a word.
    With ``with_table`` the prefix table follows: ``ends`` (1 to the number of
    characters) and ``counts`` (tokens up to there).

    A null text counts as empty: zero bytes, zero tokens, an empty table.  One
    row is returned for each row, repeated ones included; other columns are
    ignored.  ``tokenizer_path`` is a byte-level BPE file of the tokenizers
    library, read where the job is started.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = WordPieces(vocabulary.value, spaced=True)
        inner = InnerCounts(pieces)

        for whole in batches:
            for at in range(0, len(whole), TABLES_AT_ONCE):
                batch = whole.iloc[at:at + TABLES_AT_ONCE]
                texts = [text or "" for text in batch["text"]]
                rows = []
                if with_table:
                    for text, every in zip(texts, inner.of(list(map(pieces.words, texts)))):
                        fits = len(text)
                        if fits and every.max() > budget:
                            within = np.flatnonzero(every <= budget)
                            fits = int(within[-1]) + 1 if len(within) else 0
                        rows.append((len(text.encode("utf-8")), int(every[-1]) if len(every) else 0, fits, every))
                    texts = []
                for text in texts:
                    counts = np.fromiter(map(len, pieces.of(text)), np.int64).cumsum() // 4
                    total = int(counts[-1]) if len(counts) else 0
                    fits, row = len(text), (len(text.encode("utf-8")), total)
                    if total > budget:
                        words = pieces.words(text)
                        fit = int(np.searchsorted(counts, budget, side="right"))
                        within = np.flatnonzero(inner.table([words[fit]]) + (counts[fit - 1] if fit else 0) <= budget)
                        fits = sum(map(len, words[:fit])) + (int(within[-1]) + 1 if len(within) else 0)
                    rows.append((*row, fits))
                out = pd.DataFrame(rows, columns=names[1:])
                out.insert(0, "doc_id", batch["doc_id"].array)
                yield out

    names = ["doc_id", "n_bytes", "n_tokens", "fits_chars", *(["counts"] if with_table else [])]
    kinds = ["long"] * 4 + ["array<int>"]
    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        count, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
    if not with_table:
        return counted
    size = F.size("counts")
    ends = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    return counted.select(*names[:-1], ends.alias("ends"), "counts")


def tokens_up_to(n_chars: Column | int, ends: str = "ends", counts: str = "counts") -> Column:
    """Tokens of the first ``n_chars`` characters, from the prefix table."""
    whole = F.size(F.filter(F.col(ends), lambda end: end <= n_chars))
    return F.when(whole > 0, F.try_element_at(F.col(counts), whole)).otherwise(F.lit(0))


def chars_within(budget: Column | int, ends: str = "ends", counts: str = "counts") -> Column:
    """Characters of the longest prefix within ``budget`` tokens, from the
    prefix table.  One more character can save a token, so the last is taken."""
    fitting = F.filter(F.col(ends), lambda end, i: F.get(F.col(counts), i) <= budget)
    return F.coalesce(F.array_max(fitting), F.lit(0))
