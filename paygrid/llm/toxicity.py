"""Toxicity score of each document, by a subsequence string kernel.

Two words are alike when they share short character subsequences; gaps are
allowed and count less the longer they are, so an insult stays recognisable
with characters inserted, left out or appended.  A support vector machine is
trained over this kernel, through Nyström features: the kernel against a few
landmark words, whitened.

Labels say which documents are toxic, not which words.  Every sentence gets its
document's label, and training alternates between picking the word that makes
each toxic document toxic and fitting the machine to these words against the
most similar words of clean sentences.  A word counts less the more common it
is in clean documents, so an insult that a few of them quote is still learned.
A document is as toxic as its worst word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.llm.samples import labelled_sample

#: Character positions of the subsequences: up to two characters are skipped at
#: each step of three, one at each step of four.  Each halves the weight.
PATTERNS = tuple(tuple(accumulate(steps, initial=0)) for steps in
                 [*product((1, 2, 3), repeat=2), *product((1, 2), repeat=3)])
BITS = 18  # of a subsequence's number
LONGEST = 30  # characters of a word that are compared at once; longer words are cut into overlapping parts
_EDGES = ".,;:!?%&$#*|()[]{}<>\"'«»„“”…-_~=+/\\"
_BETWEEN = re.compile(r"[\W_]+")
_SPELLED_OUT = re.compile(r"(?<![^\W_])[^\W_](?:[\W_]+[^\W_](?![^\W_])){2,}")


def words_of(text: str) -> set[str]:
    """The words between blanks and, joined, those spelled out letter by letter."""
    text = text.lower()
    return {*text.split(), *(_BETWEEN.sub("", run) for run in _SPELLED_OUT.findall(text))}


def parts_of(word: str) -> list[str]:
    """What is compared of a word: the word and, if other characters stand
    between its letters, the letters alone; long ones in overlapping parts."""
    word = word.strip(_EDGES)
    forms = [word] if word.isalnum() else [word, _BETWEEN.sub("", word)]
    return [w[at:at + LONGEST] for w in forms for at in range(0, max(1, len(w) - 6), LONGEST - 6)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the subsequences of each word, one row per word, and their
    weights, scaled to length 1 and 0 where a word is shorter than the row.
    The ends of a word count as characters."""
    longest = max(map(len, words)) + 2
    chars = np.array([f"^{w}$" for w in words], f"U{longest}").view(np.uint32).reshape(len(words), longest)
    chars = np.pad(chars, ((0, 0), (0, max(map(max, PATTERNS)))))
    numbers, weights = [], []
    for pattern in PATTERNS:
        number = np.full((len(words), longest), len(pattern), np.uint32)
        for at in pattern:
            number = (number ^ chars[:, at:at + longest]) * np.uint32(0x01000193)
        numbers.append((number * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
        weights.append((chars[:, pattern[-1]:pattern[-1] + longest] > 0) * np.float32(0.5 ** (pattern[-1] + 1 - len(pattern))))
    numbers, weights = np.hstack(numbers), np.hstack(weights)
    return numbers, weights / np.maximum(np.sqrt((weights ** 2).sum(1, keepdims=True)), 1e-9)


def _weighed(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Sum of the subsequences' ``weights`` for each word."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    out = np.zeros(len(words))
    for at in range(0, len(order), 4096):
        part = order[at:at + 4096]
        numbers, scale = subsequences([words[i] for i in part])
        out[part] = (weights[numbers] * scale).sum(1)
    return out


class WordScores(dict):
    """Scores of the words met so far."""

    def __init__(self, weights: np.ndarray, most_words: int = 400_000):
        super().__init__()
        self.weights, self.most_words = weights, most_words

    def learn(self, words: set[str]) -> None:
        if len(self) > self.most_words:
            self.clear()
        new = list(words.difference(self.keys()))
        parts, owner = [], []
        for i, word in enumerate(new):
            for part in parts_of(word):
                parts.append(part)
                owner.append(i)
        if new:
            best = np.full(len(new), -np.inf)
            np.maximum.at(best, owner, _weighed(parts, self.weights))
            self.update(zip(new, best.tolist()))


def _svm(features: np.ndarray, target: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss."""
    w = np.zeros(features.shape[1])
    for _ in range(30):  # Newton steps
        short = 1 - target * (features @ w)
        active = short > 0
        x, c = features[active], cost[active]
        slope = w - x.T @ (c * target[active] * short[active])
        step = np.linalg.solve(np.eye(len(w)) + (x.T * c) @ x, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


class ToxicityModel:
    """Fitted on texts with labels 1 (toxic) and 0."""

    def __init__(self, texts: list[str], labels: np.ndarray, rounds: int = 5, landmarks: int = 400):
        documents = [sorted({part for w in words_of(t) for part in parts_of(w)}) for t in texts]
        words = sorted(set().union(*documents) - {""})
        index = {w: i for i, w in enumerate(words)}
        documents = [np.array([index[w] for w in d if w], np.int64) for d in documents]
        toxic = labels == 1
        share = np.zeros((2, len(words)))  # of the clean and of the toxic documents that have a word
        for d, bad in zip(documents, toxic):
            share[int(bad), d] += 1 / (toxic == bad).sum()
        # 1 for words at least as common in clean documents, 0 for those in toxic ones only
        harmless = np.minimum(1, 2 * share[0] / np.maximum(share.sum(0), 1e-12))
        self.weights = self._first_guess(words, documents, toxic)
        negatives: set[int] = set()
        draw = np.random.default_rng(6)
        for _ in range(rounds):
            score = _weighed(words, self.weights)
            blame = (score - score.min(initial=0)) * (1 - harmless)
            guilty: dict[int, int] = {}
            for d, bad in zip(documents, toxic):
                if bad and len(d) and blame[worst := int(d[blame[d].argmax()])] > 0:
                    guilty[worst] = guilty.get(worst, 0) + 1
            innocent = np.setdiff1d(np.flatnonzero(share[0]), list(guilty))
            negatives |= set(innocent[score[innocent].argsort()[-500:]].tolist())
            negatives |= set(draw.choice(innocent, min(500, len(innocent)), replace=False).tolist()) if len(innocent) else set()
            others = sorted(negatives.difference(guilty))
            self._fit([words[i] for i in guilty], np.array(list(guilty.values()), float),
                      [words[i] for i in others], harmless[others], landmarks, draw)
        score = _weighed(words, self.weights)
        worst = np.array([score[d].max() if len(d) else -1.0 for d in documents])
        self.slope, self.shift = self._calibrated(worst, toxic)

    @staticmethod
    def _first_guess(words: list[str], documents: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
        """Log ratio of the shares of toxic and of clean documents that have a
        subsequence, drawn towards 0 where few documents have it."""
        counts = np.zeros((2, 1 << BITS))
        for d, bad in zip(documents, toxic):
            if len(d):
                numbers, weights = subsequences([words[i] for i in d])
                counts[int(bad), np.unique(numbers[weights > 0])] += 1
        n = np.bincount(toxic.astype(int), minlength=2)
        share = (counts + 4 * (counts.sum(0) + 1) / (n.sum() + 1) + 0.02 * n[:, None] / n.sum()) / (n[:, None] + 4)
        return np.log(share[1] / share[0])

    def _fit(self, guilty: list[str], times: np.ndarray, innocent: list[str], harmless: np.ndarray, landmarks: int, draw) -> None:
        words = guilty + innocent
        numbers, scale = subsequences(words)
        marks = np.concatenate([times.argsort()[::-1][:landmarks // 2],
                                len(guilty) + draw.permutation(len(innocent))[:landmarks // 2]]).astype(int)
        used, column = np.unique(numbers[marks][scale[marks] > 0], return_inverse=True)
        basis = np.zeros((len(marks), len(used)))
        np.add.at(basis, (np.nonzero(scale[marks] > 0)[0], column), scale[marks][scale[marks] > 0])
        place = np.zeros(1 << BITS, np.int64)
        place[used] = np.arange(1, len(used) + 1)
        spread = np.hstack([np.zeros((len(marks), 1)), basis]).T
        kernel = np.stack([s[s > 0] @ spread[place[n[s > 0]]] for n, s in zip(numbers, scale)])
        values, vectors = np.linalg.eigh(kernel[marks])
        good = values > 1e-4 * values.max()
        whiten = vectors[:, good] / np.sqrt(values[good])
        target = np.concatenate([np.ones(len(guilty)), -np.ones(len(innocent))])
        cost = np.concatenate([np.minimum(times, 5), harmless])
        features = np.hstack([kernel @ whiten, np.ones((len(words), 1))])
        w = _svm(features, target, 2 * cost)
        self.weights = np.zeros(1 << BITS)
        self.weights[used] = basis.T @ (whiten @ w[:-1])

    @staticmethod
    def _calibrated(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
        """Logistic curve from the worst word's score to a probability."""
        x = np.stack([worst, np.ones(len(worst))], 1)
        w = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), x.T @ (p - toxic) + 1e-2 * w)
        return float(w[0]), float(w[1])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> ToxicityModel | None:
    """Fit on about ``per_label`` toxic and as many clean documents of ``docs``
    (doc_id, text) by ``labels`` (doc_id, toxic); None if there are none of one
    kind."""
    sample, _ = labelled_sample(docs, labels.where("toxic IN (0, 1)"), "toxic", per_label)
    if sample["toxic"].nunique() < 2:
        return None
    return ToxicityModel(list(sample["text"]), sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the estimated
    probability that the document is toxic.

    Texts without words score 0, as does everything without a model.  Repeated
    rows are all returned; other columns are ignored.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model and (model.weights.astype(np.float32), model.slope, model.shift))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, slope, shift = fitted.value or (None, 0, 0)
        known = WordScores(weights)
        for batch in batches:
            worst = np.full(len(batch), -np.inf)
            for at in range(0, len(batch) if weights is not None else 0, 500):
                words = [words_of(t) if t else set() for t in batch["text"].iloc[at:at + 500]]
                known.learn(set().union(*words))
                worst[at:at + len(words)] = [max(map(known.__getitem__, w), default=-np.inf) for w in words]
            chance = 1 / (1 + np.exp(-np.clip(slope * np.maximum(worst, -1e3) + shift, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": np.where(np.isfinite(worst), chance, 0.0)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, "doc_id long, score double")
