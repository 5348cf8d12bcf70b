"""Quality score of each document, learned from preference pairs.

Bradley-Terry model: the better document of a pair is preferred with a
probability that is logistic in the difference of their scores.  The score is
linear in a few properties of the text, so the fit is a logistic regression on
feature differences without an intercept.  Scores rank documents; the cut
between good and poor ones is a quantile over the scores of all labelled
documents: as many of them lie below it as are labelled poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.llm.samples import labelled_sample
from paygrid.sources.staging import stage

CUT = 0.7  # the score that separates good documents from poor ones
_SYMBOLS = b"#*$%&|<>{}[]\\^~=_"
_ENDS = b"!?.,;:"


def properties(text: str | None) -> list[float]:
    """What the score is computed from; all zero for a text without words."""
    raw = (text or "").encode("utf-8")
    words = raw.split()
    n = len(words)
    if not n:
        return [0.0] * 13
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    marks = len(raw) - len(raw.translate(None, _ENDS))
    upper = sum(map(bytes.isupper, words))
    repeats = sum(map(eq, words, words[1:]))
    threes = len(set(zip(words, words[1:], words[2:]))) if n > 2 else n
    lines = raw.split(b"\n")
    return [
        symbols / n, np.log1p(symbols), marks / n, upper / n, np.log1p(upper), repeats / n, np.log1p(repeats),
        1 - threes / max(1, n - 2), np.log1p(max(0, n - 2 - threes)), 1 - len(set(lines)) / len(lines),
        len(set(words)) / n, np.log1p(n), len(raw) / n / 10,
    ]


class QualityModel:
    """``good`` and ``poor`` hold the properties of labelled documents.
    ``cut`` is the strength that separates good documents from poor ones."""

    def __init__(self, good: np.ndarray, poor: np.ndarray, pairs: int = 20_000, ridge: float = 1e-3):
        both = np.vstack([good, poor])
        self.centre, self.scale = both.mean(0), both.std(0) + 1e-9
        good, poor = (good - self.centre) / self.scale, (poor - self.centre) / self.scale
        draw = np.random.default_rng(10)
        difference = good[draw.integers(0, len(good), pairs)] - poor[draw.integers(0, len(poor), pairs)]
        w = np.zeros(good.shape[1])
        for _ in range(25):  # Newton steps
            lost = 1 / (1 + np.exp(np.clip(difference @ w, -30, 30)))
            slope = difference.T @ lost / pairs - ridge * w
            bend = (difference * (lost * (1 - lost))[:, None]).T @ difference / pairs + ridge * np.eye(len(w))
            w += np.linalg.solve(bend, slope)
        self.weights, self.cut = w, 0.0

    def strengths(self, rows: list[list[float]]) -> np.ndarray:
        """The better of two texts is preferred with a probability that is
        logistic in the difference of these."""
        return (np.array(rows).reshape(-1, len(self.weights)) - self.centre) / self.scale @ self.weights


def _strengths(docs: DataFrame, model: QualityModel) -> DataFrame:
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            strength = fitted.value.strengths([properties(t) for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "strength": strength})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(rank, "doc_id long, strength double")


def _cut(docs: DataFrame, labels: DataFrame, model: QualityModel) -> float:
    """The quantile between poor and good among all labelled documents."""
    labels = labels.select("doc_id", "quality").distinct()
    known = stage(_strengths(docs.where("text IS NOT NULL"), model).join(labels, "doc_id").select("quality", "strength"), "quality-strengths")
    n, poor = known.agg(F.count("*"), F.count_if(F.col("quality") == 0)).first()
    return float(np.mean(known.agg(F.percentile_approx("strength", [poor / n, min(1.0, (poor + 1) / n)])).first()[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> QualityModel | None:
    """Fit on about ``per_label`` good and as many poor documents of ``docs``
    (doc_id, text) by ``labels`` (doc_id, quality); None if there are none of
    one kind.  The cut takes all labelled documents into account."""
    labels = labels.where("quality IN (0, 1)")
    sample, _ = labelled_sample(docs, labels, "quality", per_label)
    values = np.array([properties(t) for t in sample["text"]]).reshape(len(sample), -1)
    good, poor = (values[(sample["quality"] == label).to_numpy()] for label in (1, 0))
    if not len(good) or not len(poor):
        return None
    model = QualityModel(good, poor)
    model.cut = _cut(docs, labels, model)
    return model


def rank_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): higher is
    better, documents below the cut score less than 0.7.

    Texts without words are scored like any other, from zero properties.
    Without a model every score is ``CUT``.  Repeated rows are all returned;
    other columns are ignored.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(CUT).alias("score"))
    strength = F.least(F.greatest(F.col("strength") - model.cut, F.lit(-30.0)), F.lit(30.0))
    return _strengths(docs, model).select("doc_id", (1 / (1 + F.exp(-strength) * (1 - CUT) / CUT)).alias("score"))
