"""Language of each document, by a string kernel.

Two texts are alike when they have the same character n-grams: the blended
spectrum kernel is the mean, over n = 1, 2 and 3, of the number of common
n-grams divided by the geometric mean of the two texts' numbers.  Only their
presence counts, so repeated lines do not drown the rest of a text.

A kernel ridge regression for each language against all others is fitted on a
bounded sample, through Nyström features: the kernel against a few landmark
texts, whitened.  The fitted function is linear in the n-grams, so a batch of
texts is scored as one matrix product per n.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.llm.samples import labelled_sample

UNKNOWN = "und"
#: Columns for the n-grams of 1, 2 and 3 bytes; longer ones are hashed.
WIDTHS = (256, 4096, 8192)


def presence(texts: list[str]) -> list[np.ndarray]:
    """For each n a 0/1 matrix (texts x n-grams) of the lower-cased bytes."""
    out = [np.zeros((len(texts), width), np.float32) for width in WIDTHS]
    for i, text in enumerate(texts):
        gram = codes = np.frombuffer(text.lower().encode("utf-8"), np.uint8).astype(np.uint32)
        for n, width in enumerate(WIDTHS):
            if n:
                gram = gram[:-1] * np.uint32(0x01000193) + codes[n:]
            out[n][i, gram if not n else (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - (width - 1).bit_length())] = 1
    return out


def _scaled(grams: list[np.ndarray]) -> list[np.ndarray]:
    return [x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1)) for x in grams]


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


class LanguageModel:
    """One-versus-rest kernel ridge regression over Nyström landmarks."""

    def __init__(self, texts: list[str], langs: list[str], landmarks: int = 160, ridge: float = 1e-2):
        self.langs = sorted(set(langs))
        grams = _scaled(presence(texts))
        order = np.random.default_rng(3).permutation(len(texts))[:landmarks]
        kernel = sum(x @ x[order].T for x in grams) / len(WIDTHS)
        values, vectors = np.linalg.eigh(kernel[order].astype(np.float64))
        good = values > 1e-6 * values.max()
        whiten = vectors[:, good] / np.sqrt(values[good])
        features = np.hstack([kernel @ whiten, np.ones((len(texts), 1))])
        target = np.where(np.array(langs)[:, None] == np.array(self.langs), 1.0, -1.0)
        weights = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ target)
        self.bias = weights[-1]
        self.weights = [(x[order].T @ (whiten @ weights[:-1]) / len(WIDTHS)).astype(np.float32) for x in grams]

    def scores(self, texts: list[str]) -> np.ndarray:
        """A probability for each text and language."""
        margin = self.bias + sum(x @ w / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
                                 for x, w in zip(presence(texts), self.weights))
        odds = np.exp(3 * (margin - margin.max(1, keepdims=True)))
        return odds / odds.sum(1, keepdims=True)


def fit_language_model(rows: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each language of ``rows``
    (doc_id, text, lang); None if no row has both a label and a letter."""
    sample, _ = labelled_sample(rows, rows, "lang", per_language)
    sample = sample[[has_letter(t) for t in sample["text"]]]
    return LanguageModel(list(sample["text"]), list(sample["lang"])) if len(sample) else None


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every row of ``docs`` (text): adds lang_pred and score.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything without a model.  All other columns are kept as they are; a
    column named lang_pred or score is replaced.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        where = np.flatnonzero([model is not None and has_letter(t) for t in texts])
        for at in range(0, len(where), 256):
            part = where[at:at + 256]
            scores = model.scores(texts.iloc[part].tolist())
            best = scores.argmax(1)
            lang[part], score[part] = np.array(model.langs, object)[best], scores.max(1)
        return pd.DataFrame({"lang_pred": lang, "score": score})

    # Only the text travels to Python and only the result comes back.  Called
    # non-deterministic, the function runs once even if the result is filtered.
    guess = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()("text")
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")])
    return docs.select(kept.alias("row"), guess.alias("guess")).select("row.*", "guess.lang_pred", "guess.score")
