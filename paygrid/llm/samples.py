"""Bounded samples of labelled rows, to fit models on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_fold(folds: int, fold: int, doc_id: str = "doc_id") -> Column:
    """Whether a document is outside the held-out fold, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds != fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int,
                    most_labels: int = 200) -> tuple[pd.DataFrame, dict]:
    """Texts (doc_id, text, label) of about ``per_label`` documents for each
    value of ``label`` in ``labels`` (doc_id, label), and how often
    ``labels`` has each value.

    Documents are chosen by a hash of their doc_id, so the same tables give the
    same sample.  Only the ``most_labels`` most frequent values are used, which
    bounds the sample: the chosen ids are sent to where the texts lie.  Null
    labels and texts are left out.  A doc_id counts once for each of its labels,
    however often it is repeated; of several texts it stands for the smallest.
    """
    labels = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    counts = {r[label]: r["count"] for r in labels.groupBy(label).count().orderBy(F.desc("count"), label).limit(most_labels).collect()}
    if not counts:
        return pd.DataFrame({"doc_id": [], "text": [], label: []}), counts
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = labels.where(chance < F.try_element_at(share, F.col(label))).distinct()
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy(
        "doc_id", label).agg(F.min("text").alias("text"))
    return texts.toPandas().sort_values(["doc_id", label], ignore_index=True), counts
