"""Smaller pieces of the batches that Spark hands to Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def in_parts(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows, at most ``rows`` at a time, so that a worker never holds
    the results of a whole batch of texts beside the texts themselves."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]
