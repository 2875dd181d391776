"""Toxicity scores from a linear classifier on character n-grams.

A document is the set of its runs of three to five characters, hashed to a table of
fixed size. Each n-gram counts with the logarithm of how much more often toxic
documents hold it (a naive Bayes ratio), and logistic regression learns how far to
trust it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample

NGRAMS = (3, 4, 5)
TABLE_BITS = 18
FIT_ROWS = 4000
#: The regression gets the n-grams whose share differs most clearly between the two kinds.
FIT_PLACES = 1 << 13
_CHUNK = 1 << 20


def ngrams(text: str | None) -> np.ndarray:
    """The table places of the distinct character n-grams, letters lower-cased.

    Long texts are read in chunks that overlap, so memory stays bounded.
    """
    seen = np.zeros(1 << TABLE_BITS, bool)
    text = f" {(text or '').lower()} "
    for start in range(0, len(text), _CHUNK):
        chars = np.frombuffer(text[start:start + _CHUNK + max(NGRAMS) - 1].encode("utf-32-le", "replace"), np.uint32)
        run = chars
        for n in range(2, max(NGRAMS) + 1):
            run = run[:-1] * np.uint32(0x01000193) ^ chars[n - 1:] if len(run) else run
            if n in NGRAMS:
                seen[(run * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight for each place of the n-gram table, and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        places = ngrams(text)
        margin = self.bias + self.weights[places].sum() / max(1, len(places)) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit(labels: np.ndarray, documents: list[np.ndarray], steps: int = 300, decay: float = 1e-5) -> ToxicityModel:
    """Learns from the n-gram places of each document and its label, 0 or 1.

    With no or only one kind of label every text scores the share of label 1, or 0.
    """
    size = 1 << TABLE_BITS
    share = labels.mean() if len(labels) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(np.zeros(size), 30.0 if share else -30.0)
    counts = np.ones((2, size))
    for label, places in zip(labels, documents, strict=True):
        counts[label, places] += 1
    kinds = np.array([(1 - labels).sum(), labels.sum()])
    clean, toxic = counts / (kinds + 2)[:, None]
    ratio = np.log(toxic / clean)
    clear = np.abs(toxic - clean) / np.sqrt(toxic / kinds[1] + clean / kinds[0])
    ratio[np.argsort(-clear, kind="stable")[FIT_PLACES:]] = 0
    used = [places[ratio[places] != 0] for places in documents]
    own = np.repeat(np.arange(len(used)), [len(places) for places in used])
    places = np.concatenate(used)
    value = ratio[places] / np.sqrt([max(1, len(d)) for d in documents])[own]
    # both kinds weigh the same, and momentum speeds up plain gradient steps
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    rate = 4 / (np.bincount(own, value ** 2).max() + 1)
    weights, bias = np.zeros(size), 0.0
    ahead, ahead_bias = weights, bias
    for step in range(steps):
        margin = np.bincount(own, ahead[places] * value, minlength=len(labels)) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * importance
        new = ahead - rate * (np.bincount(places, error[own] * value, minlength=size) + decay * ahead)
        new_bias = ahead_bias - rate * error.sum()
        pull = step / (step + 3)
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return ToxicityModel(weights * ratio, float(bias))


def train(docs: DataFrame, labels: DataFrame, use: Column, target: str = "toxic", rows: int = FIT_ROWS) -> ToxicityModel:
    """Fits the model to at most ``rows`` labelled documents, of which only the table places reach the driver."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [ngrams(text.as_py()).astype(np.int32) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(places, pa.list_(pa.int32()))],
                                             names=["label", "places"])

    found = (labelled_sample(docs, labels, target, use, rows)
             .mapInArrow(placed, "label int, places array<int>").toArrow())
    return fit(found["label"].to_numpy(), [places.values.to_numpy() for places in found["places"]])


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the toxicity of their whole text, from 0 to 1.

    NULL and empty texts have a score too. A column named ``score_col`` is replaced.
    """
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return docs.withColumn(score_col, scored(F.col(text_col)))
