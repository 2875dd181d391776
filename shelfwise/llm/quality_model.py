"""Quality scores from an additive model with pairwise interactions.

Each document becomes a dozen plain measures. Shallow trees, boosted one measure after
the other in small steps, add up to one lookup table per measure; then trees that split
two measures at once add a table for each of the most useful pairs. A score is the
sum of the table entries that a document's bins point to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample

FIT_ROWS = 20000
BINS = 32
PAIRS = 4
MEASURES = ("log_words", "word_length", "long_word_share", "upper_share", "digit_share", "symbol_share",
            "stop_share", "comma_share", "accent_share", "repeated_line_share", "echoed_word_share",
            "distinct_word_share")
#: Kinds of bytes that are counted, by number: capitals, digits, symbols, sentence ends, commas, non-ASCII.
_KINDS = np.zeros(256, np.uint8)
for _kind, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]_=~^@\\/+", b".!?", b",;:",
                                bytes(range(128, 256))), 1):
    _KINDS[list(_chars)] = _kind


def measures(text: bytes | None) -> list[float]:
    """The values of :data:`MEASURES`; all 0 for a text without words."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=7)[1:] / len(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    # the share of distinct words falls with length, so it is taken over stretches of 200 words
    stretches = [words[i:i + 200] for i in range(0, len(words), 200)]
    return [float(np.log1p(len(words))), float(lengths.mean()), float((lengths > 12).mean()), *kinds.tolist(),
            1 - len(set(lines)) / len(lines),
            sum(map(bytes.__eq__, words, words[1:])) / len(words),
            sum(len(set(s)) for s in stretches) / len(words)]


def _best_cut(grad: np.ndarray, hess: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best cut of a row of bins in two."""
    g, h = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
    if not len(g):
        return 0.0, 0
    gains = g ** 2 / (h + 1) + (grad.sum() - g) ** 2 / (hess.sum() - h + 1) - grad.sum() ** 2 / (hess.sum() + 1)
    return float(gains.max()), int(gains.argmax()) + 1


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step of each bin after up to ``depth`` levels of cuts."""
    gain, cut = _best_cut(grad, hess) if depth else (0.0, 0)
    if gain <= 1e-6:
        return np.full(len(grad), -grad.sum() / (hess.sum() + 1))
    return np.concatenate([_tree(grad[:cut], hess[:cut], depth - 1), _tree(grad[cut:], hess[cut:], depth - 1)])


@dataclass(frozen=True)
class QualityModel:
    """Bin edges and a table for each measure, tables for pairs, and the score of an average text."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]
    bias: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of :data:`MEASURES`."""
        bins = _binned(values, self.edges)
        margin = self.bias + sum(table[b] for table, b in zip(self.tables, bins, strict=True))
        for (i, j), table in self.pairs.items():
            margin = margin + table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _binned(values: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, column, side="right") for e, column in zip(edges, values.T, strict=True)]


def fit(labels: np.ndarray, values: np.ndarray, rounds: int = 120, rate: float = 0.2) -> QualityModel:
    """Learns from labels, 0 or 1, and rows of :data:`MEASURES`.

    With no or only one kind of label every text scores the share of label 1, or 1.
    """
    share = labels.mean() if len(labels) else 1.0
    n = len(MEASURES)
    tables, pairs = np.zeros((n, BINS)), {}
    if share in (0.0, 1.0):
        return QualityModel([np.empty(0)] * n, tables, pairs, 30.0 if share else -30.0)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in values.T]
    bins = _binned(values, edges)
    bias = float(np.log(share / (1 - share)))
    margin = np.full(len(labels), bias)

    def slopes(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return np.bincount(places, p - labels, size), np.bincount(places, p * (1 - p), size)

    for _ in range(rounds):
        for i in range(n):
            step = rate * _tree(*slopes(bins[i], BINS))
            tables[i] += step
            margin += step[bins[i]]

    def split_both(i: int, j: int) -> tuple[float, np.ndarray]:
        """The gain and steps of a tree that cuts measure i, then j on either side."""
        grad, hess = (x.reshape(BINS, BINS) for x in slopes(bins[i] * BINS + bins[j], BINS * BINS))
        gain, cut = _best_cut(grad.sum(1), hess.sum(1))
        steps = np.empty((BINS, BINS))
        for side in (slice(0, cut), slice(cut, BINS)):
            gain += _best_cut(grad[side].sum(0), hess[side].sum(0))[0]
            steps[side] = _tree(grad[side].sum(0), hess[side].sum(0), 1)
        return gain, steps

    ranked = sorted(combinations(range(n), 2), key=lambda pair: -split_both(*pair)[0])
    pairs = {pair: np.zeros((BINS, BINS)) for pair in ranked[:PAIRS]}
    for _ in range(rounds // 4):
        for (i, j), table in pairs.items():
            step = rate * split_both(i, j)[1]
            table += step
            margin += step[bins[i], bins[j]]
    return QualityModel(edges, tables, pairs, bias)


def train(docs: DataFrame, labels: DataFrame, use: Column, target: str = "quality", rows: int = FIT_ROWS) -> QualityModel:
    """Fits the model to at most ``rows`` labelled documents, of which only the measures reach the driver."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [measures(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(values, pa.list_(pa.float64()))],
                                             names=["label", "values"])

    sample = labelled_sample(docs, labels, target, use, rows).withColumn("text", F.col("text").cast("binary"))
    found = sample.mapInArrow(measured, "label int, values array<double>").toPandas()
    values = np.array(found["values"].tolist()).reshape(-1, len(MEASURES))
    order = np.lexsort([*values.T, found["label"]])
    return fit(found["label"].to_numpy()[order], values[order])


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every document; NULL and empty texts have a score too."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([measures(text.as_py()) for text in batch["text"]]).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.scores(values))], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double")
