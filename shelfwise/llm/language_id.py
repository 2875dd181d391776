"""The language of each document, from a small convolutional network over bytes.

A text is read in windows of 256 bytes. Filters over two, three and four bytes slide along each
window, the strongest response of each filter counts (max pooling), and a softmax layer turns these into a share for each
language. A document gets the mean share over all its windows. The network is trained with NumPy on labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents of each language, and languages (the most frequent ones), that a model learns from.
FIT_ROWS = 600
FIT_LANGUAGES = 1000
UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
_SPAN = max(WIDTHS)
#: Which bytes, counted from where a filter stands, it reads.
_READS = np.arange(_SPAN)[:, None] < np.repeat(WIDTHS, FILTERS)
_FIT_WINDOWS = 6
_AT_ONCE = 128
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def windows(texts: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the windows of each text begin, their lengths, and the text of each.

    Windows overlap so that every run a filter can read lies whole in one of them.
    """
    step = WINDOW - _SPAN + 1
    counts = np.maximum(1, -(-(ends - begins - _SPAN + 1) // step))
    own = np.repeat(np.arange(len(begins)), counts)
    first = np.cumsum(counts) - counts
    starts = begins[own] + (np.arange(len(own)) - first[own]) * step
    return starts, np.minimum(ends[own] - starts, WINDOW), own


def _cut(texts: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One row of :data:`WINDOW` bytes for each window, zeros after its end; ``texts`` has as many bytes to spare."""
    rows = np.lib.stride_tricks.sliding_window_view(texts, WINDOW)[starts]
    rows[np.arange(WINDOW) >= lengths[:, None]] = 0
    return rows


@dataclass(frozen=True)
class LanguageModel:
    """A weight for each byte, its place under a filter and the filter; then the softmax layer."""

    languages: list[str]
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """What each two neighbouring bytes add to the filters that stand on them, and two bytes before them."""
        a, b, c, d = self.filters
        return (a[:, None] + b).reshape(-1, a.shape[1]), (c[:, None] + d).reshape(-1, a.shape[1])

    def shares(self, rows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The share of each language in each window."""
        two = rows[:, :-1].astype(np.uint16) << 8 | rows[:, 1:]
        response = pairs[0][two[:, :-2]]
        response += pairs[1][two[:, 2:]]
        return _softmax(np.maximum(response.max(1), 0) @ self.weights + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit(labels: list[str], rows: np.ndarray, steps: int = 1200, rate: float = 0.01) -> LanguageModel:
    """Learns from windows and the language of each, in small batches with every language alike."""
    languages, kind = np.unique(labels, return_inverse=True)
    n, random = len(languages), np.random.default_rng(5)
    shapes = ((_SPAN, 256, len(WIDTHS) * FILTERS), (len(WIDTHS) * FILTERS, n), (n,))
    values = [random.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    values[0] *= _READS[:, None]
    values[0][:, 0] = 0  # nothing is read beyond the end of a text
    model = LanguageModel(languages.tolist(), *values)
    if n < 2:
        return model
    members = [np.flatnonzero(kind == k) for k in range(n)]
    slopes = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    filters = np.arange(shapes[0][2])
    for step in range(1, steps + 1):
        classes = random.integers(0, n, _AT_ONCE)
        chosen = rows[[random.choice(members[k]) for k in classes]]
        # short texts are to be recognised too, so windows end early by chance
        chosen[np.arange(WINDOW) >= np.exp(random.uniform(np.log(6), np.log(2 * WINDOW), (_AT_ONCE, 1)))] = 0
        response = sum(values[0][k][chosen[:, k:WINDOW - _SPAN + 1 + k]] for k in range(_SPAN))
        place = response.argmax(1)
        pooled = np.maximum(np.take_along_axis(response, place[:, None], 1)[:, 0], 0)
        error = _softmax(pooled @ values[1] + values[2])
        error[np.arange(_AT_ONCE), classes] -= 1
        error /= _AT_ONCE
        back = error @ values[1].T * (pooled > 0)
        grads = [np.zeros_like(values[0]), pooled.T @ error, error.sum(0)]
        for k in range(_SPAN):
            np.add.at(grads[0][k], (np.take_along_axis(chosen, place + k, 1), filters), back * _READS[k])
        grads[0][:, 0] = 0
        for value, grad, (mean, square) in zip(values, grads, slopes, strict=True):
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad ** 2 - square)
            value -= (rate * (1 - step / (steps + 1)) * mean / (1 - 0.9 ** step)
                      / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def train(docs: DataFrame, use: Column, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
          rows: int = FIT_ROWS) -> LanguageModel:
    """Fits the model to about ``rows`` documents of each language, chosen by a hash of their id.

    ``use`` says which documents may teach. Of each, up to six windows reach the driver. Without any the model
    knows no language.
    """
    known = docs.where(use & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = (known.groupBy(F.col(lang_col).alias("label")).agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), "label").limit(FIT_LANGUAGES))
    sample = (known.select(F.col(lang_col).alias("label"), F.xxhash64(id_col).alias("turn"), F.col(text_col).cast("binary").alias("text"))
              .join(F.broadcast(counts), "label").where(F.pmod("turn", "n") < rows).select("label", "turn", "text"))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = []
            for text in batch["text"].to_pylist():
                places = np.unique(np.linspace(0, max(0, len(text) - WINDOW), _FIT_WINDOWS).astype(int))
                cut.append([text[p:p + WINDOW].ljust(WINDOW, b"\0") for p in places])
            yield pa.RecordBatch.from_arrays([batch["label"], batch["turn"], pa.array(cut, pa.list_(pa.binary()))],
                                             names=["label", "turn", "windows"])

    found = sample.mapInArrow(some, "label string, turn long, windows array<binary>").select("label", "turn", F.explode("windows").alias("window"))
    found = sorted(zip(*(c.to_pylist() for c in found.toArrow().columns)))
    cut = np.frombuffer(b"".join(w for *_, w in found), np.uint8).reshape(-1, WINDOW)
    return fit([label for label, *_ in found], _LOWER[cut])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
             score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the language of their whole text and its mean share, from 0 to 1.

    Texts that are NULL or hold no letter are ``und`` with score 0, and so are all texts if the model knows no
    language. Columns named ``lang_col`` and ``score_col`` are replaced.
    """
    names = np.array(model.languages or [UNKNOWN], object)

    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = model.pairs()
        for texts in batches:
            offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
            data = texts.buffers()[2]
            held = np.frombuffer(data, np.uint8)[:offsets[-1]] if data else np.empty(0, np.uint8)
            held = np.concatenate([_LOWER[held], np.zeros(WINDOW, np.uint8)])
            starts, lengths, own = windows(held, offsets[:-1], offsets[1:])
            total = np.zeros((len(texts), len(names)))
            for at in range(0, len(starts) if model.languages else 0, _AT_ONCE):
                part = slice(at, at + _AT_ONCE)
                shares = model.shares(_cut(held, starts[part], lengths[part]), pairs)
                np.add.at(total, own[part], shares * np.maximum(lengths[part], 1)[:, None])
            best = total.argmax(1)
            score = total[np.arange(len(best)), best] / np.maximum(total.sum(1), 1e-9)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1))], names=["lang", "score"])

    language = F.arrow_udf(identified, "lang string, score double")
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", language(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    return (found.withColumns({lang_col: F.when(letters, F.col("_found.lang")).otherwise(UNKNOWN),
                               score_col: F.when(letters, F.col("_found.score")).otherwise(0.0)}).drop("_found"))
