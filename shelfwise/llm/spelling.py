"""Spelling variants: words of a corpus that differ by one letter, and the usual spelling of each.

The vocabulary is a finite automaton. Composed with a transducer that makes exactly one edit, and
with the vocabulary again, it accepts the pairs of words that are one edit apart. No task holds the whole
automaton: two such words agree in the first half of the shorter one or in the rest of it, so the words are dealt
out by either half, and each partition starts from the state that its half leads to (read backwards for the
second). The states beyond are minimised, composed and enumerated inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import durable

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_CHARS = 5
MIN_COUNT = 3
#: A word's usual spelling occurs at least so many times as often.
FACTOR = 2


class Acceptor:
    """Minimal acyclic automata over one set of states: equal languages share one state."""

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}

    def state(self, words: list[str], at: int = 0) -> int:
        """The state that accepts what the sorted, distinct ``words`` hold from position ``at`` on."""
        final = bool(words) and len(words[0]) == at
        arcs = {c: self.state(list(own), at + 1) for c, own in groupby(words[final:], lambda w: w[at])}
        key = (final, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self._known[key]

    def common(self, p: int, q: int) -> list[str]:
        """The strings that both states accept."""
        key = (p, q) if p < q else (q, p)
        if key not in self._common:
            here, there = self.arcs[p], self.arcs[q]
            self._common[key] = [""] * (self.final[p] and self.final[q]) + [
                c + rest for c in here if c in there for rest in self.common(here[c], there[c])]
        return self._common[key]

    def replaced(self, p: int, read: str = "") -> Iterator[tuple[str, str]]:
        """Each pair of accepted strings that differ in one character, once."""
        arcs = list(self.arcs[p].items())
        for i, (a, after_a) in enumerate(arcs):
            for b, after_b in arcs[i + 1:]:
                for rest in self.common(after_a, after_b):
                    yield read + a + rest, read + b + rest
            yield from self.replaced(after_a, read + a)

    def inserted(self, p: int, q: int, read: str = "") -> Iterator[tuple[str, str]]:
        """Each pair of a string of ``p`` and one of ``q`` that lacks one of its characters, once.

        The missing character is the first one where both differ.
        """
        for a, after in self.arcs[p].items():
            for rest in self.common(after, q):
                if not rest.startswith(a):
                    yield read + a + rest, read + rest
            if a in self.arcs[q]:
                yield from self.inserted(after, self.arcs[q][a], read + a)


def _pairs(size: int, backwards: bool, half: str, rests: list[str]) -> Iterator[tuple[str, str]]:
    """The near pairs among the ends of words that share ``half``; the shorter word of each has ``size`` characters."""
    machine, tail = Acceptor(), size - len(half)
    short = machine.state(sorted(r for r in rests if len(r) == tail))
    longer = machine.state(sorted(r for r in rests if len(r) > tail))
    for pairs in (machine.replaced(short), machine.inserted(longer, short)):
        for a, b in pairs:
            if not backwards:
                yield half + a, half + b
            elif a[::-1][:size // 2] != b[::-1][:size // 2]:  # else they share their first half and were found there
                yield a[::-1] + half, b[::-1] + half


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by partition: each word's near words there, counted, and the most frequent of them."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found: list[tuple[str, int, int, str]] = []

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.int64(), pa.string()))]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, names=["word", "near", "best_n", "best"])

    for (size, backwards, half), own in groupby(rows, lambda row: row[:3]):
        counts = {rest: n for *_, rest, n in own}
        if len(counts) == 1:
            continue
        cut = len(half)
        of = (lambda word: counts[word[:-cut][::-1]]) if backwards else (lambda word: counts[word[cut:]])
        best: dict[str, tuple[int, int, str]] = {}
        for pair in _pairs(size, backwards, half, list(counts)):
            for word, other in (pair, pair[::-1]):
                near, n, form = best.get(word, (0, 0, ""))
                more = of(other)
                best[word] = (near + 1, more, other) if (-more, other) < (-n, form) else (near + 1, n, form)
        found += [(word, *x) for word, x in best.items()]
        if len(found) > 10_000:
            yield batch()
    if found:
        yield batch()


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the runs of letters of all texts, A-Z lower-cased, that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{min_chars},}}"), F.lit(0))).alias("run"))
    # counted as written first, so that only distinct runs are lower-cased
    counted = runs.groupBy("run").agg(F.count("*").alias("n"))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return counted.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best, best_n) of each word (word, n) with near ones: how many, and the most frequent of them.

    Words are distinct, hold two characters at least, and are near if they differ by exactly one inserted, deleted
    or replaced character. Of equally frequent ones the first in code-point order counts.
    """
    sized = words.select("word", "n", F.explode(F.expr("array(char_length(word), char_length(word) - 1)")).alias("size"))
    length = F.char_length("word")
    first, second = F.expr("size div 2"), F.expr("size - size div 2")
    dealt = sized.where("size > 0").select("n", "size", F.explode(F.array(
        F.struct(F.lit(False).alias("backwards"), F.substring("word", F.lit(1), first).alias("half"),
                 F.substring("word", first + 1, length).alias("rest")),
        F.struct(F.lit(True).alias("backwards"), F.substring("word", length - second + 1, length).alias("half"),
                 F.reverse(F.substring("word", F.lit(1), length - second)).alias("rest")))).alias("part"))
    partition = ["size", "backwards", "half"]
    rows = dealt.select("size", "part.*", "n").repartition(*partition).sortWithinPartitions(*partition)
    found = rows.mapInArrow(_near, "word string, near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("b"))
            .select("word", "n_near", "b.best", (-F.col("b.less")).alias("best_n")))


def _ends(links: DataFrame) -> DataFrame:
    """(word, root): where the chains (word, form) end. Each round doubles the steps taken, so long chains need few."""
    chains = durable(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        chains = durable(chains.join(ahead, "root", "left")
                         .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if chains.where("moved").isEmpty():
            return chains.drop("moved")
        chains = chains.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      factor: int = FACTOR) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word that is long and frequent enough.

    ``form`` is the most frequent near word, if it occurs ``factor`` times (more than once) as often as the word, else NULL. ``root``
    is where following the forms ends: the word itself if it has none. NULL and empty texts hold no words; repeated rows count each time.
    """
    words = durable(word_counts(docs, text_col, min_chars, min_count))
    known = words.join(near_words(words), "word", "left").withColumn("usual", F.expr(f"best_n >= {factor} * n"))
    forms = durable(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.expr("if(usual, best, null)").alias("form"), F.expr("if(usual, best_n, null)").alias("form_n")))
    roots = _ends(forms.where("form is not null"))
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
