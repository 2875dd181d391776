"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.spelling import Acceptor, near_words, spelling_variants


def near(a, b):
    """Whether exactly one insertion, deletion or replacement makes one word of the other."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(counts, factor=2):
    """The expected rows for words and their counts."""
    form, n_near = {}, {}
    for w in counts:
        around = [v for v in counts if near(w, v)]
        best = min(around, key=lambda v: (-counts[v], v), default=None)
        n_near[w], form[w] = len(around), best if best and counts[best] >= factor * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, n_near[w], counts.get(form[w])) for w, n in counts.items()}


def made_up_words(seed, n, letters="abé", most=9):
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.randint(2, most))): rng.randint(3, 60) for _ in range(n)}


def test_an_acceptor_shares_equal_ends():
    machine = Acceptor()
    start = machine.state(sorted(["tap", "taps", "top", "tops"]))
    assert len(machine.arcs) == 5  # t, then a or o, then p, then s or the end
    assert sorted(machine.replaced(start)) == [("tap", "top"), ("taps", "tops")]
    assert sorted(machine.inserted(start, start)) == [("taps", "tap"), ("tops", "top")]


@pytest.mark.parametrize("seed", range(2))
def test_near_words_equal_all_pairs(spark, seed):
    counts = made_up_words(seed, 300)
    found = near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    expected = {(w, n_near) for w, _, _, _, n_near, _ in grouped(counts) if n_near}
    assert {(r.word, r.n_near) for r in found} == expected
    for r in found:
        best = min((v for v in counts if near(r.word, v)), key=lambda v: (-counts[v], v))
        assert (r.best, r.best_n) == (best, counts[best])


def test_variants_lead_to_the_usual_spelling(spark):
    # made-up texts: a chain of ever rarer spellings, accents, capitals, and words that are too short or too rare
    counts = {"receive": 40, "recieve": 3, "receve": 12, "receves": 4, "éclair": 9, "eclair": 4, "Éclair": 3, "other": 3, "others": 5}
    rows = [(w if i % 2 else w.replace("r", "R"),) for w, n in counts.items() for i in range(n)]
    docs = spark.createDataFrame(rows + [("rare rare1rare", ), ("seldom",), (None,), ("",), ("...",)], "text string")
    assert {tuple(r) for r in spelling_variants(docs.repartition(3)).collect()} == grouped(counts)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_words_are_counted_in_very_long_and_repeated_texts(spark):
    docs = spark.createDataFrame([("alpha beta5gamma " * 50_000,)] * 2, "text string").withColumn("word", F.lit("x"))
    assert {(r.word, r.n) for r in spelling_variants(docs).collect()} == {("alpha", 100_000), ("gamma", 100_000)}
    assert Counter(r.n_near for r in spelling_variants(docs).collect()) == {0: 2}
