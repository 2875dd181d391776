"""The trie of conversations against a plain one."""

import random
from collections import Counter, defaultdict

import pytest

from shelfwise.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(rows, more=()):
    """The expected nodes, and how many conversations end at each depth."""
    turns = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    members, children = defaultdict(list), Counter()
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children.update(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path in members:
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
    nodes = Counter((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path], leaves[path], saved[path])
                    for path, own in members.items())
    return nodes, Counter(map(len, paths.values()))


def branching_rows(seed, conversations, longest):
    """Made-up conversations that copy the start of an earlier one."""
    rng, paths = random.Random(seed), [[]]
    for _ in range(conversations):
        start = rng.choice(paths)
        paths.append(start[:rng.randint(0, len(start))] + [(rng.choice("ua"), rng.choice(["ja", "né", "x" * 9]))
                                                           for _ in range(rng.randint(0, longest))])
    return [(c, turn, *t) for c, path in enumerate(paths[1:]) for turn, t in enumerate(path)]


@pytest.mark.parametrize("band,conversations,longest", [(2, 60, 12), (3, 25, 40), (16, 60, 6)])
def test_nodes_equal_a_plain_trie(spark, band, conversations, longest):
    rows = branching_rows(band, conversations, longest)
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), band=band)
    expected, depths = plain(rows)
    assert Counter(map(tuple, nodes.drop("node").collect())) == expected
    assert Counter(r.node.depth for r in ends.collect()) == depths


def test_odd_turns_and_conversations_without_any(spark):
    # made-up turns: missing numbers, roles and texts, one number twice, a repeated row, no conversation
    rows = [(1, None, "user", "hi"), (1, 0, None, "so"), (2, 5, "user", "hi"), (2, 6, "", "so"), (3, 1, "user", None), (3, 1, "bot", "b"),
            (4, 1, "bot", "b"), (4, 1, "bot", "b"), (None, 1, "user", "hi")]
    others = spark.createDataFrame([(4,), (9,), (0,), (None,)], "conv_id long")
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), others)
    expected, depths = plain(rows, (4, 9, 0))
    assert Counter(map(tuple, nodes.drop("node").collect())) == expected
    assert Counter(r.node.depth for r in ends.collect()) == depths


def test_without_conversations_there_are_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
