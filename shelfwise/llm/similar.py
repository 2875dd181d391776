"""Groups of items whose shingle sets overlap, found through shared buckets.

Items that fall into one bucket are candidates. Comparing all of them with each
other would cost the square of the bucket, so a bucket elects one centre and only
the pairs (centre, member) are checked on the full sets. Where that leaves a bucket
in several groups, it elects more centres, eight at first and then far more, and these are
compared with the members that are still apart from them and that were no centres
themselves. The rounds end when every bucket is either one group or has had all its
members as centres, so no pair of a bucket that could join two groups is left out.

These later comparisons need the set of an item next to each of its buckets, which can take many times
the room of the items. So they take some of the buckets at a time, and what they store is deleted before the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import discard, durable, join_facts

#: Later rounds store sets for a quarter as many rows as there are items at a time, but at least for so many.
_LEAST_ROWS = 100_000


def crowded(keys: DataFrame) -> DataFrame:
    """The rows (key, node) of the buckets that hold more than one item, with their number of items ``n``."""
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return join_facts(keys, shared, "key")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share ``percent`` of their union."""
    sizes = sets.select("node", F.size("shingles").alias("n"))
    near = (pairs.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b")
            .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")))
    both = (near.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (both.withColumn("common", common)
            .where(F.expr(f"100 * common >= {percent} * (na + nb - common)"))
            .select("a", "b"))


def _linked(members: DataFrame, centres: DataFrame, percent: int) -> DataFrame:
    """The pairs (root_a, root_b) of a centre and a member of its bucket that share ``percent`` of their union.

    The sets travel with the rows and are compared inside the join, so pairs that fail never become rows.
    """
    a, b = centres.alias("a"), members.alias("b")
    common = "size(array_intersect(a.shingles, b.shingles))"
    return a.join(b, F.expr(f"""a.key = b.key and a.root <> b.root and (not b.chosen or a.node < b.node)
        and 100 * least(size(a.shingles), size(b.shingles)) >= {percent} * greatest(size(a.shingles), size(b.shingles))
        and (100 + {percent}) * {common} >= {percent} * (size(a.shingles) + size(b.shingles))""")).select(
            F.col("a.root").alias("root_a"), F.col("b.root").alias("root_b"))


def _linked_by_parts(waiting: DataFrame, sets: DataFrame, percent: int, rows_at_once: int) -> list[DataFrame]:
    """The stored pairs of :func:`_linked` among ``waiting`` (key, node, root, chosen), found for some buckets at a time."""
    parts = waiting.count() // rows_at_once + 1
    links = []
    for part in range(parts):
        dealt = waiting.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
        with_sets = durable(dealt.join(sets, "node"))
        links.append(durable(_linked(with_sets, with_sets.where("chosen"), percent).distinct()))
        discard(with_sets)
    return links


def similar_groups(keys: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int,
                   confirmed: Callable[[DataFrame], DataFrame] | None = None, spent: Sequence[DataFrame] = ()) -> DataFrame:
    """(node, root) of every item that shares a bucket; items of one group have one root.

    ``keys`` (key, node) names the buckets of each distinct item. ``sets_of`` gets the
    items (node) that need a comparison and returns their sets (node, shingles). Where sets take far more
    room than what they are made of, ``confirmed`` may choose the links among the pairs (a, b) of the first round,
    in which nearly all items take part; sets are then made only for the items that later rounds compare.
    ``spent`` are stored rows that only ``keys`` reads; they are deleted as soon as the shared buckets are known.
    """
    # an item has the same turn in all its buckets, so buckets with the same items elect the same centre
    buckets = durable(crowded(keys).withColumn("turn", F.xxhash64("node")))
    discard(*spent)
    items = buckets.select("node").distinct()
    sets = None if confirmed else durable(sets_of(items))
    items = durable(items) if confirmed else sets
    labels = items.select("node", F.col("node").alias("root"))

    def relabelled(links: DataFrame) -> DataFrame:
        moved = connected_components(links)
        return durable(labels.join(moved.toDF("root", "to"), "root", "left")
                       .select("node", F.coalesce("to", "root").alias("root")))

    first = buckets.groupBy("key").agg(F.min(F.struct("turn", "node")).alias("c")).select("key", F.col("c.node").alias("centre"))
    pairs = join_facts(buckets.select("key", "node"), first, "key").where("node <> centre")
    pairs = pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    labels = relabelled(confirmed(pairs) if confirmed else _confirmed(pairs, sets, percent))
    before, centres = 1, 8
    while True:
        members = buckets.where("n > 2").join(labels, "node")
        apart = (members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                 .where("low < high").select("key"))
        members = durable(join_facts(members, apart, "key"))

        def elected(n: int) -> DataFrame:
            return (members.groupBy("key", F.pmod("turn", F.lit(n)).alias("part"))
                    .agg(F.min(F.struct("turn", "node")).alias("c")).select("key", "c.node"))

        chosen = elected(centres).withColumn("chosen", F.lit(True))
        waiting = durable(members.join(elected(before), ["key", "node"], "left_anti")
                          .join(chosen, ["key", "node"], "left")
                          .select("key", "node", "root", F.coalesce("chosen", F.lit(False)).alias("chosen")))
        discard(members)
        if waiting.isEmpty():
            discard(waiting, items, buckets)
            return labels
        compared = durable(sets_of(waiting.select("node").distinct())) if sets is None else sets
        links = _linked_by_parts(waiting, compared, percent, max(items.count() // 4, _LEAST_ROWS))
        labels = relabelled(reduce(DataFrame.union, links))
        discard(waiting, *links, *([compared] if sets is None else []))
        before, centres = centres, centres * 4096
