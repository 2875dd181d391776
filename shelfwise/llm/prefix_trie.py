"""Conversations that begin alike, as a trie: what a cache of shared prefixes would save.

A node stands for the first ``depth`` turns of one or more conversations. Figures of a whole subtree
are rolled up in bands of fixed height. First every node adds its own figures to the nodes above it in its
band. The tops of the bands form a much lower trie, which is rolled up in the same way, and the totals of each top then go to the
nodes of the band above. So no node is copied more often than a band is high, and the number of rounds grows
with the logarithm of the longest conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import rank_within
from .frames import durable, join_facts

BAND = 16


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("int").alias("depth"), a.alias("a"), b.alias("b"))


def _root() -> Column:
    return _node(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))


def _steps(turns: DataFrame, band: int) -> DataFrame:
    """(conv, depth, node, parent, bytes) of every turn; equal beginnings of conversations have equal nodes.

    A node is named by the exclusive or of two hashes of each turn with its place, so that a long conversation can be
    named band by band, and a turn's parent is its node without the turn itself.
    """
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv is not null").select("conv", "turn", text[0].alias("role"), text[1].alias("text"))
    placed = rank_within(rows, ["conv"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "depth")
    hashed = durable(placed.select(
        "conv", "depth", F.expr(f"(depth - 1) div {band}").alias("band"), F.octet_length("text").cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))]))
    whole = hashed.groupBy("conv", "band").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    before = whole.select("conv", "band", *[F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(f"{x}0") for x in "ab"])
    so_far = Window.partitionBy("conv", "band").orderBy("depth")
    named = (hashed.select("*", *[F.bit_xor(x).over(so_far).alias(f"{x}1") for x in "ab"]).join(before, ["conv", "band"])
             .select("*", *[F.col(f"{x}0").bitwiseXOR(F.col(f"{x}1")).alias(f"{x}2") for x in "ab"]))
    return named.select("conv", "depth", _node(F.col("depth"), F.col("a2"), F.col("b2")).alias("node"),
                        _node(F.col("depth") - 1, F.col("a2").bitwiseXOR(F.col("a")), F.col("b2").bitwiseXOR(F.col("b"))).alias("parent"),
                        "bytes")


def _rolled_up(steps: DataFrame, own: DataFrame, band: int) -> DataFrame:
    """(node, leaves, saved): the figures of ``own`` summed over the subtree of each node of ``steps`` (conv, depth, node)."""
    so_far = Window.partitionBy("conv", F.expr(f"(depth - 1) div {band}")).orderBy("depth")
    paths = steps.withColumn("path", F.collect_list("node").over(so_far))
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]

    def passed_up(nodes: DataFrame, figures: DataFrame) -> DataFrame:
        above = nodes.groupBy("node").agg(F.any_value("path").alias("path"))
        return above.join(figures, "node").select(F.explode("path").alias("node"), "leaves", "saved")

    local = durable(passed_up(paths, own).groupBy("node").agg(*sums))
    top = F.expr(f"(depth - 1) % {band} = 0")
    if steps.where(f"depth > {band}").isEmpty():
        return local
    tops = durable(steps.where(top).select("conv", F.expr(f"(depth - 1) div {band} + 1").alias("depth"), "node"))
    complete = _rolled_up(tops, local, band)
    ends = paths.where(f"depth % {band} = 0").select("conv", (F.col("depth") + 1).alias("depth"), "path")
    crossings = steps.where(top).join(ends, ["conv", "depth"])
    return local.unionByName(passed_up(crossings, complete)).groupBy("node").agg(*sums)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", band: int = BAND) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and (conv_id, node): where each conversation ends.

    Nodes are (node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens). ``conv_id`` is the smallest
    conversation that begins with the node's turns, ``n_convs`` their number, ``n_leaves`` the nodes without children
    in the subtree, the node included. ``saved_tokens`` are the bytes of text that need not be read again if each node is read once.

    Turns go by number, NULL first, then by role and text; NULL roles and texts are empty. ``conversations`` (conv_id) may
    name some without any turn; they end at the root, which has depth 0. Rows without a conversation are left out, and
    without any conversation there are no nodes.
    """
    rows = turns.select(*[F.col(c).alias(n) for c, n in ((conv_col, "conv"), (turn_col, "turn"), (role_col, "role"), (text_col, "text"))])
    steps = durable(_steps(rows, band))
    named = [] if conversations is None else [conversations.select(F.col(conv_col).alias("conv"), F.lit(0).alias("depth"), _root().alias("node"))]
    last = steps.select("conv", "depth", "node")
    for more in named:
        last = last.unionByName(more.where("conv is not null"))
    ends = durable(last.groupBy("conv").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv", "last.node"))

    nodes = steps.groupBy("node", "parent").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
    top = ends.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = durable(nodes.unionByName(top.select(_root().alias("node"), F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"),
                                                 "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"))))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = durable(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    whole = own.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).select(_root().alias("node"), "leaves", "saved")
    totals = _rolled_up(steps.select("conv", "depth", "node"), own, band).unionByName(whole)
    # a parent may have very many children, hence the join that splits its rows
    parents = join_facts(nodes.where("parent is not null").select("node", "parent"),
                         nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    found = nodes.join(totals, "node").join(parents.select("node", "parent_conv_id"), "node", "left")
    return (found.select("node", "conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                         F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")),
            ends.select(F.col("conv").alias("conv_id"), "node"))
