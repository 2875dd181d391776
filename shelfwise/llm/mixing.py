"""Mixing sources to target shares without sorting documents.

Every document has a fixed place on a line by the hash of its id and text. Tokens are
summed by source and stretch of that line, which gives, for any budget, the place up to
which documents are taken: a larger budget takes the same documents and more. Only the
one stretch in which a source's budget ends is summed again in finer steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import durable, words

#: Stretches of the line, and steps within a stretch, as powers of two.
_BITS = 12
_ADDED = ("size", "source_size", "target", "taken", "_source", "_stretch", "_step", "_whole", "_end", "_end_step")


def budgets(sizes: DataFrame, total_share: float, most_repeats: float) -> DataFrame:
    """Adds ``target`` to (source, size, weight): the sources' shares by weight.

    No target exceeds ``most_repeats`` times its source; what is left over goes to the others by
    weight. Sources in order of size per weight fill up first, so one pass finds all of them.
    """
    everything = Window.partitionBy()
    fill = F.col("most") / F.col("weight")
    before = Window.orderBy("fill", "_source").rowsBetween(Window.unboundedPreceding, -1)
    level = (sizes.withColumn("most", F.col("source_size") * most_repeats).withColumn("fill", fill)
             .withColumn("budget", F.sum("source_size").over(everything) * total_share)
             .withColumn("full_before", F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             .withColumn("weight_left", F.sum("weight").over(everything)
                         - F.coalesce(F.sum("weight").over(before), F.lit(0)))
             .withColumn("full", F.expr("full_before + fill * weight_left <= budget")))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    weights = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return level.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(rest * F.col("weight") / weights))


def mix_sources(docs: DataFrame, weight: Column, total_share: float = 1.5, most_repeats: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """All rows with ``size`` and ``source_size`` in words, the source's ``target`` and the words ``taken``.

    ``weight`` is computed over one row per source, in the order of ``rank`` (1, 2, ..., NULL last).
    A row is taken ``taken / size`` times: whole passes over its source, and once more when it lies
    before the place where the source's budget ends, chosen as near to the target as single steps allow.
    Rows with the same id and text are taken alike, and every run takes the same rows. Columns of ``docs`` with
    the names of the added ones are replaced. Rows without words have size 0 and are never taken.
    """
    place = F.xxhash64(id_col, text_col)
    source = F.struct(F.col(source_col).isNull().alias("missing"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("name"))
    placed = docs.drop(*_ADDED).withColumns({
        "_source": source, "_stretch": F.shiftrightunsigned(place, 64 - _BITS),
        "_step": F.shiftrightunsigned(F.shiftleft(place, _BITS), 64 - _BITS)})
    sized = placed.withColumn("size", F.size(words(F.col(text_col))).cast("long"))

    stretches = durable(sized.groupBy("_source", "_stretch").agg(F.sum("size").alias("size")))
    ranked = (stretches.groupBy("_source").agg(F.sum("size").alias("source_size"))
              .withColumn("rank", F.row_number().over(Window.orderBy("_source"))).withColumn("weight", weight))
    targets = (budgets(ranked, total_share, most_repeats)
               .withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("part", F.col("target") - F.col("_whole") * F.col("source_size")))
    targets = durable(targets.select("_source", "source_size", "target", "_whole", "part"))

    order = Window.partitionBy("_source").orderBy("_stretch")
    ends = (stretches.join(targets, "_source").withColumn("upto", F.sum("size").over(order))
            .where("upto > part and upto - size <= part")
            .select("_source", "_stretch", (F.col("part") - F.col("upto") + F.col("size")).alias("left")))
    ends = durable(ends)
    fine = Window.partitionBy("_source").orderBy("_step")
    # a step is taken when that brings the source nearer to its target
    steps = (placed.join(ends, ["_source", "_stretch"]).withColumn("size", F.size(words(F.col(text_col))))
             .groupBy("_source", "_step").agg(F.sum("size").alias("size"), F.first("left").alias("left"))
             .withColumn("upto", F.sum("size").over(fine)).where("upto - size / 2 <= left")
             .groupBy("_source").agg((F.max("_step") + 1).alias("_end_step")))
    limits = durable(targets.drop("part").join(ends.select("_source", F.col("_stretch").alias("_end")), "_source", "left")
                     .join(steps, "_source", "left"))
    once_more = F.expr("_stretch < _end or (_stretch = _end and _step < coalesce(_end_step, 0))")
    return (sized.join(limits, "_source")
            .withColumn("taken", F.col("size") * (F.col("_whole") + F.coalesce(once_more, F.lit(False)).cast("long")))
            .drop("_source", "_stretch", "_step", "_whole", "_end", "_end_step"))
