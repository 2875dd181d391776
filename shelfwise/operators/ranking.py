"""Gap-free ranks over a total order, computed without a single-partition window.

A window with an ORDER BY and no PARTITION BY sends every row to one task.
Here the rows are range-partitioned and sorted on the order, written once to
the session's checkpoint folder so partition contents are fixed, numbered
inside each partition, and shifted by the row counts of the partitions before
them. Only one number per partition is broadcast back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, shuffle_partitions

_INDEX_BITS = 33


def _ordered_positions(df: DataFrame, order: Sequence[Column], partitions: int | None,
                       position_col: str) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    staged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .checkpoint(eager=True))
    tagged = staged.withColumn("_tag", F.monotonically_increasing_id())
    part = F.shiftright("_tag", _INDEX_BITS)
    index = F.col("_tag").bitwiseAND((1 << _INDEX_BITS) - 1)
    sizes = tagged.groupBy(part.alias("_part")).agg((F.max(index) + 1).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(position_col, (F.col("_offset") + index + 1).cast("int"))
            .drop("_tag", "_part", "_offset"))


def rank_global(df: DataFrame, order: Sequence[Column], rank_col: str,
                partitions: int | None = None) -> DataFrame:
    """Adds ``rank_col`` = 1..n in ``order``; the order must be total (end it with a key)."""
    return _ordered_positions(df, order, partitions, rank_col)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str,
                partitions: int | None = None) -> DataFrame:
    """Adds ``rank_col`` = 1..n inside each group (NULL is one group), in ``order``.

    One global numbering over (group, order); each row's rank is its position
    minus the first position of its group. A large group is spread over many
    partitions like any other run of rows.
    """
    group = list(group)
    placed = _ordered_positions(df, [F.col(g).asc_nulls_last() for g in group] + list(order),
                                partitions, "_global")
    renamed = {g: f"_group{i}" for i, g in enumerate(group)}
    starts = placed.groupBy(*[F.col(g).alias(renamed[g]) for g in group]).agg(
        F.min("_global").alias("_start"))
    cond = [F.col(g).eqNullSafe(F.col(renamed[g])) for g in group]
    joined = placed.join(starts, cond, "inner")
    return (joined
            .withColumn(rank_col, (F.col("_global") - F.col("_start") + 1).cast("int"))
            .drop("_global", "_start", *renamed.values()))
