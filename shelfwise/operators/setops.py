"""Stacking one-row summaries and lists of values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_results(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def sorted_value_list(c: Column | str, separator: str = ", ") -> Column:
    """Aggregate: distinct non-null values sorted by code point and joined."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_join(F.array_sort(F.collect_set(col)), separator)


def side_by_side(aggregates: Sequence[DataFrame]) -> DataFrame:
    """One row holding the columns of several one-row aggregates.

    Every column after the first aggregate's becomes a scalar subquery; Spark
    merges the subqueries that aggregate the same table, so each table is still
    scanned once, and no join is planned.
    """
    first, rest = aggregates[0], aggregates[1:]
    scalars = [agg.select(c).scalar().alias(c) for agg in rest for c in agg.columns]
    return first.select(*[F.col(c) for c in first.columns], *scalars)
