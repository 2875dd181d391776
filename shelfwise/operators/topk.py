"""Top-k reports: aggregate first, keep the k largest, then number them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order`` with positions 1..k.

    Spark plans ``orderBy().limit()`` as a distributed take-ordered: each task
    keeps its own k best, so only k rows per task reach the final merge. The
    numbering window then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_then_filter(ranked: DataFrame, rank_col: str, n: int, condition: Column) -> DataFrame:
    """Keeps stored ranks up to ``n`` first, then applies ``condition``; ranks are not recomputed."""
    return ranked.where(F.col(rank_col) <= n).where(condition)
