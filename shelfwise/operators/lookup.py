"""Lookups of attributes for a large table in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_many_to_one(rows: DataFrame, facts: DataFrame, key: str, fact_key: str) -> DataFrame:
    """All ``rows``, each with the columns of the one row of ``facts`` whose ``fact_key`` equals its ``key``.

    Facts often come out of an aggregate that has dealt them out by their key already. Spark would reuse that, and
    could then not split the partition of a hot key. The second condition follows from the first and changes no
    result, but makes Spark deal out both sides for this join, and adaptive execution can split them. As the facts stay
    unique by their key, the join is still dropped when nobody reads its columns.
    """
    condition = (F.col(key) == F.col(fact_key)) & (F.xxhash64(key) == F.xxhash64(fact_key))
    return rows.join(facts, condition, "left")


def is_broadcast(facts: DataFrame) -> bool:
    """Whether Spark would send ``facts`` to every task for a join, by its own estimate and limit, and not shuffle for it."""
    limit = facts.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return facts._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit
