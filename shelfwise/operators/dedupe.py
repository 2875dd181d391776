"""One row per key with a deterministic survivor.

The survivor is chosen by an aggregate, ``min(struct(order..., row))`` per key,
not by a window: the aggregate combines on the map side, so a key holding a
large share of the rows (a hot id, or the NULL key) is reduced in every task
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Order:
    """One sort key of the survivor order."""

    column: str | Column
    descending: bool = False
    nulls_last: bool = True
    name: str | None = None


def asc(column: str | Column, name: str | None = None) -> Order:
    return Order(column, False, True, name)


def desc(column: str | Column, name: str | None = None) -> Order:
    return Order(column, True, True, name)


def _negated(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.BooleanType):
        return ~c
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"descending survivor order is not supported for {dtype.simpleString()}")


def _places(df: DataFrame, order: Sequence[Order]) -> dict[str, Column]:
    """The columns that can be read back from their sort keys: ascending ones as they are, descending times turned back."""
    places = {}
    for i, o in enumerate(order):
        value = F.col(f"_survivor._v{i}")
        if isinstance(o.column, str) and not o.descending:
            places[o.column] = value
        elif isinstance(o.column, str) and isinstance(df.schema[o.column].dataType, T.TimestampType):
            places[o.column] = F.timestamp_micros(-value)
    return places


def survivor_struct(df: DataFrame, order: Sequence[Order], rest: Sequence[str]) -> Column:
    """A struct whose minimum is the first row under ``order``, then under the ``rest`` of its columns."""
    fields: list[Column] = []
    for i, o in enumerate(order):
        c = F.col(o.column) if isinstance(o.column, str) else o.column
        dtype = df.select(c).schema.fields[0].dataType
        missing = c.isNull() if o.nulls_last else c.isNotNull()
        value = _negated(c, dtype) if o.descending else c
        fields += [missing.alias(f"_m{i}"), value.alias(f"_v{i}")]
    return F.struct(*fields, F.lit(0).alias("_end"), *[F.col(f"`{n}`") for n in rest])


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Order] = ()) -> DataFrame:
    """Keeps one row per key value (NULL keys form one group).

    The kept row is the first under ``order``; rows equal on ``order`` are
    split by all remaining columns, so the result never depends on input order
    or partitioning. Keys, ascending sort columns and descending times are carried once, and the keys
    stay grouping columns, so Spark knows that they are unique and can drop joins nobody reads.
    """
    keys = list(keys)
    places = _places(df, order)
    rest = [n for n in df.columns if n not in keys and n not in places]
    kept = df.groupBy(*keys).agg(F.min(survivor_struct(df, order, rest)).alias("_survivor"))
    return kept.select(*[F.col(f"`{n}`") if n in keys else places.get(n, F.col(f"_survivor.`{n}`")).alias(n)
                         for n in df.columns])
