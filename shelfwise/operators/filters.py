"""Dashboard filters, applied before any aggregation so they reach the scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_period(df: DataFrame, column: str, start: dt.date | str | None,
                  end: dt.date | str | None) -> DataFrame:
    """Rows whose date lies in [start, end], both ends inclusive; a missing end is open."""
    c = F.col(column)
    if start is not None:
        df = df.where(c >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(c <= F.lit(end).cast("date"))
    return df


def filter_multiselect(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Rows whose value is selected; an empty selection keeps every row."""
    if not values:
        return df
    return df.where(F.col(column).isin(list(values)))
