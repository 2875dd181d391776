"""Calendar attributes of a timestamp, in the session time zone (UTC)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import WEEKDAYS


def weekday_name(weekday_num: Column, names: Sequence[str] = WEEKDAYS) -> Column:
    """Locale-independent weekday name for a Spark weekday number (1 = Sunday)."""
    name = F.element_at(F.array(*[F.lit(n) for n in names]), weekday_num)
    return F.when(weekday_num.isNotNull(), name)


def calendar_attributes(df: DataFrame, ts: str = "sold_at", date_col: str = "sale_date",
                        hour_col: str = "hour", weekday_num_col: str = "weekday_num",
                        weekday_col: str = "weekday") -> DataFrame:
    """Adds the date, hour (0-23), weekday number (1 = Sunday) and weekday name."""
    return (df
            .withColumn(date_col, F.to_date(F.col(ts)))
            .withColumn(hour_col, F.hour(F.col(ts)).cast("int"))
            .withColumn(weekday_num_col, F.dayofweek(F.col(ts)).cast("int"))
            .withColumn(weekday_col, weekday_name(F.col(weekday_num_col))))


def weekday_of_date(date: Column) -> tuple[Column, Column]:
    """(weekday_num, weekday) of a date column."""
    num = F.dayofweek(date).cast("int")
    return num, weekday_name(num)
