"""Every state that a sale has been in, so that a past report can be reproduced."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import line_revenue, to_money
from ..operators.dedupe import dedupe_by_key
from .cleanse import SALE_SURVIVOR_ORDER


def sales_history(raw_sales: DataFrame) -> DataFrame:
    """One row per period in which a sale's content, all its columns but the landing time, stayed the same.

    A repeated delivery opens no period; a return to earlier content does. Periods include their start but not their
    end, and the last has no end. Of records that landed at the same instant, the one counts that the cleaned sales keep.
    """
    landed = dedupe_by_key(raw_sales, ["sale_id", "ingested_at"], SALE_SURVIVOR_ORDER)
    content = F.struct(*[F.col(f"`{c}`") for c in raw_sales.columns if c not in ("sale_id", "ingested_at")])
    in_time = Window.partitionBy("sale_id").orderBy("ingested_at")
    opened = (landed.withColumn("content", content).withColumn("before", F.lag("content").over(in_time))
              .where("not (content <=> before)"))
    return (opened.withColumn("version", F.row_number().over(in_time).cast("long"))
            .withColumn("valid_to", F.lead("ingested_at").over(in_time))
            .withColumn("unit_price", to_money("unit_price"))
            .select("sale_id", "version", F.col("ingested_at").alias("valid_from"), "valid_to", "sold_at", "customer_id",
                    "product_id", "channel", "quantity", "unit_price", line_revenue("quantity", "unit_price").alias("revenue")))


def known_at(history: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """The periods that hold the instant ``as_of``: the sales as they were known then. All periods without one."""
    if as_of is None:
        return history
    return history.where((F.col("valid_from") <= F.lit(as_of)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(as_of))))
