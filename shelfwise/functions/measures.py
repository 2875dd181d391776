"""Named sales measures, each defined once and evaluated at any grain.

A measure is an aggregate expression over the wide sales table, the customer mart
or the pricing mart. Ratios are always taken from totals at the requested grain
(revenue over sales, revenue over distinct active days), never as a mean of
finer-grained means.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from .money import fraction, money_sum

SALES_MEASURES: Mapping[str, Callable[[], Column]] = {
    "revenue": lambda: money_sum("revenue"),
    "sale_count": lambda: F.count("*"),
    "units": lambda: F.sum("quantity").cast("bigint"),
    "avg_ticket": lambda: fraction(F.sum("revenue"), F.count("*")),
    "unique_customers": lambda: F.count_distinct("customer_id"),
    "active_days": lambda: F.count_distinct("sale_date"),
    "revenue_per_active_day": lambda: fraction(F.sum("revenue"), F.count_distinct("sale_date")),
}


def _vip(column: str) -> Column:
    return F.when(F.col("segment") == C.VIP, F.col(column))


def _confirmed_top(column: str) -> Column:
    return F.when((F.col("price_position") == C.ABOVE_ALL) & ~F.col("has_suspect_price"), F.col(column))


#: Over the customer mart, one row per registered customer.
CUSTOMER_MEASURES: Mapping[str, Callable[[], Column]] = {
    "customers": lambda: F.count_distinct("customer_id"),
    "vip_customers": lambda: F.count_distinct(_vip("customer_id")),
    "revenue": lambda: money_sum("revenue"),
    "vip_revenue_share": lambda: fraction(F.sum(_vip("revenue").otherwise(F.lit(0))), F.sum("revenue")),
    "avg_ticket": lambda: fraction(F.sum("revenue"), F.sum("purchase_count")),
}

#: Over the pricing mart, one row per quoted product.
PRICING_MEASURES: Mapping[str, Callable[[], Column]] = {
    "products": lambda: F.count_distinct("product_id"),
    "confirmed_above_all": lambda: F.count_distinct(_confirmed_top("product_id")),
    "confirmed_above_all_revenue": lambda: money_sum(_confirmed_top("revenue")),
    "suspect_products": lambda: F.count_distinct(F.when(F.col("has_suspect_price"), F.col("product_id"))),
    "market_gap": lambda: F.avg(F.col("gap_vs_avg_pct").cast("double")) / 100,
}


def slice_measures(df: DataFrame, measures: Sequence[str], by: Sequence[str | Column] = (),
                   catalog: Mapping[str, Callable[[], Column]] = SALES_MEASURES) -> DataFrame:
    """Evaluates the named measures per group of ``by``; no grain gives one row."""
    columns = [catalog[m]().alias(m) for m in measures]
    return df.groupBy(*by).agg(*columns) if by else df.agg(*columns)
