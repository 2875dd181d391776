"""Result tables behind the sales, customer and pricing dashboards.

Filters act on stored codes before any aggregation, so Catalyst pushes them
into the scan of the wide table (clustered by sale_date) or the marts. An
empty selection means all values. Ratios on dashboards stay unrounded doubles
and are computed from totals, never as a mean of per-group means.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.labels import display_label, order_index, price_status
from ..functions.measures import CUSTOMER_MEASURES, PRICING_MEASURES, slice_measures
from ..functions.money import fraction, money_sum
from ..operators.filters import filter_multiselect, filter_period
from ..operators.setops import stack_results
from ..operators.topk import top_k


@dataclass(frozen=True)
class SalesFilter:
    start: dt.date | None = C.DEFAULT.period_start
    end: dt.date | None = C.DEFAULT.period_end
    channels: Sequence[str] = ()

    def apply(self, detail: DataFrame) -> DataFrame:
        return filter_multiselect(filter_period(detail, "sale_date", self.start, self.end),
                                  "channel", self.channels)


@dataclass(frozen=True)
class CustomerFilter:
    segments: Sequence[str] = ()
    regions: Sequence[str] = ()

    def apply(self, segments: DataFrame) -> DataFrame:
        return filter_multiselect(filter_multiselect(segments, "segment", self.segments),
                                  "region", self.regions)


@dataclass(frozen=True)
class PricingFilter:
    categories: Sequence[str] = ()
    positions: Sequence[str] = ()

    def apply(self, pricing: DataFrame) -> DataFrame:
        return filter_multiselect(filter_multiselect(pricing, "category", self.categories),
                                  "price_position", self.positions)


ALL_SALES = SalesFilter()
ALL_CUSTOMERS = CustomerFilter()
ALL_PRODUCTS = PricingFilter()


def channel_label(c: str = "channel") -> F.Column:
    return display_label(c, C.CHANNEL_LABELS)


# ---------------------------------------------------------------- sales dashboard

def sales_kpis(detail: DataFrame, filters: SalesFilter = ALL_SALES) -> DataFrame:
    """Revenue, sale count, average ticket and units over the whole selection."""
    return slice_measures(filters.apply(detail), ["revenue", "sale_count", "avg_ticket", "units"])


def daily_revenue_by_channel(detail: DataFrame, filters: SalesFilter = ALL_SALES) -> DataFrame:
    return (filters.apply(detail)
            .groupBy("sale_date", channel_label().alias("channel_label"))
            .agg(money_sum("revenue").alias("revenue"))
            .orderBy("sale_date", "channel_label"))


def revenue_by_channel(detail: DataFrame, filters: SalesFilter = ALL_SALES) -> DataFrame:
    return (filters.apply(detail)
            .groupBy(channel_label().alias("channel_label"))
            .agg(money_sum("revenue").alias("revenue"), F.count("*").alias("sale_count"))
            .orderBy(F.col("revenue").desc(), "channel_label"))


def weekday_revenue(detail: DataFrame, filters: SalesFilter = ALL_SALES) -> DataFrame:
    """Revenue per active day of each weekday, Sunday first."""
    return (filters.apply(detail)
            .groupBy("weekday_num", "weekday")
            .agg(money_sum("revenue").alias("revenue"),
                 F.count_distinct("sale_date").alias("active_days"))
            .withColumn("revenue_per_active_day", fraction(F.col("revenue"), F.col("active_days")))
            .orderBy("weekday_num"))


def revenue_by_hour(detail: DataFrame, filters: SalesFilter = ALL_SALES) -> DataFrame:
    return (filters.apply(detail)
            .groupBy("hour")
            .agg(money_sum("revenue").alias("revenue"), F.count("*").alias("sale_count"))
            .orderBy("hour"))


def revenue_by_category(detail: DataFrame, filters: SalesFilter = ALL_SALES) -> DataFrame:
    return (filters.apply(detail)
            .groupBy("category")
            .agg(money_sum("revenue").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last()))


def top_products(detail: DataFrame, filters: SalesFilter = ALL_SALES, k: int = 10) -> DataFrame:
    """The k products with the highest revenue in the selection, ties by id."""
    totals = (filters.apply(detail)
              .groupBy("product_id", "product_name", "category")
              .agg(F.count("*").alias("sale_count"), F.sum("quantity").cast("bigint").alias("units"),
                   money_sum("revenue").alias("revenue")))
    ranked = top_k(totals, [F.col("revenue").desc(), F.col("product_id").asc_nulls_last()], k)
    return (ranked.select("position", "product_id", "product_name", "category", "sale_count",
                          "units", "revenue",
                          fraction(F.col("revenue"), F.col("sale_count")).alias("avg_ticket"))
            .orderBy("position"))


# ---------------------------------------------------------------- customer dashboard

def customer_kpis(segments: DataFrame, filters: CustomerFilter = ALL_CUSTOMERS) -> DataFrame:
    return slice_measures(filters.apply(segments), ["customers", "vip_customers", "vip_revenue_share", "avg_ticket"],
                          catalog=CUSTOMER_MEASURES)


def customer_measures_by_first_month(segments: DataFrame, filters: CustomerFilter = ALL_CUSTOMERS) -> DataFrame:
    """All customer measures per month of first purchase; customers who never bought form the NULL month."""
    return slice_measures(filters.apply(segments), list(CUSTOMER_MEASURES),
                          by=[F.trunc("first_purchase", "month").alias("first_month")], catalog=CUSTOMER_MEASURES)


def segment_breakdown(segments: DataFrame, filters: CustomerFilter = ALL_CUSTOMERS) -> DataFrame:
    return (filters.apply(segments)
            .groupBy("segment")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 money_sum("revenue").alias("revenue"))
            .orderBy(order_index("segment", C.SEGMENT_ORDER)))


def revenue_by_region(segments: DataFrame, filters: CustomerFilter = ALL_CUSTOMERS) -> DataFrame:
    return (filters.apply(segments)
            .groupBy("region")
            .agg(money_sum("revenue").alias("revenue"),
                 F.count_distinct("customer_id").alias("customers"))
            .orderBy(F.col("revenue").desc(), F.col("region").asc_nulls_last()))


def customer_ranking(segments: DataFrame, filters: CustomerFilter = ALL_CUSTOMERS) -> DataFrame:
    """Every selected customer with the stored rank; no row limit."""
    return (filters.apply(segments)
            .select("revenue_rank", "customer_id", "customer_name", "state", "region", "segment",
                    "purchase_count", "revenue", "last_purchase")
            .orderBy("revenue_rank"))


# ---------------------------------------------------------------- pricing dashboard

def pricing_kpis(pricing: DataFrame, filters: PricingFilter = ALL_PRODUCTS) -> DataFrame:
    return slice_measures(filters.apply(pricing), ["products", "confirmed_above_all", "confirmed_above_all_revenue",
                                                   "suspect_products"],
                          catalog=PRICING_MEASURES).withColumnRenamed("products", "monitored_products")


def pricing_measures_by_brand(pricing: DataFrame, filters: PricingFilter = ALL_PRODUCTS) -> DataFrame:
    """All pricing measures per brand, spelled as in the catalog."""
    return slice_measures(filters.apply(pricing), list(PRICING_MEASURES), by=["brand"], catalog=PRICING_MEASURES)


def position_breakdown(pricing: DataFrame, filters: PricingFilter = ALL_PRODUCTS) -> DataFrame:
    return (filters.apply(pricing)
            .groupBy("price_position", price_status("has_suspect_price").alias("price_status"))
            .agg(F.count_distinct("product_id").alias("products"))
            .orderBy(order_index("price_position", C.POSITION_ORDER), "price_status"))


def category_price_gap(pricing: DataFrame, filters: PricingFilter = ALL_PRODUCTS) -> DataFrame:
    """Unweighted mean gap against the market mean per category, as a fraction;
    products with suspect quotes are left out."""
    return (filters.apply(pricing)
            .where(~F.col("has_suspect_price"))
            .groupBy("category")
            .agg((F.avg(F.col("gap_vs_avg_pct").cast("double")) / 100).alias("avg_gap"),
                 F.count_distinct("product_id").alias("products"))
            .orderBy(F.col("avg_gap").desc(), F.col("category").asc_nulls_last()))


def pricing_action_list(pricing: DataFrame, filters: PricingFilter = ALL_PRODUCTS) -> DataFrame:
    """Products priced above every competitor, suspects included and marked."""
    return (filters.apply(pricing)
            .where(F.col("price_position") == C.ABOVE_ALL)
            .select("product_id", "product_name", "category", "our_price", "competitor_min",
                    "competitor_avg", "competitor_max",
                    (F.col("gap_vs_avg_pct").cast("double") / 100).alias("gap_vs_avg"),
                    (F.col("gap_vs_min_pct").cast("double") / 100).alias("gap_vs_min"),
                    "has_suspect_price", "revenue")
            .orderBy(F.col("revenue").desc(), F.col("product_name").asc_nulls_last(), "product_id"))


def dashboard_filter_values(detail: DataFrame, segments: DataFrame, pricing: DataFrame) -> DataFrame:
    """Distinct non-null values offered by each filter control."""
    def values(df: DataFrame, name: str, c: F.Column) -> DataFrame:
        return (df.select(F.lit(name).alias("filter_name"), c.alias("value"))
                .where(F.col("value").isNotNull()).distinct())

    return stack_results([
        values(detail, "sale_date", F.date_format("sale_date", "yyyy-MM-dd")),
        values(detail, "channel", F.col("channel")),
        values(segments, "segment", F.col("segment")),
        values(segments, "region", F.col("region")),
        values(pricing, "category", F.col("category")),
        values(pricing, "price_position", F.col("price_position")),
    ])
