"""Analyst reports over the marts: the curated questions the business asks
most, each a deterministic query with a fixed output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.labels import order_index
from ..functions.measures import slice_measures
from ..functions.money import AMOUNT, PRICE, fraction, mean_half_up, money_sum, ratio_half_up
from ..operators.setops import sorted_value_list, stack_results
from ..operators.topk import top_k


def _ticket(revenue: str, count: str) -> F.Column:
    return mean_half_up(F.col(revenue), F.col(count))


def ticket_by_segment(segments: DataFrame) -> DataFrame:
    """Customers, purchases, revenue and 2-place average ticket per segment."""
    return (segments.groupBy("segment")
            .agg(F.count("*").alias("customers"), F.sum("purchase_count").cast("bigint").alias("purchases"),
                 money_sum("revenue").alias("revenue"))
            .withColumn("avg_ticket", _ticket("revenue", "purchases"))
            .orderBy(F.col("revenue").desc(), order_index("segment", C.SEGMENT_ORDER)))


def segment_share(segments: DataFrame, segment: str = C.VIP) -> DataFrame:
    """One segment's customers and revenue against all customer revenue, in percent."""
    chosen = F.col("segment") == segment
    totals = segments.agg(
        F.count_if(chosen).cast("bigint").alias("customers"),
        F.coalesce(F.sum(F.when(chosen, F.col("revenue"))), F.lit(0)).cast(AMOUNT).alias("segment_revenue"),
        money_sum("revenue").alias("total_revenue"))
    return totals.select(
        F.lit(segment).alias("segment"), "customers", "segment_revenue", "total_revenue",
        ratio_half_up(F.col("segment_revenue") * F.lit(100), 2, F.col("total_revenue"), 2, 1,
                      "decimal(5,1)").alias("share_pct"))


def region_category_sales(detail: DataFrame) -> DataFrame:
    return (detail.groupBy("region", "category")
            .agg(F.count("*").alias("sale_count"), money_sum("revenue").alias("revenue"),
                 F.count_distinct("customer_id").alias("unique_customers"))
            .withColumn("avg_ticket", _ticket("revenue", "sale_count"))
            .select("region", "category", "sale_count", "revenue", "avg_ticket", "unique_customers")
            .orderBy(F.col("revenue").desc(), F.col("region").asc_nulls_last(),
                     F.col("category").asc_nulls_last()))


def region_segment_summary(segments: DataFrame) -> DataFrame:
    """Per region and segment, with an average ticket that is NULL for non-buyers only."""
    return (segments.groupBy("region", "segment")
            .agg(F.count("*").alias("customers"), F.sum("purchase_count").cast("bigint").alias("purchases"),
                 money_sum("revenue").alias("revenue"))
            .withColumn("avg_ticket", _ticket("revenue", "purchases"))
            .orderBy(F.col("region").asc_nulls_last(), F.col("revenue").desc(),
                     order_index("segment", C.SEGMENT_ORDER)))


def above_market_summary(pricing: DataFrame) -> DataFrame:
    """Products priced above the market mean (gap > 0), confirmed and suspect,
    plus a Total row whose category list names only suspect categories."""
    above = pricing.where(F.col("gap_vs_avg_pct") > 0)
    status = F.when(F.col("has_suspect_price"), C.SUSPECT).otherwise(C.CONFIRMED)
    per_status = (above.groupBy(status.alias("status"))
                  .agg(F.count("*").alias("products"), money_sum("revenue").alias("revenue"),
                       sorted_value_list("category").alias("categories")))
    suspect_categories = F.array_sort(F.collect_set(F.when(F.col("has_suspect_price"), F.col("category"))))
    total = above.agg(
        F.lit("Total").alias("status"), F.count("*").alias("products"),
        money_sum("revenue").alias("revenue"),
        F.when(F.size(suspect_categories) == 0, F.lit("none"))
        .otherwise(F.array_join(suspect_categories, ", ")).alias("categories"))
    return (stack_results([per_status, total])
            .orderBy(order_index("status", (C.CONFIRMED, C.SUSPECT, "Total"))))


def quality_impact(scorecard: DataFrame, detail: DataFrame) -> DataFrame:
    """The scorecard with each rule's affected revenue as a percent of all revenue."""
    total = detail.agg(F.sum("revenue").cast(AMOUNT)).scalar()
    return (scorecard
            .withColumn("revenue_pct", ratio_half_up(F.col("affected_revenue") * F.lit(100), 2,
                                                     total, 2, 2, PRICE))
            .select("rule", "table_name", "severity", "affected_rows", "affected_revenue", "revenue_pct")
            .orderBy(order_index("severity", C.SEVERITY_ORDER), F.col("affected_rows").desc(), "rule"))


def best_sellers_by(detail: DataFrame, dimension: str, k: int = 10,
                    with_customers: bool = False) -> DataFrame:
    """Top k values of any dimension by revenue, with sales and a 2-place ticket."""
    aggs = [money_sum("revenue").alias("revenue"), F.count("*").alias("sale_count")]
    if with_customers:
        aggs.append(F.count_distinct("customer_id").alias("customers"))
    totals = (detail.groupBy(dimension).agg(*aggs)
              .withColumn("avg_ticket", _ticket("revenue", "sale_count")))
    ranked = top_k(totals, [F.col("revenue").desc(), F.col(dimension).asc_nulls_last()], k)
    cols = ["position", dimension, "revenue", "sale_count", "avg_ticket"]
    return ranked.select(*cols + (["customers"] if with_customers else [])).orderBy("position")


def best_hours(detail: DataFrame, k: int = 10) -> DataFrame:
    return best_sellers_by(detail, "hour", k)


def best_states(detail: DataFrame, k: int = 10) -> DataFrame:
    return best_sellers_by(detail, "state", k, with_customers=True)


def vip_channel_preference(detail: DataFrame) -> DataFrame:
    """How VIP customers buy per channel; the share's denominator is all VIP
    revenue, a scalar subquery."""
    vip = detail.where(F.col("segment") == C.VIP)
    per_channel = (vip.groupBy("channel")
                   .agg(F.count("*").alias("sale_count"), money_sum("revenue").alias("revenue"),
                        F.count_distinct("customer_id").alias("customers")))
    all_vip = vip.agg(F.sum("revenue")).scalar()
    return (per_channel
            .withColumn("avg_ticket", _ticket("revenue", "sale_count"))
            .withColumn("revenue_share", fraction(F.col("revenue"), all_vip))
            .select("channel", "sale_count", "revenue", "avg_ticket", "customers", "revenue_share")
            .orderBy(F.col("revenue").desc(), F.col("channel").asc_nulls_last()))


def customers_by_state(segments: DataFrame) -> DataFrame:
    return (segments.groupBy("state", "state_name")
            .agg(F.count("*").alias("customers"),
                 F.count_if(F.col("purchase_count") > 0).cast("bigint").alias("buyers"),
                 money_sum("revenue").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("state").asc_nulls_last()))


def categories_above_market(pricing: DataFrame) -> DataFrame:
    """Categories priced above the market mean on average, with and without suspects."""
    gap = F.col("gap_vs_avg_pct")
    confirmed_gap = F.when(~F.col("has_suspect_price"), gap)
    per_category = (pricing.groupBy("category")
                    .agg(F.sum(gap).alias("_all_sum"), F.count(gap).alias("_all_n"),
                         F.sum(confirmed_gap).alias("_ok_sum"), F.count(confirmed_gap).alias("_ok_n"),
                         F.count("*").alias("products"),
                         F.count_if(F.col("has_suspect_price")).cast("bigint").alias("suspect_products")))
    shaped = per_category.select(
        "category",
        mean_half_up(F.col("_all_sum"), F.col("_all_n"), 2, PRICE).alias("avg_gap_all"),
        mean_half_up(F.col("_ok_sum"), F.col("_ok_n"), 2, PRICE).alias("avg_gap_confirmed"),
        "products", "suspect_products")
    return (shaped.where((F.col("avg_gap_all") > 0) | (F.col("avg_gap_confirmed") > 0))
            .orderBy(F.col("avg_gap_all").desc(), F.col("category").asc_nulls_last()))


def suspect_products(pricing: DataFrame, quotes: DataFrame) -> DataFrame:
    """Products with at least one quote below 60% of our price, with those quotes' competitors."""
    suspect = (quotes.where(F.col("suspect_price")).groupBy("product_id")
               .agg(F.count("*").alias("suspect_quotes"),
                    sorted_value_list("competitor").alias("competitors"))
               .withColumnRenamed("product_id", "_qid"))
    flagged = pricing.where(F.col("has_suspect_price"))
    joined = flagged.join(suspect, flagged["product_id"] == suspect["_qid"], "left")
    return (joined.select("product_id", "product_name", "category", "our_price", "competitor_min",
                          "competitor_avg", "price_position", "revenue",
                          F.coalesce("suspect_quotes", F.lit(0)).cast("bigint").alias("suspect_quotes"),
                          "competitors")
            .orderBy(F.col("revenue").desc(), "product_id"))


def top_sellers_above_market(by_product: DataFrame, pricing: DataFrame, n: int = 10) -> DataFrame:
    """Of the n products with the highest revenue, those priced above the market mean, with their place among the n."""
    order = [F.col("revenue").desc(), F.col("product_id").asc_nulls_last()]
    top = top_k(by_product.select("product_id", "product_name", "revenue"), order, n, "revenue_rank")
    prices = pricing.select(F.col("product_id").alias("_pid"), "gap_vs_avg_pct", "price_position",
                            "has_suspect_price")
    return (top.join(prices, top["product_id"] == prices["_pid"], "inner")
            .where(F.col("gap_vs_avg_pct") > 0)
            .select("revenue_rank", "product_id", "product_name", "revenue", "gap_vs_avg_pct", "price_position", "has_suspect_price")
            .orderBy("revenue_rank"))


def weekday_leaders(by_time: DataFrame) -> DataFrame:
    """Per weekday: total, active days and daily mean, marking the leaders by each.
    The maxima over the weekday rows are scalar subqueries."""
    per_day = (by_time.groupBy("weekday_num", "weekday")
               .agg(money_sum("revenue").alias("revenue"),
                    F.count_distinct("sale_date").alias("active_days"))
               .withColumn("revenue_per_day", mean_half_up(F.col("revenue"), F.col("active_days"))))
    top_total = per_day.agg(F.max("revenue")).scalar()
    top_mean = per_day.agg(F.max("revenue_per_day")).scalar()
    return (per_day
            .withColumn("leads_total", F.col("revenue") == top_total)
            .withColumn("leads_daily_mean", F.col("revenue_per_day") == top_mean)
            .orderBy("weekday_num"))


def category_leaders(by_product: DataFrame) -> DataFrame:
    """The best-selling product of each category, with its share of the category.

    One aggregate keeps the best product of each category in every task, so products are never ranked.
    """
    best = F.min(F.struct((-F.col("revenue")).alias("less"), F.col("product_id").isNull().alias("unnamed"), "product_id",
                          "product_name", "brand", "sale_count", "revenue")).alias("best")
    leaders = by_product.groupBy("category").agg(best, money_sum("revenue").alias("category_revenue"))
    return (leaders.select("category", "best.product_id", "best.product_name", "best.brand", "best.revenue", "best.sale_count",
                           "category_revenue", fraction(F.col("best.revenue"), F.col("category_revenue")).alias("revenue_share"))
            .orderBy(F.col("revenue").desc(), "category"))


def price_band_distribution(products: DataFrame) -> DataFrame:
    return (products.groupBy("price_band", "category")
            .agg(F.count("*").alias("products"), F.sum("list_price").alias("_sum"),
                 F.count("list_price").alias("_n"),
                 F.min("list_price").alias("min_list_price"), F.max("list_price").alias("max_list_price"))
            .select("price_band", "category", "products",
                    mean_half_up(F.col("_sum"), F.col("_n"), 2, PRICE).alias("avg_list_price"),
                    "min_list_price", "max_list_price")
            .orderBy(order_index("price_band", (C.PREMIUM, C.MID, C.BASIC)),
                     F.col("category").asc_nulls_last()))


def monthly_sales_measures(detail: DataFrame) -> DataFrame:
    """The named sales measures per calendar month and channel."""
    return (slice_measures(detail, ["revenue", "sale_count", "units", "avg_ticket", "unique_customers",
                                    "active_days", "revenue_per_active_day"],
                           by=[F.trunc("sale_date", "month").alias("month"), "channel"])
            .orderBy("month", "channel"))


def sales_by_state_month(detail: DataFrame) -> DataFrame:
    """Revenue, sales and distinct buyers per calendar month and customer state,
    for regional trend charts; sales of unknown customers form the NULL state."""
    return (slice_measures(detail, ["revenue", "sale_count", "unique_customers"],
                           by=[F.trunc("sale_date", "month").alias("month"), "state"])
            .orderBy("month", F.col("state").asc_nulls_last()))
