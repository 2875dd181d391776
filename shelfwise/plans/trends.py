"""How customers, prices and data quality change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.money import AMOUNT, fraction, line_revenue, ratio_half_up, to_money, zero_money
from ..operators.dedupe import dedupe_by_key
from .cleanse import SALE_SURVIVOR_ORDER, parse_collected_at


def repeat_buyers_by_month(sales: DataFrame) -> DataFrame:
    """Buyers per month and channel, and how many of them bought there in an earlier month.

    A customer is reduced to the months of their purchases before anything else, so the size of
    a wholesale buyer doesn't matter. Sales without a customer form no buyer but keep their month.
    """
    months = (sales.where("sale_date is not null")
              .groupBy("channel", "customer_id").agg(F.collect_set(F.trunc("sale_date", "month")).alias("months"))
              .select("channel", "customer_id", F.array_min("months").alias("first"), F.explode("months").alias("month")))
    repeats = F.count_if(F.col("customer_id").isNotNull() & (F.col("month") > F.col("first")))
    return (months.groupBy("month", "channel")
            .agg(F.count("customer_id").alias("buyers"), repeats.alias("repeat_buyers"))
            .withColumn("repeat_rate", fraction(F.col("repeat_buyers"), F.col("buyers")))
            .orderBy("month", "channel"))


def segment_milestones(sales: DataFrame, customers: DataFrame, settings: C.Settings = C.DEFAULT) -> DataFrame:
    """When each customer's running revenue first reached the upper segments, and after how many purchases.

    Revenue is summed by customer and hour first. Only the hours in which a threshold can be reached
    are looked at sale by sale, so no task ever holds all sales of one customer.
    """
    dated = (sales.where("sold_at is not null and customer_id is not null")
             .withColumn("_hour", F.date_trunc("hour", "sold_at")))
    before = Window.partitionBy("customer_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (dated.groupBy("customer_id", "_hour")
             .agg(F.sum("revenue").alias("total"), F.count("*").alias("sales"),
                  F.sum(F.greatest("revenue", F.lit(0))).alias("most"))
             .withColumn("revenue_before", F.coalesce(F.sum("total").over(before), F.lit(0)))
             .withColumn("sales_before", F.coalesce(F.sum("sales").over(before), F.lit(0)))
             .withColumn("highest_before", F.coalesce(F.max("revenue_before").over(before), F.lit(0))))
    goals = F.array(F.lit(settings.top_tier).cast(AMOUNT), F.lit(settings.vip).cast(AMOUNT))
    # a refund can lower the running revenue, so an hour may come close without reaching the goal
    near = (hours.withColumn("goal", F.explode(goals))
            .where("revenue_before + most >= goal and greatest(highest_before, revenue_before) < goal")
            .select("customer_id", "_hour", "goal", "revenue_before", "sales_before"))
    upto = Window.partitionBy("customer_id", "_hour", "goal").orderBy("sold_at")
    reached = (dated.groupBy("customer_id", "_hour", "sold_at").agg(F.sum("revenue").alias("total"), F.count("*").alias("sales"))
               .join(near, ["customer_id", "_hour"])
               .withColumn("running", F.col("revenue_before") + F.coalesce(F.sum("total").over(upto), F.lit(0)))
               .withColumn("purchases", F.col("sales_before") + F.sum("sales").over(upto))
               .where("running >= goal")
               .groupBy("customer_id", "goal").agg(F.min(F.struct("sold_at", "purchases")).alias("at")))

    def first_at(goal) -> F.Column:
        return F.min(F.when(F.col("goal") == F.lit(goal), F.col("at")))

    return (reached.groupBy("customer_id")
            .agg(first_at(settings.top_tier).alias("top"), first_at(settings.vip).alias("vip"))
            .join(customers.select("customer_id", "region"), "customer_id")
            .select("customer_id", "region", F.col("top.sold_at").alias("top_tier_at"),
                    F.col("top.purchases").alias("purchases_to_top_tier"),
                    F.col("vip.sold_at").alias("vip_at"), F.col("vip.purchases").alias("purchases_to_vip")))


def competitor_price_changes(raw_quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each competitor's two latest prices of a product, and whether the last one went below ours."""
    quotes = (raw_quotes.select("product_id", "competitor", to_money("competitor_price").alias("price"),
                                parse_collected_at(F.col("collected_at")).alias("at")).dropna()
              .groupBy("product_id", "competitor", "at").agg(F.min("price").alias("price")))
    latest = Window.partitionBy("product_id", "competitor").orderBy(F.desc("at"))
    pairs = (quotes.withColumn("turn", F.row_number().over(latest)).where("turn <= 2")
             .groupBy("product_id", "competitor")
             .agg(F.min(F.struct("at", "price")).alias("previous"), F.max(F.struct("at", "price")).alias("latest"))
             .where("previous.at < latest.at"))
    ours = catalog.select("product_id", F.col("list_price").alias("our_price"))
    change = (F.col("latest.price") - F.col("previous.price")) * 100
    undercut = (F.col("latest.price") < F.col("our_price")) & (F.col("previous.price") >= F.col("our_price"))
    return pairs.join(ours, "product_id", "left").select(
        "product_id", "competitor", F.col("previous.price").alias("previous_price"), F.col("previous.at").alias("previous_at"),
        F.col("latest.price").alias("latest_price"), F.col("latest.at").alias("latest_at"),
        ratio_half_up(change, 2, F.col("previous.price"), 2, 2, AMOUNT).alias("change_pct"),
        "our_price", F.coalesce(undercut, F.lit(False)).alias("newly_undercut"))


def quality_trend_by_day(sales: DataFrame, quotes: DataFrame) -> DataFrame:
    """Share of rows with a data-quality problem per rule and day, against the day before it.

    Unregistered products raise an alert from one sale in a hundred on.
    """
    def of(rule: str, affected: str) -> F.Column:
        return F.struct(F.lit(rule).alias("rule"), F.col(affected).alias("affected_rows"))

    on_sales = (sales.groupBy(F.col("sale_date").alias("day"))
                .agg(F.count("*").alias("total_rows"), F.count_if(~F.col("product_registered")).alias("_unregistered"),
                     F.count_if("sold_before_creation").alias("_early"))
                .select("day", "total_rows", F.inline(F.array(of("unregistered_product_sale", "_unregistered"),
                                                              of("sale_before_product_creation", "_early")))))
    on_quotes = (quotes.groupBy(F.to_date("collected_at").alias("day"))
                 .agg(F.count("*").alias("total_rows"), F.count_if("suspect_price").alias("affected_rows"))
                 .withColumn("rule", F.lit("suspect_competitor_price")))
    by_day = Window.partitionBy("rule").orderBy("day")
    alert = F.when(F.col("rule") == "unregistered_product_sale", 100 * F.col("affected_rows") >= F.col("total_rows"))
    return (on_sales.unionByName(on_quotes).where("day is not null")
            .withColumn("rate", fraction(F.col("affected_rows"), F.col("total_rows")))
            .select("rule", "day", "total_rows", "affected_rows", "rate",
                    F.lag("rate").over(by_day).alias("previous_rate"), alert.alias("alert"))
            .orderBy("rule", "day"))


def month_close_restatement(raw_sales: DataFrame) -> DataFrame:
    """Each month's revenue as known when it closed, and what late sales and corrections made of it.

    A month closes at midnight UTC after its last day. Of each sale only its last record of every landing
    month counts: it is what was known at the close of that month and of those after it, until the
    sale landed again. So one pass over these few records gives both states.
    """
    landed = F.trunc(F.to_date("ingested_at"), "month")
    versions = dedupe_by_key(raw_sales.withColumn("landed", landed), ["sale_id", "landed"], SALE_SURVIVOR_ORDER)
    of_sale = Window.partitionBy("sale_id")
    in_time = of_sale.orderBy(F.col("landed").asc_nulls_first())
    revenue = F.coalesce(line_revenue("quantity", to_money("unit_price")), zero_money())
    states = (versions.select("landed", F.trunc(F.to_date("sold_at"), "month").alias("month"), revenue.alias("revenue"),
                              F.lead("landed").over(in_time).alias("next"), F.min("landed").over(of_sale).alias("first"))
              .withColumn("closing", F.expr("coalesce(landed <= month and (next is null or next > month), false)"))
              .withColumn("final", F.col("next").isNull())
              .withColumn("late", F.expr("final and coalesce(first > month, true)"))
              .where("month is not null and (closing or final)"))

    def total(state: str) -> F.Column:
        return F.sum(F.when(F.col(state), F.col("revenue")).otherwise(zero_money())).cast(AMOUNT)

    months = states.groupBy("month").agg(total("closing").alias("closing_revenue"), F.count_if("late").alias("late_sales"),
                                         total("late").alias("late_revenue"), total("final").alias("final_revenue"))
    moved = F.col("final_revenue") - F.col("closing_revenue")
    return months.select("month", "closing_revenue", "late_sales", "late_revenue",
                         (moved - F.col("late_revenue")).cast(AMOUNT).alias("correction_change"), "final_revenue",
                         ratio_half_up(moved * F.lit(100), 2, F.col("closing_revenue"), 2, 2, AMOUNT).alias("restated_pct"))
