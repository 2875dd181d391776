"""Worklists for purchasing, pricing and customer success, drawn from the sales history.

"Today" is always the latest sale date in the data, so a rerun over the same data gives the same lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.money import AMOUNT, fraction, ratio_half_up
from ..operators.companions import closest_companions
from ..operators.ranking import rank_global

#: Days of one forecast, and of the history that it is learned from.
FORECAST_DAYS, HISTORY_DAYS = 28, 168


def demand_forecast(sales: DataFrame) -> DataFrame:
    """Units each product will sell in the next four weeks, and what the same method said four weeks ago.

    The forecast is the mean of the last 24 weeks, or of the time since the first sale if that is shorter: single large
    orders move it little. Sales are summed by product and day before anything else.
    """
    days = (sales.where("sale_date is not null and product_id is not null").groupBy("product_id", "sale_date")
            .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units")))
    age = F.date_diff(days.agg(F.max("sale_date")).scalar(), "sale_date")

    def units(youngest: int, length: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("age").between(youngest, youngest + length - 1), F.col("units"))), F.lit(0))

    def forecast(known: str, youngest: int) -> Column:
        since_first = F.greatest(F.lit(FORECAST_DAYS), F.least(F.lit(HISTORY_DAYS), F.col("oldest") + 1 - youngest))
        return F.greatest(F.lit(0.0), F.col(known) * float(FORECAST_DAYS) / since_first)

    return (days.withColumn("age", age).groupBy("product_id")
            .agg(units(FORECAST_DAYS, FORECAST_DAYS).alias("previous_units"), units(0, FORECAST_DAYS).alias("recent_units"),
                 units(FORECAST_DAYS, HISTORY_DAYS).alias("known_then"), units(0, HISTORY_DAYS).alias("known_now"),
                 F.max("age").alias("oldest"))
            .select("product_id", "previous_units", "recent_units", forecast("known_then", FORECAST_DAYS).alias("recent_forecast"),
                    forecast("known_now", 0).alias("next_forecast")))


def lapsing_customers(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Registered customers who have been silent for longer than between any two of their purchases before.

    A customer is reduced to the days of their purchases first, so a wholesale buyer is no larger than a year of days.
    """
    bought = (sales.where("sale_date is not null").groupBy("customer_id")
              .agg(F.array_sort(F.collect_set("sale_date")).alias("days")))
    today = bought.agg(F.max(F.element_at("days", -1))).scalar()
    gaps = F.expr("transform(slice(days, 2, size(days)), (day, i) -> date_diff(day, days[i]))")
    silent = (bought.where("size(days) >= 2")
              .select("customer_id", F.element_at("days", -1).alias("last_purchase_date"), F.array_max(gaps).alias("longest_gap_days"))
              .withColumn("silent_days", F.date_diff(today, "last_purchase_date"))
              .where("silent_days > longest_gap_days"))
    return segments.join(silent, "customer_id").select(
        "customer_id", "customer_name", "state", "region", "segment", "revenue", "revenue_rank",
        "last_purchase_date", "silent_days", "longest_gap_days")


def discount_cost_by_product(sales: DataFrame, catalog: DataFrame, pricing: DataFrame) -> DataFrame:
    """What selling below the list price cost per product, and whether the product was the cheapest anyway.

    Only today's list prices are known. Sales of one product at one price are summed before they meet the catalog.
    """
    by_price = (sales.where("quantity is not null and unit_price is not null").groupBy("product_id", "unit_price")
                .agg(F.count("*").alias("sales"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")))
    given = F.col("units") * (F.col("list_price") - F.col("unit_price"))
    discounts = (by_price.join(catalog.select("product_id", "list_price"), "product_id").where("unit_price < list_price")
                 .groupBy("product_id", "list_price")
                 .agg(F.sum("sales").alias("discounted_sales"), F.sum("revenue").cast(AMOUNT).alias("discounted_revenue"),
                      F.sum(given).cast(AMOUNT).alias("discount_value")))
    full = F.col("discount_value") + F.col("discounted_revenue")
    needless = (F.col("price_position") == C.BELOW_ALL) & ~F.col("has_suspect_price")
    return (discounts.join(pricing.select("product_id", "price_position", "has_suspect_price"), "product_id", "left")
            .select("product_id", "list_price", "discounted_sales", "discounted_revenue", "discount_value",
                    ratio_half_up(F.col("discount_value") * 100, 2, full, 2, 2, AMOUNT).alias("discount_pct"),
                    "price_position", "has_suspect_price", F.coalesce(needless, F.lit(False)).alias("needless")))


def related_products(sales: DataFrame, min_shared: int = 5, most: int = 5) -> DataFrame:
    """The products most often bought by the same customers, by the share of common buyers.

    Products are numbered in the order of their ids, so that ties go to the first id. A customer is reduced to the
    set of products they bought, which is never larger than the catalog.
    """
    baskets = (sales.where("product_registered and customer_id is not null and product_id is not null")
               .select("customer_id", "product_id").distinct().checkpoint())
    bought = baskets.groupBy("product_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= min_shared)
    products = rank_global(bought, [F.col("product_id")], "no").withColumn("no", F.col("no") - 1).checkpoint()
    held = (baskets.join(products.select("product_id", "no"), "product_id")
            .groupBy("customer_id").agg(F.collect_list("no").alias("items")))
    purchases = products.agg(F.coalesce(F.sum("buyers"), F.lit(0))).first()[0]
    # two times nine digits of the quotient tell any two fractions of fewer than a billion buyers apart
    digits = F.expr("shared * 1000000000 div either"), F.expr("shared * 1000000000 % either * 1000000000 div either")
    best = Window.partitionBy("item").orderBy(*[F.desc(d) for d in ("digits", "more_digits", "shared")], "other")
    names = products.select("no", "product_id")
    return (closest_companions(held, purchases, min_shared, most)
            .withColumns({"digits": digits[0], "more_digits": digits[1]})
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= most)
            .join(names.toDF("item", "product_id"), "item").join(names.toDF("other", "related_id"), "other")
            .select("product_id", "position", "related_id", F.col("shared").alias("shared_buyers"),
                    fraction(F.col("shared"), F.col("either")).alias("overlap")))
