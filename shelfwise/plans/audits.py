"""Audit lists for the teams that fix source data: what is wrong, where, and
how much revenue it touches. Each list agrees with the scorecard figure of its
rule, so a count on the dashboard can be opened into its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.money import AMOUNT, money_sum, ratio_half_up
from ..functions.text import titled_name
from ..operators.brands import brand_citations
from ..operators.setops import side_by_side, sorted_value_list, stack_results
from ..sources import raw as R
from .marts import shared_name_products, thin_coverage

RAW_KEYS = {
    R.RAW_SALES: ["sale_id"],
    R.RAW_PRODUCTS: ["product_id"],
    R.RAW_CUSTOMERS: ["customer_id"],
    R.RAW_COMPETITOR_PRICES: ["product_id", "competitor"],
    R.RAW_STATES: ["code"],
}

MICROS_PER_HOUR = 3_600_000_000


def raw_table_profile(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """rows, distinct keys without NULL parts, rows with a NULL key part, and
    repeated rows (rows minus distinct whole rows, NULLs equal)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counts = df.agg(F.count("*").alias("rows"), F.count_distinct(*keys).alias("distinct_keys"),
                    F.count_if(any_null).cast("bigint").alias("null_keys"))
    distinct_rows = df.distinct().agg(F.count("*").alias("_distinct_rows"))
    return side_by_side([counts, distinct_rows]).select(
        F.lit(table_name).alias("table_name"), "rows", "distinct_keys", "null_keys",
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"))


def raw_layer_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    return stack_results([raw_table_profile(raw_tables[t], t, RAW_KEYS[t]) for t in R.RAW_TABLES])


def late_arrivals_by_day(raw_sales: DataFrame, settings: C.Settings = C.DEFAULT) -> DataFrame:
    """How late records land after the sale, per sale date (every record counts)."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("sold_at")
    late = delay > F.lit(settings.late_after_hours * MICROS_PER_HOUR)
    return (raw_sales.where(F.col("sold_at").isNotNull())
            .groupBy(F.to_date("sold_at").alias("sale_date"))
            .agg(F.count("*").alias("records"), F.count_if(late).cast("bigint").alias("late_records"),
                 F.count_distinct(F.when(late, F.col("sale_id"))).alias("late_sale_ids"),
                 (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"))
            .orderBy("sale_date"))


def _varies(c: str) -> F.Column:
    """More than one value across rows, NULL counted as a value.

    The extremes tell this without counting distinct values, for which Spark would copy every row once per column.
    """
    low, some_null = F.min(c), F.max(F.col(c).isNull())
    return F.coalesce((low != F.max(c)) | some_null, F.lit(False)) & low.isNotNull()


def sales_corrections_report(raw_sales: DataFrame) -> DataFrame:
    """Sale ids delivered with different content: versions, landing times and what changed.

    Versions are grouped first, so exact re-deliveries collapse in the map-side
    aggregate before the per-id shuffle."""
    content = [c for c in raw_sales.columns if c not in ("ingested_at",)]
    versions = (raw_sales.groupBy(*content)
                .agg(F.count("*").alias("_records"), F.min("ingested_at").alias("_first"),
                     F.max("ingested_at").alias("_last")))
    per_id = (versions.groupBy("sale_id")
              .agg(F.count("*").alias("versions"), F.sum("_records").cast("bigint").alias("records"),
                   F.min("_first").alias("first_ingested_at"), F.max("_last").alias("last_ingested_at"),
                   _varies("quantity").alias("quantity_changed"),
                   _varies("unit_price").alias("price_changed"),
                   _varies("channel").alias("channel_changed"),
                   _varies("customer_id").alias("customer_changed")))
    return per_id.where(F.col("versions") >= 2).orderBy("sale_id")


def unknown_customer_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales to ids missing from the register, totalled per id (aggregated before
    the anti join, so a heavy buyer is one row by then)."""
    per_id = (sales.groupBy("customer_id")
              .agg(F.count("*").alias("sale_count"), money_sum("revenue").alias("revenue"),
                   F.min("sold_at").alias("first_sold_at"), F.max("sold_at").alias("last_sold_at")))
    known = customers.select(F.col("customer_id").alias("_cid"))
    return (per_id.join(known, per_id["customer_id"] == known["_cid"], "left_anti")
            .orderBy(F.col("revenue").desc(), "customer_id"))


def unregistered_product_sales(sales: DataFrame) -> DataFrame:
    return (sales.where(~F.col("product_registered")).groupBy("product_id")
            .agg(F.count("*").alias("sale_count"), F.sum("quantity").cast("bigint").alias("units"),
                 money_sum("revenue").alias("revenue"),
                 F.min("sold_at").alias("first_sold_at"), F.max("sold_at").alias("last_sold_at"))
            .orderBy(F.col("revenue").desc(), "product_id"))


def early_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold before their registration time."""
    early = (sales.where(F.col("sold_before_creation")).groupBy("product_id")
             .agg(F.count("*").alias("early_sale_count"), money_sum("revenue").alias("early_revenue"),
                  F.min("sold_at").alias("first_sold_at")))
    created = products.select(F.col("product_id").alias("_pid"), "created_at")
    return (early.join(created, early["product_id"] == created["_pid"], "left")
            .select("product_id", "created_at", "early_sale_count", "early_revenue", "first_sold_at")
            .orderBy(F.col("early_revenue").desc(), "product_id"))


def brand_mismatch_products(products: DataFrame) -> DataFrame:
    """Flagged products with the other brands their names cite."""
    cited = (brand_citations(products).groupBy("product_id")
             .agg(sorted_value_list("cited_brand").alias("cited_brands"))
             .withColumnRenamed("product_id", "_pid"))
    flagged = products.where(F.col("brand_mismatch"))
    return (flagged.join(cited, flagged["product_id"] == cited["_pid"], "left")
            .select("product_id", "product_name", "brand", "cited_brands")
            .orderBy("product_id"))


def suspect_quotes(quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Quotes below 60% of our price, with the ratio to 4 places."""
    ours = products.select(F.col("product_id").alias("_pid"), F.col("list_price").alias("our_price"))
    flagged = quotes.where(F.col("suspect_price"))
    return (flagged.join(ours, flagged["product_id"] == ours["_pid"], "left")
            .select("product_id", "competitor", "competitor_price", "collected_at", "our_price",
                    ratio_half_up(F.col("competitor_price"), 2, F.col("our_price"), 2, 4,
                                  "decimal(10,4)").alias("price_ratio"))
            .orderBy("price_ratio", "product_id", "competitor"))


def thin_coverage_products(quotes: DataFrame, products: DataFrame,
                           settings: C.Settings = C.DEFAULT) -> DataFrame:
    """Quoted product ids (known or not) with fewer than the minimum competitors."""
    thin = thin_coverage(quotes, settings.min_competitors)
    known = products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_known"))
    return (thin.join(known, thin["product_id"] == known["_pid"], "left")
            .select("product_id", "competitor_count",
                    F.coalesce("_known", F.lit(False)).alias("registered"))
            .orderBy("competitor_count", "product_id"))


def shared_product_names(products: DataFrame) -> DataFrame:
    return shared_name_products(products).orderBy(F.col("products").desc(),
                                                  F.col("product_name").asc_nulls_last())


def titled_customer_names(customers: DataFrame) -> DataFrame:
    return (customers.where(titled_name("original_name"))
            .select("customer_id", "original_name", "customer_name")
            .orderBy("customer_id"))


def approx_distinct(c: str, lg_config_k: int = 14) -> F.Column:
    """Estimated distinct count from a mergeable HLL sketch (Apache DataSketches).

    Memory per group is bounded by 2^lg_config_k registers; small groups are
    kept as exact lists of hashed coupons, so a group of five customers is not
    mis-estimated by one register collision (relative error ~0.8% at k = 14).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("bigint")


def approx_unique_customers_by_day(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per sale date and channel, with the exact sale count."""
    return (sales.groupBy("sale_date", "channel")
            .agg(approx_distinct("customer_id", lg_config_k).alias("approx_customers"),
                 F.count("*").alias("sale_count"))
            .orderBy("sale_date", "channel"))


def approx_customer_reach_by_category(detail: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per category and channel, with exact revenue."""
    return (detail.groupBy("category", "channel")
            .agg(approx_distinct("customer_id", lg_config_k).alias("approx_customers"),
                 F.sum("revenue").cast(AMOUNT).alias("revenue"))
            .orderBy(F.col("revenue").desc(), "category", "channel"))
