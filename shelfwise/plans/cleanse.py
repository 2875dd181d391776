"""Cleaned tables built from the raw layer.

Each cleaning job removes only repeated keys, keeping a deterministic survivor.
Every other defect is kept and, where the business needs it, flagged in a
boolean column. Each job ships its expectations: fail rules that stop the
publish and warn rules that are only counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.calendar import calendar_attributes
from ..functions.labels import price_band
from ..functions.money import line_revenue, to_money
from ..functions.text import clean_person_name, normalize_code, trim_spaces
from ..operators.brands import flag_brand_mismatch
from ..operators.dedupe import asc, dedupe_by_key, desc
from ..operators.expectations import FAIL, WARN, Rule
from ..sources.raw import flatten

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand", "list_price",
                   "price_band", "created_at", "brand_mismatch"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "original_name", "state", "state_name",
                    "region", "country", "registered_at"]
QUOTE_COLUMNS = ["product_id", "competitor", "competitor_price", "collected_at", "suspect_price"]
SALE_COLUMNS = ["sale_id", "sold_at", "sale_date", "hour", "weekday_num", "weekday",
                "customer_id", "product_id", "channel", "quantity", "unit_price", "revenue",
                "product_registered", "sold_before_creation"]

COLLECTED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


# ---------------------------------------------------------------- products

def catalog_base(raw_products: DataFrame, settings: C.Settings = C.DEFAULT) -> DataFrame:
    """One row per product id with the trimmed name, money price and band."""
    kept = dedupe_by_key(raw_products, ["product_id"], [
        asc("product_name"), asc("category"), asc("brand"), asc("list_price"), asc("created_at")])
    return (kept
            .withColumn("product_name", trim_spaces("product_name"))
            .withColumn("list_price", to_money("list_price"))
            .withColumn("price_band", price_band("list_price", settings)))


def clean_products(raw_products: DataFrame, settings: C.Settings = C.DEFAULT) -> DataFrame:
    """The cleaned catalog: one row per product id, with the brand-mismatch flag."""
    return flag_brand_mismatch(catalog_base(raw_products, settings)).select(*PRODUCT_COLUMNS)


def product_rules() -> list[Rule]:
    return [
        Rule("product_id_not_null", F.col("product_id").isNotNull(), FAIL),
        Rule("list_price_positive", F.col("list_price") > 0, FAIL),
        Rule("brand_consistent", ~F.col("brand_mismatch"), WARN),
    ]


# ---------------------------------------------------------------- customers

def flat_states(raw_states: DataFrame) -> DataFrame:
    """The nested state lookup with ``region`` flattened to region_code, region_name."""
    return flatten(raw_states)


def clean_customers(raw_customers: DataFrame, states: DataFrame) -> DataFrame:
    """The cleaned register: one row per customer id, display name, state and region.

    ``states`` is the flattened lookup (code, name, region_name), a fixed list
    of the country's states, so it is broadcast.
    """
    kept = dedupe_by_key(raw_customers, ["customer_id"], [
        asc("customer_name"), asc("state"), asc("country"), asc("registered_at")])
    states = states.select(
        F.col("code").alias("_code"), F.col("name").alias("state_name"),
        F.col("region_name").alias("region")).dropDuplicates(["_code"])
    cleaned = (kept
               .withColumn("original_name", F.col("customer_name"))
               .withColumn("customer_name", clean_person_name("customer_name"))
               .withColumn("state", normalize_code("state")))
    return (cleaned.join(F.broadcast(states), cleaned["state"] == states["_code"], "left")
            .select(*CUSTOMER_COLUMNS))


def customer_rules() -> list[Rule]:
    return [
        Rule("customer_id_not_null", F.col("customer_id").isNotNull(), FAIL),
        Rule("region_not_null", F.col("region").isNotNull(), FAIL),
    ]


# ---------------------------------------------------------------- competitor quotes

def parse_collected_at(text: F.Column) -> F.Column:
    """Quote time from text ('yyyy-MM-dd HH:mm:ss', 'T' allowed for the space,
    optional fraction), in UTC. NULL stays NULL; text that does not parse
    fails the job, whatever the session's ANSI setting."""
    spaced = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})T", "$1 ")
    micros = F.regexp_replace(spaced, r"(\.\d{6})\d+$", "$1")  # a timestamp holds no finer digits
    parsed = F.try_to_timestamp(micros, F.lit(COLLECTED_AT_FORMAT))
    failure = F.raise_error(F.concat(F.lit("unparsable collection time: "), text))
    return F.when(text.isNotNull() & parsed.isNull(), failure).otherwise(parsed)


def clean_competitor_prices(raw_quotes: DataFrame, catalog: DataFrame,
                            settings: C.Settings = C.DEFAULT) -> DataFrame:
    """One row per (product, competitor): the latest quote, money price, suspect flag.

    ``catalog`` is the cleaned catalog (only product_id and list_price are read).
    A quote is suspect when strictly below ``suspect_ratio`` of our price,
    compared exactly in decimals; quotes of unknown products are never suspect.
    """
    parsed = raw_quotes.withColumn("collected_at", parse_collected_at(F.col("collected_at")))
    kept = dedupe_by_key(parsed, ["product_id", "competitor"], [
        desc("collected_at"), asc("competitor_price")])
    prices = catalog.select(F.col("product_id").alias("_pid"), F.col("list_price").alias("_our"))
    quotes = kept.withColumn("competitor_price", to_money("competitor_price"))
    joined = quotes.join(prices, quotes["product_id"] == prices["_pid"], "left")
    limit = F.col("_our") * F.lit(settings.suspect_ratio)
    return (joined
            .withColumn("suspect_price", F.coalesce(F.col("competitor_price") < limit, F.lit(False)))
            .select(*QUOTE_COLUMNS))


def quote_rules() -> list[Rule]:
    return [
        Rule("product_id_not_null", F.col("product_id").isNotNull(), FAIL),
        Rule("competitor_price_positive", F.col("competitor_price") > 0, FAIL),
        Rule("price_plausible", ~F.col("suspect_price"), WARN),
    ]


# ---------------------------------------------------------------- sales

SALE_SURVIVOR_ORDER = [desc("ingested_at"), asc("sold_at"), asc("customer_id"), asc("product_id"),
                       asc("channel"), asc("quantity"), asc("unit_price")]


def shape_sales(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Money, revenue, calendar columns and the two catalog flags for sale records
    (no deduplication); ``catalog`` supplies product_id and created_at."""
    known = catalog.select(F.col("product_id").alias("_pid"), F.col("created_at").alias("_created"),
                           F.lit(True).alias("_known"))
    # joined first, so that a shuffle for the join carries no column that can be worked out afterwards
    joined = records.join(known, records["product_id"] == known["_pid"], "left")
    priced = (joined
              .withColumn("unit_price", to_money("unit_price"))
              .withColumn("revenue", line_revenue("quantity", "unit_price")))
    return (calendar_attributes(priced, "sold_at")
            .withColumn("product_registered", F.coalesce(F.col("_known"), F.lit(False)))
            .withColumn("sold_before_creation",
                        F.coalesce(F.col("sold_at") < F.col("_created"), F.lit(False))))


def clean_sales(raw_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per sale id: the latest landed version, priced, dated and flagged.

    Nothing but repeated ids is removed; sales of unknown products and sales
    before the product's creation stay, flagged.
    """
    kept = dedupe_by_key(raw_sales, ["sale_id"], SALE_SURVIVOR_ORDER)
    return shape_sales(kept, catalog).select(*SALE_COLUMNS)


def sale_rules() -> list[Rule]:
    not_null = [Rule(f"{c}_not_null", F.col(c).isNotNull(), FAIL)
                for c in ("sale_id", "sold_at", "customer_id", "product_id", "quantity", "unit_price")]
    return not_null + [
        Rule("quantity_positive", F.col("quantity") > 0, FAIL),
        Rule("unit_price_positive", F.col("unit_price") > 0, FAIL),
        Rule("channel_valid", F.col("channel").isin(list(C.CHANNELS)), FAIL),
        Rule("product_registered", F.col("product_registered"), WARN),
        Rule("sold_after_creation", ~F.col("sold_before_creation"), WARN),
    ]


RULES = {
    "sales": sale_rules,
    "products": product_rules,
    "customers": customer_rules,
    "competitor_prices": quote_rules,
}
