"""Marts built from the cleaned tables, one per business question, plus the
wide sales table. Each mart has a published contract: declared column types
and a description of every column.

Aggregates are taken before joins (totals per product or customer, then the
lookup), so the large sales table is shuffled once per mart on its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.calendar import calendar_attributes, weekday_of_date
from ..functions.labels import price_position, revenue_segment
from ..functions.money import AMOUNT, PRICE, line_revenue, mean_half_up, money_sum, ratio_half_up, zero_money
from ..functions.text import titled_name
from ..operators.lookup import is_broadcast, join_many_to_one
from ..operators.ranking import rank_global, rank_within
from ..operators.setops import side_by_side
from ..sources.lake import Column as Col
from ..sources.lake import in_ranges

# ---------------------------------------------------------------- contracts

SALES_BY_TIME = {
    "sale_date": Col("date", "Calendar date of the sale (UTC)"),
    "hour": Col("int", "Hour of day of the sale, 0-23 (UTC)"),
    "channel": Col("string", "Sales channel code: online or store"),
    "weekday": Col("string", "Weekday name of the sale date"),
    "weekday_num": Col("int", "Weekday number, 1 = Sunday ... 7 = Saturday"),
    "sale_count": Col("bigint", "Number of sales in the slot"),
    "units": Col("bigint", "Units sold in the slot"),
    "revenue": Col(AMOUNT, "Gross revenue of the slot"),
    "unique_customers": Col("bigint", "Distinct customers buying in the slot"),
}

SALES_BY_PRODUCT = {
    "product_id": Col("string", "Product id as sold, registered or not"),
    "product_name": Col("string", "Catalog name, or 'Unregistered product'"),
    "category": Col("string", "Catalog category, or 'Unregistered'"),
    "brand": Col("string", "Catalog brand, or 'Unregistered'"),
    "price_band": Col("string", "PREMIUM, MID or BASIC, or 'Unregistered'"),
    "product_registered": Col("boolean", "Whether the product id exists in the catalog"),
    "sale_count": Col("bigint", "Number of sales of the product"),
    "units": Col("bigint", "Units sold"),
    "revenue": Col(AMOUNT, "Gross revenue of the product"),
    "avg_ticket": Col(AMOUNT, "Mean revenue per sale, half up to 2 places"),
    "revenue_rank": Col("int", "Rank by revenue over all products, 1 = highest, ties by id"),
    "category_rank": Col("int", "Rank by revenue inside the category, 1 = highest, ties by id"),
}

CUSTOMER_SEGMENTS = {
    "customer_id": Col("string", "Registered customer id"),
    "customer_name": Col("string", "Display name without title"),
    "state": Col("string", "State code"),
    "state_name": Col("string", "State name"),
    "region": Col("string", "Region name"),
    "purchase_count": Col("bigint", "Number of purchases, 0 for non-buyers"),
    "revenue": Col(AMOUNT, "Gross revenue of the customer, 0 for non-buyers"),
    "avg_ticket": Col(AMOUNT, "Mean revenue per purchase, half up; NULL for non-buyers"),
    "first_purchase": Col("timestamp", "Time of the first purchase"),
    "last_purchase": Col("timestamp", "Time of the latest purchase"),
    "segment": Col("string", "VIP from 22000, TOP_TIER from 17000, else REGULAR"),
    "revenue_rank": Col("int", "Rank by revenue over all customers, 1 = highest, ties by id"),
}

SALES_DETAIL = {
    "sale_id": Col("string", "Sale id"),
    "sold_at": Col("timestamp", "Time of the sale (UTC)"),
    "sale_date": Col("date", "Calendar date of the sale (UTC)"),
    "hour": Col("int", "Hour of day of the sale, 0-23 (UTC)"),
    "weekday_num": Col("int", "Weekday number, 1 = Sunday ... 7 = Saturday"),
    "weekday": Col("string", "Weekday name"),
    "customer_id": Col("string", "Buyer id"),
    "product_id": Col("string", "Product id"),
    "channel": Col("string", "Sales channel code: online or store"),
    "quantity": Col("bigint", "Units sold"),
    "unit_price": Col(PRICE, "Price per unit charged"),
    "revenue": Col(AMOUNT, "Quantity times unit price"),
    "product_registered": Col("boolean", "Whether the product id exists in the catalog"),
    "sold_before_creation": Col("boolean", "Sold before the product was registered"),
    "product_name": Col("string", "Catalog name, or 'Unregistered product'"),
    "category": Col("string", "Catalog category, or 'Unregistered'"),
    "brand": Col("string", "Catalog brand, or 'Unregistered'"),
    "price_band": Col("string", "PREMIUM, MID or BASIC, or 'Unregistered'"),
    "customer_name": Col("string", "Buyer's display name; NULL for an unknown customer"),
    "state": Col("string", "Buyer's state code; NULL for an unknown customer"),
    "region": Col("string", "Buyer's region; NULL for an unknown customer"),
    "segment": Col("string", "Buyer's revenue segment; NULL for an unknown customer"),
}

PRICE_COMPETITIVENESS = {
    "product_id": Col("string", "Catalog product id with at least one quote"),
    "product_name": Col("string", "Catalog name"),
    "category": Col("string", "Catalog category"),
    "brand": Col("string", "Catalog brand"),
    "our_price": Col(PRICE, "Our list price"),
    "competitor_avg": Col(PRICE, "Mean competitor price, half up to 2 places"),
    "competitor_min": Col(PRICE, "Lowest competitor price"),
    "competitor_max": Col(PRICE, "Highest competitor price"),
    "competitor_count": Col("bigint", "Distinct competitors quoting the product"),
    "gap_vs_avg_pct": Col(PRICE, "Our price against the mean, in percent"),
    "gap_vs_min_pct": Col(PRICE, "Our price against the lowest quote, in percent"),
    "price_position": Col("string", "ABOVE_ALL, ABOVE_AVG, AT_AVG, BELOW_AVG or BELOW_ALL"),
    "has_suspect_price": Col("boolean", "Some quote is below 60% of our price"),
    "revenue": Col(AMOUNT, "Gross revenue of the product, 0 if unsold"),
    "units": Col("bigint", "Units sold, 0 if unsold"),
}

QUALITY_SCORECARD = {
    "rule": Col("string", "Data-quality rule"),
    "table_name": Col("string", "Cleaned table the rule inspects"),
    "severity": Col("string", "ALERT, INFO or FIXED"),
    "affected_rows": Col("bigint", "Rows the rule flags"),
    "affected_revenue": Col(AMOUNT, "Sales revenue of the flagged sales; NULL when not applicable"),
}

CONTRACTS = {
    "sales_by_time": SALES_BY_TIME,
    "sales_by_product": SALES_BY_PRODUCT,
    "customer_segments": CUSTOMER_SEGMENTS,
    "sales_detail": SALES_DETAIL,
    "price_competitiveness": PRICE_COMPETITIVENESS,
    "quality_scorecard": QUALITY_SCORECARD,
}

TABLE_COMMENTS = {
    "sales_by_time": "Sales totals and distinct customers per date, hour and channel",
    "sales_by_product": "Sales totals and revenue ranks per sold product id",
    "customer_segments": "Purchase profile, revenue segment and rank per registered customer",
    "sales_detail": "Every cleaned sale with product and customer attributes, laid out by date",
    "price_competitiveness": "Market statistics and price position per quoted catalog product",
    "quality_scorecard": "Seven data-quality rules with affected rows and revenue",
}


def _project(df: DataFrame, contract: dict) -> DataFrame:
    return df.select(*[F.col(n).cast(spec.type).alias(n) for n, spec in contract.items()])


# ---------------------------------------------------------------- marts

def sales_by_time(sales: DataFrame) -> DataFrame:
    """Totals and exact distinct customers per (sale_date, hour, channel) with sales.

    The customers are counted apart from the totals: counted along with them, each customer of a slot would
    carry all its totals through the shuffle.
    """
    slot = ["sale_date", "hour", "channel"]
    totals = sales.groupBy(*slot).agg(F.count("*").alias("sale_count"), F.sum("quantity").alias("units"),
                                      money_sum("revenue").alias("revenue"))
    buyers = (sales.select(*slot, "customer_id").distinct()
              .groupBy(*slot).agg(F.count("customer_id").alias("unique_customers")))
    # each figure stands in one of the two rows of a slot
    slots = (totals.unionByName(buyers, allowMissingColumns=True).groupBy(*slot)
             .agg(*[F.max(c).alias(c) for c in ("sale_count", "units", "revenue", "unique_customers")]))
    num, name = weekday_of_date(F.col("sale_date"))
    return _project(slots.withColumn("weekday_num", num).withColumn("weekday", name), SALES_BY_TIME)


def product_totals(sales: DataFrame) -> DataFrame:
    """Sale count, units, exact revenue sum and registration flag per product id."""
    return (sales.groupBy("product_id")
            .agg(F.count("*").alias("sale_count"), F.sum("quantity").alias("units"),
                 F.sum("revenue").alias("_revenue"),
                 F.bool_or("product_registered").alias("product_registered")))


def with_product_labels(df: DataFrame) -> DataFrame:
    """Missing product attributes (unknown product or NULL value) become labels."""
    return (df
            .withColumn("product_name", F.coalesce("product_name", F.lit(C.UNREGISTERED_PRODUCT_NAME)))
            .withColumn("category", F.coalesce("category", F.lit(C.UNREGISTERED)))
            .withColumn("brand", F.coalesce("brand", F.lit(C.UNREGISTERED)))
            .withColumn("price_band", F.coalesce("price_band", F.lit(C.UNREGISTERED))))


def sales_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row per sold product id (registered or not) with totals and two ranks."""
    return ranked_product_sales(product_totals(sales), products)


def product_performance(totals: DataFrame, products: DataFrame) -> DataFrame:
    """The totals of each sold product (see :func:`product_totals`) with its labels and mean ticket, not ranked."""
    attrs = products.select(F.col("product_id").alias("_pid"), "product_name", "category",
                            "brand", "price_band")
    joined = totals.join(attrs, totals["product_id"] == attrs["_pid"], "left").drop("_pid")
    return (with_product_labels(joined)
            .withColumn("revenue", F.col("_revenue").cast(AMOUNT))
            .withColumn("avg_ticket", mean_half_up(F.col("_revenue"), F.col("sale_count")))
            .drop("_revenue"))


def ranked_product_sales(totals: DataFrame, products: DataFrame) -> DataFrame:
    """The product sales mart from the totals of each sold product."""
    order = [F.col("revenue").desc(), F.col("product_id").asc_nulls_last()]
    ranked = rank_global(product_performance(totals, products), order, "revenue_rank")
    ranked = rank_within(ranked, ["category"], order, "category_rank")
    return _project(ranked, SALES_BY_PRODUCT)


def purchase_profile(sales: DataFrame) -> DataFrame:
    """Per customer id: purchases, exact revenue, first and last purchase."""
    return (sales.groupBy("customer_id")
            .agg(F.count("*").alias("purchase_count"), F.sum("revenue").alias("_revenue"),
                 F.min("sold_at").alias("first_purchase"), F.max("sold_at").alias("last_purchase")))


def customer_profiles(customers: DataFrame, sales: DataFrame,
                      settings: C.Settings = C.DEFAULT) -> DataFrame:
    """One row per registered customer, non-buyers included, with purchase
    profile and segment (everything of the customer mart but the rank)."""
    profile = purchase_profile(sales).withColumnRenamed("customer_id", "_cid")
    base = customers.select("customer_id", "customer_name", "state", "state_name", "region")
    joined = base.join(profile, base["customer_id"] == profile["_cid"], "left")
    return (joined
            .withColumn("purchase_count", F.coalesce("purchase_count", F.lit(0).cast("bigint")))
            .withColumn("revenue", F.coalesce(F.col("_revenue").cast(AMOUNT), zero_money()))
            .withColumn("avg_ticket", mean_half_up(F.col("_revenue"), F.col("purchase_count")))
            .withColumn("segment", revenue_segment("revenue", settings))
            .drop("_cid", "_revenue"))


def customer_segments(customers: DataFrame, sales: DataFrame,
                      settings: C.Settings = C.DEFAULT) -> DataFrame:
    """One row per registered customer, non-buyers included, with segment and rank."""
    ranked = rank_global(customer_profiles(customers, sales, settings),
                         [F.col("revenue").desc(), F.col("customer_id").asc_nulls_last()],
                         "revenue_rank")
    return _project(ranked, CUSTOMER_SEGMENTS)


def sales_detail(sales: DataFrame, products: DataFrame, segments: DataFrame) -> DataFrame:
    """Every cleaned sale with product attributes and the buyer's segment.

    Both lookups are row-preserving left joins on unique keys; adaptive
    execution picks broadcast or sort-merge from the measured sizes and splits
    a hot product's or customer's sales over several tasks.
    """
    joined = join_many_to_one(_with_buyers(sales, segments), _product_attributes(products), "product_id", "_pid")
    return _project(with_product_labels(joined), SALES_DETAIL)


def _product_attributes(products: DataFrame) -> DataFrame:
    return products.select(F.col("product_id").alias("_pid"), "product_name", "category", "brand", "price_band")


def _with_buyers(sales: DataFrame, segments: DataFrame) -> DataFrame:
    buyers = segments.select(F.col("customer_id").alias("_cid"), "customer_name", "state", "region", "segment")
    return join_many_to_one(sales, buyers, "customer_id", "_cid").drop("_cid")


def laid_out_by_date(detail: DataFrame, partitions: int | None = None, products: DataFrame | None = None) -> DataFrame:
    """The wide sales table in ranges of the sale date, sorted inside each file.

    This shuffles the widest rows there are, so the calendar columns and the revenue stay behind and are
    worked out again afterwards. So do the product attributes if ``products`` (see :func:`_product_attributes`)
    are given: they must be few enough to be sent to every task, which leaves the rows where they are.
    """
    keys = [F.to_date("sold_at"), F.col("sale_id")]
    narrow = detail.drop("sale_date", "hour", "weekday_num", "weekday", "revenue")
    rows = in_ranges(narrow, keys, partitions).withColumn("revenue", line_revenue("quantity", "unit_price"))
    if products is not None:
        rows = with_product_labels(join_many_to_one(rows, F.broadcast(products), "product_id", "_pid"))
    # sorted last, as Spark drops an order that a join follows
    return _project(calendar_attributes(rows.sortWithinPartitions(*keys), "sold_at"), SALES_DETAIL)


def sales_detail_by_date(sales: DataFrame, products: DataFrame, segments: DataFrame,
                         partitions: int | None = None) -> DataFrame:
    """:func:`sales_detail` as :func:`laid_out_by_date`, the products looked up after the layout if Spark would
    send them to every task anyway, else before it."""
    attributes = _product_attributes(products)
    if is_broadcast(attributes):
        return laid_out_by_date(_with_buyers(sales, segments), partitions, attributes)
    return laid_out_by_date(sales_detail(sales, products, segments), partitions)


def competitor_stats(quotes: DataFrame) -> DataFrame:
    """Per quoted product id: rounded mean, min, max, distinct competitors, any suspect."""
    stats = (quotes.groupBy("product_id")
             .agg(F.sum("competitor_price").alias("_sum"), F.count("competitor_price").alias("_n"),
                  F.min("competitor_price").alias("competitor_min"),
                  F.max("competitor_price").alias("competitor_max"),
                  F.count_distinct("competitor").alias("competitor_count"),
                  F.bool_or("suspect_price").alias("has_suspect_price")))
    return (stats.withColumn("competitor_avg", mean_half_up(F.col("_sum"), F.col("_n"), 2, PRICE))
            .drop("_sum", "_n"))


def gap_pct(ours: F.Column, base: F.Column) -> F.Column:
    """(ours - base) / base x 100, half up to 2 places; NULL when base is 0."""
    return ratio_half_up((ours - base) * F.lit(100), 2, base, 2, 2, PRICE)


def product_sales(sales: DataFrame) -> DataFrame:
    """(product_id, revenue, units) per sold product id, from the cleaned sales."""
    return (sales.groupBy("product_id")
            .agg(F.sum("revenue").cast(AMOUNT).alias("revenue"), F.sum("quantity").alias("units")))


def price_competitiveness(products: DataFrame, quotes: DataFrame, sold: DataFrame) -> DataFrame:
    """One row per catalog product with at least one quote; quotes of unknown
    products drop out with the inner join.

    ``sold`` holds (product_id, revenue, units) per sold product: the product
    sales mart when it is already published, else :func:`product_sales`, so
    the sales table is not aggregated again.
    """
    stats = competitor_stats(quotes).withColumnRenamed("product_id", "_qid")
    base = products.select("product_id", "product_name", "category", "brand",
                           F.col("list_price").alias("our_price"))
    monitored = base.join(stats, base["product_id"] == stats["_qid"], "inner").drop("_qid")
    totals = sold.select(F.col("product_id").alias("_sid"), F.col("revenue").alias("_revenue"),
                         F.col("units").alias("_units"))
    joined = monitored.join(totals, monitored["product_id"] == totals["_sid"], "left")
    shaped = (joined
              .withColumn("gap_vs_avg_pct", gap_pct(F.col("our_price"), F.col("competitor_avg")))
              .withColumn("gap_vs_min_pct", gap_pct(F.col("our_price"), F.col("competitor_min")))
              .withColumn("price_position", price_position("our_price", "competitor_min",
                                                           "competitor_avg", "competitor_max"))
              .withColumn("revenue", F.coalesce(F.col("_revenue").cast(AMOUNT), zero_money()))
              .withColumn("units", F.coalesce("_units", F.lit(0).cast("bigint"))))
    return _project(shaped, PRICE_COMPETITIVENESS)


def shared_name_products(products: DataFrame) -> DataFrame:
    """(product_name, products) for names held by at least two products; NULL is one name."""
    return (products.groupBy("product_name").agg(F.count("*").alias("products"))
            .where(F.col("products") > 1))


def thin_coverage(quotes: DataFrame, minimum: int) -> DataFrame:
    """(product_id, competitor_count) for quoted ids with fewer than ``minimum`` competitors."""
    return (quotes.groupBy("product_id").agg(F.count_distinct("competitor").alias("competitor_count"))
            .where(F.col("competitor_count") < minimum))


def quality_scorecard(sales: DataFrame, products: DataFrame, customers: DataFrame,
                      quotes: DataFrame, settings: C.Settings = C.DEFAULT) -> DataFrame:
    """Always seven rows: one per data-quality rule with affected rows and revenue.
    Each table is read by one aggregate."""
    unregistered = ~F.col("product_registered")
    early = F.col("sold_before_creation")

    def rule(name: str, table: str, severity: str, rows: str, revenue: str | None = None) -> F.Column:
        rev = F.col(revenue) if revenue else F.lit(None)
        return F.struct(F.lit(name).alias("rule"), F.lit(table).alias("table_name"),
                        F.lit(severity).alias("severity"), F.col(rows).cast("bigint").alias("affected_rows"),
                        rev.cast(AMOUNT).alias("affected_revenue"))

    on_sales = sales.agg(
        F.count_if(unregistered).alias("_unreg"), F.sum(F.when(unregistered, F.col("revenue"))).alias("_unreg_rev"),
        F.count_if(early).alias("_early"), F.sum(F.when(early, F.col("revenue"))).alias("_early_rev"))
    on_quotes = quotes.agg(F.count_if(F.col("suspect_price")).alias("_suspect"))
    on_products = products.agg(F.count_if(F.col("brand_mismatch")).alias("_mismatch"))
    shared = shared_name_products(products).agg(F.coalesce(F.sum("products"), F.lit(0)).alias("_shared"))
    thin = thin_coverage(quotes, settings.min_competitors).agg(F.count("*").alias("_thin"))
    titled = customers.agg(F.count_if(titled_name("original_name")).alias("_titled"))
    counts = side_by_side([on_sales, on_quotes, on_products, shared, thin, titled])
    rows = F.array(
        rule("unregistered_product_sale", "sales", C.ALERT, "_unreg", "_unreg_rev"),
        rule("sale_before_product_creation", "sales", C.ALERT, "_early", "_early_rev"),
        rule("suspect_competitor_price", "competitor_prices", C.ALERT, "_suspect"),
        rule("brand_mismatch", "products", C.ALERT, "_mismatch"),
        rule("shared_product_name", "products", C.INFO, "_shared"),
        rule("thin_competitor_coverage", "competitor_prices", C.INFO, "_thin"),
        rule("titled_customer_name", "customers", C.FIXED, "_titled"),
    )
    return _project(counts.select(F.inline(rows)), QUALITY_SCORECARD)
