"""Data-quality reports and the production table checks.

Checks are grouped per table and evaluated as one-row aggregates that are
stacked into a single report, so the whole suite is one Spark job instead of
one query per check. Every check yields a problem count; 0 or NULL passes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.money import AMOUNT
from ..operators.expectations import expectation_rows
from ..operators.setops import side_by_side, stack_results
from . import cleanse
from .marts import CONTRACTS

CLEANED_TABLES = ("sales", "products", "customers", "competitor_prices")
MART_TABLES = ("sales_by_time", "sales_by_product", "customer_segments", "sales_detail",
               "price_competitiveness", "quality_scorecard")

# Declared keys of the cleaned tables and marts.
KEYS = {
    "sales": ["sale_id"],
    "products": ["product_id"],
    "customers": ["customer_id"],
    "competitor_prices": ["product_id", "competitor"],
    "customer_segments": ["customer_id"],
    "sales_detail": ["sale_id"],
    "price_competitiveness": ["product_id"],
    "quality_scorecard": ["rule"],
}


class QualityCheckError(RuntimeError):
    """One or more table checks found problems; the report is attached."""

    def __init__(self, report: list[tuple[str, int | None, str]]):
        self.report = report
        failing = [name for name, _, status in report if status == "FAIL"]
        lines = "\n".join(f"  {name}: {problems} ({status})" for name, problems, status in report)
        super().__init__(f"failing checks: {', '.join(failing)}\n{lines}")


def expectation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of each named row expectation on the cleaned tables."""
    return stack_results([expectation_rows(tables[t], t, cleanse.RULES[t]()) for t in CLEANED_TABLES])


def key_problems(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row, ``problems``: for one key, rows minus distinct non-null values;
    for a composite key, the number of key combinations on more than one row."""
    if len(keys) == 1:
        return df.agg((F.count("*") - F.count_distinct(keys[0])).cast("bigint").alias("problems"))
    groups = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    return groups.agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("problems"))


def key_uniqueness_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return stack_results([
        key_problems(tables[t], keys).select(F.lit(t).alias("table_name"),
                                             F.lit(", ".join(keys)).alias("key_columns"),
                                             "problems")
        for t, keys in KEYS.items()
    ])


def revenue_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue of each mart that must carry all sales revenue, against the sales."""
    sales = tables["sales"]
    totals = side_by_side([
        sales.agg(F.sum("revenue").cast(AMOUNT).alias("all_sales"),
                  F.sum(F.when(~F.col("product_registered"), F.col("revenue"))).cast(AMOUNT)
                  .alias("unregistered_sales")),
        *[tables[m].agg(F.sum("revenue").cast(AMOUNT).alias(m))
          for m in ("sales_by_time", "sales_by_product", "customer_segments", "sales_detail")],
        tables["quality_scorecard"].agg(
            F.max(F.when(F.col("rule") == "unregistered_product_sale", F.col("affected_revenue")))
            .cast(AMOUNT).alias("scorecard_unregistered")),
    ])
    pairs = [(m, m, "all_sales")
             for m in ("sales_by_time", "sales_by_product", "customer_segments", "sales_detail")]
    pairs.append(("quality_scorecard_unregistered", "scorecard_unregistered", "unregistered_sales"))
    rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(mart).alias("mart_revenue"),
                              F.col(ref).alias("sales_revenue")) for name, mart, ref in pairs])
    return (totals.select(F.inline(rows))
            .select("table_name", "mart_revenue", "sales_revenue",
                    (F.col("mart_revenue") - F.col("sales_revenue")).cast(AMOUNT).alias("difference"),
                    F.col("mart_revenue").eqNullSafe(F.col("sales_revenue")).alias("matches")))


def comments_from_schema(marts: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, comment) from the column metadata of DataFrames."""
    spark = next(iter(marts.values())).sparkSession
    rows = [(name, f.name, f.metadata.get("comment")) for name, df in marts.items()
            for f in df.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


def undocumented_columns(comments: DataFrame) -> DataFrame:
    """Columns whose comment is absent, empty or only white space."""
    blank = F.col("comment").isNull() | (F.regexp_replace("comment", r"\s", "") == "")
    return comments.where(blank).select("table_name", "column_name")


def check_report(tables: Mapping[str, DataFrame], comments: DataFrame,
                 settings: C.Settings = C.DEFAULT) -> DataFrame:
    """The 22 table checks as (check_name, problems, status).

    Every table is read by one aggregate for all of its figures but the number of
    distinct keys: counted along with them, each key would carry all other figures
    through the shuffle. The one-row results are combined and unfolded into one row
    per check, so the suite is one Spark job.
    """
    sales, products = tables["sales"], tables["products"]
    segments, detail = tables["customer_segments"], tables["sales_detail"]
    unregistered = ~F.col("product_registered")

    def rows_of(t: str) -> F.Column:
        return F.count("*").alias(f"{t}_rows")

    def keys_of(t: str) -> DataFrame:
        key = KEYS[t][0]
        return tables[t].select(key).distinct().agg(F.count(key).alias(f"{t}_keys"))

    with_one_key = ("sales", "products", "customers", "customer_segments", "sales_detail",
                    "price_competitiveness", "quality_scorecard")
    figures = [
        sales.agg(rows_of("sales"),
                  F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date"),
                  F.count_if(~F.col("revenue").eqNullSafe(
                      (F.col("quantity") * F.col("unit_price")).cast(AMOUNT))).alias("formula"),
                  F.avg(unregistered.cast("double")).alias("unregistered_rate"),
                  F.sum("revenue").cast(AMOUNT).alias("sales_revenue"),
                  F.sum(F.when(unregistered, F.col("revenue"))).cast(AMOUNT).alias("flagged_revenue")),
        products.agg(rows_of("products"),
                     F.avg(F.col("brand_mismatch").cast("double")).alias("mismatch_rate")),
        tables["customers"].agg(rows_of("customers")),
        segments.agg(rows_of("customer_segments"),
                     F.sum("revenue").cast(AMOUNT).alias("customer_segments_revenue"),
                     F.count_if(F.col("segment").isNull() | ~F.col("segment").isin(list(C.SEGMENT_ORDER)))
                     .alias("bad_segments"),
                     F.count_if((F.col("segment") == C.VIP) & (F.col("revenue") < F.lit(settings.vip)))
                     .alias("vip_below")),
        detail.agg(rows_of("sales_detail"),
                   F.sum("revenue").cast(AMOUNT).alias("sales_detail_revenue"),
                   F.count_if(F.col("segment").isNull() | F.col("region").isNull()).alias("detail_nulls")),
        tables["price_competitiveness"].agg(rows_of("price_competitiveness")),
        tables["quality_scorecard"].agg(
            rows_of("quality_scorecard"),
            F.max(F.when(F.col("rule") == "unregistered_product_sale", F.col("affected_revenue")))
            .cast(AMOUNT).alias("card_revenue")),
        key_problems(tables["competitor_prices"], KEYS["competitor_prices"])
        .withColumnRenamed("problems", "quote_key_problems"),
        tables["sales_by_time"].agg(F.sum("revenue").cast(AMOUNT).alias("sales_by_time_revenue")),
        tables["sales_by_product"].agg(F.sum("revenue").cast(AMOUNT).alias("sales_by_product_revenue")),
        undocumented_columns(comments).agg(F.count("*").alias("undocumented")),
        *[keys_of(t) for t in with_one_key],
    ]
    combined = side_by_side(figures)

    def flag(ok: F.Column) -> F.Column:
        return F.when(ok, 0).otherwise(1)

    def same(a: str, b: str) -> F.Column:
        return flag(F.col(a).eqNullSafe(F.col(b)))

    def ceiling(rate: str, limit: float) -> F.Column:
        return F.when(F.col(rate) >= limit, 1).when(F.col(rate).isNotNull(), 0)

    checks: list[tuple[str, F.Column]] = [
        ("period", flag((F.col("min_date") == F.lit(settings.period_start))
                        & (F.col("max_date") == F.lit(settings.period_end)))),
    ]
    for t in with_one_key:
        checks.append((f"unique_{t}", F.col(f"{t}_rows") - F.col(f"{t}_keys")))
    checks += [
        ("unique_competitor_prices", F.col("quote_key_problems")),
        ("revenue_formula", F.col("formula")),
        ("unregistered_rate", ceiling("unregistered_rate", settings.unregistered_rate_ceiling)),
        ("brand_mismatch_rate", ceiling("mismatch_rate", settings.brand_mismatch_rate_ceiling)),
    ]
    for m in ("sales_by_time", "sales_by_product", "customer_segments", "sales_detail"):
        checks.append((f"revenue_{m}", same(f"{m}_revenue", "sales_revenue")))
    checks += [
        ("segment_values", F.col("bad_segments")),
        ("vip_threshold", F.col("vip_below")),
        ("detail_row_count", F.abs(F.col("sales_detail_rows") - F.col("sales_rows"))),
        ("detail_not_null", F.col("detail_nulls")),
        ("scorecard_revenue", same("card_revenue", "flagged_revenue")),
        ("documented_columns", F.col("undocumented")),
    ]
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), value.cast("bigint").alias("problems"))
                     for name, value in checks])
    return (combined.select(F.inline(rows))
            .select("check_name", "problems",
                    F.when(F.coalesce(F.col("problems"), F.lit(0)) == 0, "PASS")
                    .otherwise("FAIL").alias("status")))


def require_passed(report: DataFrame, strict: bool = True) -> DataFrame:
    """Prints every result of a stored report and returns it; if ``strict``, failing checks raise :class:`QualityCheckError`."""
    rows = [(r["check_name"], r["problems"], r["status"]) for r in report.collect()]
    for name, problems, status in rows:
        print(f"check {name}: {problems} {status}")
    if strict and any(status == "FAIL" for _, _, status in rows):
        raise QualityCheckError(rows)
    return report
