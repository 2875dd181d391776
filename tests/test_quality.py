"""Quality checks fail on corrupted input; approximate counts stay in bounds."""

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import marts, quality
from shelfwise.plans.model import Retail
from shelfwise.sources.lake import apply_contract


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    m = Retail(spark, f"{data_dir}/sf0.001")
    out = {t: m.cleaned(t).persist() for t in quality.CLEANED_TABLES}
    out.update({name: m.mart(name).persist() for name in quality.MART_TABLES})
    return out


def report(spark, tables, comments=None):
    declared = {n: apply_contract(tables[n], marts.CONTRACTS[n]) for n in quality.MART_TABLES}
    comments = comments if comments is not None else quality.comments_from_schema(declared)
    return {r["check_name"]: (r["problems"], r["status"]) for r in
            quality.check_report(tables, comments).collect()}


def test_report_has_22_checks_and_only_the_customer_gaps_fail(spark, tables):
    got = report(spark, tables)
    assert len(got) == 22
    assert sorted(n for n, (_, s) in got.items() if s == "FAIL") == ["detail_not_null", "revenue_customer_segments"]


def test_distinct_keys_are_counted_without_the_other_figures(spark, tables, capsys):
    # count(distinct) beside other aggregates would shuffle all of them with every key
    comments = quality.comments_from_schema({n: tables[n] for n in quality.MART_TABLES})
    quality.check_report({n: spark.createDataFrame([], df.schema) for n, df in tables.items()}, comments).explain(True)
    assert "count(distinct" not in capsys.readouterr().out.lower()


def _dup(df):
    return df.unionByName(df.limit(1))


CORRUPTIONS = {
    "period": ("sales", lambda df: df.where(F.col("sale_date") > F.lit("2025-01-01"))),
    "unique_sales": ("sales", _dup),
    "unique_products": ("products", _dup),
    "unique_customers": ("customers", _dup),
    "unique_customer_segments": ("customer_segments", _dup),
    "unique_sales_detail": ("sales_detail", _dup),
    "unique_price_competitiveness": ("price_competitiveness", _dup),
    "unique_quality_scorecard": ("quality_scorecard", _dup),
    "unique_competitor_prices": ("competitor_prices", _dup),
    "revenue_formula": ("sales", lambda df: df.withColumn("revenue", F.col("revenue") + 1)),
    "unregistered_rate": ("sales", lambda df: df.withColumn("product_registered", F.lit(False))),
    "brand_mismatch_rate": ("products", lambda df: df.withColumn("brand_mismatch", F.lit(True))),
    "revenue_sales_by_time": ("sales_by_time", lambda df: df.withColumn("revenue", F.col("revenue") + 1)),
    "revenue_sales_by_product": ("sales_by_product", lambda df: df.withColumn("revenue", F.col("revenue") + 1)),
    "revenue_sales_detail": ("sales_detail", lambda df: df.withColumn("revenue", F.col("revenue") + 1)),
    "segment_values": ("customer_segments", lambda df: df.withColumn("segment", F.lit("GOLD"))),
    "vip_threshold": ("customer_segments", lambda df: df.withColumn("segment", F.lit("VIP"))),
    "detail_row_count": ("sales_detail", lambda df: df.limit(5)),
    "scorecard_revenue": ("quality_scorecard",
                          lambda df: df.withColumn("affected_revenue", F.col("affected_revenue") + 1)),
}


@pytest.mark.parametrize("check", sorted(CORRUPTIONS))
def test_each_check_fails_on_corrupted_input(spark, tables, check):
    table, corrupt = CORRUPTIONS[check]
    broken = dict(tables)
    broken[table] = corrupt(tables[table])
    problems, status = report(spark, broken)[check]
    assert status == "FAIL" and problems > 0


def test_documented_columns_fails_on_a_blank_comment(spark, tables):
    declared = {n: apply_contract(tables[n], marts.CONTRACTS[n]) for n in quality.MART_TABLES}
    comments = quality.comments_from_schema(declared).withColumn(
        "comment", F.when(F.col("column_name") == "revenue", F.lit("  ")).otherwise(F.col("comment")))
    # five marts have a revenue column; the scorecard has affected_revenue
    assert report(spark, tables, comments)["documented_columns"] == (5, "FAIL")


def _within_bounds(pairs):
    errors = [abs(a - e) / e for a, e in pairs if e]
    assert errors and max(errors) <= 0.10
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_approximate_daily_customers_within_error_bounds(spark, data_dir):
    raw_dir = f"{data_dir}/sf0.001"
    approx = jobs.approx_unique_customers_by_day(spark, raw_dir)
    exact = (Retail(spark, raw_dir).sales.groupBy("sale_date", "channel")
             .agg(F.count_distinct("customer_id").alias("exact"), F.count("*").alias("n")))
    joined = approx.join(exact, ["sale_date", "channel"], "full").collect()
    assert all(r["n"] == r["sale_count"] for r in joined)
    _within_bounds([(r["approx_customers"], r["exact"]) for r in joined])


def test_approximate_category_reach_within_error_bounds(spark, data_dir):
    raw_dir = f"{data_dir}/sf0.01"
    approx = jobs.approx_customer_reach_by_category(spark, raw_dir)
    exact = (Retail(spark, raw_dir).sales_detail.groupBy("category", "channel")
             .agg(F.count_distinct("customer_id").alias("exact"), F.sum("revenue").alias("rev")))
    joined = approx.join(exact, ["category", "channel"], "full").collect()
    assert all(r["rev"] == r["revenue"] for r in joined)
    _within_bounds([(r["approx_customers"], r["exact"]) for r in joined])
