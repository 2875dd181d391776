"""Physical plans: no Python evaluation, no nested-loop joins in the cleaning
and mart plans, and dashboard filters pushed into the Parquet scan."""

import tempfile

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators.dedupe import dedupe_by_key, desc
from shelfwise.plans import audits, dashboards, marts, reports
from shelfwise.plans.model import Retail
from shelfwise.sources.lake import MART, Lake


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_marts_have_no_python_or_nested_loops(spark, data_dir):
    m = Retail(spark, f"{data_dir}/sf0.001")
    frames = [m.products, m.customers, m.quotes, m.sales, m.sales_by_time, m.sales_detail,
              m.price_competitiveness, m.customer_profiles]
    for df in frames:
        plan = plan_of(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_dedupe_combines_on_the_map_side(spark, data_dir):
    plan = plan_of(Retail(spark, f"{data_dir}/sf0.001").sales)
    assert "partial_min" in plan


def test_period_filter_reaches_the_scan_of_the_published_detail(spark, data_dir):
    m = Retail(spark, f"{data_dir}/sf0.001")
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"), "plan")
    lake.publish(m.sales_detail, MART, "sales_detail", marts.SALES_DETAIL)
    kpis = dashboards.sales_kpis(lake.read(MART, "sales_detail"),
                                 dashboards.SalesFilter(channels=["online"]))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_of(kpis)
    pushed = plan[plan.index("PushedFilters: ["):]
    pushed = pushed[:pushed.index("]")]
    assert "GreaterThanOrEqual(sale_date,2025-01-01)" in pushed
    assert "LessThanOrEqual(sale_date,2025-12-31)" in pushed
    assert "EqualTo(channel,online)" in pushed
    assert "ReadSchema: struct<sale_date:date,channel:string,quantity:bigint,revenue:decimal(18,2)>" in plan


def test_wide_table_files_hold_disjoint_date_ranges(spark, data_dir):

    from shelfwise.sources.lake import clustered
    m = Retail(spark, f"{data_dir}/sf0.01")
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"), "layout")
    laid_out = clustered(m.sales_detail, ["sale_date"], ["sale_id"], partitions=6)
    stored = lake.publish(laid_out, MART, "sales_detail", marts.SALES_DETAIL)
    ranges = sorted((r["lo"], r["hi"]) for r in stored.groupBy(F.input_file_name().alias("f"))
                    .agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).collect())
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_sales_figures_join_no_table_whose_columns_they_do_not_use(spark, data_dir):
    for report in (jobs.sales_kpis, jobs.revenue_by_hour):
        plan = report(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan


def test_a_hot_customer_is_split_over_several_tasks(spark, data_dir):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.shuffle.partitions": "24",
           "spark.sql.adaptive.coalescePartitions.enabled": "false",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in low}
    for key, value in low.items():
        spark.conf.set(key, value)
    try:
        sales = Retail(spark, f"{data_dir}/sf0.01").sales_detail.groupBy("region", "category").sum("revenue")
        sales.collect()
        [join] = [line for line in plan_of(sales).split("== Initial Plan ==")[0].split("\n") if "Join" in line and "[customer_id" in line and "region" not in line][:1]
        assert "skew=true" in join
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_best_products_are_found_without_ranking_all(spark, data_dir):
    m = Retail(spark, f"{data_dir}/sf0.001")
    products, pricing = m.product_performance, m.price_competitiveness
    spark.sparkContext.setJobGroup("planning", "building two reports")
    try:
        reports.category_leaders(products)
        reports.top_sellers_above_market(products, pricing)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_corrections_are_found_without_copying_rows_per_column(spark):
    # made-up deliveries: a changed quantity, a customer that was missing at first, an exact repeat
    rows = [("V1", "C1", "store", 1, 2.0, 1), ("V1", "C1", "store", 3, 2.0, 2), ("V2", None, "store", 1, 2.0, 1),
            ("V2", "C2", "store", 1, 2.0, 2), ("V3", None, "store", 1, 2.0, 1), ("V3", None, "store", 1, 2.0, 2)]
    raw = spark.createDataFrame(rows, "sale_id string, customer_id string, channel string, quantity long, unit_price double, ingested_at long")
    report = audits.sales_corrections_report(raw)
    assert [tuple(r) for r in report.collect()] == [("V1", 2, 2, 1, 2, True, False, False, False), ("V2", 2, 2, 1, 2, False, False, False, True)]
    assert "Expand" not in plan_of(report)


def test_the_layout_by_date_shuffles_no_derived_columns(spark, data_dir):
    detail = Retail(spark, f"{data_dir}/sf0.001").sales_detail
    laid_out = marts.laid_out_by_date(detail, 3)
    plan = laid_out._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan[plan.index("RepartitionByExpression"):].split("\n")[1]
    assert "sold_at" in shuffled and not any(c in shuffled for c in ("weekday", "hour", "sale_date", "revenue"))
    assert laid_out.exceptAll(detail).isEmpty() and detail.exceptAll(laid_out).isEmpty()
    days = laid_out.groupBy(F.spark_partition_id()).agg(F.min("sale_date").alias("low"), F.max("sale_date").alias("high")).orderBy("low").collect()
    assert len(days) == 3 and all(a.high <= b.low for a, b in zip(days, days[1:]))


def test_the_layout_by_date_shuffles_no_texts_of_a_small_catalog(spark, data_dir):
    m = Retail(spark, f"{data_dir}/sf0.001")
    products = m.products.localCheckpoint()
    laid_out = marts.sales_detail_by_date(m.sales, products, m.customer_profiles, 3)
    plan = laid_out._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan[plan.index("RepartitionByExpression"):].split("\n")[1]
    assert "customer_name" in shuffled and not any(c in shuffled for c in ("product_name", "category", "brand", "price_band"))
    detail = m.sales_detail
    assert laid_out.exceptAll(detail).isEmpty() and detail.exceptAll(laid_out).isEmpty()
    rows = laid_out.select(F.spark_partition_id().alias("part"), "sale_date", "sale_id").collect()
    parts = [[(r.sale_date, r.sale_id) for r in rows if r.part == n] for n in range(3)]
    assert all(parts) and parts[0] + parts[1] + parts[2] == sorted(r[1:] for r in rows)


def test_a_catalog_too_large_to_send_is_looked_up_before_the_layout(spark, data_dir):
    m = Retail(spark, f"{data_dir}/sf0.001")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        laid_out = marts.sales_detail_by_date(m.sales, m.products, m.customer_profiles, 3)
        assert "Join" not in plan_of(laid_out).split("REPARTITION_BY_NUM")[0]
        assert laid_out.exceptAll(m.sales_detail).isEmpty() and laid_out.count() == m.sales.count()
    finally:
        spark.conf.set(limit, before)


def test_customers_of_a_slot_are_counted_without_its_totals(spark):
    # made-up sales: a repeated customer, a missing one, a slot without a channel
    rows = [("2025-01-01", 9, "store", "C1", 1, 2.0), ("2025-01-01", 9, "store", "C1", 2, 3.0), ("2025-01-01", 9, "store", "C2", 3, 4.0),
            ("2025-01-01", 9, None, None, None, 5.0), ("2025-01-01", 9, None, "C1", None, None)]
    sales = spark.createDataFrame(rows, "day string, hour int, channel string, customer_id string, quantity long, price double")
    sales = sales.select(F.to_date("day").alias("sale_date"), "*", F.col("price").cast("decimal(18,2)").alias("revenue"))
    slots = marts.sales_by_time(sales)
    found = {r.channel: (r.sale_count, r.units, r.revenue and float(r.revenue), r.unique_customers) for r in slots.collect()}
    assert found == {"store": (3, 6, 9.0, 2), None: (2, None, 5.0, 1)}
    by_customer = [line for line in plan_of(slots).split("\n") if "Aggregate(keys=" in line and "customer_id" in line.split("]")[0]]
    assert by_customer and all("functions=[]" in line for line in by_customer)


def test_a_survivor_carries_its_landing_time_once(spark):
    rows = [("V1", "old", 1), ("V1", "new", 2), ("V2", "undated", None)]
    landed = spark.createDataFrame(rows, "id string, name string, second long").select("id", "name", F.timestamp_seconds("second").alias("landed"))
    kept = dedupe_by_key(landed, ["id"], [desc("landed")])
    assert sorted(kept.select("id", "name", F.unix_seconds("landed")).collect()) == [("V1", "new", 2), ("V2", "undated", None)]
    assert "landed, landed#" not in kept._jdf.queryExecution().optimizedPlan().toString()
