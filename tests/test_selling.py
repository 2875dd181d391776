"""Worklists and the sales history on small made-up sales."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators import companions
from shelfwise.plans.cleanse import catalog_base, clean_sales
from shelfwise.plans.history import known_at, sales_history
from shelfwise.plans.selling import demand_forecast, lapsing_customers, related_products
from shelfwise.sources.raw import RAW_PRODUCTS, RAW_SALES, ingest_parquet

DAY = dt.date(2025, 12, 31)


def sold(spark, rows):
    """Sales (product, days before the last day, quantity)."""
    return spark.createDataFrame([(p, DAY - dt.timedelta(ago), q) for p, ago, q in rows], "product_id string, sale_date date, quantity long")


def test_forecast_by_hand(spark):
    rows = [("a", 0, 7), ("a", 30, 12), ("a", 195, 12), ("a", 196, 100), ("new", 5, 9), ("young", 40, 3), ("back", 28, -5), (None, 1, 1), ("none", 3, None)]
    found = {r.product_id: tuple(r)[1:] for r in demand_forecast(sold(spark, rows)).collect()}
    assert found == {"a": (12, 7, 4.0, 19 / 6), "new": (0, 9, 0.0, 9.0), "young": (3, 0, 3.0, 28 * 3 / 41), "back": (-5, 0, 0.0, 0.0),
                     "none": (0, 0, 0.0, 0.0)}


def test_forecast_beats_the_last_four_weeks_and_knows_no_later_sale(spark, data_dir):
    sales = clean_sales(ingest_parquet(spark, f"{data_dir}/sf0.01", RAW_SALES),
                        catalog_base(ingest_parquet(spark, f"{data_dir}/sf0.01", RAW_PRODUCTS)))
    rows = demand_forecast(sales).collect()
    wrong, naive = (sum(abs(r[c] - r.recent_units) for r in rows) for c in ("recent_forecast", "previous_units"))
    assert wrong <= 0.8 * naive
    last = max(r[0] for r in sales.agg(F.max("sale_date")).collect())
    later = sales.withColumn("quantity", F.when(F.col("sale_date") > last - dt.timedelta(28), 1000).otherwise(F.col("quantity")))
    assert {r.product_id: r.recent_forecast for r in demand_forecast(later).collect()} == {r.product_id: r.recent_forecast for r in rows}


def test_lapsing_by_hand(spark):
    days = {"late": [100, 90, 11], "as before": [22, 11], "silent": [31, 21, 21, 11], "once": [200], "today": [300, 0], "unknown": [50, 49], None: [3, 2]}
    sales = spark.createDataFrame([(c, DAY - dt.timedelta(ago)) for c, agos in days.items() for ago in agos], "customer_id string, sale_date date")
    register = spark.createDataFrame([(c, "n", "SP", "r", "VIP", 1, 1) for c in days if c != "unknown"],
                                     "customer_id string, customer_name string, state string, region string, segment string, revenue int, revenue_rank int")
    found = lapsing_customers(sales, register).select("customer_id", "silent_days", "longest_gap_days").collect()
    assert list(map(tuple, found)) == [("silent", 11, 10)]


def test_related_products_count_the_largest_baskets(spark):
    # five customers buy both "a" and "b"; four of them have the largest baskets, which form no pairs of their own
    baskets = {f"big{i}": {"a", "b", *[f"p{j}" for j in range(40 + i)]} for i in range(4)}
    baskets |= {"small": {"a", "b"}, "other": {"a", "c"}} | {f"c{i}": {"c", "d", "b"} for i in range(6)}
    rows = [(c, p, True) for c, ps in baskets.items() for p in ps for _ in range(2)] + [("small", None, True), (None, "a", True), ("c1", "x", False)]
    found = related_products(spark.createDataFrame(rows, "customer_id string, product_id string, product_registered boolean")).collect()
    buyers = Counter(p for ps in baskets.values() for p in ps)
    shared = Counter(pair for ps in baskets.values() for a, b in combinations(sorted(ps), 2) for pair in ((a, b), (b, a)))
    expected = set()
    for product in buyers:
        best = sorted((-n / (buyers[a] + buyers[b] - n), -n, b) for (a, b), n in shared.items() if a == product and n >= 5)[:5]
        expected |= {(product, i, b, -n, -overlap) for i, (overlap, n, b) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and ("a", 1, "b", 5, 5 / 12) in expected


def test_related_products_of_customers_who_buy_the_whole_catalog(spark):
    # 12 such customers hold 200 million pairs of products; all pairs tie, so the first ids win
    sales = (spark.range(12).select(F.concat(F.lit("c"), "id").alias("customer_id"))
             .join(spark.range(6000).select(F.format_string("p%04d", "id").alias("product_id"))).withColumn("product_registered", F.lit(True)))
    found = related_products(sales).groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("position", "related_id", "shared_buyers"))).alias("best")).collect()
    first = [f"p{i:04d}" for i in range(6)]
    assert len(found) == 6000
    assert all([tuple(b) for b in r.best] == [(i, p, 12) for i, p in enumerate([p for p in first if p != r.product_id][:5], 1)] for r in found)


def test_companions_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(companions, "HOLDINGS_AT_ONCE", 150)  # more groups than the cores ask for
    draw = random.Random(3)
    owners = [sorted({int(60 * draw.random() ** 2) for _ in range(draw.choice([0, 1, 5, 30]))}) for _ in range(150)]
    n = sum(map(len, owners))
    rows = companions.closest_companions(spark.createDataFrame([(o,) for o in owners], "items array<int>"), n, 3, 4).collect()
    held = Counter(i for o in owners for i in o)
    shared = Counter(pair for o in owners for a, b in combinations(o, 2) for pair in ((a, b), (b, a)))
    for item in held:
        def best(pairs):
            return sorted(pairs, key=lambda p: (-p[1] / p[2], -p[1], p[0]))[:4]
        expected = best([(b, k, held[a] + held[b] - k) for (a, b), k in shared.items() if a == item and k >= 3])
        assert best([(r.other, r.shared, r.either) for r in rows if r.item == item]) == expected
    assert len(rows) > 100


def test_history_by_hand(spark):
    # made-up deliveries of one sale: a repeat, a correction, and a return to the first content
    rows = [("V1", 1, 5), ("V1", 2, 5), ("V1", 3, 6), ("V1", 4, 5), ("V1", 4, 5), (None, 2, None), (None, 3, None)]
    raw = spark.createDataFrame([(s, dt.datetime(2025, 3, 1), "C", "P", "store", q, 1.005, dt.datetime(2025, 3, day)) for s, day, q in rows],
                                "sale_id string, sold_at timestamp, customer_id string, product_id string, channel string, quantity long, unit_price double, ingested_at timestamp")
    history = sales_history(raw)
    found = {(r.sale_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.quantity) for r in history.collect()}
    assert found == {("V1", 1, 1, 3, 5), ("V1", 2, 3, 4, 6), ("V1", 3, 4, None, 5), (None, 1, 2, None, None)}
    assert [r.quantity for r in known_at(history, dt.datetime(2025, 3, 3)).where("sale_id is not null").collect()] == [6]


def test_past_state_equals_the_cleaned_sales_of_that_time(spark, data_dir):
    as_of, folder = dt.datetime(2025, 7, 1, 12), f"{data_dir}/sf0.001"
    raw = ingest_parquet(spark, folder, RAW_SALES)
    columns = ["sale_id", "sold_at", "customer_id", "product_id", "channel", "quantity", "unit_price", "revenue"]
    then = clean_sales(raw.where(F.col("ingested_at") <= F.lit(as_of)), catalog_base(ingest_parquet(spark, folder, RAW_PRODUCTS))).select(columns)
    known = jobs.sales_history(spark, folder, as_of).select(columns)
    assert then.count() > 500 and then.exceptAll(known).isEmpty() and known.exceptAll(then).isEmpty()
