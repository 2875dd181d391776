"""Hand-worked boundary cases for the column functions, joins and marts."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.calendar import calendar_attributes
from shelfwise.functions.labels import price_band, price_position, revenue_segment
from shelfwise.functions.money import line_revenue, mean_half_up, ratio_half_up, to_money
from shelfwise.functions.text import clean_person_name, titled_name
from shelfwise.operators.brands import brand_citations
from shelfwise.operators.dedupe import asc, dedupe_by_key, desc
from shelfwise.operators.expectations import ExpectationError, check, expectation_rows
from shelfwise.operators.filters import filter_multiselect
from shelfwise.operators.topk import top_n_then_filter
from shelfwise.plans import cleanse, marts, reports
from shelfwise.plans.quality import key_problems

UTC = dt.timezone.utc

PRODUCT_SCHEMA = ("product_id string, product_name string, category string, brand string, "
                  "list_price double, created_at timestamp")
SALE_SCHEMA = ("sale_id string, sold_at timestamp, customer_id string, product_id string, "
               "channel string, quantity bigint, unit_price double, ingested_at timestamp")
QUOTE_SCHEMA = "product_id string, competitor string, competitor_price double, collected_at string"


def ts(*args):
    return dt.datetime(*args)


def test_dedupe_survivor_does_not_depend_on_row_order(spark):
    rows = [("k", "b", 2), ("k", "a", 1), ("j", None, 5), ("j", "z", 9)]
    for order in (rows, list(reversed(rows))):
        df = spark.createDataFrame(order, "key string, name string, n int")
        kept = {r["key"]: (r["name"], r["n"]) for r in dedupe_by_key(df, ["key"], [asc("name")]).collect()}
        assert kept == {"k": ("a", 1), "j": ("z", 9)}


def test_dedupe_descending_and_null_key(spark):
    df = spark.createDataFrame(
        [(None, ts(2025, 1, 1), 1), (None, ts(2025, 1, 2), 2), ("x", None, 3), ("x", ts(2024, 1, 1), 4)],
        "key string, at timestamp, n int")
    kept = {r["key"]: r["n"] for r in dedupe_by_key(df, ["key"], [desc("at")]).collect()}
    assert kept == {None: 2, "x": 4}


def test_money_rounds_half_up_before_multiplying(spark):
    row = spark.createDataFrame([(3, 1.005)], "q bigint, p double").select(
        to_money("p").alias("price"), line_revenue(F.col("q"), to_money("p")).alias("revenue")).first()
    assert row["price"] == D("1.01") and row["revenue"] == D("3.03")


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame([(D("10.01"), 2), (D("-0.05"), 2), (D("1.00"), 3), (D("0.00"), 0),
                                (D("2.00"), 3)], "s decimal(18,2), n bigint")
    got = [r[0] for r in df.select(mean_half_up(F.col("s"), F.col("n"))).collect()]
    assert got == [D("5.01"), D("-0.03"), D("0.33"), None, D("0.67")]
    share = spark.createDataFrame([(D("1.00"), D("3.00"))], "a decimal(18,2), b decimal(18,2)").select(
        ratio_half_up(F.col("a") * 100, 2, F.col("b"), 2, 1, "decimal(5,1)")).first()[0]
    assert share == D("33.3")


def test_mean_of_huge_group_has_no_double_rounding(spark):
    # 10,000,000,001 sales summing to 5,000,000,000.50 cents is a mean of
    # 0.004999999... cents above 0.00: exactly representable only with exact integer math.
    df = spark.createDataFrame([(D("50000000.00"), 10_000_000_001)], "s decimal(28,2), n bigint")
    assert df.select(mean_half_up(F.col("s"), F.col("n"))).first()[0] == D("0.00")


def test_calendar_attributes_in_utc(spark):
    df = spark.createDataFrame([(ts(2024, 1, 7, 23, 59, 59),)], "sold_at timestamp")
    row = calendar_attributes(df).first()
    assert (row["sale_date"], row["hour"], row["weekday_num"], row["weekday"]) == \
        (dt.date(2024, 1, 7), 23, 1, "Sunday")


@pytest.mark.parametrize("raw,clean", [
    ("Sra. MARIA DA SILVA", "Maria da Silva"),
    ("Dr.joão dos santos e souza", "João dos Santos e Souza"),
    ("sr. pedro", "Sr. Pedro"),
    ("Dr. Sr. Luís", "Sr. Luís"),
    ("ana de", "Ana De"),
    ("ana-luz lima", "Ana-luz Lima"),
    ("  Srta.  ana  das dores ", "Ana  das Dores"),
    (None, None),
])
def test_person_name(spark, raw, clean):
    df = spark.createDataFrame([(raw,)], "n string")
    assert df.select(clean_person_name("n")).first()[0] == clean


def test_titled_name_is_case_sensitive(spark):
    df = spark.createDataFrame([("  Dra. Ana",), ("sr. pedro",), ("Srx. Y",), ("Sr.X",)], "n string")
    assert [r[0] for r in df.select(titled_name("n")).collect()] == [True, False, False, True]


def test_malformed_collection_time_fails(spark):
    df = spark.createDataFrame([("P1", "c", 1.0, "31/12/2025")], QUOTE_SCHEMA)
    with pytest.raises(Exception):
        df.select(cleanse.parse_collected_at(F.col("collected_at"))).collect()


def test_malformed_collection_time_fails_without_ansi(spark):
    df = spark.createDataFrame([("P1", "c", 1.0, "2025-13-45 99:00:00")], QUOTE_SCHEMA)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="unparsable collection time"):
            df.select(cleanse.parse_collected_at(F.col("collected_at"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_collection_time_formats(spark):
    df = spark.createDataFrame([("P1", "c", 1.0, t) for t in
                                ("2025-12-30 06:08:49", "2025-12-30T06:08:49", "2025-12-30 06:08:49.5",
                                 "2025-12-30T06:08:49.1234567", None)],
                               QUOTE_SCHEMA)
    got = [r[0] for r in df.select(cleanse.parse_collected_at(F.col("collected_at"))).collect()]
    assert got == [ts(2025, 12, 30, 6, 8, 49), ts(2025, 12, 30, 6, 8, 49),
                   ts(2025, 12, 30, 6, 8, 49, 500000), ts(2025, 12, 30, 6, 8, 49, 123456), None]


def test_price_band_bounds(spark):
    df = spark.createDataFrame([(D(v),) for v in ("500.00", "500.01", "1000.00", "1000.01")] + [(None,)],
                               "p decimal(10,2)")
    assert [r[0] for r in df.select(price_band("p")).collect()] == ["BASIC", "MID", "MID", "PREMIUM", "BASIC"]


def test_segment_bounds(spark):
    df = spark.createDataFrame([(D(v),) for v in ("16999.99", "17000", "21999.99", "22000")], "r decimal(18,2)")
    assert [r[0] for r in df.select(revenue_segment("r")).collect()] == ["REGULAR", "TOP_TIER", "TOP_TIER", "VIP"]


def test_price_position_first_match_wins(spark):
    df = spark.createDataFrame([(D(v),) for v in ("111", "110", "100", "90", "89")], "o decimal(10,2)")
    pos = df.select(price_position(F.col("o"), F.lit(D("90")), F.lit(D("100")), F.lit(D("110"))))
    assert [r[0] for r in pos.collect()] == ["ABOVE_ALL", "ABOVE_AVG", "AT_AVG", "BELOW_AVG", "BELOW_ALL"]


def _catalog(spark, rows):
    return cleanse.catalog_base(spark.createDataFrame(rows, PRODUCT_SCHEMA))


def test_rounded_mean_drives_gap_and_position(spark):
    catalog = _catalog(spark, [("P1", "x", "c", "b", 10.01, ts(2020, 1, 1))])
    products = cleanse.clean_products(spark.createDataFrame(
        [("P1", "x", "c", "b", 10.01, ts(2020, 1, 1))], PRODUCT_SCHEMA))
    quotes = cleanse.clean_competitor_prices(spark.createDataFrame(
        [("P1", "a", 10.00, None), ("P1", "b", 10.01, None)], QUOTE_SCHEMA), catalog)
    sales = cleanse.clean_sales(spark.createDataFrame([], SALE_SCHEMA), catalog)
    row = marts.price_competitiveness(products, quotes, marts.product_sales(sales)).first()
    assert (row["competitor_avg"], row["gap_vs_avg_pct"], row["price_position"]) == \
        (D("10.01"), D("0.00"), "AT_AVG")
    assert row["revenue"] == D("0.00") and row["units"] == 0


def test_pricing_keeps_only_known_quoted_products(spark):
    raw_products = spark.createDataFrame([("P1", "a", "c", "b", 10.0, None), ("P2", "b", "c", "b", 10.0, None)],
                                         PRODUCT_SCHEMA)
    catalog, products = cleanse.catalog_base(raw_products), cleanse.clean_products(raw_products)
    quotes = cleanse.clean_competitor_prices(spark.createDataFrame(
        [("P1", "a", 9.0, None), ("P9", "a", 9.0, None)], QUOTE_SCHEMA), catalog)
    sales = cleanse.clean_sales(spark.createDataFrame([], SALE_SCHEMA), catalog)
    assert [r["product_id"] for r in marts.price_competitiveness(products, quotes, marts.product_sales(sales)).collect()] == ["P1"]


def test_suspect_threshold_is_exact(spark):
    catalog = _catalog(spark, [("P1", "x", "c", "b", 5.15, None)])
    quotes = cleanse.clean_competitor_prices(spark.createDataFrame(
        [("P1", "a", 3.09, None), ("P1", "b", 3.08, None), ("P9", "c", 0.01, None)], QUOTE_SCHEMA), catalog)
    got = {r["competitor"]: r["suspect_price"] for r in quotes.collect()}
    assert got == {"a": False, "b": True, "c": False}


def test_quote_survivor_is_latest_then_cheapest(spark):
    catalog = _catalog(spark, [("P1", "x", "c", "b", 5.0, None)])
    raw = spark.createDataFrame([("P1", "a", 4.0, "2025-12-01 00:00:00"), ("P1", "a", 3.0, "2025-12-02T00:00:00"),
                                 ("P1", "a", 2.0, None), ("P1", "a", 3.5, "2025-12-02 00:00:00.000")], QUOTE_SCHEMA)
    row = cleanse.clean_competitor_prices(raw, catalog).first()
    assert row["competitor_price"] == D("3.00")


def test_sales_flags_and_no_dropped_rows(spark):
    catalog = _catalog(spark, [("P1", "x", "c", "b", 5.0, ts(2025, 3, 1))])
    raw = spark.createDataFrame([
        ("S1", ts(2025, 3, 1), "C1", "P1", "online", 1, 5.0, ts(2025, 3, 1)),
        ("S2", ts(2025, 2, 28), "C1", "P1", "store", 1, 5.0, ts(2025, 3, 1)),
        ("S3", ts(2025, 3, 2), "C1", "P404", "store", 2, 1.0, ts(2025, 3, 2)),
        ("S3", ts(2025, 3, 2), "C1", "P404", "store", 3, 1.0, ts(2025, 3, 3)),
    ], SALE_SCHEMA)
    got = {r["sale_id"]: (r["product_registered"], r["sold_before_creation"], r["quantity"])
           for r in cleanse.clean_sales(raw, catalog).collect()}
    assert got == {"S1": (True, False, 1), "S2": (True, True, 1), "S3": (False, False, 3)}


def test_state_lookup_and_region_rule(spark):
    states = cleanse.flat_states(spark.createDataFrame(
        [("SP", "São Paulo", ("SE", "Sudeste"))], "code string, name string, region struct<code:string,name:string>"))
    raw = spark.createDataFrame([("C1", "Ana", " sp ", "BR", None), ("C2", "Bia", "XX", "BR", None)],
                                "customer_id string, customer_name string, state string, country string, "
                                "registered_at timestamp")
    customers = cleanse.clean_customers(raw, states)
    got = {r["customer_id"]: (r["state"], r["region"]) for r in customers.collect()}
    assert got == {"C1": ("SP", "Sudeste"), "C2": ("XX", None)}
    with pytest.raises(ExpectationError, match="region_not_null"):
        check(customers, "customers", cleanse.customer_rules())


def test_brand_mismatch_examples(spark):
    rows = [("P1", "zen mat", "Acme"), ("P2", "Frozen tray", "Acme"), ("P3", "Acme Zen", "Acme"),
            ("P4", "AxB lamp", "Acme"), ("P5", "x", "Zen"), ("P6", "y", "A.B"), ("P7", "Zen pad", None)]
    products = spark.createDataFrame(rows, "product_id string, product_name string, brand string")
    cited = sorted((r[0], r[1]) for r in brand_citations(products).collect())
    assert cited == [("P1", "Zen"), ("P3", "Zen")]


def test_brand_citations_match_brute_force(spark):
    import random
    import re
    rng = random.Random(7)
    brands = ["Tec+", "Mó", "mó", "A.B", "Café Norte", "&&", "X", "Zen_1", "Grão"]
    words = ["tec+", "TEC", "mó", "MÓ", "a.b", "axb", "café norte", "cafénorte", "&&", "x-ray", "zen_1",
             "zen_12", "grão", "grãos", "plain", "(tec+)", "a.b.", "x"]
    rows = []
    for i in range(300):
        name = " ".join(rng.choice(words) for _ in range(rng.randint(0, 4)))
        rows.append((f"P{i}", name if rng.random() > 0.05 else None, rng.choice(brands + [None])))
    products = spark.createDataFrame(rows, "product_id string, product_name string, brand string")
    got = sorted((r[0], r[1]) for r in brand_citations(products).collect())
    catalog = sorted({b for _, _, b in rows if b is not None})
    expected = []
    for pid, name, own in rows:
        if name is None or own is None:
            continue
        for b in catalog:
            pattern = r"(?<![^\W])" + re.escape(b) + r"(?![^\W])"
            if b != own and re.search(pattern, name, flags=re.IGNORECASE):
                expected.append((pid, b))
    assert got == sorted(expected)


def test_customer_without_sales_is_regular_with_zero_revenue(spark):
    customers = spark.createDataFrame([("C1", "Ana", "SP", "São Paulo", "Sudeste")],
                                      "customer_id string, customer_name string, state string, "
                                      "state_name string, region string")
    catalog = _catalog(spark, [("P1", "x", "c", "b", 5.0, None)])
    sales = cleanse.clean_sales(spark.createDataFrame([], SALE_SCHEMA), catalog)
    row = marts.customer_segments(customers, sales).first()
    assert (row["purchase_count"], row["revenue"], row["avg_ticket"], row["first_purchase"],
            row["segment"], row["revenue_rank"]) == (0, D("0.00"), None, None, "REGULAR", 1)


def test_rank_ties_break_by_id_as_text(spark):
    from shelfwise.operators.ranking import rank_global
    df = spark.createDataFrame([("9", D("5.00")), ("10", D("5.00")), ("11", D("7.00"))], "id string, r decimal(18,2)")
    ranked = rank_global(df, [F.col("r").desc(), F.col("id").asc()], "rank")
    assert sorted((r["rank"], r["id"]) for r in ranked.collect()) == [(1, "11"), (2, "10"), (3, "9")]


def test_ranks_match_brute_force(spark):
    import random
    from shelfwise.operators.ranking import rank_global, rank_within
    rng = random.Random(3)
    rows = [(f"id{i:05d}", rng.choice(["a", "b", "c", None]), D(rng.choice([0, 0, 0, 5, 7, 9])))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, g string, v decimal(18,2)")
    order = [F.col("v").desc(), F.col("id").asc()]
    for parts in (1, 3, 8):
        got = {r["id"]: (r["rg"], r["rw"]) for r in
               rank_within(rank_global(df, order, "rg", parts), ["g"], order, "rw", parts).collect()}
        total = sorted(rows, key=lambda r: (-r[2], r[0]))
        expected_global = {r[0]: i + 1 for i, r in enumerate(total)}
        expected_within = {}
        for g in ("a", "b", "c", None):
            for i, r in enumerate([r for r in total if r[1] == g]):
                expected_within[r[0]] = i + 1
        assert got == {k: (expected_global[k], expected_within[k]) for k in expected_global}


def test_top_n_is_taken_before_the_filter(spark):
    ranked = spark.createDataFrame([(1, False), (2, True), (3, True)], "rank int, above boolean")
    assert [r["rank"] for r in top_n_then_filter(ranked, "rank", 2, F.col("above")).collect()] == [2]


def test_empty_selection_keeps_every_row(spark):
    df = spark.createDataFrame([("a",), ("b",)], "c string")
    assert filter_multiselect(df, "c", []).count() == 2
    assert filter_multiselect(df, "c", ["a"]).count() == 1


def test_ticket_is_never_a_mean_of_means(spark):
    segments = spark.createDataFrame([("VIP", 1, D("100.00")), ("REGULAR", 3, D("60.00"))],
                                     "segment string, purchase_count bigint, revenue decimal(18,2)")
    from shelfwise.plans.dashboards import customer_kpis
    seg = segments.withColumn("customer_id", F.col("segment")).withColumn("region", F.lit("r"))
    assert customer_kpis(seg).first()["avg_ticket"] == pytest.approx(40.0)


def test_weekday_leaders_by_total_and_by_daily_mean(spark):
    rows = [(dt.date(2025, 1, 4), 7, "Saturday", D("100")), (dt.date(2025, 1, 11), 7, "Saturday", D("100")),
            (dt.date(2025, 1, 6), 2, "Monday", D("150"))]
    by_time = spark.createDataFrame(rows, "sale_date date, weekday_num int, weekday string, revenue decimal(18,2)")
    got = {r["weekday"]: (r["leads_total"], r["leads_daily_mean"]) for r in reports.weekday_leaders(by_time).collect()}
    assert got == {"Saturday": (True, False), "Monday": (False, True)}


def test_shared_names_count_products_not_names(spark):
    products = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "a"), ("4", "b"), ("5", None), ("6", None)],
                                     "product_id string, product_name string")
    assert marts.shared_name_products(products).agg(F.sum("products")).first()[0] == 5


def test_key_problem_forms(spark):
    single = spark.createDataFrame([("x",), ("x",), ("x",), (None,)], "k string")
    assert key_problems(single, ["k"]).first()[0] == 3
    composite = spark.createDataFrame([("a", "b")] * 3 + [("a", "c")], "k1 string, k2 string")
    assert key_problems(composite, ["k1", "k2"]).first()[0] == 1


def test_expectations_count_null_predicates_as_violations(spark):
    df = spark.createDataFrame([(None,), ("store",), ("kiosk",)], "channel string")
    rules = [r for r in cleanse.sale_rules() if r.name == "channel_valid"]
    assert expectation_rows(df, "sales", rules).first()["violations"] == 2
    with pytest.raises(ExpectationError, match="channel_valid"):
        check(df, "sales", rules)


def test_results_do_not_depend_on_input_order_or_partitioning(spark, data_dir):
    raw_dir = f"{data_dir}/sf0.001"
    raw_sales = spark.read.parquet(f"{raw_dir}/raw_sales.parquet")
    raw_products = spark.read.parquet(f"{raw_dir}/raw_products.parquet")
    results = []
    for sales_in, products_in in ((raw_sales.coalesce(1), raw_products.coalesce(1)),
                                  (raw_sales.repartition(7).orderBy(F.rand(5)),
                                   raw_products.repartition(5).orderBy(F.rand(9)))):
        catalog = cleanse.catalog_base(products_in)
        sales = cleanse.clean_sales(sales_in, catalog)
        by_product = marts.sales_by_product(sales, cleanse.clean_products(products_in))
        results.append((sorted(sales.collect()), sorted(by_product.collect())))
    assert results[0] == results[1]


def test_dedupe_of_a_hot_key_matches_brute_force(spark):
    import random
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 == 0 else (None if i % 50 == 1 else f"K{i % 400}")
        rows.append((key, rng.randint(0, 40), rng.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "key string, version int, tag string").repartition(6)
    got = {r["key"]: (r["version"], r["tag"]) for r in
           dedupe_by_key(df, ["key"], [desc("version"), asc("tag")]).collect()}
    expected = {}
    for key, version, tag in rows:
        rank = (-version, tag is None, tag or "")
        if key not in expected or rank < expected[key][0]:
            expected[key] = (rank, (version, tag))
    assert got == {k: v for k, (_, v) in expected.items()}
