"""Incremental loads: any split of the landing days, stops half-way and catalog changes give the tables of one full load."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import cleanse, marts
from shelfwise.plans.incremental import LandingStore, incremental_refresh, take_landed
from shelfwise.plans.trends import month_close_restatement
from shelfwise.sources.lake import MART, Lake

SCHEMA = ("sale_id string, sold_at timestamp, customer_id string, product_id string, channel string, "
          "quantity bigint, unit_price double, ingested_at timestamp")


def t(month, day, hour=0):
    return dt.datetime(2025, month, day, hour)


# made-up records: repeats, corrections of price, product and date, a record without a channel, a correction on the day itself
ROWS = [
    ("S1", t(3, 1, 10), "C1", "P1", "online", 1, 10.0, t(3, 1, 11)), ("S2", t(3, 1, 11), "C2", "P2", "store", 2, 5.005, t(3, 1, 23)),
    ("S2", t(3, 1, 11), "C2", "P2", "store", 2, 5.005, t(3, 1, 23)), ("S9", t(3, 9, 11), "C2", "P2", "store", 1, 1.0, t(3, 1, 23)),
    ("S1", t(3, 1, 10), "C1", "P1", "online", 3, 9.5, t(3, 2, 12)), ("S3", t(3, 2, 9), "C1", "P404", "online", 1, 7.0, t(3, 2, 9)),
    ("S5", t(3, 3, 8), "C3", "P1", None, 1, 1.0, t(3, 3, 9)), ("S4", t(3, 1, 8), "C3", "P404", "store", 1, 1.0, t(3, 5, 8)),
    ("S9", t(3, 2, 11), "C2", "P2", "store", 1, 1.0, t(3, 5, 9)), ("S6", t(3, 5, 1), "C2", "P2", "online", 4, 2.0, t(3, 5, 2)),
    ("S6", t(3, 5, 1), "C2", "P1", "online", 4, 2.0, t(3, 5, 3)), ("S2", t(3, 1, 11), "C2", "P2", "store", 2, 5.005, t(3, 6, 1)),
]
LEDGER = [
    (dt.date(2025, 3, 1), 4, 0, 3, 0, D("21.02"), dt.date(2025, 3, 9), True),
    (dt.date(2025, 3, 2), 2, 0, 1, 1, D("25.50"), dt.date(2025, 3, 9), False),
    (dt.date(2025, 3, 3), 1, 1, 0, 0, D("0.00"), dt.date(2025, 3, 9), False),
    (dt.date(2025, 3, 5), 4, 0, 2, 1, D("9.00"), dt.date(2025, 3, 5), False),
    (dt.date(2025, 3, 6), 1, 0, 0, 0, D("0.00"), dt.date(2025, 3, 5), False),
]


def catalog(spark, *more):
    rows = [("P1", "a", "c", "b", 10.0, t(1, 1)), ("P2", None, "c", "b", 5.0, t(3, 2)), *more]
    return cleanse.catalog_base(spark.createDataFrame(
        rows, "product_id string, product_name string, category string, brand string, list_price double, created_at timestamp"))


@pytest.fixture()
def landed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def fresh_store(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    return LandingStore(spark, root), Lake(spark, root, f"test_{root[-8:].replace('-', '_').lower()}")


def assert_tables_equal_a_full_load(store, lake, landed, products):
    sales = cleanse.clean_sales(landed.where("channel is not null"), products)
    assert sorted(store.sales().collect()) == sorted(sales.collect())
    assert sorted(lake.read(MART, "sales_by_time").collect()) == sorted(marts.sales_by_time(sales).collect())
    assert (sorted(map(repr, lake.read(MART, "sales_by_product").collect()))
            == sorted(map(repr, marts.sales_by_product(sales, products).collect())))


@pytest.mark.parametrize("until", [[], [2, 3, 4, 6, 7], [4, 6]])
def test_any_split_of_the_days_gives_the_same_tables(spark, landed, until):
    store, lake = fresh_store(spark)
    products = catalog(spark)
    for day in until:
        incremental_refresh(store, landed, products, lake, dt.date(2025, 3, day))
    ledger = incremental_refresh(store, landed, products, lake)
    assert sorted(map(tuple, ledger.collect())) == LEDGER
    assert_tables_equal_a_full_load(store, lake, landed, products)
    assert [(r.sale_id, r.violated_rules) for r in store.quarantine().collect()] == [("S5", ["channel_valid"])]
    assert not take_landed(store, landed, products)


def test_a_stopped_run_is_taken_again(spark, landed, monkeypatch):
    store, lake = fresh_store(spark)
    products = catalog(spark)
    incremental_refresh(store, landed, products, lake, dt.date(2025, 3, 2))
    before, write = sorted(store.sales().collect()), LandingStore.write

    def stops(self, df, table, run):
        if table == "partitions":
            raise RuntimeError("the cluster is gone")
        return write(self, df, table, run)

    monkeypatch.setattr(LandingStore, "write", stops)
    with pytest.raises(RuntimeError, match="gone"):
        take_landed(store, landed, products)
    assert sorted(store.sales().collect()) == before and store.ledger().count() == 1
    monkeypatch.undo()
    assert sorted(map(tuple, incremental_refresh(store, landed, products, lake).collect())) == LEDGER
    assert_tables_equal_a_full_load(store, lake, landed, products)


def test_a_product_registered_later_renews_the_flags_of_its_sales(spark, landed):
    store, lake = fresh_store(spark)
    incremental_refresh(store, landed, catalog(spark), lake)
    assert store.sales().where("not product_registered").count() == 2
    products = catalog(spark, ("P404", "new", "c", "b", 9.0, t(3, 2)))
    ledger = incremental_refresh(store, landed, products, lake)
    assert sorted(map(tuple, ledger.collect())) == LEDGER
    assert_tables_equal_a_full_load(store, lake, landed, products)
    assert store.sales().where("not product_registered").count() == 0


def test_revenue_restated_after_the_month_closed(spark):
    # made-up sales: one corrected before and one after the close, one late, one that moved to the month before
    rows = [("A", t(1, 5), "C", "P", "store", 1, 100.0, t(1, 5)), ("A", t(1, 5), "C", "P", "store", 2, 100.0, t(1, 31, 23)),
            ("B", t(1, 9), "C", "P", "store", 1, 50.0, t(1, 9)), ("B", t(1, 9), "C", "P", "store", 1, 20.0, t(2, 1)),
            ("C", t(1, 31), "C", "P", "store", 1, 7.0, t(2, 3)), ("D", t(2, 1), "C", "P", "store", 1, 5.0, t(2, 2)),
            ("D", t(1, 30), "C", "P", "store", 1, 5.0, t(3, 2)), ("E", None, "C", "P", "store", 1, 5.0, t(3, 2))]
    found = month_close_restatement(spark.createDataFrame(rows, SCHEMA)).orderBy("month").collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2025, 1, 1), D("250.00"), 2, D("12.00"), D("-30.00"), D("232.00"), D("-7.20")),
        (dt.date(2025, 2, 1), D("5.00"), 0, D("0.00"), D("-5.00"), D("0.00"), D("-100.00"))]
    assert month_close_restatement(spark.createDataFrame(rows, SCHEMA).where(F.lit(False))).count() == 0
