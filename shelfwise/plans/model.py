"""The table graph of one refresh, built lazily from the landed raw files.

``Retail`` wires raw feeds to cleaned tables to marts in dependency order.
Every attribute is a lazy DataFrame built once per instance, so a report that
needs the wide sales table and the customer mart shares their plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import config as C
from ..session import prepare
from ..sources import raw as R
from . import cleanse, marts


class Retail:
    """Cleaned tables and marts derived from the raw files under ``raw_uri``."""

    def __init__(self, spark: SparkSession, raw_uri: str, settings: C.Settings = C.DEFAULT):
        self.spark = prepare(spark)
        self.raw_uri = raw_uri
        self.settings = settings

    def raw(self, name: str) -> DataFrame:
        return R.ingest_parquet(self.spark, self.raw_uri, name)

    @cached_property
    def states(self) -> DataFrame:
        return cleanse.flat_states(self.raw(R.RAW_STATES))

    # cleaned tables
    @cached_property
    def catalog(self) -> DataFrame:
        return cleanse.catalog_base(self.raw(R.RAW_PRODUCTS), self.settings)

    @cached_property
    def products(self) -> DataFrame:
        return cleanse.clean_products(self.raw(R.RAW_PRODUCTS), self.settings)

    @cached_property
    def customers(self) -> DataFrame:
        return cleanse.clean_customers(self.raw(R.RAW_CUSTOMERS), self.states)

    @cached_property
    def quotes(self) -> DataFrame:
        return cleanse.clean_competitor_prices(self.raw(R.RAW_COMPETITOR_PRICES), self.catalog,
                                               self.settings)

    @cached_property
    def sales(self) -> DataFrame:
        return cleanse.clean_sales(self.raw(R.RAW_SALES), self.catalog)

    def cleaned(self, table: str) -> DataFrame:
        return {"sales": self.sales, "products": self.products, "customers": self.customers,
                "competitor_prices": self.quotes}[table]

    # marts
    @cached_property
    def sales_by_time(self) -> DataFrame:
        return marts.sales_by_time(self.sales)

    @cached_property
    def sales_by_product(self) -> DataFrame:
        return marts.sales_by_product(self.sales, self.products)

    @cached_property
    def product_performance(self) -> DataFrame:
        return marts.product_performance(marts.product_totals(self.sales), self.products)

    @cached_property
    def customer_segments(self) -> DataFrame:
        return marts.customer_segments(self.customers, self.sales, self.settings)

    @cached_property
    def customer_profiles(self) -> DataFrame:
        return marts.customer_profiles(self.customers, self.sales, self.settings)

    @cached_property
    def sales_detail(self) -> DataFrame:
        return marts.sales_detail(self.sales, self.products, self.customer_profiles)

    @cached_property
    def price_competitiveness(self) -> DataFrame:
        return marts.price_competitiveness(self.products, self.quotes, marts.product_sales(self.sales))

    @cached_property
    def quality_scorecard(self) -> DataFrame:
        return marts.quality_scorecard(self.sales, self.products, self.customers, self.quotes,
                                       self.settings)

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)
