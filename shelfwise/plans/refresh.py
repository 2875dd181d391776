"""The daily refresh: land the raw files in the lake, publish the cleaned
tables under their expectations, publish the marts, then run the checks.

Steps run in dependency order and the first failure stops the rest; tables
published before it stay. Marts are built from the cleaned tables as stored,
so no step recomputes an earlier one. Rerunning on the same input rewrites
the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators.expectations import require_kept, violations
from ..session import prepare
from ..sources import raw as R
from ..sources.lake import CHECKS, CLEAN, MART, RAW, Lake, default_root
from . import cleanse, marts, quality

STATES_TABLE = "states"
COUNT_SCHEMA = "table_name string, row_count bigint"


class EmptySourceError(RuntimeError):
    """A landed source file holds no rows; nothing downstream is published."""

    def __init__(self, empty: list[str]):
        self.empty = empty
        super().__init__(f"empty source tables: {', '.join(empty)}")


def default_lake(spark: SparkSession, settings: C.Settings = C.DEFAULT) -> Lake:
    return Lake(spark, default_root(spark), settings.environment)


def row_counts(frames: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Row counts of several tables in one Spark job."""
    counted = [df.agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
               for n, df in frames.items()]
    union = counted[0]
    for c in counted[1:]:
        union = union.unionByName(c)
    got = {r["table_name"]: int(r["row_count"]) for r in union.collect()}
    return [(n, got[n]) for n in frames]


def require_non_empty(frames: dict[str, DataFrame]) -> list[tuple[str, int]]:
    counts = row_counts(frames)
    empty = [n for n, c in counts if c == 0]
    if empty:
        raise EmptySourceError(empty)
    return counts


def ingest_raw_tables(spark: SparkSession, source_uri: str, lake: Lake) -> DataFrame:
    """Copies the five landed files unchanged into the raw layer (full
    overwrite, schema changes accepted) after refusing any empty one."""
    prepare(spark)
    frames = {n: R.ingest_parquet(spark, source_uri, n) for n in R.RAW_TABLES}
    counts = require_non_empty(frames)
    for name, df in frames.items():
        lake.overwrite(df, RAW, name)
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def ingest_states(spark: SparkSession, raw_states: DataFrame, lake: Lake) -> DataFrame:
    """The state lookup with nested fields flattened, stored in the raw layer."""
    return lake.overwrite(R.flatten(raw_states), RAW, STATES_TABLE)


def publish_checked(lake: Lake, df: DataFrame, table: str) -> DataFrame:
    """Writes the built rows next to the published table and switches to them only if no fail rule is violated.

    The rules are counted while the rows are written, so the rows are built once and kept nowhere else.
    """
    rules, counted = cleanse.RULES[table](), Observation()

    def accept() -> None:
        for rule, n in require_kept(counted.get, table, rules).items():
            print(f"expectation {table}.{rule}: {n} rows")

    return lake.overwrite(df.observe(counted, *violations(rules)), CLEAN, table, accept=accept)


def publish_cleaned(lake: Lake, settings: C.Settings = C.DEFAULT) -> dict[str, DataFrame]:
    """Builds and publishes products, customers, competitor_prices and sales
    from the raw layer; quotes and sales read the products as published."""
    raw = {n: lake.read(RAW, n) for n in R.RAW_TABLES}
    products = publish_checked(lake, cleanse.clean_products(raw[R.RAW_PRODUCTS], settings), "products")
    states = lake.read(RAW, STATES_TABLE)
    customers = publish_checked(
        lake, cleanse.clean_customers(raw[R.RAW_CUSTOMERS], states), "customers")
    quotes = publish_checked(
        lake, cleanse.clean_competitor_prices(raw[R.RAW_COMPETITOR_PRICES], products, settings),
        "competitor_prices")
    sales = publish_checked(lake, cleanse.clean_sales(raw[R.RAW_SALES], products), "sales")
    return {"sales": sales, "products": products, "customers": customers, "competitor_prices": quotes}


def publish_mart(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    return lake.publish(df, MART, name, marts.CONTRACTS[name], marts.TABLE_COMMENTS[name])


def publish_marts(lake: Lake, cleaned: dict[str, DataFrame],
                  settings: C.Settings = C.DEFAULT) -> dict[str, DataFrame]:
    """Builds and publishes the six marts from the published cleaned tables."""
    sales, products = cleaned["sales"], cleaned["products"]
    customers, quotes = cleaned["customers"], cleaned["competitor_prices"]
    out = {
        "sales_by_time": publish_mart(lake, "sales_by_time", marts.sales_by_time(sales)),
        "sales_by_product": publish_mart(lake, "sales_by_product", marts.sales_by_product(sales, products)),
        "customer_segments": publish_mart(lake, "customer_segments",
                                          marts.customer_segments(customers, sales, settings)),
    }
    out["sales_detail"] = publish_mart(
        lake, "sales_detail",
        marts.sales_detail_by_date(sales, products, out["customer_segments"], settings.mart_partitions))
    out["price_competitiveness"] = publish_mart(
        lake, "price_competitiveness",
        marts.price_competitiveness(products, quotes, out["sales_by_product"]))
    out["quality_scorecard"] = publish_mart(lake, "quality_scorecard",
                                            marts.quality_scorecard(sales, products, customers, quotes,
                                                                    settings))
    return out


def catalog_comments(lake: Lake) -> DataFrame:
    """(table_name, column_name, comment) of the published marts, from the catalog."""
    frames = [lake.column_comments(MART, name) for name in quality.MART_TABLES]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union


def run_quality_checks(spark: SparkSession, lake: Lake, tables: dict[str, DataFrame],
                       settings: C.Settings = C.DEFAULT, strict: bool = True) -> DataFrame:
    """The 22 checks over the published tables; stores the report, then raises naming every failure if ``strict``."""
    report = quality.check_report(tables, catalog_comments(lake), settings)
    return quality.require_passed(lake.overwrite(report.coalesce(1), CHECKS, "check_report"), strict)


def refresh_all(spark: SparkSession, source_uri: str, lake: Lake | None = None,
                settings: C.Settings = C.DEFAULT, strict: bool = True) -> DataFrame:
    """The whole daily refresh; returns (table_name, row_count) of the ten published tables.

    Raises at the first failed step. The checks come last and withdraw nothing: failing ones are stored in
    the check report, and raise only if ``strict``, as a scheduled run should be.
    """
    prepare(spark)
    lake = lake or default_lake(spark, settings)
    ingest_raw_tables(spark, source_uri, lake)
    ingest_states(spark, lake.read(RAW, R.RAW_STATES), lake)
    cleaned = publish_cleaned(lake, settings)
    published = publish_marts(lake, cleaned, settings)
    tables = {**cleaned, **published}
    counts = row_counts(tables)
    run_quality_checks(spark, lake, tables, settings, strict)
    return spark.createDataFrame(counts, COUNT_SCHEMA)
