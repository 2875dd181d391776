"""The daily refresh: ingestion guards, schema changes, publishing and checks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import quality
from shelfwise.plans import refresh as R
from shelfwise.sources.lake import CHECKS, CLEAN, MART, RAW, Lake
from shelfwise.sources.raw import RAW_TABLES


@pytest.fixture()
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="lake-"), "test")


def copy_landing(spark, src, dst, replace=None):
    """Lands the raw tables of ``src`` in ``dst``, optionally replacing some."""
    for name in RAW_TABLES:
        df = (replace or {}).get(name)
        if df is None:
            df = spark.read.parquet(f"{src}/{name}.parquet")
        df.write.mode("overwrite").parquet(f"{dst}/{name}.parquet")


def test_refresh_publishes_everything_then_raises_on_failed_checks(spark, data_dir, lake):
    with pytest.raises(quality.QualityCheckError) as failure:
        R.refresh_all(spark, f"{data_dir}/sf0.001", lake)
    failing = sorted(n for n, _, s in failure.value.report if s == "FAIL")
    # sales to customers missing from the register drop out of the customer mart
    assert failing == ["detail_not_null", "revenue_customer_segments"]
    assert len(failure.value.report) == 22
    for table in ("sales", "products", "customers", "competitor_prices"):
        assert lake.read(CLEAN, table).count() > 0
    for mart in quality.MART_TABLES:
        assert lake.read(MART, mart).count() > 0
    assert R.catalog_comments(lake).where(F.col("comment").isNull()).count() == 0
    stored = lake.read(CHECKS, "check_report").collect()
    assert sorted(map(tuple, stored)) == sorted(failure.value.report)
    detail_rows = lake.read(MART, "sales_detail").count()
    counts = {r["table_name"]: r["row_count"] for r in R.refresh_all(spark, f"{data_dir}/sf0.001", lake, strict=False).collect()}
    assert len(counts) == 10 and counts["sales_detail"] == lake.read(MART, "sales_detail").count() == detail_rows


def test_empty_source_is_refused_by_name(spark, data_dir, lake):
    landing = tempfile.mkdtemp(prefix="landing-")
    empty = spark.read.parquet(f"{data_dir}/sf0.001/raw_customers.parquet").limit(0)
    copy_landing(spark, f"{data_dir}/sf0.001", landing, {"raw_customers": empty})
    with pytest.raises(R.EmptySourceError, match="raw_customers"):
        R.ingest_raw_tables(spark, landing, lake)


def test_reload_accepts_a_changed_schema(spark, data_dir, lake):
    landing = tempfile.mkdtemp(prefix="landing-")
    copy_landing(spark, f"{data_dir}/sf0.001", landing)
    counts = {r["table_name"]: r["row_count"] for r in R.ingest_raw_tables(spark, landing, lake).collect()}
    assert counts["raw_states"] == 27
    changed = spark.read.parquet(f"{data_dir}/sf0.001/raw_states.parquet").limit(5) \
        .withColumn("capital", F.lit("x")).drop("name")
    copy_landing(spark, f"{data_dir}/sf0.001", landing, {"raw_states": changed})
    R.ingest_raw_tables(spark, landing, lake)
    stored = lake.read(RAW, "raw_states")
    assert stored.count() == 5 and "capital" in stored.columns and "name" not in stored.columns


def test_states_are_flattened(spark, data_dir, lake):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_states.parquet")
    flat = R.ingest_states(spark, raw, lake)
    assert flat.columns == ["code", "name", "region_code", "region_name"]
    assert flat.count() == raw.count()


def test_fail_rule_stops_the_publish(spark, data_dir, lake):
    from shelfwise.operators.expectations import ExpectationError
    landing = tempfile.mkdtemp(prefix="landing-")
    # a made-up catalog row with a negative price
    bad = spark.read.parquet(f"{data_dir}/sf0.001/raw_products.parquet").limit(3) \
        .withColumn("list_price", F.lit(-1.0))
    copy_landing(spark, f"{data_dir}/sf0.001", landing, {"raw_products": bad})
    with pytest.raises(ExpectationError, match="list_price_positive"):
        R.refresh_all(spark, landing, lake)
    assert not os.path.exists(lake.location(CLEAN, "products"))


def test_landed_json_lookup_is_flattened(spark):
    from shelfwise.sources.raw import ingest_json_flat
    folder = tempfile.mkdtemp(prefix="landing-")
    path = os.path.join(folder, "states.json")
    with open(path, "w", encoding="utf-8") as out:
        out.write('[{"code": "SP", "name": "São Paulo", "region": {"code": "SE", "name": "Sudeste"}},'
                  ' {"code": "AM", "name": "Amazonas", "region": null}]')
    flat = ingest_json_flat(spark, path)
    assert sorted(flat.columns) == ["code", "name", "region_code", "region_name"]
    got = {r["code"]: (r["name"], r["region_name"]) for r in flat.collect()}
    assert got == {"SP": ("São Paulo", "Sudeste"), "AM": ("Amazonas", None)}


def test_refresh_returns_row_counts_when_every_check_passes(spark, data_dir, lake):
    landing = tempfile.mkdtemp(prefix="landing-")
    src = f"{data_dir}/sf0.001"
    customers = spark.read.parquet(f"{src}/raw_customers.parquet")
    # keep only sales of registered customers, so the customer mart carries all revenue
    known = spark.read.parquet(f"{src}/raw_sales.parquet").join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi")
    copy_landing(spark, src, landing, {"raw_sales": known})
    counts = {r["table_name"]: r["row_count"] for r in R.refresh_all(spark, landing, lake).collect()}
    assert sorted(counts) == sorted(["sales", "products", "customers", "competitor_prices",
                                     *quality.MART_TABLES])
    assert counts["quality_scorecard"] == 7
    assert counts["sales_detail"] == counts["sales"] == lake.read(CLEAN, "sales").count()


def test_reports_leave_published_tables_alone(spark, data_dir):
    jobs.clean_sales(spark, f"{data_dir}/sf0.001")
    jobs.sales_by_time(spark, f"{data_dir}/sf0.001")
    published = R.default_lake(spark)

    def rows():
        return {t: sorted(published.read(layer, t).collect()) for layer, t in ((CLEAN, "sales"), (MART, "sales_by_time"))}

    before = rows()
    assert len(jobs.run_quality_checks(spark, f"{data_dir}/odd").collect()) == 22
    assert jobs.quality_check_report(spark, f"{data_dir}/odd").count() == 22
    assert jobs.documented_columns_report(spark, f"{data_dir}/odd").count() == 0
    assert rows() == before
    with pytest.raises(quality.QualityCheckError, match="detail_not_null"):
        jobs.run_quality_checks(spark, f"{data_dir}/odd", strict=True)


def test_an_overwrite_switches_versions_in_one_step(spark, lake):
    first = lake.overwrite(spark.range(5), CLEAN, "numbers")
    steps, run = [], lake.spark.sql
    lake.spark = type("Watched", (), {"sql": lambda self, text: steps.append(text) or run(text),
                                      "__getattr__": lambda self, name: getattr(spark, name)})()
    assert lake.overwrite(spark.range(7), CLEAN, "numbers").count() == 7 and first.count() == 5
    assert [s.split(" SET ")[0] for s in steps if "numbers`" in s] == [f"ALTER TABLE {lake.table_name(CLEAN, 'numbers')}"]

    def refuse():
        raise ValueError("no")

    with pytest.raises(ValueError, match="no"):
        lake.overwrite(spark.range(9), CLEAN, "numbers", accept=refuse)
    assert lake.read(CLEAN, "numbers").count() == 7
    assert len([t for t in spark.catalog.listTables(lake.namespace(CLEAN)) if t.name.startswith("numbers")]) == 1
