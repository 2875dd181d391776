"""Every job with an SQL equivalent equals it, on the small tables and on the
copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from shelfwise import jobs
from shelfwise.operators.expectations import ExpectationError
from shelfwise.plans.sql_equivalents import QUERY_SQL, oracle_queries

from .oracle import compare, duckdb_over

CLEANED = {"clean_products", "clean_customers", "clean_competitor_prices", "clean_sales"}
SQL = oracle_queries()


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duckdb_over(f"{data_dir}/{name}") for name in ("sf0.001", "odd")
            if os.path.isdir(f"{data_dir}/{name}")}


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_matches_sql_on_small_tables(spark, data_dir, connections, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    assert compare(connections["sf0.001"], SQL[name], df) is None


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_matches_sql_on_odd_rows(spark, data_dir, connections, name):
    if "odd" not in connections:
        pytest.skip("no odd-rows copy of the tables")
    raw_dir = f"{data_dir}/odd"
    if name == "stream_sales_upsert":
        pytest.skip("rule breakers are quarantined by the stream; covered in test_streaming")
    if name in CLEANED:
        # these tables hold rows that break fail rules: the cleaning job must refuse to publish
        with pytest.raises(ExpectationError):
            getattr(jobs, name)(spark, raw_dir)
        return
    df = getattr(jobs, name)(spark, raw_dir)
    assert compare(connections["odd"], SQL[name], df) is None
