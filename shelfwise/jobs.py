"""Runnable jobs: each takes a Spark session and the folder of landed raw
files (``<name>.parquet`` per feed) and returns its result as a DataFrame.

Jobs that publish (cleaned tables, marts, ingestion, the refresh) write to the
lake under the session's warehouse folder, environment ``dev``, and return
the stored table. Read-only reports build what they need from the raw files
lazily and leave planning to Catalyst.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import config as C
from .plans import audits, dashboards, history, incremental, marts, quality, reports, selling, trends
from .plans import refresh as refresh_plan
from .plans.model import Retail
from .sources import raw as R
from .streaming import hourly as hourly_stream
from .streaming import upsert as upsert_stream
from .streaming.state import source_key
from .sources.lake import Lake


def _model(spark: SparkSession, raw_dir: str) -> Retail:
    return Retail(spark, raw_dir)


def _cleaned_job(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    m = _model(spark, raw_dir)
    return refresh_plan.publish_checked(refresh_plan.default_lake(m.spark), m.cleaned(table), table)


def _mart_job(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    m = _model(spark, raw_dir)
    lake = refresh_plan.default_lake(m.spark)
    return refresh_plan.publish_mart(lake, name, m.mart(name))


# ---------------------------------------------------------------- ingestion

def ingest_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the five raw files in the raw layer; refuse an empty one."""
    return refresh_plan.ingest_raw_tables(spark, raw_dir, refresh_plan.default_lake(spark))


def ingest_states_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flatten the nested state lookup into parent_child columns in the raw layer."""
    lake = refresh_plan.default_lake(spark)
    return refresh_plan.ingest_states(spark, R.ingest_parquet(spark, raw_dir, R.RAW_STATES), lake)


# ---------------------------------------------------------------- cleaned tables

def clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned catalog, published only when its fail rules hold."""
    return _cleaned_job(spark, raw_dir, "products")


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned customer register, published only when its fail rules hold."""
    return _cleaned_job(spark, raw_dir, "customers")


def clean_competitor_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned competitor quotes, published only when its fail rules hold."""
    return _cleaned_job(spark, raw_dir, "competitor_prices")


def clean_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned sales, published only when its fail rules hold."""
    return _cleaned_job(spark, raw_dir, "sales")


def expectation_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations of the 19 row expectations on the rows the cleaners would publish."""
    m = _model(spark, raw_dir)
    return quality.expectation_report({t: m.cleaned(t) for t in quality.CLEANED_TABLES})


# ---------------------------------------------------------------- marts

def sales_by_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hourly sales mart: totals and distinct customers per sale date, hour and channel."""
    return _mart_job(spark, raw_dir, "sales_by_time")


def sales_by_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product sales mart: totals, mean ticket and revenue ranks per sold product id."""
    return _mart_job(spark, raw_dir, "sales_by_product")


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer mart: purchase profile, revenue segment and rank per registered customer."""
    return _mart_job(spark, raw_dir, "customer_segments")


def sales_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Wide sales table with product and customer attributes, laid out by sale date."""
    m = _model(spark, raw_dir)
    lake = refresh_plan.default_lake(m.spark)
    return refresh_plan.publish_mart(lake, "sales_detail", marts.sales_detail_by_date(m.sales, m.products, m.customer_profiles))


def price_competitiveness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pricing mart: market statistics, gaps and position per quoted catalog product."""
    return _mart_job(spark, raw_dir, "price_competitiveness")


def quality_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seven data-quality rules with affected rows and sales revenue."""
    return _mart_job(spark, raw_dir, "quality_scorecard")


# ---------------------------------------------------------------- refresh and checks

def refresh_all(spark: SparkSession, raw_dir: str, strict: bool = False) -> DataFrame:
    """The whole daily refresh into the ``dev`` environment of the lake; scheduled runs set ``strict``."""
    return refresh_plan.refresh_all(spark, raw_dir, strict=strict)


def _all_tables(m: Retail) -> dict[str, DataFrame]:
    tables = {t: m.cleaned(t) for t in quality.CLEANED_TABLES}
    tables.update({name: m.mart(name) for name in quality.MART_TABLES})
    return tables


def _tables_to_check(m: Retail) -> tuple[Lake, dict[str, DataFrame]]:
    """All cleaned tables and marts, stored in an environment of their own.

    Checks must see rows that break fail rules, which may never replace a published table.
    """
    published = refresh_plan.default_lake(m.spark)
    lake = Lake(m.spark, published.root, f"{published.environment}_unchecked")
    cleaned = {t: lake.overwrite(m.cleaned(t), refresh_plan.CLEAN, t) for t in quality.CLEANED_TABLES}
    return lake, cleaned | refresh_plan.publish_marts(lake, cleaned, m.settings)


def run_quality_checks(spark: SparkSession, raw_dir: str, strict: bool = False) -> DataFrame:
    """The 22 table checks, stored as a report; scheduled runs set ``strict`` to raise naming the failures."""
    m = _model(spark, raw_dir)
    lake, tables = _tables_to_check(m)
    return refresh_plan.run_quality_checks(m.spark, lake, tables, m.settings, strict)


def quality_check_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 22 table checks as a report that is neither stored nor raises."""
    m = _model(spark, raw_dir)
    lake, tables = _tables_to_check(m)
    return quality.check_report(tables, refresh_plan.catalog_comments(lake), m.settings)


def revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue of each mart against the cleaned sales, to the cent."""
    return quality.revenue_reconciliation(_all_tables(_model(spark, raw_dir)))


def key_uniqueness_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeats and NULLs in the declared keys of the cleaned tables and marts."""
    return quality.key_uniqueness_report(_all_tables(_model(spark, raw_dir)))


def documented_columns_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the marts as the refresh does, then lists undocumented columns from the table catalog."""
    lake, _ = _tables_to_check(_model(spark, raw_dir))
    return quality.undocumented_columns(refresh_plan.catalog_comments(lake))


# ---------------------------------------------------------------- dashboards

def sales_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, sales, average ticket and units of the selected period and channels."""
    return dashboards.sales_kpis(_model(spark, raw_dir).sales_detail)


def daily_revenue_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per day and channel label for the sales trend chart."""
    return dashboards.daily_revenue_by_channel(_model(spark, raw_dir).sales_detail)


def revenue_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue and sales per channel label."""
    return dashboards.revenue_by_channel(_model(spark, raw_dir).sales_detail)


def weekday_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per active day of each weekday, so longer weekdays are not favoured."""
    return dashboards.weekday_revenue(_model(spark, raw_dir).sales_detail)


def revenue_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue and sales per UTC hour of day."""
    return dashboards.revenue_by_hour(_model(spark, raw_dir).sales_detail)


def revenue_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per product category, the unregistered label included."""
    return dashboards.revenue_by_category(_model(spark, raw_dir).sales_detail)


def top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten products with the highest revenue in the selection."""
    return dashboards.top_products(_model(spark, raw_dir).sales_detail)


def dashboard_filter_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct values offered by each dashboard filter control."""
    m = _model(spark, raw_dir)
    return dashboards.dashboard_filter_values(m.sales_detail, m.customer_profiles,
                                              m.price_competitiveness)


def customer_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, VIP customers, VIP share of revenue and average ticket."""
    return dashboards.customer_kpis(_model(spark, raw_dir).customer_profiles)


def segment_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers and revenue per segment, VIP first."""
    return dashboards.segment_breakdown(_model(spark, raw_dir).customer_profiles)


def revenue_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue and customers per customer region."""
    return dashboards.revenue_by_region(_model(spark, raw_dir).customer_profiles)


def customer_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every customer with the stored revenue rank, no row limit."""
    return dashboards.customer_ranking(_model(spark, raw_dir).customer_segments)


def pricing_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monitored products, confirmed priciest-in-market products and their revenue, suspect products."""
    return dashboards.pricing_kpis(_model(spark, raw_dir).price_competitiveness)


def position_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products per market position, confirmed or suspect."""
    return dashboards.position_breakdown(_model(spark, raw_dir).price_competitiveness)


def category_price_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean gap against the market mean per category, suspect products left out."""
    return dashboards.category_price_gap(_model(spark, raw_dir).price_competitiveness)


def pricing_action_list(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products priced above every competitor, as a repricing worklist."""
    return dashboards.pricing_action_list(_model(spark, raw_dir).price_competitiveness)


# ---------------------------------------------------------------- analyst reports

def ticket_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, purchases, revenue and average ticket per segment."""
    return reports.ticket_by_segment(_model(spark, raw_dir).customer_profiles)


def segment_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The VIP segment's customers and revenue against all customer revenue."""
    return reports.segment_share(_model(spark, raw_dir).customer_profiles, C.VIP)


def region_category_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales, revenue, ticket and distinct customers per region and category."""
    return reports.region_category_sales(_model(spark, raw_dir).sales_detail)


def region_segment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, purchases, revenue and zero-safe ticket per region and segment."""
    return reports.region_segment_summary(_model(spark, raw_dir).customer_profiles)


def above_market_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products above the market mean, confirmed and suspect, with a total row."""
    return reports.above_market_summary(_model(spark, raw_dir).price_competitiveness)


def quality_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scorecard rules with affected revenue as a percentage of all revenue."""
    m = _model(spark, raw_dir)
    return reports.quality_impact(m.quality_scorecard, m.sales_detail)


def best_hours(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten best hours of day by revenue."""
    return reports.best_hours(_model(spark, raw_dir).sales_detail)


def best_states(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten customer states with the most revenue."""
    return reports.best_states(_model(spark, raw_dir).sales_detail)


def vip_channel_preference(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How VIP customers buy per channel."""
    return reports.vip_channel_preference(_model(spark, raw_dir).sales_detail)


def customers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Registered customers, buyers and revenue per state."""
    return reports.customers_by_state(_model(spark, raw_dir).customer_profiles)


def categories_above_market(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Categories priced above the market mean, with and without suspect products."""
    return reports.categories_above_market(_model(spark, raw_dir).price_competitiveness)


def suspect_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products whose competitor quotes need confirming."""
    m = _model(spark, raw_dir)
    return reports.suspect_products(m.price_competitiveness, m.quotes)


def top_sellers_above_market(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Of the ten best-selling products, those priced above the market mean."""
    m = _model(spark, raw_dir)
    return reports.top_sellers_above_market(m.product_performance, m.price_competitiveness, 10)


def weekday_leaders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per weekday: total, active days and daily mean, marking the leaders."""
    return reports.weekday_leaders(_model(spark, raw_dir).sales_by_time)


def category_leaders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The best-selling product of each category and its share of the category."""
    return reports.category_leaders(_model(spark, raw_dir).product_performance)


def price_band_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalog products per price band and category with list-price statistics."""
    return reports.price_band_distribution(_model(spark, raw_dir).products)


def monthly_sales_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The named sales measures per calendar month and channel."""
    return reports.monthly_sales_measures(_model(spark, raw_dir).sales_detail)


# ---------------------------------------------------------------- audits

def raw_layer_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, distinct keys, NULL keys and repeated rows per raw table."""
    m = _model(spark, raw_dir)
    return audits.raw_layer_profile({n: m.raw(n) for n in R.RAW_TABLES})


def late_arrivals_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How late sale records land after the sale, per sale date."""
    return audits.late_arrivals_by_day(_model(spark, raw_dir).raw(R.RAW_SALES))


def sales_corrections_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sale ids delivered with different content: versions and what changed."""
    return audits.sales_corrections_report(_model(spark, raw_dir).raw(R.RAW_SALES))


def unknown_customer_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales to customer ids missing from the register, per id."""
    m = _model(spark, raw_dir)
    return audits.unknown_customer_sales(m.sales, m.customers)


def unregistered_product_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales of product ids missing from the catalog, per id."""
    return audits.unregistered_product_sales(_model(spark, raw_dir).sales)


def early_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products sold before their registration time."""
    m = _model(spark, raw_dir)
    return audits.early_sales(m.sales, m.catalog)


def brand_mismatch_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products whose names cite another catalog brand, with those brands."""
    return audits.brand_mismatch_products(_model(spark, raw_dir).products)


def suspect_quotes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Competitor quotes below 60% of our price, with the ratio."""
    m = _model(spark, raw_dir)
    return audits.suspect_quotes(m.quotes, m.catalog)


def thin_coverage_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quoted product ids monitored by fewer than four competitors."""
    m = _model(spark, raw_dir)
    return audits.thin_coverage_products(m.quotes, m.catalog)


def shared_product_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product names used by more than one catalog product."""
    return audits.shared_product_names(_model(spark, raw_dir).catalog)


def titled_customer_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers whose registered name began with a courtesy title."""
    return audits.titled_customer_names(_model(spark, raw_dir).customers)


def approx_unique_customers_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct buyers per sale date and channel (bounded memory)."""
    return audits.approx_unique_customers_by_day(_model(spark, raw_dir).sales)


def approx_customer_reach_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct customers per category and channel (bounded memory)."""
    return audits.approx_customer_reach_by_category(_model(spark, raw_dir).sales_detail)


# ---------------------------------------------------------------- changes over time

def customer_measures_by_first_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The named customer measures per month of first purchase: which months brought the best customers."""
    return dashboards.customer_measures_by_first_month(_model(spark, raw_dir).customer_profiles)


def pricing_measures_by_brand(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The named pricing measures per brand: which brands are priced above the market."""
    return dashboards.pricing_measures_by_brand(_model(spark, raw_dir).price_competitiveness)


def repeat_buyers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buyers per month and channel who had bought there in an earlier month."""
    return trends.repeat_buyers_by_month(_model(spark, raw_dir).sales)


def segment_milestones(spark: SparkSession, raw_dir: str) -> DataFrame:
    """When customers reached the upper revenue segments, and after how many purchases."""
    m = _model(spark, raw_dir)
    return trends.segment_milestones(m.sales, m.customers, m.settings)


def competitor_price_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How each competitor moved its price between its two latest quotes."""
    m = _model(spark, raw_dir)
    return trends.competitor_price_changes(m.raw(R.RAW_COMPETITOR_PRICES), m.catalog)


def quality_trend_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of rows with a data-quality problem per rule and day."""
    m = _model(spark, raw_dir)
    return trends.quality_trend_by_day(m.sales, m.quotes)


def month_close_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far each month's revenue moved after the month had closed."""
    return trends.month_close_restatement(_model(spark, raw_dir).raw(R.RAW_SALES))


def sales_history(spark: SparkSession, raw_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Stores every state each sale has been in; with ``as_of``, returns the sales as known at that instant."""
    m = _model(spark, raw_dir)
    periods = history.sales_history(m.raw(R.RAW_SALES))
    return history.known_at(refresh_plan.default_lake(m.spark).overwrite(periods, refresh_plan.CLEAN, "sales_history"), as_of)


# ---------------------------------------------------------------- worklists

def demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units each product will sell in the next four weeks, for purchasing."""
    return selling.demand_forecast(_model(spark, raw_dir).sales)


def lapsing_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers silent for longer than ever before, with their value."""
    m = _model(spark, raw_dir)
    return selling.lapsing_customers(m.sales, m.customer_segments)


def discount_cost_by_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What discounts cost per product, and which products were the cheapest anyway."""
    m = _model(spark, raw_dir)
    return selling.discount_cost_by_product(m.sales, m.catalog, m.price_competitiveness)


def related_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each product, the five others most often bought by the same customers."""
    return selling.related_products(_model(spark, raw_dir).sales)


# ---------------------------------------------------------------- streams

def _stream_root(spark: SparkSession, raw_dir: str, name: str) -> str:
    """Where a stream over the landed sales keeps its state.

    A folder of part files grows, and the stream goes on where it stopped. A single file is
    replaced as a whole at each landing, so its time and size are part of the name and
    a new landing starts afresh.
    """
    lake = refresh_plan.default_lake(spark)
    source = R.landed_path(raw_dir, R.RAW_SALES)
    single = (spark.read.format("binaryFile").load(source)
              .where(F.col("path").endswith(f"/{R.RAW_SALES}.parquet")).select("modificationTime", "length").first())
    version = "" if single is None else f"@{single[0].isoformat()}+{single[1]}"
    return f"{lake.root}/{lake.environment}/stream/{name}/{source_key(source + version)}"


def _sales_stream(m: Retail) -> DataFrame:
    """The landed sales read as a stream, whether one file or a folder of part files.

    A stream takes a single file only by a pattern, hence the one-letter set at the end.
    """
    landed = R.landed_path(m.raw_uri, R.RAW_SALES)
    return m.spark.readStream.schema(m.raw(R.RAW_SALES).schema).parquet(f"{landed[:-1]}[{landed[-1]}]")


def _products_at_start(m: Retail) -> DataFrame:
    """The cleaned catalog as it is when the stream starts, materialized once."""
    return m.catalog.select("product_id", "created_at").checkpoint(eager=True)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_sales_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keep the cleaned sales table current from the sale records stream."""
    m = _model(spark, raw_dir)
    layout = upsert_stream.UpsertLayout(_stream_root(m.spark, raw_dir, "sales_upsert"))
    _await(upsert_stream.start_upsert(m.spark, _sales_stream(m), _products_at_start(m), layout))
    return upsert_stream.read_target(m.spark, layout, m.sales.schema)


def stream_hourly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hourly totals per channel from the stream; final once the input is consumed."""
    m = _model(spark, raw_dir)
    layout = hourly_stream.HourlyLayout(_stream_root(m.spark, raw_dir, "hourly_sales"),
                                        m.settings.lateness_hours)
    _await(hourly_stream.start_hourly(m.spark, _sales_stream(m), layout))
    hourly_stream.emit_final_hours(m.spark, layout, hourly_stream.FLUSH_BATCH, flush=True)
    return hourly_stream.read_output(m.spark, layout)


def incremental_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Brings the cleaned sales and both sales marts up to date from the landing days not taken yet.

    Returns what each landing day changed. Marts go to an environment of the landed folder's own.
    """
    m = _model(spark, raw_dir)
    root = _stream_root(m.spark, raw_dir, "incremental")
    lake = Lake(m.spark, root, f"landed_{source_key(root)}")
    catalog = m.catalog.checkpoint(eager=True)
    return incremental.incremental_refresh(incremental.LandingStore(m.spark, root), m.raw(R.RAW_SALES), catalog, lake)


def sales_by_state_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue, sales and distinct buyers per customer state."""
    return reports.sales_by_state_month(_model(spark, raw_dir).sales_detail)
