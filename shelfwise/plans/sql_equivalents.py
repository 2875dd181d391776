"""SQL statements (DuckDB dialect) stating what the cleaning jobs, marts and reports compute.

The tests run it over the same raw Parquet files, registered as views under
their table names, and compare it with the Spark jobs. It states each result
as directly as SQL allows (window survivors, brute-force brand matching), so
it is an independent check of the distributed forms used in the jobs.

Ratios rounded half up are computed on integer cents, because DuckDB divides
decimals in floating point.
"""

from __future__ import annotations


def half_up(num: str, den: str, places: int, result_type: str = "DECIMAL(18,2)") -> str:
    """SQL for num / den rounded half up (away from zero); both have scale <= 2."""
    a = f"CAST(({num}) * 100 AS HUGEINT)"
    b = f"CAST(({den}) * 100 AS HUGEINT)"
    scale = 10 ** places
    quotient = f"((2 * abs({a}) * {scale} + abs({b})) // (2 * abs({b})))"
    signed = f"(sign({a}) * sign({b}) * {quotient})"
    unit = f"CAST('{1 / scale:.{places}f}' AS DECIMAL(18,{places}))"
    exact = f"CAST({signed} AS DECIMAL(18,0)) * {unit}" if places else f"CAST({signed} AS DECIMAL(18,0))"
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({exact} AS {result_type}) END)"


WORD = r"[\p{L}\p{Nd}_]"
NOT_WORD = r"[^\p{L}\p{Nd}_]"

# Cleaned tables and marts as common table expressions over the raw views.
RETAIL_TABLES_SQL = f"""
WITH
catalog_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
    product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST,
    list_price ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
  FROM raw_products),
catalog AS (
  SELECT product_id, trim(product_name, ' ') AS product_name, category, brand,
         CAST(CAST(list_price AS VARCHAR) AS DECIMAL(10,2)) AS list_price, created_at
  FROM catalog_ranked WHERE rn = 1),
brand_list AS (SELECT DISTINCT brand AS cited_brand FROM catalog WHERE brand IS NOT NULL),
citations AS (
  SELECT DISTINCT c.product_id, b.cited_brand
  FROM catalog c JOIN brand_list b
    ON c.brand IS NOT NULL AND c.product_name IS NOT NULL AND b.cited_brand <> c.brand
   AND regexp_matches(c.product_name,
         '(?i)(^|{NOT_WORD})' || regexp_escape(b.cited_brand) || '($|{NOT_WORD})')),
products AS (
  SELECT product_id, product_name, category, brand, list_price,
         CASE WHEN list_price > 1000 THEN 'PREMIUM'
              WHEN list_price > 500 THEN 'MID' ELSE 'BASIC' END AS price_band,
         created_at,
         product_id IN (SELECT product_id FROM citations) AS brand_mismatch
  FROM catalog),
customer_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
    customer_name ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST,
    registered_at ASC NULLS LAST) AS rn
  FROM raw_customers),
customer_named AS (
  SELECT customer_id, customer_name AS original_name,
         array_to_string(list_transform(
           string_split(trim(regexp_replace(customer_name, '^\\s*(Sr|Sra|Srta|Dr|Dra)\\.\\s*', ''), ' '), ' '),
           lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS titled,
         upper(trim(state, ' ')) AS state, country, registered_at
  FROM customer_ranked WHERE rn = 1),
customers AS (
  SELECT c.customer_id,
         replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
           c.titled, ' Da ', ' da '), ' Da ', ' da '), ' De ', ' de '), ' De ', ' de '),
           ' Do ', ' do '), ' Do ', ' do '), ' Das ', ' das '), ' Das ', ' das '),
           ' Dos ', ' dos '), ' Dos ', ' dos '), ' E ', ' e '), ' E ', ' e ') AS customer_name,
         c.original_name, c.state, s.name AS state_name, s.region.name AS region,
         c.country, c.registered_at
  FROM customer_named c LEFT JOIN raw_states s ON c.state = s.code),
quote_parsed AS (
  SELECT product_id, competitor, competitor_price,
         CAST(regexp_replace(collected_at, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})T', '\\1 ') AS TIMESTAMP)
           AT TIME ZONE 'UTC' AS collected_at
  FROM raw_competitor_prices),
quote_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, competitor ORDER BY
    collected_at DESC NULLS LAST, competitor_price ASC NULLS LAST) AS rn
  FROM quote_parsed),
quotes AS (
  SELECT q.product_id, q.competitor,
         CAST(CAST(q.competitor_price AS VARCHAR) AS DECIMAL(10,2)) AS competitor_price,
         q.collected_at,
         coalesce(CAST(CAST(q.competitor_price AS VARCHAR) AS DECIMAL(10,2)) < c.list_price * 0.6, false)
           AS suspect_price
  FROM quote_ranked q LEFT JOIN catalog c ON q.product_id = c.product_id
  WHERE q.rn = 1),
quote_times AS (
  SELECT product_id, competitor, collected_at AS at,
         min(CAST(CAST(competitor_price AS VARCHAR) AS DECIMAL(10,2))) AS price,
         row_number() OVER (PARTITION BY product_id, competitor ORDER BY collected_at DESC) AS turn
  FROM quote_parsed
  WHERE product_id IS NOT NULL AND competitor IS NOT NULL AND competitor_price IS NOT NULL AND collected_at IS NOT NULL
  GROUP BY product_id, competitor, collected_at),
sale_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY
    ingested_at DESC NULLS LAST, sold_at ASC NULLS LAST, customer_id ASC NULLS LAST,
    product_id ASC NULLS LAST, channel ASC NULLS LAST, quantity ASC NULLS LAST,
    unit_price ASC NULLS LAST) AS rn
  FROM raw_sales),
sale_priced AS (
  SELECT *, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS price
  FROM sale_ranked WHERE rn = 1),
sales AS (
  SELECT s.sale_id, s.sold_at, CAST(s.sold_at AS DATE) AS sale_date,
         CAST(hour(s.sold_at) AS INTEGER) AS hour,
         CAST(dayofweek(s.sold_at) + 1 AS INTEGER) AS weekday_num,
         ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][dayofweek(s.sold_at) + 1]
           AS weekday,
         s.customer_id, s.product_id, s.channel, s.quantity, s.price AS unit_price,
         CAST(s.quantity * s.price AS DECIMAL(18,2)) AS revenue,
         c.product_id IS NOT NULL AS product_registered,
         coalesce(s.sold_at < c.created_at, false) AS sold_before_creation
  FROM sale_priced s LEFT JOIN catalog c ON s.product_id = c.product_id),
sales_by_time AS (
  SELECT sale_date, hour, channel,
         ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][dayofweek(sale_date) + 1]
           AS weekday,
         CAST(dayofweek(sale_date) + 1 AS INTEGER) AS weekday_num,
         count(*) AS sale_count, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
         count(DISTINCT customer_id) AS unique_customers
  FROM sales GROUP BY sale_date, hour, channel),
product_totals AS (
  SELECT product_id, count(*) AS sale_count, CAST(sum(quantity) AS BIGINT) AS units,
         sum(revenue) AS revenue, bool_or(product_registered) AS product_registered
  FROM sales GROUP BY product_id),
product_labeled AS (
  SELECT t.product_id,
         coalesce(p.product_name, 'Unregistered product') AS product_name,
         coalesce(p.category, 'Unregistered') AS category,
         coalesce(p.brand, 'Unregistered') AS brand,
         coalesce(p.price_band, 'Unregistered') AS price_band,
         t.product_registered, t.sale_count, t.units,
         CAST(t.revenue AS DECIMAL(18,2)) AS revenue,
         {half_up("t.revenue", "t.sale_count", 2)} AS avg_ticket
  FROM product_totals t LEFT JOIN products p ON t.product_id = p.product_id),
sales_by_product AS (
  SELECT *,
         CAST(row_number() OVER (ORDER BY revenue DESC, product_id ASC NULLS LAST) AS INTEGER)
           AS revenue_rank,
         CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id ASC NULLS LAST)
           AS INTEGER) AS category_rank
  FROM product_labeled),
profile AS (
  SELECT customer_id, count(*) AS purchase_count, sum(revenue) AS revenue,
         min(sold_at) AS first_purchase, max(sold_at) AS last_purchase
  FROM sales GROUP BY customer_id),
segmented AS (
  SELECT c.customer_id, c.customer_name, c.state, c.state_name, c.region,
         coalesce(p.purchase_count, 0) AS purchase_count,
         CAST(coalesce(p.revenue, 0) AS DECIMAL(18,2)) AS revenue,
         {half_up("p.revenue", "coalesce(p.purchase_count, 0)", 2)} AS avg_ticket,
         p.first_purchase, p.last_purchase,
         CASE WHEN coalesce(p.revenue, 0) >= 22000 THEN 'VIP'
              WHEN coalesce(p.revenue, 0) >= 17000 THEN 'TOP_TIER' ELSE 'REGULAR' END AS segment
  FROM customers c LEFT JOIN profile p ON c.customer_id = p.customer_id),
customer_segments AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, customer_id ASC NULLS LAST) AS INTEGER)
           AS revenue_rank
  FROM segmented),
sales_detail AS (
  SELECT s.*,
         coalesce(p.product_name, 'Unregistered product') AS product_name,
         coalesce(p.category, 'Unregistered') AS category,
         coalesce(p.brand, 'Unregistered') AS brand,
         coalesce(p.price_band, 'Unregistered') AS price_band,
         g.customer_name, g.state, g.region, g.segment
  FROM sales s LEFT JOIN products p ON s.product_id = p.product_id
  LEFT JOIN customer_segments g ON s.customer_id = g.customer_id),
quote_stats AS (
  SELECT product_id, sum(competitor_price) AS price_sum, count(competitor_price) AS price_n,
         min(competitor_price) AS competitor_min, max(competitor_price) AS competitor_max,
         count(DISTINCT competitor) AS competitor_count, bool_or(suspect_price) AS has_suspect_price
  FROM quotes GROUP BY product_id),
product_sold AS (
  SELECT product_id, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
  FROM sales GROUP BY product_id),
pricing_base AS (
  SELECT p.product_id, p.product_name, p.category, p.brand, p.list_price AS our_price,
         {half_up("q.price_sum", "q.price_n", 2, "DECIMAL(10,2)")} AS competitor_avg,
         q.competitor_min, q.competitor_max, q.competitor_count, q.has_suspect_price,
         CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue, coalesce(s.units, 0) AS units
  FROM products p JOIN quote_stats q ON p.product_id = q.product_id
  LEFT JOIN product_sold s ON p.product_id = s.product_id),
price_competitiveness AS (
  SELECT product_id, product_name, category, brand, our_price, competitor_avg, competitor_min,
         competitor_max, competitor_count,
         {half_up("(our_price - competitor_avg) * 100", "competitor_avg", 2, "DECIMAL(10,2)")}
           AS gap_vs_avg_pct,
         {half_up("(our_price - competitor_min) * 100", "competitor_min", 2, "DECIMAL(10,2)")}
           AS gap_vs_min_pct,
         CASE WHEN our_price > competitor_max THEN 'ABOVE_ALL'
              WHEN our_price < competitor_min THEN 'BELOW_ALL'
              WHEN our_price > competitor_avg THEN 'ABOVE_AVG'
              WHEN our_price < competitor_avg THEN 'BELOW_AVG' ELSE 'AT_AVG' END AS price_position,
         has_suspect_price, revenue, units
  FROM pricing_base),
quality_scorecard AS (
  SELECT 'unregistered_product_sale' AS rule, 'sales' AS table_name, 'ALERT' AS severity,
         count(*) FILTER (WHERE NOT product_registered) AS affected_rows,
         CAST(sum(revenue) FILTER (WHERE NOT product_registered) AS DECIMAL(18,2)) AS affected_revenue
  FROM sales
  UNION ALL
  SELECT 'sale_before_product_creation', 'sales', 'ALERT',
         count(*) FILTER (WHERE sold_before_creation),
         CAST(sum(revenue) FILTER (WHERE sold_before_creation) AS DECIMAL(18,2))
  FROM sales
  UNION ALL
  SELECT 'suspect_competitor_price', 'competitor_prices', 'ALERT',
         count(*) FILTER (WHERE suspect_price), NULL FROM quotes
  UNION ALL
  SELECT 'brand_mismatch', 'products', 'ALERT', count(*) FILTER (WHERE brand_mismatch), NULL
  FROM products
  UNION ALL
  SELECT 'shared_product_name', 'products', 'INFO', coalesce(sum(n), 0), NULL
  FROM (SELECT count(*) AS n FROM products GROUP BY product_name HAVING count(*) > 1)
  UNION ALL
  SELECT 'thin_competitor_coverage', 'competitor_prices', 'INFO', count(*), NULL
  FROM (SELECT product_id FROM quotes GROUP BY product_id HAVING count(DISTINCT competitor) < 4)
  UNION ALL
  SELECT 'titled_customer_name', 'customers', 'FIXED',
         count(*) FILTER (WHERE regexp_matches(original_name, '^ *(Sr|Sra|Srta|Dr|Dra)\\.')), NULL
  FROM customers)
"""

# Final SELECT of each query over the tables above.
QUERY_SQL = {
    "clean_products": "SELECT * FROM products",
    "clean_customers": "SELECT * FROM customers",
    "clean_competitor_prices": "SELECT * FROM quotes",
    "clean_sales": "SELECT * FROM sales",
    "sales_by_time": "SELECT * FROM sales_by_time",
    "sales_by_product": "SELECT * FROM sales_by_product",
    "customer_segments": "SELECT * FROM customer_segments",
    "sales_detail": "SELECT * FROM sales_detail",
    "price_competitiveness": "SELECT * FROM price_competitiveness",
    "quality_scorecard": "SELECT * FROM quality_scorecard",
    "ingest_states_json": """
SELECT code, name, region.code AS region_code, region.name AS region_name FROM raw_states""",
    "expectation_report": """
SELECT 'sales' AS table_name, r.rule, r.action, r.violations FROM (
  SELECT unnest([
    {'rule': 'sale_id_not_null', 'action': 'fail', 'violations': count(*) FILTER (WHERE sale_id IS NULL)},
    {'rule': 'sold_at_not_null', 'action': 'fail', 'violations': count(*) FILTER (WHERE sold_at IS NULL)},
    {'rule': 'customer_id_not_null', 'action': 'fail', 'violations': count(*) FILTER (WHERE customer_id IS NULL)},
    {'rule': 'product_id_not_null', 'action': 'fail', 'violations': count(*) FILTER (WHERE product_id IS NULL)},
    {'rule': 'quantity_not_null', 'action': 'fail', 'violations': count(*) FILTER (WHERE quantity IS NULL)},
    {'rule': 'unit_price_not_null', 'action': 'fail', 'violations': count(*) FILTER (WHERE unit_price IS NULL)},
    {'rule': 'quantity_positive', 'action': 'fail', 'violations': count(*) FILTER (WHERE NOT coalesce(quantity > 0, false))},
    {'rule': 'unit_price_positive', 'action': 'fail', 'violations': count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false))},
    {'rule': 'channel_valid', 'action': 'fail', 'violations': count(*) FILTER (WHERE NOT coalesce(channel IN ('online', 'store'), false))},
    {'rule': 'product_registered', 'action': 'warn', 'violations': count(*) FILTER (WHERE NOT product_registered)},
    {'rule': 'sold_after_creation', 'action': 'warn', 'violations': count(*) FILTER (WHERE sold_before_creation)}
  ]) AS r FROM sales)
UNION ALL
SELECT 'products', r.rule, r.action, r.violations FROM (
  SELECT unnest([
    {'rule': 'product_id_not_null', 'action': 'fail', 'violations': count(*) FILTER (WHERE product_id IS NULL)},
    {'rule': 'list_price_positive', 'action': 'fail', 'violations': count(*) FILTER (WHERE NOT coalesce(list_price > 0, false))},
    {'rule': 'brand_consistent', 'action': 'warn', 'violations': count(*) FILTER (WHERE brand_mismatch)}
  ]) AS r FROM products)
UNION ALL
SELECT 'customers', r.rule, r.action, r.violations FROM (
  SELECT unnest([
    {'rule': 'customer_id_not_null', 'action': 'fail', 'violations': count(*) FILTER (WHERE customer_id IS NULL)},
    {'rule': 'region_not_null', 'action': 'fail', 'violations': count(*) FILTER (WHERE region IS NULL)}
  ]) AS r FROM customers)
UNION ALL
SELECT 'competitor_prices', r.rule, r.action, r.violations FROM (
  SELECT unnest([
    {'rule': 'product_id_not_null', 'action': 'fail', 'violations': count(*) FILTER (WHERE product_id IS NULL)},
    {'rule': 'competitor_price_positive', 'action': 'fail', 'violations': count(*) FILTER (WHERE NOT coalesce(competitor_price > 0, false))},
    {'rule': 'price_plausible', 'action': 'warn', 'violations': count(*) FILTER (WHERE suspect_price)}
  ]) AS r FROM quotes)""",
    "sales_kpis": """
SELECT CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(*) AS sale_count,
       CAST(sum(revenue) AS DOUBLE) / nullif(count(*), 0) AS avg_ticket,
       CAST(sum(quantity) AS BIGINT) AS units
FROM sales_detail WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'""",
    "daily_revenue_by_channel": """
SELECT sale_date, CASE channel WHEN 'online' THEN 'Online' WHEN 'store' THEN 'Store' ELSE channel END
         AS channel_label,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM sales_detail WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY ALL""",
    "revenue_by_channel": """
SELECT CASE channel WHEN 'online' THEN 'Online' WHEN 'store' THEN 'Store' ELSE channel END
         AS channel_label,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(*) AS sale_count
FROM sales_detail WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY ALL""",
    "weekday_revenue": """
SELECT weekday_num, weekday, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT sale_date) AS active_days,
       CAST(sum(revenue) AS DOUBLE) / nullif(count(DISTINCT sale_date), 0) AS revenue_per_active_day
FROM sales_detail WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY weekday_num, weekday""",
    "revenue_by_hour": """
SELECT hour, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(*) AS sale_count
FROM sales_detail WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY hour""",
    "revenue_by_category": """
SELECT category, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM sales_detail WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY category""",
    "top_products": """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id ASC NULLS LAST) AS INTEGER) AS position,
       product_id, product_name, category, sale_count, units, revenue,
       CAST(revenue AS DOUBLE) / sale_count AS avg_ticket
FROM (SELECT product_id, product_name, category, count(*) AS sale_count,
             CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
      FROM sales_detail WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
      GROUP BY ALL)
ORDER BY revenue DESC, product_id ASC NULLS LAST LIMIT 10""",
    "dashboard_filter_values": """
SELECT DISTINCT 'sale_date' AS filter_name, strftime(sale_date, '%Y-%m-%d') AS value
FROM sales_detail WHERE sale_date IS NOT NULL
UNION ALL SELECT DISTINCT 'channel', channel FROM sales_detail WHERE channel IS NOT NULL
UNION ALL SELECT DISTINCT 'segment', segment FROM customer_segments WHERE segment IS NOT NULL
UNION ALL SELECT DISTINCT 'region', region FROM customer_segments WHERE region IS NOT NULL
UNION ALL SELECT DISTINCT 'category', category FROM price_competitiveness WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'price_position', price_position FROM price_competitiveness
  WHERE price_position IS NOT NULL""",
    "customer_kpis": """
SELECT count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (WHERE segment = 'VIP') AS vip_customers,
       CAST(sum(CASE WHEN segment = 'VIP' THEN revenue ELSE 0 END) AS DOUBLE)
         / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS vip_revenue_share,
       CAST(sum(revenue) AS DOUBLE) / nullif(sum(purchase_count), 0) AS avg_ticket
FROM customer_segments""",
    "segment_breakdown": """
SELECT segment, count(DISTINCT customer_id) AS customers, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM customer_segments GROUP BY segment""",
    "revenue_by_region": """
SELECT region, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(DISTINCT customer_id) AS customers
FROM customer_segments GROUP BY region""",
    "customer_ranking": """
SELECT revenue_rank, customer_id, customer_name, state, region, segment, purchase_count, revenue,
       last_purchase
FROM customer_segments""",
    "pricing_kpis": """
SELECT count(DISTINCT product_id) AS monitored_products,
       count(DISTINCT product_id) FILTER (WHERE price_position = 'ABOVE_ALL' AND NOT has_suspect_price)
         AS confirmed_above_all,
       CAST(sum(revenue) FILTER (WHERE price_position = 'ABOVE_ALL' AND NOT has_suspect_price)
         AS DECIMAL(18,2)) AS confirmed_above_all_revenue,
       count(DISTINCT product_id) FILTER (WHERE has_suspect_price) AS suspect_products
FROM price_competitiveness""",
    "position_breakdown": """
SELECT price_position, CASE WHEN has_suspect_price THEN 'Suspect' ELSE 'Confirmed' END AS price_status,
       count(DISTINCT product_id) AS products
FROM price_competitiveness GROUP BY ALL""",
    "category_price_gap": """
SELECT category, avg(CAST(gap_vs_avg_pct AS DOUBLE)) / 100 AS avg_gap, count(DISTINCT product_id) AS products
FROM price_competitiveness WHERE NOT has_suspect_price GROUP BY category""",
    "pricing_action_list": """
SELECT product_id, product_name, category, our_price, competitor_min, competitor_avg, competitor_max,
       CAST(gap_vs_avg_pct AS DOUBLE) / 100 AS gap_vs_avg, CAST(gap_vs_min_pct AS DOUBLE) / 100 AS gap_vs_min,
       has_suspect_price, revenue
FROM price_competitiveness WHERE price_position = 'ABOVE_ALL'""",
    "ticket_by_segment": f"""
SELECT segment, customers, purchases, revenue, {half_up("revenue", "purchases", 2)} AS avg_ticket
FROM (SELECT segment, count(*) AS customers, CAST(sum(purchase_count) AS BIGINT) AS purchases,
             CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
      FROM customer_segments GROUP BY segment)""",
    "segment_share": f"""
SELECT 'VIP' AS segment, customers, segment_revenue, total_revenue,
       {half_up("segment_revenue * 100", "total_revenue", 1, "DECIMAL(5,1)")} AS share_pct
FROM (SELECT count(*) FILTER (WHERE segment = 'VIP') AS customers,
             CAST(coalesce(sum(revenue) FILTER (WHERE segment = 'VIP'), 0) AS DECIMAL(18,2)) AS segment_revenue,
             CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue
      FROM customer_segments)""",
    "region_category_sales": f"""
SELECT region, category, sale_count, revenue, {half_up("revenue", "sale_count", 2)} AS avg_ticket,
       unique_customers
FROM (SELECT region, category, count(*) AS sale_count, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
             count(DISTINCT customer_id) AS unique_customers
      FROM sales_detail GROUP BY region, category)""",
    "region_segment_summary": f"""
SELECT region, segment, customers, purchases, revenue, {half_up("revenue", "purchases", 2)} AS avg_ticket
FROM (SELECT region, segment, count(*) AS customers, CAST(sum(purchase_count) AS BIGINT) AS purchases,
             CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
      FROM customer_segments GROUP BY region, segment)""",
    "above_market_summary": """
SELECT CASE WHEN has_suspect_price THEN 'Suspect' ELSE 'Confirmed' END AS status,
       count(*) AS products, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       array_to_string(list_sort(list_distinct(list(category))), ', ') AS categories
FROM price_competitiveness WHERE gap_vs_avg_pct > 0 GROUP BY 1
UNION ALL
SELECT 'Total', count(*), CAST(sum(revenue) AS DECIMAL(18,2)),
       coalesce(nullif(array_to_string(list_sort(list_distinct(
         list(category) FILTER (WHERE has_suspect_price))), ', '), ''), 'none')
FROM price_competitiveness WHERE gap_vs_avg_pct > 0""",
    "quality_impact": f"""
SELECT q.rule, q.table_name, q.severity, q.affected_rows, q.affected_revenue,
       {half_up("q.affected_revenue * 100", "t.total", 2, "DECIMAL(10,2)")} AS revenue_pct
FROM quality_scorecard q CROSS JOIN (SELECT sum(revenue) AS total FROM sales_detail) t""",
    "best_hours": f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, hour ASC NULLS LAST) AS INTEGER) AS position,
       hour, revenue, sale_count, {half_up("revenue", "sale_count", 2)} AS avg_ticket
FROM (SELECT hour, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(*) AS sale_count
      FROM sales_detail GROUP BY hour)
ORDER BY revenue DESC, hour ASC NULLS LAST LIMIT 10""",
    "best_states": f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, state ASC NULLS LAST) AS INTEGER) AS position,
       state, revenue, sale_count, {half_up("revenue", "sale_count", 2)} AS avg_ticket, customers
FROM (SELECT state, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(*) AS sale_count,
             count(DISTINCT customer_id) AS customers
      FROM sales_detail GROUP BY state)
ORDER BY revenue DESC, state ASC NULLS LAST LIMIT 10""",
    "vip_channel_preference": f"""
SELECT channel, sale_count, revenue, {half_up("revenue", "sale_count", 2)} AS avg_ticket, customers,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share
FROM (SELECT channel, count(*) AS sale_count, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
             count(DISTINCT customer_id) AS customers
      FROM sales_detail WHERE segment = 'VIP' GROUP BY channel)""",
    "customers_by_state": """
SELECT state, state_name, count(*) AS customers, count(*) FILTER (WHERE purchase_count > 0) AS buyers,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM customer_segments GROUP BY state, state_name""",
    "categories_above_market": f"""
SELECT * FROM (
  SELECT category,
         {half_up("sum(gap_vs_avg_pct)", "count(gap_vs_avg_pct)", 2, "DECIMAL(10,2)")} AS avg_gap_all,
         {half_up("sum(gap_vs_avg_pct) FILTER (WHERE NOT has_suspect_price)",
                  "count(gap_vs_avg_pct) FILTER (WHERE NOT has_suspect_price)", 2, "DECIMAL(10,2)")}
           AS avg_gap_confirmed,
         count(*) AS products, count(*) FILTER (WHERE has_suspect_price) AS suspect_products
  FROM price_competitiveness GROUP BY category)
WHERE avg_gap_all > 0 OR avg_gap_confirmed > 0""",
    "suspect_products": """
SELECT p.product_id, p.product_name, p.category, p.our_price, p.competitor_min, p.competitor_avg,
       p.price_position, p.revenue, coalesce(q.suspect_quotes, 0) AS suspect_quotes, q.competitors
FROM price_competitiveness p LEFT JOIN (
  SELECT product_id, count(*) AS suspect_quotes,
         array_to_string(list_sort(list_distinct(list(competitor))), ', ') AS competitors
  FROM quotes WHERE suspect_price GROUP BY product_id) q ON p.product_id = q.product_id
WHERE p.has_suspect_price""",
    "top_sellers_above_market": """
SELECT s.revenue_rank, s.product_id, s.product_name, s.revenue, p.gap_vs_avg_pct, p.price_position,
       p.has_suspect_price
FROM sales_by_product s JOIN price_competitiveness p ON s.product_id = p.product_id
WHERE s.revenue_rank <= 10 AND p.gap_vs_avg_pct > 0""",
    "weekday_leaders": f"""
SELECT weekday_num, weekday, revenue, active_days, revenue_per_day,
       revenue = max(revenue) OVER () AS leads_total,
       revenue_per_day = max(revenue_per_day) OVER () AS leads_daily_mean
FROM (SELECT weekday_num, weekday, revenue, active_days,
             {half_up("revenue", "active_days", 2)} AS revenue_per_day
      FROM (SELECT weekday_num, weekday, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
                   count(DISTINCT sale_date) AS active_days
            FROM sales_by_time GROUP BY weekday_num, weekday))""",
    "category_leaders": """
SELECT s.category, s.product_id, s.product_name, s.brand, s.revenue, s.sale_count, t.category_revenue,
       CAST(s.revenue AS DOUBLE) / nullif(CAST(t.category_revenue AS DOUBLE), 0) AS revenue_share
FROM sales_by_product s JOIN (
  SELECT category, CAST(sum(revenue) AS DECIMAL(18,2)) AS category_revenue
  FROM sales_by_product GROUP BY category) t ON s.category IS NOT DISTINCT FROM t.category
WHERE s.category_rank = 1""",
    "price_band_distribution": f"""
SELECT price_band, category, count(*) AS products,
       {half_up("sum(list_price)", "count(list_price)", 2, "DECIMAL(10,2)")} AS avg_list_price,
       min(list_price) AS min_list_price, max(list_price) AS max_list_price
FROM products GROUP BY price_band, category""",
    "monthly_sales_measures": """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, channel,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(*) AS sale_count,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_ticket,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT sale_date) AS active_days,
       CAST(sum(revenue) AS DOUBLE) / nullif(count(DISTINCT sale_date), 0) AS revenue_per_active_day
FROM sales_detail GROUP BY 1, 2""",
    "revenue_reconciliation": """
SELECT table_name, mart_revenue, sales_revenue,
       CAST(mart_revenue - sales_revenue AS DECIMAL(18,2)) AS difference,
       mart_revenue IS NOT DISTINCT FROM sales_revenue AS matches
FROM (
  SELECT 'sales_by_time' AS table_name,
         (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM sales_by_time) AS mart_revenue,
         (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM sales) AS sales_revenue
  UNION ALL SELECT 'sales_by_product', (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM sales_by_product),
         (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM sales)
  UNION ALL SELECT 'customer_segments', (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM customer_segments),
         (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM sales)
  UNION ALL SELECT 'sales_detail', (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM sales_detail),
         (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM sales)
  UNION ALL SELECT 'quality_scorecard_unregistered',
         (SELECT affected_revenue FROM quality_scorecard WHERE rule = 'unregistered_product_sale'),
         (SELECT CAST(sum(revenue) FILTER (WHERE NOT product_registered) AS DECIMAL(18,2)) FROM sales))""",
    "key_uniqueness_report": """
SELECT 'sales' AS table_name, 'sale_id' AS key_columns, count(*) - count(DISTINCT sale_id) AS problems FROM sales
UNION ALL SELECT 'products', 'product_id', count(*) - count(DISTINCT product_id) FROM products
UNION ALL SELECT 'customers', 'customer_id', count(*) - count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'competitor_prices', 'product_id, competitor', count(*)
  FROM (SELECT product_id, competitor FROM quotes GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'customer_segments', 'customer_id', count(*) - count(DISTINCT customer_id) FROM customer_segments
UNION ALL SELECT 'sales_detail', 'sale_id', count(*) - count(DISTINCT sale_id) FROM sales_detail
UNION ALL SELECT 'price_competitiveness', 'product_id', count(*) - count(DISTINCT product_id)
  FROM price_competitiveness
UNION ALL SELECT 'quality_scorecard', 'rule', count(*) - count(DISTINCT rule) FROM quality_scorecard""",
    "raw_layer_profile": """
SELECT 'raw_sales' AS table_name, count(*) AS rows, count(DISTINCT sale_id) AS distinct_keys,
       count(*) FILTER (WHERE sale_id IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sales)) AS repeated_rows FROM raw_sales
UNION ALL SELECT 'raw_products', count(*), count(DISTINCT product_id), count(*) FILTER (WHERE product_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) FROM raw_products
UNION ALL SELECT 'raw_customers', count(*), count(DISTINCT customer_id), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) FROM raw_customers
UNION ALL SELECT 'raw_competitor_prices', count(*),
       count(DISTINCT (product_id, competitor)) FILTER (WHERE product_id IS NOT NULL AND competitor IS NOT NULL),
       count(*) FILTER (WHERE product_id IS NULL OR competitor IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_competitor_prices)) FROM raw_competitor_prices
UNION ALL SELECT 'raw_states', count(*), count(DISTINCT code), count(*) FILTER (WHERE code IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_states)) FROM raw_states""",
    "late_arrivals_by_day": """
SELECT CAST(sold_at AS DATE) AS sale_date, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(sold_at) > 86400000000) AS late_records,
       count(DISTINCT sale_id) FILTER (WHERE epoch_us(ingested_at) - epoch_us(sold_at) > 86400000000)
         AS late_sale_ids,
       max(epoch_us(ingested_at) - epoch_us(sold_at)) / 3600000000.0 AS max_delay_hours
FROM raw_sales WHERE sold_at IS NOT NULL GROUP BY 1""",
    "sales_corrections_report": """
SELECT sale_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS records,
       min(first_at) AS first_ingested_at, max(last_at) AS last_ingested_at,
       count(DISTINCT quantity) + max(CAST(quantity IS NULL AS INTEGER)) > 1 AS quantity_changed,
       count(DISTINCT unit_price) + max(CAST(unit_price IS NULL AS INTEGER)) > 1 AS price_changed,
       count(DISTINCT channel) + max(CAST(channel IS NULL AS INTEGER)) > 1 AS channel_changed,
       count(DISTINCT customer_id) + max(CAST(customer_id IS NULL AS INTEGER)) > 1 AS customer_changed
FROM (SELECT sale_id, sold_at, customer_id, product_id, channel, quantity, unit_price,
             count(*) AS n, min(ingested_at) AS first_at, max(ingested_at) AS last_at
      FROM raw_sales GROUP BY ALL)
GROUP BY sale_id HAVING count(*) >= 2""",
    "unknown_customer_sales": """
SELECT customer_id, count(*) AS sale_count, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM sales s WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)
GROUP BY customer_id""",
    "unregistered_product_sales": """
SELECT product_id, count(*) AS sale_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM sales WHERE NOT product_registered GROUP BY product_id""",
    "early_sales": """
SELECT s.product_id, c.created_at, count(*) AS early_sale_count,
       CAST(sum(s.revenue) AS DECIMAL(18,2)) AS early_revenue, min(s.sold_at) AS first_sold_at
FROM sales s LEFT JOIN catalog c ON s.product_id = c.product_id
WHERE s.sold_before_creation GROUP BY s.product_id, c.created_at""",
    "brand_mismatch_products": """
SELECT p.product_id, p.product_name, p.brand,
       (SELECT array_to_string(list_sort(list(cited_brand)), ', ') FROM citations c
        WHERE c.product_id = p.product_id) AS cited_brands
FROM products p WHERE p.brand_mismatch""",
    "suspect_quotes": f"""
SELECT q.product_id, q.competitor, q.competitor_price, q.collected_at, c.list_price AS our_price,
       {half_up("q.competitor_price", "c.list_price", 4, "DECIMAL(10,4)")} AS price_ratio
FROM quotes q LEFT JOIN catalog c ON q.product_id = c.product_id WHERE q.suspect_price""",
    "thin_coverage_products": """
SELECT q.product_id, count(DISTINCT q.competitor) AS competitor_count,
       bool_or(c.product_id IS NOT NULL) AS registered
FROM quotes q LEFT JOIN catalog c ON q.product_id = c.product_id
GROUP BY q.product_id HAVING count(DISTINCT q.competitor) < 4""",
    "shared_product_names": """
SELECT product_name, count(*) AS products FROM products GROUP BY product_name HAVING count(*) > 1""",
    "sales_by_state_month": """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, state,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(*) AS sale_count,
       count(DISTINCT customer_id) AS unique_customers
FROM sales_detail GROUP BY 1, 2""",
    "customer_measures_by_first_month": """
SELECT CAST(date_trunc('month', first_purchase) AS DATE) AS first_month, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (segment = 'VIP') AS vip_customers,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(revenue) FILTER (segment = 'VIP'), 0) AS DOUBLE) / nullif(sum(revenue), 0) AS vip_revenue_share,
       CAST(sum(revenue) AS DOUBLE) / nullif(sum(purchase_count), 0) AS avg_ticket
FROM customer_segments GROUP BY 1""",
    "pricing_measures_by_brand": """
SELECT brand, count(DISTINCT product_id) AS products,
       count(DISTINCT product_id) FILTER (price_position = 'ABOVE_ALL' AND NOT has_suspect_price) AS confirmed_above_all,
       CAST(sum(revenue) FILTER (price_position = 'ABOVE_ALL' AND NOT has_suspect_price) AS DECIMAL(18,2))
         AS confirmed_above_all_revenue,
       count(DISTINCT product_id) FILTER (has_suspect_price) AS suspect_products,
       avg(CAST(gap_vs_avg_pct AS DOUBLE)) / 100 AS market_gap
FROM price_competitiveness GROUP BY brand""",
    "repeat_buyers_by_month": """
SELECT month, channel, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (month > first_month) AS repeat_buyers,
       CAST(count(DISTINCT customer_id) FILTER (month > first_month) AS DOUBLE)
         / nullif(count(DISTINCT customer_id), 0) AS repeat_rate
FROM (SELECT *, min(month) OVER (PARTITION BY channel, customer_id) AS first_month
      FROM (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM sales WHERE sale_date IS NOT NULL))
GROUP BY month, channel""",
    "segment_milestones": """
SELECT r.customer_id, c.region, min(sold_at) FILTER (running >= 17000) AS top_tier_at,
       arg_min(purchases, sold_at) FILTER (running >= 17000) AS purchases_to_top_tier,
       min(sold_at) FILTER (running >= 22000) AS vip_at,
       arg_min(purchases, sold_at) FILTER (running >= 22000) AS purchases_to_vip
FROM (SELECT customer_id, sold_at, sum(revenue) OVER w AS running, count(*) OVER w AS purchases
      FROM sales WHERE sold_at IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY sold_at RANGE UNBOUNDED PRECEDING)) r
JOIN customers c ON r.customer_id = c.customer_id
GROUP BY r.customer_id, c.region HAVING max(running) >= 17000""",
    "competitor_price_changes": f"""
SELECT l.product_id, l.competitor, p.price AS previous_price, p.at AS previous_at, l.price AS latest_price,
       l.at AS latest_at, {half_up("(l.price - p.price) * 100", "p.price", 2)} AS change_pct, c.list_price AS our_price,
       coalesce(l.price < c.list_price AND p.price >= c.list_price, false) AS newly_undercut
FROM quote_times l JOIN quote_times p
  ON l.product_id = p.product_id AND l.competitor = p.competitor AND l.turn = 1 AND p.turn = 2
LEFT JOIN catalog c ON l.product_id = c.product_id""",
    "quality_trend_by_day": """
SELECT *, lag(rate) OVER (PARTITION BY rule ORDER BY day) AS previous_rate,
       CASE WHEN rule = 'unregistered_product_sale' THEN affected_rows * 100 >= total_rows END AS alert
FROM (SELECT rule, day, count(*) AS total_rows, count(*) FILTER (bad) AS affected_rows,
             CAST(count(*) FILTER (bad) AS DOUBLE) / count(*) AS rate
      FROM (SELECT 'unregistered_product_sale' AS rule, sale_date AS day, NOT product_registered AS bad FROM sales
            UNION ALL SELECT 'sale_before_product_creation', sale_date, sold_before_creation FROM sales
            UNION ALL SELECT 'suspect_competitor_price', CAST(collected_at AS DATE), suspect_price FROM quotes)
      WHERE day IS NOT NULL GROUP BY rule, day)""",
    "month_close_restatement": f"""
, records AS (
  SELECT *, CAST(coalesce(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)), 0) AS DECIMAL(18,2)) AS revenue,
         CAST(date_trunc('month', sold_at) AS DATE) AS sale_month FROM raw_sales),
months AS (SELECT DISTINCT sale_month AS month, sale_month + INTERVAL 1 MONTH AS closed_at FROM records WHERE sale_month IS NOT NULL),
closing AS (
  SELECT month, sum(revenue) AS revenue FROM (
    SELECT month, sale_month, revenue, row_number() OVER (PARTITION BY month, sale_id ORDER BY ingested_at DESC NULLS LAST,
             sold_at, customer_id, product_id, channel, quantity, unit_price) AS rn
    FROM months JOIN records ON ingested_at < closed_at)
  WHERE rn = 1 AND sale_month = month GROUP BY month),
final AS (
  SELECT month, sum(revenue) AS revenue, count(*) FILTER (late) AS late_sales, sum(revenue) FILTER (late) AS late_revenue FROM (
    SELECT sale_month AS month, revenue, coalesce(min(ingested_at) OVER (PARTITION BY sale_id) >= sale_month + INTERVAL 1 MONTH, true) AS late,
           row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC NULLS LAST,
             sold_at, customer_id, product_id, channel, quantity, unit_price) AS rn
    FROM records)
  WHERE rn = 1 AND month IS NOT NULL GROUP BY month),
both_states AS (
  SELECT coalesce(f.month, c.month) AS month, CAST(coalesce(c.revenue, 0) AS DECIMAL(18,2)) AS closing,
         coalesce(late_sales, 0) AS late_sales, CAST(coalesce(late_revenue, 0) AS DECIMAL(18,2)) AS late, CAST(coalesce(f.revenue, 0) AS DECIMAL(18,2)) AS final
  FROM final f FULL JOIN closing c ON f.month = c.month)
SELECT month, closing AS closing_revenue, late_sales, late AS late_revenue, final - closing - late AS correction_change,
       final AS final_revenue, {half_up("(final - closing) * 100", "closing", 2)} AS restated_pct FROM both_states""",
    "incremental_refresh": """
, records AS (
  SELECT *, CAST(ingested_at AS DATE) AS load_date, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS price FROM raw_sales),
checked AS (
  SELECT *, coalesce(sale_id IS NOT NULL AND sold_at IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
                     AND quantity > 0 AND price > 0 AND channel IN ('online', 'store'), false) AS valid FROM records),
day_rows AS (
  SELECT sale_id, load_date, CAST(sold_at AS DATE) AS sale_date, quantity * price AS revenue,
         row(sold_at, customer_id, product_id, channel, quantity, price) AS content
  FROM checked WHERE valid
  QUALIFY row_number() OVER (PARTITION BY sale_id, load_date ORDER BY ingested_at DESC, sold_at, customer_id, product_id,
                             channel, quantity, unit_price) = 1),
versions AS (
  SELECT *, lag(content) OVER w AS content_before, lag(revenue) OVER w AS revenue_before, lead(load_date) OVER w AS replaced_on
  FROM day_rows WINDOW w AS (PARTITION BY sale_id ORDER BY load_date)),
latest AS (
  SELECT d.load_date, max(v.sale_date) AS latest_sale_date
  FROM (SELECT DISTINCT load_date FROM checked) d
  LEFT JOIN versions v ON v.load_date <= d.load_date AND (v.replaced_on IS NULL OR v.replaced_on > d.load_date) GROUP BY 1),
changes AS (
  SELECT load_date, count(*) FILTER (content_before IS NULL) AS new_sales, count(*) FILTER (content_before <> content) AS corrected_sales,
         sum(revenue - coalesce(revenue_before, 0)) AS revenue_change FROM versions GROUP BY 1)
SELECT r.load_date, r.records, r.quarantined, coalesce(new_sales, 0) AS new_sales, coalesce(corrected_sales, 0) AS corrected_sales,
       CAST(coalesce(revenue_change, 0) AS DECIMAL(18,2)) AS revenue_change, latest_sale_date,
       coalesce(latest_sale_date > lag(latest_sale_date) OVER (ORDER BY r.load_date), latest_sale_date IS NOT NULL) AS date_advanced
FROM (SELECT load_date, count(*) AS records, count(*) FILTER (NOT valid) AS quarantined FROM checked GROUP BY 1) r
JOIN latest USING (load_date) LEFT JOIN changes USING (load_date)""",
    "sales_history": """
, landed AS (
  SELECT *, row(sold_at, customer_id, product_id, channel, quantity, unit_price) AS content FROM raw_sales
  QUALIFY row_number() OVER (PARTITION BY sale_id, ingested_at ORDER BY sold_at, customer_id, product_id, channel, quantity, unit_price) = 1),
opened AS (
  SELECT * FROM landed WINDOW w AS (PARTITION BY sale_id ORDER BY ingested_at)
  QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w)
SELECT sale_id, row_number() OVER w AS version, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to, sold_at,
       customer_id, product_id, channel, quantity, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
       CAST(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS DECIMAL(18,2)) AS revenue
FROM opened WINDOW w AS (PARTITION BY sale_id ORDER BY ingested_at)""",
    "demand_forecast": """
, dated AS (SELECT product_id, sale_date, coalesce(quantity, 0) AS units, (SELECT max(sale_date) FROM sales WHERE product_id IS NOT NULL) AS today
            FROM sales WHERE product_id IS NOT NULL AND sale_date IS NOT NULL),
spans AS (
  SELECT product_id, today, min(sale_date) AS first_sale,
         coalesce(sum(units) FILTER (sale_date BETWEEN today - 55 AND today - 28), 0) AS previous_units,
         coalesce(sum(units) FILTER (sale_date > today - 28), 0) AS recent_units,
         coalesce(sum(units) FILTER (sale_date BETWEEN today - 195 AND today - 28), 0) AS known_then,
         coalesce(sum(units) FILTER (sale_date > today - 168), 0) AS known_now
  FROM dated GROUP BY product_id, today)
SELECT product_id, CAST(previous_units AS BIGINT) AS previous_units, CAST(recent_units AS BIGINT) AS recent_units,
       greatest(0.0, CAST(known_then AS DOUBLE) * 28 / greatest(28, least(168, today - 27 - first_sale))) AS recent_forecast,
       greatest(0.0, CAST(known_now AS DOUBLE) * 28 / greatest(28, least(168, today + 1 - first_sale))) AS next_forecast
FROM spans""",
    "lapsing_customers": """
, days AS (
  SELECT customer_id, sale_date, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
  FROM (SELECT DISTINCT customer_id, sale_date FROM sales WHERE sale_date IS NOT NULL)),
silent AS (
  SELECT customer_id, max(sale_date) AS last_purchase_date, max(gap) AS longest_gap_days,
         (SELECT max(sale_date) FROM sales) - max(sale_date) AS silent_days
  FROM days GROUP BY customer_id)
SELECT customer_id, customer_name, state, region, segment, revenue, revenue_rank, last_purchase_date,
       CAST(silent_days AS INTEGER) AS silent_days, CAST(longest_gap_days AS INTEGER) AS longest_gap_days
FROM customer_segments JOIN silent USING (customer_id) WHERE silent_days > longest_gap_days""",
    "discount_cost_by_product": f"""
, discounted AS (
  SELECT s.product_id, c.list_price, count(*) AS discounted_sales, CAST(sum(s.revenue) AS DECIMAL(18,2)) AS discounted_revenue,
         CAST(sum(s.quantity * (c.list_price - s.unit_price)) AS DECIMAL(18,2)) AS discount_value
  FROM sales s JOIN catalog c ON s.product_id = c.product_id
  WHERE s.unit_price < c.list_price AND s.quantity IS NOT NULL GROUP BY ALL)
SELECT d.*, {half_up("discount_value * 100", "(discount_value + discounted_revenue)", 2)} AS discount_pct, p.price_position,
       p.has_suspect_price, coalesce(p.price_position = 'BELOW_ALL' AND NOT p.has_suspect_price, false) AS needless
FROM discounted d LEFT JOIN price_competitiveness p ON d.product_id = p.product_id""",
    "related_products": """
, baskets AS (SELECT DISTINCT customer_id, product_id FROM sales
              WHERE product_registered AND customer_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS related_id, count(*) AS shared_buyers
  FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 5),
scored AS (
  SELECT p.*, shared_buyers / (a.n + b.n - shared_buyers) AS overlap
  FROM pairs p JOIN buyers a ON p.product_id = a.product_id JOIN buyers b ON p.related_id = b.product_id)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS position, related_id, shared_buyers, overlap
FROM scored WINDOW w AS (PARTITION BY product_id ORDER BY overlap DESC, shared_buyers DESC, related_id)
QUALIFY row_number() OVER w <= 5""",
    "stream_sales_upsert": "SELECT * FROM sales",
    "stream_hourly_sales": """
SELECT date_trunc('hour', sold_at) AS hour_start, channel, count(*) AS sale_count,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS DECIMAL(18,2)))
         AS DECIMAL(18,2)) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY
        ingested_at ASC NULLS LAST, sold_at ASC NULLS LAST, customer_id ASC NULLS LAST,
        product_id ASC NULLS LAST, channel ASC NULLS LAST, quantity ASC NULLS LAST,
        unit_price ASC NULLS LAST) AS rn
      FROM raw_sales WHERE sale_id IS NOT NULL)
WHERE rn = 1 AND sold_at IS NOT NULL AND ingested_at <= sold_at + INTERVAL 48 HOUR
GROUP BY 1, 2""",
    "titled_customer_names": """
SELECT customer_id, original_name, customer_name FROM customers
WHERE regexp_matches(original_name, '^ *(Sr|Sra|Srta|Dr|Dra)\\.')""",
}


def oracle_queries() -> dict[str, str]:
    """Complete DuckDB statements, one per job that has an SQL equivalent."""
    return {name: RETAIL_TABLES_SQL + sql for name, sql in QUERY_SQL.items()}
