-- Audit of the raw lines as one long report (check_name, col, value, detail).
WITH d AS ({raw_dates}),
gaps AS (SELECT (sd - od) AS gap FROM d WHERE od IS NOT NULL AND sd IS NOT NULL),
q AS (
  SELECT 'sales' AS col, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.75) AS q3 FROM order_lines
  UNION ALL SELECT 'units', quantile_cont(units, 0.25), quantile_cont(units, 0.75) FROM order_lines
  UNION ALL SELECT 'gross_profit', quantile_cont(gross_profit, 0.25), quantile_cont(gross_profit, 0.75) FROM order_lines
  UNION ALL SELECT 'cost', quantile_cont(cost, 0.25), quantile_cont(cost, 0.75) FROM order_lines
),
fences AS (SELECT col, q1, q3, q1 - 1.5e0 * (q3 - q1) AS lo, q3 + 1.5e0 * (q3 - q1) AS hi FROM q),
outliers AS (
  SELECT f.col, count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS n
  FROM fences f JOIN (
    SELECT 'sales' AS col, sales::DOUBLE AS x FROM order_lines
    UNION ALL SELECT 'units', units::DOUBLE FROM order_lines
    UNION ALL SELECT 'gross_profit', gross_profit FROM order_lines
    UNION ALL SELECT 'cost', cost FROM order_lines
  ) v USING (col)
  GROUP BY f.col
),
nulls AS (
  UNPIVOT (
    SELECT count(*) FILTER (WHERE row_id IS NULL) AS row_id,
           count(*) FILTER (WHERE order_id IS NULL) AS order_id,
           count(*) FILTER (WHERE order_date IS NULL) AS order_date,
           count(*) FILTER (WHERE ship_date IS NULL) AS ship_date,
           count(*) FILTER (WHERE ship_mode IS NULL) AS ship_mode,
           count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
           count(*) FILTER (WHERE country_region IS NULL) AS country_region,
           count(*) FILTER (WHERE city IS NULL) AS city,
           count(*) FILTER (WHERE state_province IS NULL) AS state_province,
           count(*) FILTER (WHERE postal_code IS NULL) AS postal_code,
           count(*) FILTER (WHERE division IS NULL) AS division,
           count(*) FILTER (WHERE region IS NULL) AS region,
           count(*) FILTER (WHERE product_id IS NULL) AS product_id,
           count(*) FILTER (WHERE product_name IS NULL) AS product_name,
           count(*) FILTER (WHERE sales IS NULL) AS sales,
           count(*) FILTER (WHERE units IS NULL) AS units,
           count(*) FILTER (WHERE gross_profit IS NULL) AS gross_profit,
           count(*) FILTER (WHERE cost IS NULL) AS cost,
           count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
    FROM order_lines
  ) ON COLUMNS(*) INTO NAME col VALUE n
)
SELECT 'n_rows' AS check_name, NULL::VARCHAR AS col, count(*)::DOUBLE AS value, NULL::VARCHAR AS detail FROM order_lines
UNION ALL SELECT 'n_cols', NULL, 19, NULL
UNION ALL SELECT 'nulls', col, n::DOUBLE, NULL FROM nulls
UNION ALL SELECT 'duplicate_rows', NULL,
  ((SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)))::DOUBLE, NULL
UNION ALL SELECT 'financial_inconsistent', NULL,
  (count(*) FILTER (WHERE abs(cost + gross_profit - sales) > 0.01))::DOUBLE, NULL FROM order_lines
UNION ALL SELECT 'non_positive_sales', NULL, (count(*) FILTER (WHERE sales <= 0))::DOUBLE, NULL FROM order_lines
UNION ALL SELECT 'non_positive_units', NULL, (count(*) FILTER (WHERE units <= 0))::DOUBLE, NULL FROM order_lines
UNION ALL SELECT 'negative_cost', NULL, (count(*) FILTER (WHERE cost < 0))::DOUBLE, NULL FROM order_lines
UNION ALL SELECT 'date_min', 'order_date', NULL, strftime(min(od), '%Y-%m-%d') FROM d
UNION ALL SELECT 'date_max', 'order_date', NULL, strftime(max(od), '%Y-%m-%d') FROM d
UNION ALL SELECT 'date_min', 'ship_date', NULL, strftime(min(sd), '%Y-%m-%d') FROM d
UNION ALL SELECT 'date_max', 'ship_date', NULL, strftime(max(sd), '%Y-%m-%d') FROM d
UNION ALL SELECT 'gap_min', NULL, min(gap)::DOUBLE, NULL FROM gaps
UNION ALL SELECT 'gap_max', NULL, max(gap)::DOUBLE, NULL FROM gaps
UNION ALL SELECT 'gap_mean', NULL, avg(gap)::DOUBLE, NULL FROM gaps
UNION ALL SELECT 'gap_anomaly', NULL,
  CASE WHEN count(*) FILTER (WHERE gap < 0 OR gap > 30) > 0 THEN 1 ELSE 0 END, NULL FROM gaps
UNION ALL SELECT DISTINCT 'category', 'division', NULL::DOUBLE, division FROM order_lines WHERE division IS NOT NULL
UNION ALL SELECT DISTINCT 'category', 'region', NULL::DOUBLE, region FROM order_lines WHERE region IS NOT NULL
UNION ALL SELECT DISTINCT 'category', 'ship_mode', NULL::DOUBLE, ship_mode FROM order_lines WHERE ship_mode IS NOT NULL
UNION ALL SELECT DISTINCT 'category', 'country_region', NULL::DOUBLE, country_region FROM order_lines
  WHERE country_region IS NOT NULL
UNION ALL SELECT 'q1', col, q1, NULL FROM fences
UNION ALL SELECT 'q3', col, q3, NULL FROM fences
UNION ALL SELECT 'lower_fence', col, lo, NULL FROM fences
UNION ALL SELECT 'upper_fence', col, hi, NULL FROM fences
UNION ALL SELECT 'outliers', col, n::DOUBLE, NULL FROM outliers
