-- Clean order lines: strip Unicode white space, parse d-M-yyyy dates, keep the
-- latest version per row_id (dropping row_ids whose latest versions differ),
-- then keep rows with sales > 0 and units > 0.
WITH trimmed AS (
  SELECT
    row_id,
    regexp_replace(order_id, '^{ws}+|{ws}+$', '', 'g') AS order_id,
    regexp_replace(order_date, '^{ws}+|{ws}+$', '', 'g') AS order_date_txt,
    regexp_replace(ship_date, '^{ws}+|{ws}+$', '', 'g') AS ship_date_txt,
    regexp_replace(ship_mode, '^{ws}+|{ws}+$', '', 'g') AS ship_mode,
    regexp_replace(customer_id, '^{ws}+|{ws}+$', '', 'g') AS customer_id,
    regexp_replace(country_region, '^{ws}+|{ws}+$', '', 'g') AS country_region,
    regexp_replace(city, '^{ws}+|{ws}+$', '', 'g') AS city,
    regexp_replace(state_province, '^{ws}+|{ws}+$', '', 'g') AS state_province,
    regexp_replace(postal_code, '^{ws}+|{ws}+$', '', 'g') AS postal_code,
    regexp_replace(division, '^{ws}+|{ws}+$', '', 'g') AS division,
    regexp_replace(region, '^{ws}+|{ws}+$', '', 'g') AS region,
    regexp_replace(product_id, '^{ws}+|{ws}+$', '', 'g') AS product_id,
    regexp_replace(product_name, '^{ws}+|{ws}+$', '', 'g') AS product_name,
    sales, units, gross_profit, cost, ingested_at
  FROM order_lines
  WHERE row_id IS NOT NULL
),
typed AS (
  SELECT row_id, order_id,
    CASE WHEN regexp_full_match(order_date_txt, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
         THEN try_strptime(order_date_txt, '%d-%m-%Y')::DATE END AS order_date,
    CASE WHEN regexp_full_match(ship_date_txt, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
         THEN try_strptime(ship_date_txt, '%d-%m-%Y')::DATE END AS ship_date,
    ship_mode, customer_id, country_region, city, state_province, postal_code, division,
    region, product_id, product_name, sales, units, gross_profit, cost, ingested_at
  FROM trimmed
),
latest AS (
  SELECT DISTINCT * FROM (
    SELECT *, max(ingested_at) OVER (PARTITION BY row_id) AS max_ingested FROM typed
  ) WHERE ingested_at = max_ingested
),
single AS (
  SELECT row_id FROM latest GROUP BY row_id HAVING count(*) = 1
)
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, country_region, city,
       state_province, postal_code, division, region, product_id, product_name, sales, units,
       gross_profit, cost, ingested_at
FROM latest JOIN single USING (row_id)
WHERE sales > 0 AND units > 0
