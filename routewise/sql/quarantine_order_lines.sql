-- Records that give no clean line.  Equal records are counted; the line number
-- tells the one that is judged further from its repeats.
WITH typed AS (
{typed_records}
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY row_id, order_id, order_date, ship_date, ship_mode, customer_id, country_region, city,
    state_province, postal_code, division, region, product_id, product_name, sales, units, gross_profit, cost, ingested_at) AS copy FROM typed
),
judged AS (
  SELECT n.* EXCLUDE (copy),
    CASE WHEN copy > 1 THEN 'repeat'
         WHEN ingested_at < max(ingested_at) OVER (PARTITION BY row_id) THEN 'superseded'
         WHEN count(*) FILTER (copy = 1) OVER (PARTITION BY row_id, ingested_at) > 1 THEN 'conflict'
         WHEN NOT coalesce(sales > 0 AND units > 0, false) THEN 'invalid' END AS reason
  FROM numbered n
)
SELECT * FROM judged WHERE reason IS NOT NULL
