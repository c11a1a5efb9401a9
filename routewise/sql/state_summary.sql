WITH s AS (
  SELECT state_province, customer_lat, customer_lon, count(DISTINCT order_id)::BIGINT AS orders,
         sum(sales) AS sales, avg(operational_risk_score) AS avg_risk
  FROM ({build_feature_table})
  WHERE state_province IS NOT NULL AND customer_lat IS NOT NULL AND customer_lon IS NOT NULL
  GROUP BY state_province, customer_lat, customer_lon
)
SELECT *, sales / max(sales) OVER () AS sales_share FROM s
