WITH f AS ({build_feature_table}),
m AS ({filter_order_lines}),
k AS (
  SELECT m.filter_id, count(*)::BIGINT AS lines, count(DISTINCT f.order_id)::BIGINT AS orders,
         sum(f.sales) AS total_sales, sum(f.gross_profit) AS total_profit, sum(f.cost) AS total_cost,
         sum(f.units)::BIGINT AS total_units, avg(f.simulated_lead_time_days) AS avg_lead_time,
         avg(f.shipping_distance_km) AS avg_distance_km, avg(f.profit_margin) AS avg_margin,
         avg(f.shipping_efficiency_score) AS avg_efficiency, avg(f.operational_risk_score) AS avg_risk,
         avg(f.recommendation_confidence) AS avg_confidence
  FROM m JOIN f USING (row_id) GROUP BY m.filter_id
)
SELECT r.filter_id, coalesce(k.lines, 0)::BIGINT AS lines, coalesce(k.orders, 0)::BIGINT AS orders,
       k.total_sales, k.total_profit, k.total_cost, k.total_units, k.avg_lead_time, k.avg_distance_km,
       k.avg_margin, k.avg_efficiency, k.avg_risk, k.avg_confidence
FROM report_filters r LEFT JOIN k USING (filter_id)
