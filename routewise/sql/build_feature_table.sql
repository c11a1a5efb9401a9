-- The line-level feature table: clean columns plus 23 derived ones.
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, country_region, city,
  state_province, postal_code, division, region, product_id, product_name, sales, units,
  gross_profit, cost, ingested_at, customer_lat, customer_lon, assigned_factory_id,
  assigned_factory_name, factory_lat, factory_lon, shipping_distance_km, sales_per_unit,
  profit_margin, cost_ratio, profit_per_unit, simulated_lead_time_days, regional_demand,
  product_popularity, avg_factory_lead_time, avg_region_lead_time, avg_shipmode_lead_time,
  factory_utilization_score, shipping_efficiency_score, profitability_score,
  route_congestion_score, operational_risk_score, recommendation_confidence
FROM (
{feature_stages}
)
