WITH f AS ({build_feature_table})
SELECT (SELECT region FROM ({regional_summary}) LIMIT 1) AS top_sales_region,
       (SELECT factory_name FROM ({factory_summary}) LIMIT 1) AS top_efficiency_factory,
       avg(simulated_lead_time_days) AS avg_lead_time, avg(shipping_distance_km) AS avg_distance_km
FROM f
