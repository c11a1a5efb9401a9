SELECT assigned_factory_name AS factory_name, count(DISTINCT order_id)::BIGINT AS orders,
       round_even(sum(sales) * 100, 0) / 100 AS sales,
       round_even(sum(gross_profit) * 100, 0) / 100 AS profit,
       round_even(avg(simulated_lead_time_days) * 100, 0) / 100 AS avg_lead_time,
       round_even(avg(shipping_distance_km) * 100, 0) / 100 AS avg_distance_km,
       round_even(avg(shipping_efficiency_score) * 100, 0) / 100 AS avg_efficiency,
       round_even(avg(operational_risk_score) * 100, 0) / 100 AS avg_risk,
       max(factory_utilization_score) AS utilization
FROM ({build_feature_table})
WHERE assigned_factory_name IS NOT NULL
GROUP BY assigned_factory_name
ORDER BY avg_efficiency DESC NULLS LAST, factory_name
