SELECT region, count(DISTINCT order_id)::BIGINT AS orders,
       round_even(sum(sales) * 100, 0) / 100 AS sales,
       round_even(sum(gross_profit) * 100, 0) / 100 AS profit,
       round_even(avg(simulated_lead_time_days) * 100, 0) / 100 AS avg_lead_time,
       round_even(avg(operational_risk_score) * 100, 0) / 100 AS avg_risk
FROM ({build_feature_table})
WHERE region IS NOT NULL
GROUP BY region
ORDER BY sales DESC NULLS LAST, region
