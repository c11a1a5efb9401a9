SELECT strftime(order_date, '%Y-%m') AS order_month, avg(simulated_lead_time_days) AS avg_lead_time
FROM ({build_feature_table})
WHERE order_date IS NOT NULL
GROUP BY order_month
