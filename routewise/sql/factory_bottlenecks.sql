SELECT assigned_factory_name AS factory_name, max(factory_utilization_score) AS utilization,
       avg(operational_risk_score) AS avg_risk, count(DISTINCT order_id)::BIGINT AS orders
FROM ({build_feature_table}) WHERE assigned_factory_name IS NOT NULL GROUP BY assigned_factory_name
