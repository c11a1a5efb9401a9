SELECT assigned_factory_name AS factory_name, count(DISTINCT state_province)::BIGINT AS states,
       count(DISTINCT order_id)::BIGINT AS orders,
       round_even(avg(shipping_distance_km) * 10, 0) / 10 AS avg_distance_km
FROM ({build_feature_table}) WHERE assigned_factory_name IS NOT NULL GROUP BY assigned_factory_name
