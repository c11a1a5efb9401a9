WITH f AS (
  SELECT *, ((('0x' || substr(md5('42:split:' || row_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0) < 0.2 AS is_test
  FROM ({build_feature_table})
),
long AS (
  SELECT row_id, is_test, name AS feature, x FROM f,
  LATERAL (VALUES ('sales', sales::DOUBLE), ('units', units::DOUBLE), ('cost', cost::DOUBLE),
                  ('sales_per_unit', sales_per_unit), ('profit_margin', profit_margin),
                  ('cost_ratio', cost_ratio), ('shipping_distance_km', shipping_distance_km),
                  ('regional_demand', regional_demand::DOUBLE), ('product_popularity', product_popularity::DOUBLE),
                  ('factory_utilization_score', factory_utilization_score),
                  ('route_congestion_score', route_congestion_score)) t(name, x)
),
s AS (SELECT feature, avg(x) AS m, stddev_pop(x) AS sd FROM long WHERE NOT is_test GROUP BY feature)
SELECT row_id, feature, CASE WHEN x IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (x - m) / sd END AS z
FROM long JOIN s USING (feature)
