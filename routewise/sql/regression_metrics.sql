-- Test-line metrics of the formula predictor r2(base + min(km / 1500, 4)).
WITH f AS (
  SELECT simulated_lead_time_days AS y,
    round_even(((CASE ship_mode WHEN 'Same Day' THEN 0.5 WHEN 'First Class' THEN 1.8
                     WHEN 'Second Class' THEN 3.4 WHEN 'Standard Class' THEN 5.6 ELSE 4.0 END)
                + least(shipping_distance_km / 1500.0, 4.0)) * 100, 0) / 100 AS p,
    ((('0x' || substr(md5('42:split:' || row_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0) AS u
  FROM ({build_feature_table})
),
t AS (SELECT * FROM f WHERE u < 0.2 AND y IS NOT NULL AND p IS NOT NULL)
SELECT count(*)::BIGINT AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM t
