WITH f AS ({build_feature_table}),
req AS (
  SELECT scenario_id,
         regexp_replace(product_name, '^{ws}+|{ws}+$', '', 'g') AS p,
         regexp_replace(region, '^{ws}+|{ws}+$', '', 'g') AS r,
         regexp_replace(ship_mode, '^{ws}+|{ws}+$', '', 'g') AS m
  FROM scenarios
),
exact AS (SELECT product_name, region, ship_mode, min(row_id) AS row_id FROM f GROUP BY ALL),
prod AS (SELECT product_name, min(row_id) AS row_id FROM f GROUP BY ALL),
seeded AS (
  SELECT req.scenario_id, req.r, req.m,
         coalesce(e.row_id, pr.row_id) AS seed_row_id,
         CASE WHEN e.row_id IS NOT NULL THEN 'exact' ELSE 'product' END AS match_level
  FROM req
  LEFT JOIN exact e ON e.product_name = req.p AND e.region = req.r AND e.ship_mode = req.m
  LEFT JOIN prod pr ON pr.product_name = req.p
  WHERE coalesce(e.row_id, pr.row_id) IS NOT NULL
),
lines AS (
  SELECT s.scenario_id, s.seed_row_id, s.match_level, s.m AS ship_mode, f.customer_lat, f.customer_lon,
         f.gross_profit, f.sales, f.assigned_factory_id
  FROM seeded s JOIN f ON f.row_id = s.seed_row_id
  WHERE f.customer_lat IS NOT NULL AND f.customer_lon IS NOT NULL
),
pairs AS (
  SELECT l.*, fa.factory_ord, fa.factory_id, fa.factory_name, fa.factory_id = l.assigned_factory_id AS is_current_factory,
         pow(sin((radians(fa.lat) - radians(l.customer_lat)) / 2), 2)
           + cos(radians(l.customer_lat)) * cos(radians(fa.lat))
             * pow(sin((radians(fa.lon) - radians(l.customer_lon)) / 2), 2) AS hav_a
  FROM lines l CROSS JOIN factories fa
),
km AS (SELECT *, 2 * 6371.0 * asin(sqrt(CASE WHEN hav_a > 1 THEN 1.0 ELSE hav_a END)) AS shipping_distance_km FROM pairs),
predicted AS (
  SELECT *,
    round_even(((CASE ship_mode WHEN 'Same Day' THEN 0.5 WHEN 'First Class' THEN 1.8
                     WHEN 'Second Class' THEN 3.4 WHEN 'Standard Class' THEN 5.6 ELSE 4.0 END)
                + least(shipping_distance_km / 1500.0, 4.0)) * 100, 0) / 100 AS predicted_lead_time_days,
    round_even((gross_profit - 0.0008 * shipping_distance_km) * 100, 0) / 100 AS adjusted_profit
  FROM km
),
inputs AS (
  SELECT *, round_even(CASE WHEN sales <> 0 THEN adjusted_profit / sales END * 10000, 0) / 10000 AS adjusted_margin,
         0.5 * predicted_lead_time_days + 0.5 * shipping_distance_km AS risk_input
  FROM predicted
),
ranges AS (
  SELECT *, min(predicted_lead_time_days) OVER w AS p_lo, max(predicted_lead_time_days) OVER w AS p_hi,
         min(risk_input) OVER w AS k_lo, max(risk_input) OVER w AS k_hi,
         min(adjusted_profit) OVER w AS a_lo, max(adjusted_profit) OVER w AS a_hi
  FROM inputs WINDOW w AS (PARTITION BY scenario_id)
),
normalized AS (
  SELECT *,
    100.0 - CASE WHEN predicted_lead_time_days IS NULL OR p_lo IS NULL OR p_hi = p_lo THEN 50.0
                 ELSE (predicted_lead_time_days - p_lo) / (p_hi - p_lo) * 100.0 END AS efficiency_score,
    CASE WHEN risk_input IS NULL OR k_lo IS NULL OR k_hi = k_lo THEN 50.0
         ELSE (risk_input - k_lo) / (k_hi - k_lo) * 100.0 END AS risk_score,
    CASE WHEN adjusted_profit IS NULL OR a_lo IS NULL OR a_hi = a_lo THEN 50.0
         ELSE (adjusted_profit - a_lo) / (a_hi - a_lo) * 100.0 END AS profit_score
  FROM ranges
),
scored AS (
  SELECT *, round_even((0.3 * efficiency_score + 0.3 * profit_score + 0.2 * (100.0 - risk_score)
                        + 0.2 * efficiency_score) * 100, 0) / 100 AS recommendation_score
  FROM normalized
)
SELECT scenario_id, seed_row_id, match_level, factory_id, factory_name, predicted_lead_time_days,
       shipping_distance_km, adjusted_profit, adjusted_margin, is_current_factory, efficiency_score,
       risk_score, profit_score, recommendation_score,
       row_number() OVER (PARTITION BY scenario_id ORDER BY recommendation_score DESC, factory_ord)::INT AS rank
FROM scored
