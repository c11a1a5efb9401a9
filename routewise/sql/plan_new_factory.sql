-- Every location in turn as one more factory beside the present ones, last in declared order.
WITH features AS (
{build_feature_table}
),
networks AS (
  SELECT l.state_province, f.factory_ord, f.lat, f.lon FROM locations l CROSS JOIN factories f
  UNION ALL
  SELECT state_province, 1000000, lat, lon FROM locations
),
pairs AS (
  SELECT l.row_id, l.units, l.ship_mode, l.gross_profit, l.sales, f.state_province, f.factory_ord,
         pow(sin((radians(f.lat) - radians(l.customer_lat)) / 2), 2)
           + cos(radians(l.customer_lat)) * cos(radians(f.lat))
             * pow(sin((radians(f.lon) - radians(l.customer_lon)) / 2), 2) AS hav_a
  FROM features l CROSS JOIN networks f
  WHERE l.customer_lat IS NOT NULL AND l.customer_lon IS NOT NULL
),
km AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(CASE WHEN hav_a > 1 THEN 1.0 ELSE hav_a END)) AS shipping_distance_km
  FROM pairs
),
predicted AS (
  SELECT *,
    round_even(((CASE ship_mode WHEN 'Same Day' THEN 0.5 WHEN 'First Class' THEN 1.8
                     WHEN 'Second Class' THEN 3.4 WHEN 'Standard Class' THEN 5.6 ELSE 4.0 END)
                + least(shipping_distance_km / 1500.0, 4.0)) * 100, 0) / 100 AS predicted_lead_time_days,
    round_even((gross_profit - 0.0008 * shipping_distance_km) * 100, 0) / 100 AS adjusted_profit
  FROM km
),
inputs AS (
  SELECT *,
    round_even(CASE WHEN sales <> 0 THEN adjusted_profit / sales END * 10000, 0) / 10000 AS adjusted_margin,
    0.5 * predicted_lead_time_days + 0.5 * shipping_distance_km AS risk_input
  FROM predicted
),
ranges AS (
  SELECT *,
    min(predicted_lead_time_days) OVER w AS p_lo, max(predicted_lead_time_days) OVER w AS p_hi,
    min(risk_input) OVER w AS k_lo, max(risk_input) OVER w AS k_hi,
    min(adjusted_profit) OVER w AS a_lo, max(adjusted_profit) OVER w AS a_hi
  FROM inputs
  WINDOW w AS (PARTITION BY row_id, state_province)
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
  SELECT *,
    round_even((0.3 * efficiency_score + 0.3 * profit_score + 0.2 * (100.0 - risk_score)
                + 0.2 * efficiency_score) * 100, 0) / 100 AS recommendation_score
  FROM normalized
),
winners AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY row_id, state_province ORDER BY recommendation_score DESC, factory_ord) = 1
),
gains AS (
  SELECT w.state_province, count(*) AS lines, sum(w.units) AS units, sum(r.predicted_lead_time_days - w.predicted_lead_time_days) AS days_saved,
         sum(w.adjusted_profit - r.adjusted_profit) AS profit_change
  FROM winners w JOIN (SELECT * FROM ({scored_candidates}) WHERE rank = 1) r ON r.row_id = w.row_id
  WHERE w.factory_ord = 1000000
  GROUP BY w.state_province
),
rounded AS (
  SELECT l.state_province, coalesce(lines, 0)::BIGINT AS lines, coalesce(units, 0)::BIGINT AS units,
         coalesce(round_even(days_saved, 2), 0) AS days_saved, coalesce(round_even(profit_change, 2), 0) AS profit_change
  FROM locations l LEFT JOIN gains g ON g.state_province = l.state_province
)
SELECT *, row_number() OVER (ORDER BY days_saved DESC, state_province) AS rank FROM rounded
