-- Every stage of the feature table, intermediate columns included.
WITH clean AS (
{clean_order_lines}
),
division_factory AS (
  SELECT division AS f_division, max_by(factory_id, factory_ord) AS factory_id
  FROM factories GROUP BY division
),
default_factory AS (
  SELECT factory_id FROM factories ORDER BY factory_ord LIMIT 1
),
geo AS (
  SELECT c.*, l.lat AS customer_lat, l.lon AS customer_lon,
         coalesce(d.factory_id, (SELECT factory_id FROM default_factory)) AS assigned_factory_id
  FROM clean c
  LEFT JOIN locations l ON l.state_province = c.state_province
  LEFT JOIN division_factory d ON d.f_division = c.division
),
placed AS (
  SELECT g.*, f.factory_name AS assigned_factory_name, f.lat AS factory_lat, f.lon AS factory_lon,
         f.capacity_per_day AS capacity,
         pow(sin((radians(f.lat) - radians(g.customer_lat)) / 2), 2)
           + cos(radians(g.customer_lat)) * cos(radians(f.lat))
             * pow(sin((radians(f.lon) - radians(g.customer_lon)) / 2), 2) AS hav_a
  FROM geo g JOIN factories f ON f.factory_id = g.assigned_factory_id
),
raw_km AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(CASE WHEN hav_a > 1 THEN 1.0 ELSE hav_a END)) AS km_raw FROM placed
),
median_km AS (
  SELECT quantile_cont(km_raw, 0.5) AS m FROM raw_km WHERE km_raw IS NOT NULL
),
ratios AS (
  SELECT r.*, coalesce(r.km_raw, (SELECT m FROM median_km)) AS shipping_distance_km,
    CASE WHEN units <> 0 THEN sales / units END AS sales_per_unit,
    CASE WHEN sales <> 0 THEN gross_profit / sales END AS profit_margin,
    CASE WHEN sales <> 0 THEN cost / sales END AS cost_ratio,
    CASE WHEN units <> 0 THEN gross_profit / units END AS profit_per_unit,
    ((('0x' || substr(md5('42:n1:' || row_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0) AS u1,
    ((('0x' || substr(md5('42:n2:' || row_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0) AS u2
  FROM raw_km r
),
lead AS (
  SELECT *,
    CASE WHEN shipping_distance_km IS NOT NULL THEN
      round_even(greatest(0.25,
        (CASE ship_mode WHEN 'Same Day' THEN 0.5 WHEN 'First Class' THEN 1.8
                        WHEN 'Second Class' THEN 3.4 WHEN 'Standard Class' THEN 5.6 ELSE 4.0 END)
        + least(greatest(shipping_distance_km / 1500.0, 0.0), 4.0)
        + 0.6 * sqrt(-2.0 * ln(u1)) * cos(2.0 * pi() * u2)) * 100, 0) / 100
    END AS simulated_lead_time_days
  FROM ratios
),
grouped AS (
  SELECT *,
    CASE WHEN region IS NOT NULL THEN (sum(units) OVER (PARTITION BY region))::BIGINT END AS regional_demand,
    CASE WHEN product_id IS NOT NULL THEN (sum(units) OVER (PARTITION BY product_id))::BIGINT END AS product_popularity,
    avg(simulated_lead_time_days) OVER (PARTITION BY assigned_factory_id) AS avg_factory_lead_time,
    CASE WHEN region IS NOT NULL THEN avg(simulated_lead_time_days) OVER (PARTITION BY region) END AS avg_region_lead_time,
    CASE WHEN ship_mode IS NOT NULL THEN avg(simulated_lead_time_days) OVER (PARTITION BY ship_mode) END AS avg_shipmode_lead_time,
    round_even(100.0 * (sum(units) OVER (PARTITION BY assigned_factory_id))::DOUBLE
               / (sum(units) OVER ())::DOUBLE * 100, 0) / 100 AS factory_utilization_score
  FROM lead
),
congested AS (
  SELECT *, regional_demand::DOUBLE / capacity::DOUBLE AS congestion FROM grouped
),
ranges AS (
  SELECT *,
    min(simulated_lead_time_days) OVER () AS lead_lo, max(simulated_lead_time_days) OVER () AS lead_hi,
    min(shipping_distance_km) OVER () AS km_lo, max(shipping_distance_km) OVER () AS km_hi,
    min(profit_margin) OVER () AS m_lo, max(profit_margin) OVER () AS m_hi,
    min(profit_per_unit) OVER () AS p_lo, max(profit_per_unit) OVER () AS p_hi,
    min(congestion) OVER () AS c_lo, max(congestion) OVER () AS c_hi
  FROM congested
),
scaled AS (
  SELECT *,
    CASE WHEN lead_lo IS NULL THEN NULL WHEN lead_hi = lead_lo THEN 50.0
         ELSE (simulated_lead_time_days - lead_lo) / (lead_hi - lead_lo) * 100.0 END AS n_lead,
    CASE WHEN km_lo IS NULL THEN NULL WHEN km_hi = km_lo THEN 50.0
         ELSE (shipping_distance_km - km_lo) / (km_hi - km_lo) * 100.0 END AS n_km,
    CASE WHEN m_lo IS NULL THEN NULL WHEN m_hi = m_lo THEN 50.0
         ELSE (profit_margin - m_lo) / (m_hi - m_lo) * 100.0 END AS n_margin,
    CASE WHEN p_lo IS NULL THEN NULL WHEN p_hi = p_lo THEN 50.0
         ELSE (profit_per_unit - p_lo) / (p_hi - p_lo) * 100.0 END AS n_ppu,
    CASE WHEN c_lo IS NULL THEN NULL WHEN c_hi = c_lo THEN 50.0
         ELSE (congestion - c_lo) / (c_hi - c_lo) * 100.0 END AS n_congestion
  FROM ranges
),
scored AS (
  SELECT *,
    round_even((0.6 * (100.0 - n_lead) + 0.4 * (100.0 - n_km)) * 100, 0) / 100 AS shipping_efficiency_score,
    round_even((0.5 * n_margin + 0.5 * n_ppu) * 100, 0) / 100 AS profitability_score,
    round_even(n_congestion * 100, 0) / 100 AS route_congestion_score
  FROM scaled
),
risk AS (
  SELECT *,
    round_even((0.4 * route_congestion_score + 0.35 * n_lead + 0.25 * n_km) * 100, 0) / 100
      AS operational_risk_score
  FROM scored
)
SELECT *,
  round_even((0.7 * (100.0 - operational_risk_score)
    + 0.3e0 * (25.0e0 * ((sales IS NOT NULL)::INT + (units IS NOT NULL)::INT
                     + (gross_profit IS NOT NULL)::INT + (cost IS NOT NULL)::INT))) * 100, 0) / 100
    AS recommendation_confidence
FROM risk
