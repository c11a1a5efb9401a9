WITH lines AS (
  SELECT ship_mode, simulated_lead_time_days AS s, ship_date - order_date AS o,
         coalesce(ship_date - order_date BETWEEN 0 AND 30 AND simulated_lead_time_days IS NOT NULL, false) AS usable
  FROM ({build_feature_table})
)
SELECT ship_mode, count(*) AS lines, count(*) FILTER (usable) AS usable_lines,
       avg(o) FILTER (usable) AS avg_observed_days, avg(s) FILTER (usable) AS avg_simulated_days,
       avg(s - o) FILTER (usable) AS avg_difference, avg(abs(s - o)) FILTER (usable) AS avg_abs_difference,
       CASE WHEN count(DISTINCT o) FILTER (usable) > 1 AND count(DISTINCT s) FILTER (usable) > 1 THEN corr(s, o) FILTER (usable) END AS correlation
FROM lines GROUP BY ship_mode
