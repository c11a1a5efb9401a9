-- Each line of a closed factory at the best of its other factories, scored anew among them.
WITH everyone AS (
{scored_candidates}
),
inputs AS (
  SELECT row_id, factory_ord, factory_id, is_current_factory, predicted_lead_time_days, adjusted_profit, risk_input
  FROM everyone WHERE NOT is_current_factory
),
ranges AS (
  SELECT *,
    min(predicted_lead_time_days) OVER w AS p_lo, max(predicted_lead_time_days) OVER w AS p_hi,
    min(risk_input) OVER w AS k_lo, max(risk_input) OVER w AS k_hi,
    min(adjusted_profit) OVER w AS a_lo, max(adjusted_profit) OVER w AS a_hi
  FROM inputs
  WINDOW w AS (PARTITION BY row_id)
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
takeover AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY recommendation_score DESC, factory_ord) AS place FROM scored
)
SELECT c.factory_id AS closed_factory_id, t.factory_id AS takeover_factory_id, count(*) AS lines, sum(f.units)::BIGINT AS units,
       avg(t.predicted_lead_time_days - c.predicted_lead_time_days) AS avg_lead_time_change,
       round_even(sum(t.adjusted_profit - c.adjusted_profit), 2) AS profit_change
FROM everyone c JOIN takeover t ON t.row_id = c.row_id AND t.place = 1 JOIN ({build_feature_table}) f ON f.row_id = c.row_id
WHERE c.is_current_factory
GROUP BY ALL
