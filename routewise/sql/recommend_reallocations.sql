-- Lines whose best candidate is not the current factory.
WITH c AS (
{scored_candidates}
),
best AS (SELECT * FROM c WHERE rank = 1),
cur AS (SELECT * FROM c WHERE is_current_factory),
moves AS (
  SELECT b.row_id, b.order_id, b.product_name, b.region,
         cur.factory_name AS current_factory, b.factory_name AS recommended_factory,
         b.predicted_lead_time_days AS expected_lead_time_days,
         round_even((cur.predicted_lead_time_days - b.predicted_lead_time_days) * 100, 0) / 100
           AS lead_time_improvement_days,
         round_even((b.recommendation_score - cur.recommendation_score) * 10, 0) / 10
           AS score_improvement_points,
         round_even((b.adjusted_profit - cur.adjusted_profit) * 100, 0) / 100 AS expected_profit_impact,
         b.recommendation_score AS confidence_score,
         CASE WHEN b.risk_score > -1 AND b.risk_score <= 35 THEN 'Low'
              WHEN b.risk_score > 35 AND b.risk_score <= 65 THEN 'Medium'
              WHEN b.risk_score > 65 AND b.risk_score <= 101 THEN 'High' END AS risk_level
  FROM best b JOIN cur USING (row_id)
  WHERE b.factory_id <> cur.factory_id
)
SELECT *,
  'Moving to ' || recommended_factory || ' '
  || CASE WHEN lead_time_improvement_days >= 0 THEN 'cuts lead time by ' ELSE 'adds to lead time ' END
  || printf('%.1f', abs(lead_time_improvement_days)) || ' days, '
  || coalesce('changes profit by ' || CASE WHEN expected_profit_impact < 0 THEN '-' ELSE '+' END
              || printf('%.2f', abs(expected_profit_impact)), 'leaves profit unknown')
  || ' and raises the score by ' || printf('%.1f', abs(score_improvement_points)) || ' points.'
  AS business_explanation
FROM moves
