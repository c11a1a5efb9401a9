WITH f AS ({build_feature_table}),
c AS ({scored_candidates}),
req AS (SELECT request_id, order_id, regexp_replace(order_id, '^{ws}+|{ws}+$', '', 'g') AS k FROM what_if_orders),
first_line AS (SELECT order_id AS k, min(row_id) AS row_id FROM f GROUP BY order_id),
best AS (SELECT * FROM c WHERE rank = 1),
cur AS (SELECT * FROM c WHERE is_current_factory)
SELECT req.request_id, req.order_id, fl.row_id,
       cur.factory_name AS current_factory, best.factory_name AS best_factory,
       cur.predicted_lead_time_days AS current_lead_time, best.predicted_lead_time_days AS best_lead_time,
       cur.adjusted_profit AS current_profit, best.adjusted_profit AS best_profit,
       cur.risk_score AS current_risk, best.risk_score AS best_risk,
       cur.recommendation_score AS current_score, best.recommendation_score AS best_score,
       best.factory_id = cur.factory_id AS already_optimal,
       round_even((cur.predicted_lead_time_days - best.predicted_lead_time_days) * 100, 0) / 100 AS lead_time_change,
       round_even((best.adjusted_profit - cur.adjusted_profit) * 100, 0) / 100 AS profit_change,
       round_even((best.recommendation_score - cur.recommendation_score) * 10, 0) / 10 AS score_change
FROM req
LEFT JOIN first_line fl ON fl.k = req.k
LEFT JOIN best ON best.row_id = fl.row_id
LEFT JOIN cur ON cur.row_id = fl.row_id
