SELECT row_id, factory_id, factory_name, predicted_lead_time_days, shipping_distance_km,
       adjusted_profit, adjusted_margin, is_current_factory, efficiency_score, risk_score,
       profit_score, recommendation_score, rank::INT AS rank
FROM (
{scored_candidates}
)
