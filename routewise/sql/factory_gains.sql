SELECT recommended_factory, count(*)::BIGINT AS lines,
       round_even(avg(lead_time_improvement_days) * 100, 0) / 100 AS avg_lead_time_gain,
       round_even(sum(expected_profit_impact) * 100, 0) / 100 AS total_profit_impact
FROM ({recommend_reallocations})
GROUP BY recommended_factory
