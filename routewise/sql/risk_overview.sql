SELECT avg(operational_risk_score) AS avg_risk, avg(recommendation_confidence) AS avg_confidence,
       100.0e0 * count(*) FILTER (WHERE operational_risk_score > 65) / count(*) AS pct_high_risk
FROM ({build_feature_table})
