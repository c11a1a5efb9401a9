SELECT region, avg(operational_risk_score) AS avg_risk
FROM ({build_feature_table}) WHERE region IS NOT NULL GROUP BY region
ORDER BY avg_risk DESC NULLS LAST, region
