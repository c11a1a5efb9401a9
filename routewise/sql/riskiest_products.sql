SELECT row_number() OVER (ORDER BY avg_risk DESC NULLS LAST, product_name)::INT AS rank, product_name, avg_risk
FROM (SELECT product_name, avg(operational_risk_score) AS avg_risk
      FROM ({build_feature_table}) WHERE product_name IS NOT NULL GROUP BY product_name)
ORDER BY avg_risk DESC NULLS LAST, product_name
LIMIT 8
