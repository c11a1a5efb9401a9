WITH f AS ({build_feature_table}),
t AS (SELECT quantile_cont(profit_margin, 0.1) AS threshold FROM f WHERE profit_margin IS NOT NULL)
SELECT row_number() OVER (ORDER BY profit_margin, row_id)::INT AS rank, row_id, order_id, product_name,
       region, sales, gross_profit, profit_margin
FROM f, t WHERE f.profit_margin < t.threshold
ORDER BY profit_margin, row_id
LIMIT 20
