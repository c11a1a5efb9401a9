WITH f AS ({build_feature_table}),
t AS (SELECT quantile_cont(profit_margin, 0.1) AS threshold FROM f WHERE profit_margin IS NOT NULL)
SELECT t.threshold,
       (count(*) FILTER (WHERE f.profit_margin < t.threshold))::BIGINT AS lines_below,
       100.0e0 * count(*) FILTER (WHERE f.profit_margin < t.threshold) / count(*) AS pct_below
FROM f, t GROUP BY t.threshold
