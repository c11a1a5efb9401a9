WITH v AS (SELECT sales::DOUBLE AS sales, units::DOUBLE AS units, gross_profit::DOUBLE AS gross_profit,
                  cost::DOUBLE AS cost FROM order_lines),
pairs AS (
  SELECT a.name AS col_a, b.name AS col_b, a.ord * 4 + b.ord AS k
  FROM (VALUES ('sales', 0), ('units', 1), ('gross_profit', 2), ('cost', 3)) a(name, ord),
       (VALUES ('sales', 0), ('units', 1), ('gross_profit', 2), ('cost', 3)) b(name, ord)
),
long AS (
  SELECT p.col_a, p.col_b,
    CASE p.col_a WHEN 'sales' THEN v.sales WHEN 'units' THEN v.units WHEN 'gross_profit' THEN v.gross_profit ELSE v.cost END AS x,
    CASE p.col_b WHEN 'sales' THEN v.sales WHEN 'units' THEN v.units WHEN 'gross_profit' THEN v.gross_profit ELSE v.cost END AS y
  FROM pairs p, v
),
s AS (
  SELECT col_a, col_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
         covar_samp(x, y) AS cv, var_samp(CASE WHEN y IS NOT NULL THEN x END) AS vx,
         var_samp(CASE WHEN x IS NOT NULL THEN y END) AS vy
  FROM long GROUP BY col_a, col_b
)
SELECT col_a, col_b,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN greatest(-1.0e0, least(1.0e0, cv / sqrt(vx * vy))) END AS corr
FROM s
