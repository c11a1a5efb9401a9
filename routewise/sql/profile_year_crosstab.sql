WITH y AS (SELECT year(od)::INT AS order_year, year(sd)::INT AS ship_year
           FROM ({raw_dates}) WHERE od IS NOT NULL AND sd IS NOT NULL),
c AS (SELECT order_year, ship_year, count(*) AS n FROM y GROUP BY ALL)
SELECT o.order_year, s.ship_year, coalesce(c.n, 0)::BIGINT AS lines
FROM (SELECT DISTINCT order_year FROM y) o CROSS JOIN (SELECT DISTINCT ship_year FROM y) s
LEFT JOIN c ON c.order_year = o.order_year AND c.ship_year = s.ship_year
